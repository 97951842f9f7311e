"""Small synthetic input tables with many edge cases.

Values are sampled from short lists, so ties, shared keys and boundary values are common. The data
is skewed: one account has a third of the events, and one message is heavily duplicated.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.builders import (
    at,
    envelope,
    event,
    messages,
    model,
    purchase,
    requests,
    stored,
    serialize_event,
)

_USERS = ["kiosk"] * 5 + [
    "ann",
    "ann",
    "Ann",
    "ann ",
    "",
    " \t",
    "é",
    "e\u0301",
    "ｚ",
    "😀",
]
_NAMES = (
    ["view_item"] * 5
    + ["add_to_cart"] * 4
    + ["purchase"] * 6
    + ["Purchase", "İ_view ", ""]
)
_PAGES = ["/", "/", "/a", "/a?x=1#y", "/b#top?x", " /b ", "?only", "", None]
_FINITE_AMOUNTS = [
    0.0,
    -0.0,
    -0.01,
    -100.0,
    4.5,
    12.0,
    99.99,
    100.0,
    250.125,
    500.0,
    505.0,
    1e6,
    None,
]
_ALL_AMOUNTS = _FINITE_AMOUNTS + [math.nan, math.inf, -math.inf]
# Deliberately corrupted payloads and envelopes.
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "ping",
    "17",
    "[]",
    "{}",
    '{"event":"purchase"',
    "{'a':1}",
]
_MALFORMED_ENVELOPES = [
    None,
    "",
    "{}",
    '{"message":{"data":1234}}',
    '{"message":{"data":"e30"}}',
    '{"message":{"data":"/w=="}}',
    '{"message":{"data":"e30="}} trailing',
]
_NONSTANDARD_TIMESTAMPS = [
    "2024-03-10T06:30:00",
    "2024-03-10 23:59:59.999-08:00",
    "2024-03-10T00:00:00+05:30",
    "2024-03-10T06:30:00Z",
    "2024-02-30T06:30:00Z",
    "2024-3-1T6:30:00",
    "10.03.2024 06:30",
    1710052200,
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of each input table in arrival order."""
    rng = random.Random(seed)
    history = stored([_event(rng, _ALL_AMOUNTS) for _ in range(600)], first_id=-100)
    history += stored([purchase(7.25, 1, 2, user="kiosk")], first_id=500) * 250
    history += stored(_device_chain(rng, 40), first_id=501)

    topic_messages = [
        {
            "message_id": message_id,
            "publish_time": at(
                minutes=message_id // 8 * 5 - 400, microseconds=message_id % 2
            ),
            "data": _random_payload(rng),
        }
        for message_id in range(480, 1100)
    ]
    topic_messages += messages([purchase(3.5, user="kiosk")], 2**62, at(days=1)) * 200

    push_envelopes = [
        {
            "delivery_id": delivery_id,
            "message_id": rng.choice([1, delivery_id, delivery_id // 2]),
            "received_at": at(
                seconds=rng.randrange(20) * 20, microseconds=rng.choice([0, 999])
            ),
            "envelope": _random_envelope(rng),
        }
        for delivery_id in range(250)
    ]
    labeled_purchases = [
        {
            "message_id": message_id,
            "anomaly": rng.random() < 0.2,
            **_random_amounts(rng, _ALL_AMOUNTS),
        }
        for message_id in range(200)
    ]
    deployed_centroids = model(at(hours=1), 1e9, 0.0) + model(
        at(hours=3), 1e3, 10.0, 1e6, 1e3
    )
    return {
        "click_events": _with_duplicates(history, rng),
        "topic_messages": _with_duplicates(topic_messages, rng),
        "push_envelopes": push_envelopes,
        "tag_posts": requests([_random_payload(rng) for _ in range(150)]),
        "labeled_purchases": _with_duplicates(labeled_purchases, rng),
        "deployed_centroids": deployed_centroids,
    }


def _with_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    return sorted(
        rows + rng.sample(rows, len(rows) // 10), key=lambda row: row["message_id"]
    )


def _device_chain(rng: random.Random, length: int) -> list[dict]:
    users = rng.sample([f"link{index}" for index in range(length)], length)
    return [
        event(user=user, client_id=f"chain{index + offset}")
        for index, user in enumerate(users)
        for offset in (0, 1)
    ]


def _random_time(rng: random.Random) -> datetime | None:
    if rng.random() < 0.1:
        edge_cases = [
            (2001, 1, 1),
            (1969, 12, 31, 23, 59, 59),
            (2024, 2, 28, 12),
            (2024, 3, 6, 6),
        ]
        return rng.choice(
            [None, *(datetime(*parts, tzinfo=timezone.utc) for parts in edge_cases)]
        )
    jitter = timedelta(days=rng.choice([0, 0, 0, -7]), seconds=rng.choice([0, 0, 1]))
    return at(minutes=30 * rng.randrange(20)) + jitter


def _random_amounts(rng: random.Random, amounts: list) -> dict:
    return {name: rng.choice(amounts) for name in ("tax", "shipping", "value")}


def _random_items(
    rng: random.Random, amounts: list, price_field: str, label_field: str
) -> list | None:
    def random_item() -> dict:
        return {
            "item_id": rng.choice([1, 1, 1, 2, 3, None, rng.randrange(40)]),
            "item_category": rng.choice(["Tools", "Tools", "tools", None]),
            "quantity": rng.choice([1, 2, 0, -1, None]),
            price_field: rng.choice(amounts),
            label_field: rng.choice(["A", "b", "", None]),
        }

    if rng.random() < 0.01:
        return [
            random_item() | {"item_id": item_id}
            for item_id in range(rng.randrange(60, 80))
        ]
    num_items = rng.choice([0, 1, 1, 2, 4])
    items = [random_item() if rng.random() < 0.95 else None for _ in range(num_items)]
    return items if rng.random() < 0.95 else None


def _event(rng: random.Random, amounts: list) -> dict:
    order = {
        **_random_amounts(rng, amounts),
        "items": _random_items(rng, amounts, "item_price", "item_coupon"),
        "coupon": rng.choice(["SPRING", " straße\n", "", None]),
        "currency": rng.choice(["EUR", "EUR", "eur ", None]),
        "affiliation": rng.choice(["web", "", None]),
        "transaction_id": rng.choice(["busy", "", None, f"t{rng.randrange(30)}"]),
    }
    ecommerce = {
        "items": _random_items(rng, amounts, "price", "item_list_id"),
        "purchase": order if rng.random() < 0.95 else None,
    }
    user = rng.choice(_USERS)
    return event(
        rng.choice(_NAMES),
        user,
        _random_time(rng),
        client_id=rng.choice([f"own {user}", f"shared {len(user)}", "", None]),
        page=rng.choice(_PAGES),
        page_previous=rng.choice(_PAGES),
        ecommerce=ecommerce if rng.random() < 0.95 else None,
    )


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(_MALFORMED_PAYLOADS)
    payload = json.loads(serialize_event(_event(rng, _FINITE_AMOUNTS)))
    if rng.random() < 0.1:
        payload["event_datetime"] = rng.choice(_NONSTANDARD_TIMESTAMPS)
    if rng.random() < 0.15:
        payload |= rng.choice(
            [
                {"user_id": None},
                {"user_id": 42},
                {"page": {"path": "/"}},
                {"page": "{braces}"},
                {"ecommerce": "unset"},
                {"ecommerce": {"items": [{"quantity": 1.5}]}},
                {
                    "ecommerce": {
                        "purchase": {"value": "12.50", "tax": "1", "shipping": 0}
                    }
                },
                {"extra": [[1, None], {"deep": True}]},
            ]
        )
    return json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_envelope(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_MALFORMED_ENVELOPES)
    return envelope(f"\n {_random_payload(rng) or ''}\t\r\n")
