"""Tests that check the wire format against a pure-Python reference parser.

All payloads are synthetic, and many are deliberately malformed.
"""

import json
import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.types import ArrayType, StructType

from shoptrail.operators.wire import (
    parse_events,
    reparse_timestamps,
    to_messages,
    valid_events,
)
from shoptrail.plans.ingestion import jobs as ingestion
from shoptrail.plans.storage import jobs as storage
from shoptrail.schemas import (
    BIGINT,
    CLICK_EVENT,
    DOUBLE,
    MESSAGE,
    TIMESTAMP,
    WIRE_EVENT,
)
from shoptrail.sources.inputs import read_table
from tests.builders import (
    make_df,
    item_event,
    messages,
    purchase,
    stored,
    serialize_event,
)
from tests.support import assert_same_rows, to_records

REQUIRED_FIELDS_JSON = (
    '"event_datetime":"2024-03-05 07:08:09","event":"e","user_id":"u"'
)


def make_payload(fields: str) -> str:
    return f"{{{REQUIRED_FIELDS_JSON},{fields}}}"


def make_payload_with_item(fields: str) -> str:
    return make_payload(f'"ecommerce":{{"items":[{{{fields}}}]}}')


PAYLOADS_BY_REJECT_REASON = {
    None: [
        f"\r\n\t {{{REQUIRED_FIELDS_JSON}}} \n",
        make_payload('"event_datetime":"2020-1-5 1:2:3"'),
        make_payload('"event_datetime":"0001-01-01 00:00:00"'),
        make_payload('"event_datetime":"2024-02-29 23:59:59"'),
        make_payload('"event":"","user_id":""'),
        make_payload('"unknown":{"a":[1,{"b":null}]},"User_ID":[]'),
        make_payload('"page":"{\\"a\\":1}","client_id":"\\u005b1]"'),
        make_payload(
            '"user_id":1.50,"client_id":-0,"page":1E+2,"page_previous":true,"event":1e999'
        ),
        make_payload('"ecommerce":"unset","ecommerce":{"items":[1],"items":[null,{}]}'),
        make_payload_with_item(
            '"item_id":"007","quantity":"-9223372036854775808","price":"1e3"'
        ),
    ],
    "bad_json": [
        None,
        "",
        "null",
        f"[{{{REQUIRED_FIELDS_JSON}}}]",
        f"{{{REQUIRED_FIELDS_JSON}",
        f"{{{REQUIRED_FIELDS_JSON},}}",
        f"{{{REQUIRED_FIELDS_JSON}}} trailing",
        f"{{{REQUIRED_FIELDS_JSON}}},{{{REQUIRED_FIELDS_JSON}}}",
        f"{{{REQUIRED_FIELDS_JSON}}}]}}",
        f'{{{REQUIRED_FIELDS_JSON}}}],"other":[{{}}',
        f"\ufeff{{{REQUIRED_FIELDS_JSON}}}",
        f"{{{REQUIRED_FIELDS_JSON}}}\x0c",
        f"{{{REQUIRED_FIELDS_JSON}}} // note",
        f"{{{REQUIRED_FIELDS_JSON}}}".replace('"', "'"),
        make_payload('"unknown":NaN'),
        make_payload('"unknown":01'),
        make_payload('"unknown":"raw\ttab"'),
    ],
    "bad_timestamp": [
        "{}",
        *(
            make_payload(f'"event_datetime":{json.dumps(timestamp)}')
            for timestamp in (
                "2024-03-05T07:08:09",
                "2024-03-05 07:08:09.0",
                "2024-03-05  07:08:09",
                "2024-03-05 07:08:09\n",
                "2023-02-29 07:08:09",
                "2024-03-05 24:00:00",
                "2024-03-05 23:59:60",
                "0000-03-05 07:08:09",
                "24-03-05 07:08:09",
                "２０２４-03-05 07:08:09",
                1709622489,
                None,
            )
        ),
    ],
    "missing_required": [
        make_payload('"event":null'),
        make_payload('"user_id":null,"page":[]'),
        '{"event_datetime":"2024-03-05 07:08:09","Event":"e","user_id":"u"}',
    ],
    "bad_type": [
        make_payload('"user_id":{"a":1}'),
        make_payload('"page":[]'),
        make_payload('"ecommerce":""'),
        make_payload('"ecommerce":"{}"'),
        make_payload('"ecommerce":{},"ecommerce":[]'),
        make_payload('"ecommerce":{"items":{}}'),
        make_payload('"ecommerce":{"items":["{}"]}'),
        *(
            make_payload_with_item(f'"quantity":{literal}')
            for literal in ("1.0", "1e2", '"+1"', '" 1"', '""', "true")
        ),
        make_payload_with_item('"item_id":9223372036854775808'),
        *(
            make_payload_with_item(f'"price":{literal}')
            for literal in ('"NaN"', '"1,5"', '".5"', '"1d"', "1e999")
        ),
        make_payload_with_item('"price":[]'),
    ],
}


class RawJsonNumber(str):
    """A JSON number preserved as its original source text."""


def refuse(constant):
    raise ValueError(constant)


def cast_value(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: cast_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [cast_value(element, data_type.elementType) for element in value]
    if isinstance(data_type, StructType | ArrayType) or isinstance(value, dict | list):
        raise ValueError(value)
    text = json.dumps(value) if isinstance(value, bool) else str(value)
    if data_type == TIMESTAMP:
        match = re.fullmatch(
            r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
        )
        return datetime(*map(int, match.groups())) if match else refuse(text)
    if data_type == BIGINT:
        is_bigint = re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        return int(text) if is_bigint else refuse(text)
    if data_type == DOUBLE:
        is_number = text == text.strip() and type(json.loads(text)) in (int, float)
        return float(text) if is_number and math.isfinite(float(text)) else refuse(text)
    return text


def parse_with_reference(payload: str | None) -> tuple[str | None, dict | None]:
    """Return (reject_reason, None) for the first failed check, or (None, event) if valid."""
    try:
        raw_event = json.loads(
            payload or "",
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=refuse,
        )
    except ValueError:
        return "bad_json", None
    if not isinstance(raw_event, dict):
        return "bad_json", None
    try:
        cast_value(raw_event.get("event_datetime") or "", TIMESTAMP)
    except ValueError:
        return "bad_timestamp", None
    if raw_event.get("event") is None or raw_event.get("user_id") is None:
        return "missing_required", None
    try:
        return None, cast_value(raw_event, WIRE_EVENT)
    except ValueError:
        return "bad_type", None


def generate_random_payload(rng: random.Random) -> str:
    edge_cases = ['"{"', '"[1]"', '"\\"x\\":1.50"', '"\\u007b"', '"a\\u0000{"']
    edge_cases += ['""', '"1.50"', '"-0"', '"é"']
    edge_cases += [
        "null",
        "true",
        "0",
        "-0",
        "1.50",
        "2e0",
        "12345678901234567890",
        "{}",
        "[]",
        "[1]",
    ]

    def generate_value(data_type) -> str:
        if rng.random() < 0.12:
            return rng.choice(edge_cases)
        if isinstance(data_type, StructType):
            return (
                "{"
                + ",".join(
                    generate_pairs(rng.choices(data_type.fields, k=rng.randrange(4)))
                )
                + "}"
            )
        if isinstance(data_type, ArrayType):
            return (
                "["
                + " , ".join(
                    generate_value(data_type.elementType)
                    for _ in range(rng.randrange(3))
                )
                + "]"
            )
        valid_literals = {
            TIMESTAMP: '"2024-3-05 7:08:09"',
            BIGINT: '"12"',
            DOUBLE: "4.25",
        }
        return valid_literals.get(data_type, '"text"')

    def generate_pairs(fields) -> list[str]:
        colon = rng.choice([":", " :\n"])
        keys = [
            field.name.replace("e", rng.choice(["e", "\\u0065"]), 1) for field in fields
        ]
        return [
            f'"{key}"{colon}{generate_value(field.dataType)}'
            for key, field in zip(keys, fields)
        ]

    fields = WIRE_EVENT.fields + rng.choices(WIRE_EVENT.fields[2:], k=rng.randrange(3))
    payload = "{" + ",".join(generate_pairs(rng.sample(fields, len(fields)))) + "}"
    if rng.random() < 0.3:
        position = rng.randrange(len(payload) + 1)
        inserted_char = rng.choice(["", *"{}[]\",:'\\ 1."])
        payload = (
            payload[:position] + inserted_char + payload[position + rng.randrange(2) :]
        )
    return payload


def assert_parser_matches_reference(spark, payloads):
    for row in to_records(parse_events(make_df(spark, messages(payloads), MESSAGE))):
        reason, expected = parse_with_reference(row["data"])
        assert row["reject_reason"] == reason, row["data"]
        if reason is None:
            assert {name: row[name] for name in WIRE_EVENT.names} == expected, row[
                "data"
            ]


@pytest.mark.parametrize("reason", PAYLOADS_BY_REJECT_REASON)
def test_edge_cases_have_expected_reject_reason(spark, reason):
    assert {
        payload: parse_with_reference(payload)[0]
        for payload in PAYLOADS_BY_REJECT_REASON[reason]
    } == dict.fromkeys(PAYLOADS_BY_REJECT_REASON[reason], reason)
    assert_parser_matches_reference(spark, PAYLOADS_BY_REJECT_REASON[reason])


def test_parser_matches_reference_on_random_payloads(spark):
    rng = random.Random(1)
    payloads = [generate_random_payload(rng) for _ in range(10_000)]
    assert {parse_with_reference(payload)[0] for payload in payloads} == set(
        PAYLOADS_BY_REJECT_REASON
    )
    assert_parser_matches_reference(spark, payloads)


def test_long_strings_and_arrays_are_parsed_without_truncation(spark):
    valid_payload = serialize_event(
        purchase(1.0, *range(30_000), page="/?" + '\\"é' * 500_000)
    )
    assert_parser_matches_reference(
        spark, [valid_payload, valid_payload.replace("29999", "{}"), valid_payload[:-1]]
    )


def test_event_name_filter_handles_unicode_escapes(spark):
    names = [
        '"purchase"',
        '"p\\u0075rchase"',
        '"Purchase"',
        '"view_item","page":"/purchase"',
    ]
    topic_df = make_df(
        spark, messages(make_payload(f'"event":{name}') for name in names), MESSAGE
    )
    assert sorted(
        row.message_id for row in valid_events(topic_df, "purchase").collect()
    ) == [1, 2]


def test_only_unambiguous_timestamps_are_reparsed(spark):
    expected_timestamps = {
        "2024-03-05T07:08:09": datetime(2024, 3, 5, 7, 8, 9),
        "2024-03-05 07:08:09.999999999Z": datetime(2024, 3, 5, 7, 8, 9),
        "2024-03-05T01:00:00+05:30": datetime(2024, 3, 4, 19, 30),
        "2024-03-05T07:08:09+0530": None,
        "2024-03-05T07:08:09+05:61": None,
        "2024-02-30T07:08:09": None,
        "2024-03-05": None,
    }
    payloads = [
        make_payload(f'"event_datetime":"{text}"') for text in expected_timestamps
    ]
    bad_type_payload = make_payload('"event_datetime":"2024-03-05T07:08:09","page":[]')
    topic = messages([*payloads, bad_type_payload, f"{{{REQUIRED_FIELDS_JSON}}}"])
    reparsed_df = reparse_timestamps(make_df(spark, topic, MESSAGE))
    rows = to_records(reparsed_df.orderBy("message_id"))
    assert [row["event_datetime"] for row in rows] == list(expected_timestamps.values())


def test_to_messages_quotes_item_ids_and_omits_non_finite_numbers(spark):
    events = stored([item_event("view_item", 7), purchase(math.inf, tax=math.nan)])
    view_payload, purchase_payload = (
        json.loads(row.data)
        for row in to_messages(make_df(spark, events, CLICK_EVENT))
        .orderBy("message_id")
        .collect()
    )
    assert view_payload["event_datetime"] == "2024-03-09 22:00:00"
    assert view_payload["ecommerce"] == {"items": [{"item_id": "7", "quantity": 1}]}
    assert purchase_payload["ecommerce"] == {"purchase": {"items": [], "shipping": 2.0}}


def test_replayed_messages_round_trip_to_stored_events(spark, shop_dir):
    replayed_df = storage.replay_events_as_messages(spark, shop_dir)
    events_df = read_table(spark, shop_dir, "click_events")
    parsed_df = parse_events(replayed_df.select("message_id", "data"))
    assert_same_rows(parsed_df.select(*events_df.columns), events_df)
    for row in to_records(replayed_df):
        payload = json.loads(row["data"])
        first_item, *_ = payload.get("ecommerce", {}).get("items") or [{}]
        assert row["time_text"] == payload.get("event_datetime")
        assert row["first_item_id"] == first_item.get("item_id")
        assert row["first_item_name"] == first_item.get("item_name")
        assert row["value"] == payload.get("ecommerce", {}).get("purchase", {}).get(
            "value"
        )


def test_raw_events_view_exposes_nested_fields_to_sql(spark, data):
    data.add(topic_messages=messages([purchase(12.5, 7), "not json"]))
    ingestion.raw_events_view(spark, data.path, view="landed")
    rows = spark.sql("SELECT ecommerce.purchase.items[0].item_id FROM landed").collect()
    assert rows == [(7,)]
