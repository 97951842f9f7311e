"""Report edge cases, checked against manually calculated results."""

import math
from datetime import date

import pytest

from shoptrail.plans.catalog import all_jobs
from tests.builders import (
    at,
    clock,
    deliveries,
    event,
    item_event,
    messages,
    model,
    purchase,
    stored,
)
from tests.support import to_records


@pytest.fixture
def report(spark, data):
    """Run a job on the given tables, and return its rows as tuples, sorted with nulls first."""

    def run_report(job_name: str, **tables: list[dict]) -> list[tuple]:
        result_df = all_jobs()[job_name](spark, data.add(**tables).path)
        return [
            tuple(row.values())
            for row in to_records(result_df.orderBy(*result_df.columns))
        ]

    return run_report


def order(purchase_event: dict, **fields) -> dict:
    purchase_event["ecommerce"]["purchase"].update(fields)
    return purchase_event


def test_funnel_counts_simultaneous_steps_but_not_out_of_order_steps(report):
    def make_funnel_events(
        user: str, view_offset: int, cart_offset: int, purchase_offset: int
    ) -> list[dict]:
        return [
            item_event("view_item", 1, 2, user=user, time=at(seconds=view_offset)),
            item_event("add_to_cart", 2, 1, user=user, time=at(seconds=cart_offset)),
            purchase(9.0, 1, user=user, time=at(seconds=purchase_offset)),
        ]

    events = (
        make_funnel_events("at once", 0, 0, 0)
        + make_funnel_events("early cart", 1, 0, 2)
        + make_funnel_events("early buy", 0, 2, 1)
    )
    events.append(item_event("view_item", 1, user="undated", time=None))
    assert report("item_funnel", click_events=stored(events) * 2) == [
        (1, 3, 2, 1, 1 / 3)
    ]


def test_attribution_uses_168_hour_lookback_and_breaks_ties_by_latest_message(report):
    def make_view_event(item_id: int, list_id: str, **offset: int) -> dict:
        items = [{"item_id": item_id, "item_list_id": list_id}]
        return event("view_item", time=at(**offset), ecommerce={"items": items})

    events = [
        make_view_event(1, "on the bound", hours=-168),
        make_view_event(2, "too old", hours=-168, seconds=-1),
        make_view_event(3, "tied"),
        make_view_event(3, "tied and later"),
        make_view_event(3, "afterwards", seconds=1),
        purchase(9.0, 1, 2, 3, 1),
    ]
    assert report("list_attribution", click_events=stored(events) * 2) == [
        (6, 1, 1, 5.0, 1, "on the bound"),
        (6, 2, 2, 5.0, None, None),
        (6, 3, 3, 5.0, 4, "tied and later"),
        (6, 4, 1, 5.0, 1, "on the bound"),
    ]


def test_feature_drift_keeps_duplicate_bin_edges(report):
    # The nine bin edges are 1 (five times), 2, 3, 4 and 5. Message 10 is already stored.
    rows = report(
        "feature_drift",
        click_events=stored(map(purchase, [1.0] * 5 + [2.0, 3.0, 4.0, 5.0, 6.0])),
        topic_messages=messages(
            map(purchase, [99.0, 1.0, 1.5, 5.0, 7.0, 8.0]), first_id=10
        ),
    )
    bins = [row[2:] for row in rows if row[0] == "value"]
    expected_counts = [(5, 1), *[(0, 0)] * 4, (1, 1), (1, 0), (1, 0), (1, 1), (1, 2)]
    assert [row[:2] for row in bins] == expected_counts
    assert bins[0][2] == pytest.approx((2 / 15 - 6 / 20) * math.log(2 / 15 / (6 / 20)))


def test_rescoring_compares_against_model_active_at_purchase_time(report):
    timestamps = [None, at(seconds=-1), at(), at(hours=1, seconds=-1), at(hours=1)]
    assert report(
        "rescore_after_deploy",
        click_events=stored(purchase(900.0, time=ts) for ts in timestamps) * 2,
        deployed_centroids=model(at(), 1e6, 10.0) + model(at(hours=1), 1e3, 10.0),
    ) == [
        (1, 900.0, None, True, "inserted"),
        (2, 900.0, None, True, "inserted"),
        (3, 900.0, False, True, "updated"),
        (4, 900.0, False, True, "updated"),
        (5, 900.0, True, True, "unchanged"),
    ]


def test_spend_upsert_prefers_stored_event_on_message_id_conflict(report):
    existing = [purchase(1.0), purchase(2.0, user="bob", time=None), event(user="bob")]
    incoming = [purchase(50.0, user="bob")] * 2
    incoming += [purchase(-4.0, time=at(days=-1)), purchase(8.0, user="cy")]
    assert report(
        "upsert_user_spend",
        click_events=stored(existing),
        topic_messages=messages(incoming, 2) * 2,
    ) == [
        ("ann", 2, -3.0, clock(), "updated"),
        ("bob", 1, 2.0, None, "unchanged"),
        ("cy", 1, 8.0, clock(), "inserted"),
    ]


def test_trending_windows_are_start_inclusive_and_break_ties_by_lowest_item_id(report):
    views = [item_event("view_item", item_id, 1) for item_id in (7, 6, 5, 4, 3, 2, 7)]
    views.append(item_event("view_item", 9, time=at(hours=1)))
    top_items = [(1, 7, 2), (2, 2, 1), (3, 3, 1), (4, 4, 1), (5, 5, 1)]
    assert report("stream_trending_items", click_events=stored(views) * 2) == [
        *(
            (clock(minutes=start), *ranked_item)
            for start in (-45, -30, -15, 0)
            for ranked_item in top_items
        ),
        *((clock(minutes=start), 1, 9, 1) for start in (15, 30, 45, 60)),
    ]


def test_redelivery_intervals_round_down_and_span_minute_boundaries(report):
    attempts = [(1, 59.9995), (1, 60.0014), (1, 3660.0014), (2, 5), (2, 5), (3, 0)]
    push_envelopes = [
        deliveries([None], delivery_id, at(seconds=seconds))[0]
        | {"message_id": message_id}
        for delivery_id, (message_id, seconds) in enumerate(attempts)
    ]
    assert report("redelivery_report", push_envelopes=push_envelopes) == [
        (1, 3, clock(seconds=59.9995), clock(seconds=3660.0014), 1, 3_600_000),
        (2, 2, clock(seconds=5), clock(seconds=5), 0, 0),
    ]


def test_cohort_weeks_start_on_monday_at_midnight_utc(report):
    sunday_night = at(hours=26, seconds=-1)
    monday = at(hours=26)
    events = [
        event(time=sunday_night),
        purchase(time=monday),
        event(user="bob"),
        event(user="bob", time=at(days=16)),
        event(user="cy", time=monday),
        purchase(user="cy", time=None),
    ]
    assert report("weekly_cohort_retention", click_events=stored(events)) == [
        (date(2024, 3, 4), 0, 2, 2, 0, 1.0),
        (date(2024, 3, 4), 1, 2, 1, 1, 0.5),
        (date(2024, 3, 4), 3, 2, 1, 0, 0.5),
        (date(2024, 3, 11), 0, 1, 1, 0, 1.0),
    ]


def test_rollup_distinguishes_null_channel_from_subtotal(report):
    events = [
        order(purchase(10.0), currency="EUR", affiliation="web"),
        order(purchase(20.0, tax=math.inf), currency="EUR"),
        order(
            purchase(40.0, user="bob", time=at(hours=2)),
            currency="EUR",
            affiliation="web",
        ),
        order(purchase(math.nan), currency="eur"),
    ]
    saturday = date(2024, 3, 9)
    sunday = date(2024, 3, 10)
    assert report("revenue_rollup", click_events=stored(events) * 2) == [
        ("channel", "EUR", saturday, None, 1, 1, 20.0, 0.0, 2.0),
        ("channel", "EUR", saturday, "web", 1, 1, 10.0, 1.0, 2.0),
        ("channel", "EUR", sunday, "web", 1, 1, 40.0, 1.0, 2.0),
        ("currency", "EUR", None, None, 3, 2, 70.0, 2.0, 6.0),
        ("day", "EUR", saturday, None, 2, 1, 30.0, 1.0, 4.0),
        ("day", "EUR", sunday, None, 1, 1, 40.0, 1.0, 2.0),
    ]


def test_repeated_transactions_require_distinct_message_ids(report):
    transactions = [("a", math.inf), ("a", 5.0), ("a", 5.0), ("b", 1.0), ("b", 2.0)]
    transactions += [("c", 3.0), ("c", None), ("B", 1.0), ("", 1.0), ("", 1.0)]
    events = [
        order(purchase(value), transaction_id=txn_id) for txn_id, value in transactions
    ]
    assert report("repeated_transactions", click_events=stored(events) * 2) == [
        ("a", 3, 1, "ann", None, 10.0, False),
        ("b", 2, 4, "ann", 1.0, 2.0, True),
        ("c", 2, 6, "ann", 3.0, 0.0, False),
    ]


def test_unit_totals_that_overflow_bigint_rank_first_without_failing(report):
    line_items = [{"item_id": item_id, "quantity": 2**63 - 1} for item_id in (1, 2, 2)]
    events = stored([order(purchase(), items=line_items)])
    assert report("top_items_per_category", click_events=events) == [
        (None, 1, 2, None, 0.0, 1),
        (None, 2, 1, 2**63 - 1, 0.0, 1),
    ]
