"""Tests for streaming consumers: late data, restart recovery and consumer isolation."""

from contextlib import nullcontext
from datetime import datetime, timedelta, timezone

import pytest

from shoptrail.operators.deliveries import assert_sinks_reconciled
from shoptrail.plans.ingestion import jobs as ingestion_jobs
from shoptrail.plans.revenue import jobs as revenue
from shoptrail.plans.shoppers import jobs as shoppers
from shoptrail.sources.inputs import read_stream
from shoptrail.streaming import ingestion, journeys
from shoptrail.streaming.consumer import StreamOptions, drain
from tests.builders import at, clock, event, item_event, messages, purchase, stored
from tests.support import to_records


def test_running_spend_is_logged_every_tenth_purchase(spark, data, work_dir):
    counts = (9, 10, 19, 20)
    events = [purchase(2.0, user=f"{count}") for count in counts for _ in range(count)]
    data.add(click_events=stored([purchase(None, user="9"), *events]))
    for _ in range(2):
        log_df = revenue.backfill_running_spend(spark, data.path, work_dir).drop(
            "message_id"
        )
    expected = [("10", 10, 20.0), ("19", 10, 20.0), ("20", 10, 20.0), ("20", 20, 40.0)]
    assert sorted(log_df.collect()) == expected


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3, 4])
def test_history_is_counted_exactly_once_after_crash(
    spark, data, work_dir, crashes, writes_before_stop
):
    late_event = purchase(100.0, time=datetime(2001, 1, 1))
    data.add(
        click_events=stored([purchase(1.0)] * 7),
        topic_messages=messages([late_event] * 5, 6),
    )

    def run_job():
        return revenue.resume_running_spend(spark, data.path, work_dir)

    assert crashes.run(work_dir, writes_before_stop, run_job)
    data.add(topic_messages=messages([purchase(-1.0)] * 10, 11))
    assert sorted(run_job().collect()) == [
        ("ann", 10, 10, 307.0),
        ("ann", 20, 20, 297.0),
    ]


def test_late_event_merges_two_sessions(spark, data, warehouse):
    def ingest_and_get_sessions(*minutes: float, first_id: int) -> list[tuple]:
        data.add(
            click_events=stored((event(time=at(minutes=m)) for m in minutes), first_id)
        )
        query = journeys.start_sessions(
            read_stream(spark, data.path, "click_events"), warehouse
        )
        drain(query)
        assert query.lastProgress.numInputRows == len(minutes)
        sessions_df = warehouse.sessions.read().select(
            "started_at", "ended_at", "events"
        )
        return sorted(tuple(row.values()) for row in to_records(sessions_df))

    separate_session = (clock(minutes=90.05), clock(minutes=90.05), 1)
    assert len(ingest_and_get_sessions(0, 60, 90.05, first_id=1)) == 3
    assert ingest_and_get_sessions(30, first_id=4) == [
        (clock(), clock(minutes=60), 3),
        separate_session,
    ]
    assert ingest_and_get_sessions(30, -30, first_id=4) == [
        (clock(minutes=-30), clock(minutes=60), 4),
        separate_session,
    ]


def test_session_extended_over_multiple_days_remains_one_row(spark, data, work_dir):
    for first, last in ((0, 48), (49, 200), (201, 201)):
        half_hourly_events = (
            event(time=at(minutes=30 * step)) for step in range(first, last + 1)
        )
        data.add(click_events=stored(half_hourly_events, first))
        sessions_df = shoppers.stream_user_sessions(spark, data.path, work_dir)
        assert [session.events for session in sessions_df.collect()] == [last + 1]


def test_purchase_matches_cart_additions_regardless_of_arrival_order(
    spark, data, work_dir
):
    def ingest_and_get_abandoned_items(events: list[dict], first_id: int) -> list[int]:
        data.add(click_events=stored(events, first_id))
        abandoned_df = shoppers.stream_abandoned_carts(spark, data.path, work_dir)
        return sorted(
            item_id for (item_id,) in abandoned_df.select("item_id").collect()
        )

    max_timestamp = datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    early_events = [
        item_event("add_to_cart", 1, 2, 3),
        purchase(9.0, 4, time=at(minutes=150)),
        item_event("add_to_cart", 9, time=max_timestamp),
    ]
    late_events = [
        purchase(9.0, 1, time=at(minutes=60)),
        purchase(9.0, 2, time=at(minutes=60, seconds=1)),
        purchase(9.0, 3, time=at(seconds=-1)),
        item_event("add_to_cart", 4, time=at(minutes=100)),
    ]
    assert ingest_and_get_abandoned_items(early_events, first_id=1) == [1, 2, 3, 9]
    assert ingest_and_get_abandoned_items(late_events, first_id=4) == [2, 3, 9]
    assert ingest_and_get_abandoned_items(early_events, first_id=1) == [2, 3, 9]


def test_deduplication_with_ttl_drops_duplicates_and_keeps_late_messages(
    spark, data, warehouse
):
    options = StreamOptions(remember_ids=timedelta(days=1))
    for first_id, publish_time in ((1, at()), (2, at(days=-400))):
        data.add(topic_messages=messages(["same"] * 2, first_id, publish_time))
        topic_df = read_stream(spark, data.path, "topic_messages")
        drain(ingestion.start_deduplication(topic_df, warehouse, options))
    assert sorted(
        row.message_id for row in warehouse.unique_messages.read().collect()
    ) == [1, 2, 3]


def test_uncached_batch_is_recomputed_deterministically(
    spark, data, work_dir, monkeypatch
):
    monkeypatch.setattr("shoptrail.streaming.consumer.cached", nullcontext)
    on_time_event = purchase(2.0)
    late_event = purchase(5.0, time=at(days=-1))
    for count in (1, 2):
        data.add(topic_messages=messages([on_time_event, late_event] * count) * 2)
        hourly_df = revenue.stream_revenue_late_split(spark, data.path, work_dir).drop(
            "hour_start"
        )
        assert sorted(hourly_df.collect()) == [
            (0, 0, count, 5 * count),
            (count, 2 * count, 0, 0),
        ]


def test_stopped_consumer_does_not_block_others_and_catches_up(
    spark, data, work_dir, warehouse
):
    topic_df = read_stream(spark, data.path, "topic_messages")
    options = StreamOptions(every=timedelta(milliseconds=200))
    raw_query, typed_query, analytics_query = ingestion.start_consumers(
        topic_df, warehouse, options
    )
    try:
        analytics_query.processAllAvailable()
        analytics_query.stop()
        data.add(
            topic_messages=messages(
                [item_event("view_item", 1), None, *[purchase()] * 10]
            )
        )
        raw_query.processAllAvailable()
        typed_query.processAllAvailable()
    finally:
        for query in (raw_query, typed_query, analytics_query):
            query.stop()
    assert warehouse.topic_events.read().count() == 11
    assert warehouse.analytics_views.read().isEmpty()

    counts_df = ingestion_jobs.run_three_consumers(spark, data.path, work_dir).drop(
        "ready"
    )
    assert dict(counts_df.collect()) == {
        "raw_messages": 12,
        "typed_events": 11,
        "rejects": 1,
        "item_views": 1,
        "user_spend": 1,
    }
    assert revenue.stream_running_spend(spark, data.path, work_dir).count() == 1


def test_reconciliation_detects_missing_message_masked_by_duplicate(spark):
    def make_ids_df(*message_ids: int):
        return spark.sql(f"SELECT explode(array{message_ids}) AS message_id")

    assert_sinks_reconciled(
        make_ids_df(1, 1, 2, 3), make_ids_df(1, 2), make_ids_df(3, 1)
    )
    with pytest.raises(RuntimeError, match="missing"):
        assert_sinks_reconciled(
            make_ids_df(1, 1, 2, 3), make_ids_df(1, 2), make_ids_df(3, 3)
        )
