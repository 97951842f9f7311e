"""Tests that compare approximate aggregations with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from shoptrail.operators.sketches import (
    active_users,
    daily_user_sketches,
    heavy_hitters,
)
from shoptrail.operators.wire import valid_events
from shoptrail.plans.catalog import all_jobs
from shoptrail.schemas import FEATURES
from shoptrail.sources.inputs import read_table
from tests.support import to_records

JOBS = all_jobs()


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(spark, data_dir) -> list[dict]:
    return to_records(read_table(spark, data_dir, "click_events"))


def assert_is_percentile(
    estimate: float, values: list[float], pct: int, slack: float
) -> None:
    values = np.array(values)
    assert estimate in values
    assert 100 * np.mean(values < estimate) <= pct + slack
    assert 100 * np.mean(values <= estimate) >= pct - slack


def assert_are_heavy_hitters(rows, counts: Counter) -> None:
    total = counts.total()
    reported_keys = {row.key_value for row in rows}
    assert {
        key for key, count in counts.items() if count >= 0.002 * total
    } <= reported_keys
    for row in rows:
        assert row.total_rows == total
        assert counts[row.key_value] >= 0.001 * total
        assert abs(row.estimated_rows - counts[row.key_value]) <= 0.001 * total


def test_active_users_are_within_five_percent(spark, data_dir, events):
    users_by_date = defaultdict(list)
    for event in (event for event in events if event["event_datetime"]):
        users_by_date[event["event_datetime"].date()].append(event["user_id"])
    rows = JOBS["approx_active_users"](spark, data_dir).collect()
    assert {row.event_date: row.row_count for row in rows} == {
        d: len(u) for d, u in users_by_date.items()
    }
    for row in rows:
        week = [
            users_by_date.get(row.event_date - timedelta(days=lag), [])
            for lag in range(7)
        ]
        assert row.day_users == pytest.approx(len(set(week[0])), rel=0.05)
        assert row.week_users == pytest.approx(len(set().union(*week)), rel=0.05)


def test_sketches_are_accurate_and_order_independent_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id DIV 200000 * 86400) AS event_datetime",
        "string(id % 300000) AS user_id",
    )
    rows = sorted(active_users(daily_user_sketches(events_df), days=2).collect())
    assert [row.day_users for row in rows] == pytest.approx([2e5] * 3, rel=0.03)
    assert [row.period_users for row in rows] == pytest.approx(
        [2e5, 3e5, 3e5], rel=0.03
    )
    doubled_df = active_users(
        daily_user_sketches(events_df.union(events_df).repartition(3)), days=2
    )
    assert sorted(doubled_df.collect()) == [
        (day, 2 * count, *users) for day, count, *users in rows
    ]


def test_feature_percentiles_are_within_rank_error_bound(spark, data_dir, events):
    purchases = [
        event["ecommerce"] or {} for event in events if event["event"] == "purchase"
    ]
    orders = [
        purchase["purchase"] for purchase in purchases if purchase.get("purchase")
    ]
    rows = JOBS["approx_feature_quantiles"](spark, data_dir).collect()
    assert (
        len({(row.feature, row.pct) for row in rows}) == len(rows) == 7 * len(FEATURES)
    )
    for row in rows:
        values = [
            order[row.feature] for order in orders if order[row.feature] is not None
        ]
        values = list(filter(math.isfinite, values))
        assert row.value_count == len(values)
        assert_is_percentile(row.estimate, values, row.pct, slack=0.1)


def test_arrival_delay_percentiles_are_within_rank_error_bound(spark, data_dir):
    delays_by_date = defaultdict(list)
    for event in to_records(
        valid_events(read_table(spark, data_dir, "topic_messages"))
    ):
        delay = (event["publish_time"] - event["event_datetime"]) // timedelta(
            seconds=1
        )
        delays_by_date[event["publish_time"].date()].append(delay)
    rows = JOBS["approx_arrival_delay"](spark, data_dir).collect()
    assert sorted(row.publish_date for row in rows) == sorted(delays_by_date)
    for row in rows:
        delays = delays_by_date[row.publish_date]
        assert (row.events, row.min_delay, row.max_delay) == (
            len(delays),
            min(delays),
            max(delays),
        )
        for pct in (50, 95, 99):
            assert_is_percentile(row[f"p{pct}_delay"], delays, pct, slack=0.5)


def test_heavy_hitters_are_within_error_bounds(spark, data_dir, events):
    rows = JOBS["approx_heavy_hitters"](spark, data_dir).collect()
    for dimension in ("user_id", "client_id", "page"):
        counts = Counter(
            event[dimension] for event in events if event[dimension] is not None
        )
        assert_are_heavy_hitters(
            [row for row in rows if row.dimension == dimension], counts
        )


def test_heavy_hitters_are_detected_regardless_of_partition_distribution(spark):
    pages_df = spark.range(200_000, numPartitions=8).selectExpr(
        """CASE WHEN id % 500 = 0 THEN 'everywhere' WHEN id < 402 THEN 'burst'
            WHEN id % 1100 = 1 THEN 'rare' ELSE string(id) END AS page"""
    )
    rows = heavy_hitters(pages_df, ["page"]).collect()
    assert {row.key_value for row in rows} == {"everywhere", "burst"}
    assert_are_heavy_hitters(rows, Counter(pages_df.toArrow()["page"].to_pylist()))
