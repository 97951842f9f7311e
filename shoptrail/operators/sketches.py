"""Approximate aggregations using mergeable sketches, for metrics too costly to compute exactly."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.functions.arrow_batches import VALUE_COUNTS, count_common_values
from shoptrail.functions.numbers import is_finite
from shoptrail.functions.times import utc_date
from shoptrail.schemas import FEATURES
from shoptrail.session import checkpointed

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
# Caps input partitions: the final percentile aggregation merges one summary per upstream task.
_MAX_SUMMARIES = 8192


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of user ids for each UTC day."""
    # Hash the ids first: the sketch ignores empty strings, but an empty id counts as a user.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION)
    return (
        events.where("event_datetime IS NOT NULL")
        .groupBy(utc_date("event_datetime").alias("event_date"))
        .agg(count("*").alias("row_count"), user_sketch.alias("users"))
    )


def active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users for each day in `sketches` and the `days`-day window ending on it."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, _estimate(col("users")))).alias("day_users"),
            _estimate(hll_union_agg("users")).alias("period_users"),
        )
        .where("row_count IS NOT NULL")
    )


def _estimate(sketch: Column) -> Column:
    # Union the sketch with itself, since an unmerged sketch's estimate depends on insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def unpivot_features(purchases: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each purchase into one (`feature`, `amount`) row per finite feature value."""
    return purchases.unpivot(list(id_cols), list(FEATURES), "feature", "amount").where(
        is_finite("amount")
    )


def feature_percentiles(
    purchases: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 90, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles of each feature, with a relative rank error of about `1 / accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        unpivot_features(purchases.coalesce(_MAX_SUMMARIES))
        .groupBy("feature")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("amount", probabilities, accuracy).alias("estimate"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("feature", "value_count", inline(arrays_zip("pct", "estimate")))
        .select("feature", "pct", "value_count", "estimate")
    )


def arrival_delays(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 1000
) -> DataFrame:
    """Summarize the delay in seconds from event time to publish time, per publish date."""
    probabilities = [percentile / 100 for percentile in percentiles]
    delay = unix_seconds("publish_time") - unix_seconds("event_datetime")
    daily_stats = events.groupBy(utc_date("publish_time").alias("publish_date")).agg(
        count("*").alias("events"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        percentile_approx(delay, probabilities, accuracy).alias("estimates"),
    )
    pct_cols = {
        f"p{pct}_delay": col("estimates")[index]
        for index, pct in enumerate(percentiles)
    }
    return daily_stats.withColumns(pct_cols).drop("estimates")


def heavy_hitters(
    df: DataFrame,
    dimensions: Sequence[str],
    min_share: float = 0.002,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find values that account for at least `min_share` of each string column's non-null rows.

    Uses single-pass lossy counting: each Arrow batch drops values with a relative frequency of at
    most `max_error`. The long tail is never shuffled, and counts are underestimated by at most
    `max_error` of the total.
    """
    counts = checkpointed(
        df.select(*dimensions)
        .mapInArrow(
            partial(count_common_values, min_share=max_error),
            from_arrow_schema(VALUE_COUNTS),
        )
        .groupBy("dimension", "key_value")
        .agg(F.sum("rows").alias("estimated_rows"))
    )
    totals = counts.where("key_value IS NULL").selectExpr(
        "dimension", "estimated_rows total_rows"
    )
    return (
        counts.where("key_value IS NOT NULL")
        .join(broadcast(totals), "dimension")
        .where(col("estimated_rows") >= (min_share - max_error) * col("total_rows"))
    )
