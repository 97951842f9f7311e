"""User spend totals, cumulative spend at every n-th purchase, and revenue reports.

Currency is ignored unless a report groups by it, and `value` is used as reported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    grouping,
    try_subtract,
    when,
)

from shoptrail.functions.numbers import finite_or_null, sum_or_zero
from shoptrail.functions.times import utc_date
from shoptrail.operators.events import deduplicate_messages, purchase_values
from shoptrail.operators.skew import SLICE, with_slices, with_prefix_sums
from shoptrail.session import checkpointed, task_count

_BLOCK_SIZE = 10_000


def spend_per_user(purchases: DataFrame) -> DataFrame:
    """Return the purchase count and total `value` per user."""
    return purchases.groupBy("user_id").agg(
        count("*").alias("purchase_count"), F.sum("value").alias("summed_value")
    )


def spend_milestones(
    purchases: DataFrame, interval: int = 10, initial_totals: DataFrame | None = None
) -> DataFrame:
    """Return each user's cumulative spend after every `interval` purchases, in `message_id` order.

    Duplicate messages count as consecutive purchases. `initial_totals` holds each user's starting
    totals, as returned by `spend_per_user`. To handle skew, a user's purchases are summed in slices
    across tasks, and duplicates of a message are pre-aggregated into one row with a count.
    """
    if interval < 1:
        raise ValueError(f"every must be at least 1, not {interval}")
    message_totals = (
        with_slices(purchases.select("user_id", "message_id", "value"), "message_id")
        .groupBy("user_id", SLICE, "message_id", "value")
        .agg(count("*").alias("purchase_count"), F.sum("value").alias("summed_value"))
    )
    sum_cols = {"count_before": "purchase_count", "sum_before": "summed_value"}
    milestone_ranges = (
        with_prefix_sums(
            message_totals, ["user_id"], "message_id", sum_cols, initial_totals
        )
        .selectExpr(
            "*",
            f"count_before DIV {interval} + 1 AS first_due",
            f"(count_before + purchase_count) DIV {interval} AS last_due",
        )
        .filter("first_due <= last_due")
    )
    # A heavily duplicated message can span many milestones, so explode them in blocks.
    return (
        milestone_ranges.selectExpr(
            "*", f"explode(sequence(first_due, last_due, {_BLOCK_SIZE})) AS block"
        )
        .repartition(task_count(purchases.sparkSession), "user_id", "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(last_due, block + {_BLOCK_SIZE - 1}))) AS due",
        )
        .selectExpr(
            "user_id",
            f"due * {interval} AS purchase_count",
            "message_id",
            f"sum_before + (due * {interval} - count_before) * value AS summed_value",
        )
    )


def revenue_subtotals(events: DataFrame) -> DataFrame:
    """Roll up purchases by currency, day and sales channel, with day and currency subtotals."""
    orders = purchase_values(
        events,
        "message_id",
        "user_id",
        "ecommerce.purchase.currency",
        utc_date("event_datetime").alias("event_date"),
        "ecommerce.purchase.affiliation",
        finite_or_null("ecommerce.purchase.tax").alias("tax"),
        finite_or_null("ecommerce.purchase.shipping").alias("shipping"),
    )
    group_cols = ["currency", "event_date", "affiliation"]
    level = (
        when(grouping("event_date") == 1, "currency")
        .when(grouping("affiliation") == 1, "day")
        .otherwise("channel")
    )
    return (
        deduplicate_messages(orders)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            F.sum("value").alias("revenue"),
            sum_or_zero("tax").alias("tax"),
            sum_or_zero("shipping").alias("shipping"),
        )
        .select(
            "level", *group_cols, "purchases", "buyers", "revenue", "tax", "shipping"
        )
    )


def value_distribution(purchases: DataFrame, bucket_width: float = 100.0) -> DataFrame:
    """Build an equal-width histogram of purchase values, with per-bucket and cumulative shares."""
    value = col("value")
    quotient = floor(value / bucket_width)
    # Floating-point division can round a value just below a boundary into the next bucket.
    correction = (quotient * float(bucket_width) > value).cast("long")
    bucket = coalesce(try_subtract(quotient, correction), quotient)
    buckets = checkpointed(
        purchases.groupBy(bucket.alias("bucket")).agg(
            count("*").alias("purchases"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    total = buckets.agg(F.sum("purchases")).scalar()
    sliced = with_slices(buckets, "bucket")
    running_totals = with_prefix_sums(sliced, [], "bucket", {"below": "purchases"})
    return running_totals.select(
        *buckets.columns,
        (col("purchases") / total).alias("share"),
        ((col("below") + col("purchases")) / total).alias("cumulative_share"),
    )
