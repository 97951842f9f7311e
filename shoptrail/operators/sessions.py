"""Sessionization of events by user and device, based on an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from shoptrail.functions.numbers import finite_or_null
from shoptrail.functions.times import period_number, add_elapsed_time
from shoptrail.schemas import CART, PURCHASE, VIEW

IDLE_GAP = timedelta(minutes=30)
VISITOR_KEY = ("user_id", "client_id")

_TOTALS = ("events", "views", "carts", "purchases", "revenue")


def event_spans(events: DataFrame) -> DataFrame:
    """Convert each timestamped event to a single-event session span for `merge_sessions`."""
    event = col("event")
    revenue = when(event == PURCHASE, finite_or_null("ecommerce.purchase.value"))
    return events.filter("event_datetime IS NOT NULL").select(
        "message_id",
        *VISITOR_KEY,
        col("event_datetime").alias("started_at"),
        col("event_datetime").alias("ended_at"),
        lit(1).alias("events"),
        (event == VIEW).cast("int").alias("views"),
        (event == CART).cast("int").alias("carts"),
        (event == PURCHASE).cast("int").alias("purchases"),
        coalesce(revenue, lit(0.0)).alias("revenue"),
    )


def merge_sessions(spans: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Merge each visitor's spans into sessions when they are at most `gap` apart.

    Spans that start in the same time bucket of width `gap` always belong to one session, so they
    are pre-aggregated. This bounds the rows sorted per visitor regardless of event volume:
    at most 48 per day for a 30-minute gap.
    """
    buckets = _aggregate_spans(
        spans.withColumn("slot", period_number("started_at", gap)), "slot"
    )
    window = Window.partitionBy(*VISITOR_KEY).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "after_pause", col("started_at") > add_elapsed_time(prev_max_end, gap)
    )
    return _aggregate_spans(
        flagged.withColumn("visit", count_if("after_pause").over(window)), "visit"
    )


def _aggregate_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return (
        spans.groupBy(*VISITOR_KEY, group_col)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _TOTALS),
        )
        .drop(group_col)
    )
