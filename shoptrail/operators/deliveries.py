"""Message delivery tracking: backlog, redeliveries and sink reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log2,
    unix_micros,
    when,
)

from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    utc_date,
)
from shoptrail.operators.envelopes import parse_deliveries
from shoptrail.operators.events import deduplicate_messages
from shoptrail.operators.skew import join_lookup
from shoptrail.operators.wire import parse_events

_ID_RANGES = 8


def ids_in_range(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the distinct stored ids within a few ranges that cover all ids in `messages`.

    Ids tend to increase over time, so Parquet statistics let the scan skip most historical data.
    The ranges exclude the widest gaps, so an old redelivery does not force a scan of all later ids.
    """
    ids = messages.select("message_id")
    id_lag = lit(ids.agg(F.max("message_id")).first()[0]).cast("decimal(20)") - col(
        "message_id"
    )
    buckets = ids.groupBy(floor(log2(id_lag + 1))).agg(
        F.min("message_id"), F.max("message_id")
    )
    ranges = sorted(row[1:] for row in buckets.collect())
    while len(ranges) > _ID_RANGES:
        index = min(
            range(len(ranges) - 1), key=lambda i: ranges[i + 1][0] - ranges[i][1]
        )
        ranges[index : index + 2] = [(ranges[index][0], ranges[index + 1][1])]
    predicate = " OR ".join(
        f"message_id BETWEEN {lower}L AND {upper}L" for lower, upper in ranges
    )
    return stored.select("message_id").filter(predicate or "false").distinct()


def filter_not_stored(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose `message_id` is not in `stored`, keeping duplicates."""
    return join_lookup(
        messages, ids_in_range(stored, messages), ["message_id"], "left_anti"
    )


def new_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate messages and drop those in `stored`, shuffling the messages only once."""
    stored_ids = ids_in_range(stored, messages)
    return deduplicate_messages(messages).join(stored_ids, "message_id", "left_anti")


def hourly_backlog(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Count stored, rejected and pending messages per publish hour."""
    deduplicated = (
        parse_events(messages)
        .groupBy("message_id", "publish_time", isnull("reject_reason").alias("valid"))
        .agg(count("*").alias("deliveries"))
    )
    stored_ids = ids_in_range(events, messages).withColumn("stored", lit(True))
    is_pending = isnull("stored") & col("valid")
    return (
        deduplicated.join(stored_ids, "message_id", "left")
        .groupBy(period_start("publish_time", HOUR).alias("hour_start"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("messages"),
            count("stored").alias("stored"),
            count_if(isnull("stored") & ~col("valid")).alias("refused"),
            count_if(is_pending).alias("pending"),
            F.min(when(is_pending, col("publish_time"))).alias("oldest_pending"),
        )
        .withColumn("caught_up", col("pending") == 0)
    )


def summarize_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Summarize each redelivered message, including its shortest and longest retry interval.

    Attempts are aggregated per minute first and then across minutes, so even a heavily redelivered
    message never has all its attempts sorted by a single task.
    """
    by_timestamp = (
        deliveries.groupBy("message_id", "received_at")
        .agg(count("*").alias("deliveries"))
        .selectExpr(
            "message_id",
            "deliveries",
            "received_at AS first_at",
            "received_at AS last_at",
            "if(deliveries > 1, 0L, NULL) AS shortest_wait_ms",
            "if(deliveries > 1, 0L, NULL) AS longest_wait_ms",
        )
    )
    by_minute = _merge_attempts(by_timestamp, period_number("first_at", MINUTE))
    return _merge_attempts(by_minute).filter("deliveries > 1")


def _merge_attempts(spans: DataFrame, *group_cols: Column) -> DataFrame:
    """Merge consecutive spans of attempts, including the gaps between them in the wait times."""
    window = Window.partitionBy("message_id", *group_cols).orderBy("first_at")
    wait_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    return (
        spans.withColumn("wait_ms", call_function("div", wait_micros, lit(1000)))
        .groupBy("message_id", *group_cols)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min(least("wait_ms", "shortest_wait_ms")).alias("shortest_wait_ms"),
            F.max(greatest("wait_ms", "longest_wait_ms")).alias("longest_wait_ms"),
        )
        .select(*spans.columns)
    )


def daily_outcomes(deliveries: DataFrame) -> DataFrame:
    """Count push deliveries and messages per UTC day and outcome ('accepted' or reject reason)."""
    outcome = coalesce("reject_reason", lit("accepted")).alias("outcome")
    day_total = F.sum("deliveries").over(Window.partitionBy("received_date"))
    return (
        parse_deliveries(deliveries)
        .groupBy(utc_date("received_at").alias("received_date"), outcome)
        .agg(
            count("*").alias("deliveries"),
            count_distinct("message_id").alias("messages"),
        )
        .withColumn("share", col("deliveries") / day_total)
    )


def sink_counts(sinks: Mapping[str, DataFrame], min_rows: int = 1000) -> DataFrame:
    """Count the rows in each named sink and flag whether it has enough to start training."""
    counts = (
        df.agg(lit(name).alias("sink"), count("*").alias("row_count"))
        for name, df in sinks.items()
    )
    return reduce(DataFrame.union, counts).withColumn(
        "ready", col("row_count") >= min_rows
    )


def assert_sinks_reconciled(
    source: DataFrame, *sinks: DataFrame, key: str = "message_id"
) -> None:
    """Raise unless each key has the same row count in the source and the combined sinks."""
    deltas = [source.select(key, lit(1).alias("owed"))]
    deltas += [sink.select(key, lit(-1).alias("owed")) for sink in sinks]
    count_diffs = (
        reduce(DataFrame.union, deltas).groupBy(key).agg(F.sum("owed").alias("owed"))
    )
    if examples := count_diffs.filter("owed <> 0").take(5):
        raise RuntimeError(
            f"rows are missing (owed > 0) or doubled (owed < 0), such as {examples}"
        )
