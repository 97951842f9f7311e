"""Jobs that load, repair and replay the date-partitioned event table and evolve its schema."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    when,
)

from shoptrail.functions.numbers import finite_or_null, sum_or_zero
from shoptrail.operators import event_table, evolution
from shoptrail.operators.deliveries import new_messages
from shoptrail.operators.events import (
    deduplicate_messages,
    first_item,
    with_item_counts,
    with_weekday,
)
from shoptrail.operators.quality import clean_events
from shoptrail.operators.skew import join_lookup
from shoptrail.operators.wire import wire_fields
from shoptrail.schemas import PURCHASE, WIRE_EVENT
from shoptrail.session import checkpointed, checkpointed_by_key
from shoptrail.sources.inputs import read_stream, read_table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import ingestion
from shoptrail.streaming.consumer import drain

DEFAULT_SCAN_START = datetime(2024, 2, 28, 12, tzinfo=timezone.utc)
DEFAULT_SCAN_END = datetime(2024, 3, 6, 6, tzinfo=timezone.utc)


def backfill_weekday(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate the stored events to the newer schema, backfilling the English weekday name."""
    events = _load_history(spark, data_dir, work_dir).events.read()
    return events.select("message_id", "event_datetime", "event", "user_id", "weekday")


def scan_event_days(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: datetime = DEFAULT_SCAN_START,
    end: datetime = DEFAULT_SCAN_END,
) -> DataFrame:
    """Store the events partitioned by date, then scan a time range using partition pruning."""
    events = event_table.scan_range(
        _load_history(spark, data_dir, work_dir).events, start, end
    )
    return with_item_counts(events).select(
        "message_id",
        "event_date",
        "event_datetime",
        "event",
        "user_id",
        "page",
        "item_count",
        "ecommerce.purchase.value",
    )


def merge_new_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the topic into the event table, inserting only new, valid messages.

    Returns one row per event date with the row counts before and after the merge, plus the
    distinct user count and total purchase value after it.
    """
    warehouse = _load_history(spark, data_dir, work_dir)
    stats_before = (
        warehouse.events.read()
        .groupBy("event_date")
        .agg(count("*").alias("rows_before"))
    )
    messages = deduplicate_messages(
        read_table(spark, data_dir, "topic_messages", spread=False)
    )
    event_table.merge_messages(messages, warehouse.events, warehouse.rejected_messages)

    purchase_value = when(
        col("event") == PURCHASE, finite_or_null("ecommerce.purchase.value")
    )
    stats_after = (
        warehouse.events.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("rows_after"),
            count_distinct("user_id").alias("users"),
            sum_or_zero(purchase_value).alias("purchase_value"),
        )
    )
    daily_stats = join_lookup(stats_after, stats_before, ["event_date"]).fillna(
        0, ["rows_before"]
    )
    inserted = (col("rows_after") - col("rows_before")).alias("inserted")
    return daily_stats.select(
        "event_date", "rows_before", inserted, *stats_after.columns[1:]
    )


def compact_event_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the event table, removing duplicates caused by redelivery.

    Returns one row per date and event name with the row counts before and after compaction and
    the maximum number of copies of any message.
    """
    table = _load_history(spark, data_dir, work_dir).events
    keys = ["event_date", "event"]
    stats_before = checkpointed(
        table.read()
        .groupBy(*keys, "message_id")
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("rows_before"), F.max("count").alias("most_copies"))
    )
    event_table.compact(table)
    table.remove_superseded()
    stats_after = table.read().groupBy(*keys).agg(count("*").alias("rows_after"))
    return join_lookup(stats_before, stats_after, keys).selectExpr(
        *keys,
        "rows_before",
        "rows_after",
        "rows_before - rows_after AS removed",
        "most_copies"
    )


def apply_default_cleaning(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalize case and whitespace once per stored message so equivalent values group together.

    Events left without an event name or user ID are quarantined. Returns the cleaned fields of the
    remaining events.
    """
    warehouse = Warehouse(spark, work_dir)
    cleaned_events, invalid_events = clean_events(
        read_table(spark, data_dir, "click_events")
    )
    table = warehouse.clean_events
    quarantine = warehouse.unusable_events
    table.append(with_weekday(new_messages(cleaned_events, table.read())))
    quarantine.append(new_messages(invalid_events, quarantine.read()))
    return table.read().select(
        "message_id",
        "event",
        "user_id",
        "client_id",
        "page",
        "ecommerce.purchase.currency",
        "ecommerce.purchase.coupon",
        "changed",
    )


def recover_rejected_timestamps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover messages rejected only for their timestamp format, if the timestamp is unambiguous.

    Returns every message whose only error is its timestamp, and whether it was recovered.
    """
    warehouse = Warehouse(spark, work_dir)
    quarantine = warehouse.rejected_messages
    event_table.quarantine_invalid(
        read_table(spark, data_dir, "topic_messages"), quarantine
    )
    return event_table.recover_timestamps(quarantine, warehouse.events).selectExpr(
        "message_id",
        "event",
        "user_id",
        "event_datetime IS NOT NULL AS recovered",
        "event_datetime",
        "weekday",
    )


def evolve_event_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add new producer fields to the event table schema and backfill them from the topic.

    The topic is first merged as in regular ingestion, which parses only the declared fields, so
    rerun this job to backfill the new fields for later events. Returns one row per undeclared path
    with its occurrence statistics, its `data_type` if added or the reason it was `held_back`, and
    the number of table rows in which it is now populated.
    """
    warehouse = _load_history(spark, data_dir, work_dir)
    raw_messages = read_table(spark, data_dir, "topic_messages", spread=False)
    table = warehouse.events
    messages = checkpointed_by_key(deduplicate_messages(raw_messages))
    event_table.merge_messages(messages, table, warehouse.rejected_messages)
    accepted = messages.join(
        warehouse.rejected_messages.read(), "message_id", "left_anti"
    )
    paths = evolution.evolve_schema(
        table, checkpointed(evolution.undeclared_paths(accepted, WIRE_EVENT))
    )
    evolution.backfill_new_fields(table, messages, WIRE_EVENT)
    return paths.join(evolution.filled_rows(table, WIRE_EVENT), "path", "left").select(
        "path",
        array_join("json_types", ",").alias("json_types"),
        "messages",
        "first_seen",
        "data_type",
        "held_back",
        coalesce("filled_rows", lit(0)).alias("filled_rows"),
    )


def replay_events_as_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Serialize the stored events to a topic directory so a new consumer can replay the history.

    Returns the messages read back from the topic, with a few fields parsed from their payloads.
    """
    warehouse = Warehouse(spark, work_dir)
    drain(
        ingestion.start_replay(read_stream(spark, data_dir, "click_events"), warehouse)
    )
    payload_fields = inline(array(wire_fields("data")))
    replayed_messages = warehouse.replay_topic.read().select(
        "message_id", "data", payload_fields
    )
    return replayed_messages.select(
        "message_id",
        "data",
        col("event_datetime").alias("time_text"),
        "event",
        "user_id",
        "page",
        first_item("item_id").alias("first_item_id"),
        first_item("item_name").alias("first_item_name"),
        col("ecommerce.purchase.value").cast("double").alias("value"),
    )


def _load_history(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, work_dir)
    drain(
        ingestion.start_history_loading(
            read_stream(spark, data_dir, "click_events"), warehouse
        )
    )
    return warehouse
