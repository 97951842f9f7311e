"""Event ingestion jobs: publishing, landing, decoding, validating and flattening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, max_by

from shoptrail.operators import envelopes
from shoptrail.operators.deliveries import assert_sinks_reconciled, sink_counts
from shoptrail.operators.events import (
    deduplicate_messages,
    item_lines,
    with_item_counts,
)
from shoptrail.operators.posts import describe_messages
from shoptrail.operators.wire import drop_accepted_input, split_rejects, valid_events
from shoptrail.schemas import EVENT_HEADER, FEATURES
from shoptrail.session import cached
from shoptrail.sources.inputs import read_stream, read_table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import analytics, ingestion
from shoptrail.streaming.consumer import CATCH_UP, StreamOptions, drain, supervise


def publish_tag_posts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Publish each JSON body posted by the shop's tracking tag as one compact topic message.

    Any strict JSON object or array is published regardless of its fields; other bodies are
    quarantined. Returns one row per request, with its message as read back from the topic.
    """
    warehouse = Warehouse(spark, work_dir)
    posts = read_stream(spark, data_dir, "tag_posts")
    drain(ingestion.start_publishing(posts, warehouse, options))
    published = warehouse.topic.read().selectExpr(
        "message_id request_id", "true published", "data"
    )
    rejected = warehouse.refused_posts.read().selectExpr(
        "request_id", "false published"
    )
    return describe_messages(published).unionByName(rejected, allowMissingColumns=True)


def land_raw_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Append all topic messages, valid or not, unmodified to the raw table and return the table."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages", spread=False)
    drain(ingestion.start_raw_landing(messages, warehouse, options))
    return warehouse.raw_messages.read()


def stream_dedupe_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Deduplicate topic messages, keeping the first delivery, and return the resulting table."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages", spread=False)
    drain(ingestion.start_deduplication(messages, warehouse, options))
    return warehouse.unique_messages.read()


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payload of each push envelope, flagging empty or incorrectly encoded ones."""
    decoded = envelopes.decode_envelopes(read_table(spark, data_dir, "push_envelopes"))
    return decoded.select("delivery_id", "message_id", "status", "payload")


def rejected_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine each rejected push delivery with its envelope and first failed validation rule.

    This audit writes to its own table and stores no events. It fails unless the accepted and
    quarantined deliveries reconcile exactly with the input.
    """
    quarantine = Warehouse(spark, work_dir).delivery_audit
    deliveries = read_table(spark, data_dir, "push_envelopes")
    parsed = drop_accepted_input(envelopes.parse_deliveries(deliveries), "envelope")
    with cached(parsed.to(quarantine.schema)) as validation_results:
        accepted, rejected = split_rejects(validation_results)
        quarantine.append(rejected.join(quarantine.read(), "delivery_id", "left_anti"))
        assert_sinks_reconciled(
            deliveries, accepted, quarantine.read(), key="delivery_id"
        )
    return quarantine.read().drop("received_at")


def ingest_push_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Decode and validate pushed events, add the weekday, and append to a date-partitioned table.

    Rejected deliveries are quarantined, and redeliveries are not deduplicated. Returns a flattened
    summary of every stored event.
    """
    warehouse = Warehouse(spark, work_dir)
    deliveries = read_stream(spark, data_dir, "push_envelopes")
    drain(ingestion.start_push_ingestion(deliveries, warehouse, options))
    return with_item_counts(warehouse.pushed_events.read()).select(
        "delivery_id",
        "message_id",
        *EVENT_HEADER.names,
        "weekday",
        "event_date",
        "item_count",
        "bought_count",
        "ecommerce.purchase.transaction_id",
        "ecommerce.purchase.value",
    )


def raw_events_view(
    spark: SparkSession, data_dir: str, view: str = "raw_events"
) -> DataFrame:
    """Register the raw table's valid events as a typed temporary view that parses on read.

    The view exposes the full nested event. Returns its events with their order fields flattened.
    """
    valid_events(read_table(spark, data_dir, "topic_messages")).createOrReplaceTempView(
        view
    )
    order_fields = ("transaction_id", "affiliation", "currency", "coupon", *FEATURES)
    return with_item_counts(spark.table(view)).select(
        "message_id",
        *EVENT_HEADER.names,
        "item_count",
        "bought_count",
        *(f"ecommerce.purchase.{name}" for name in order_fields),
    )


def raw_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both item arrays of valid, deduplicated messages into a typed table of line items."""
    messages = read_table(spark, data_dir, "topic_messages", spread=False)
    return item_lines(valid_events(deduplicate_messages(messages)))


def stream_item_views(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Flatten each incoming product view into the item-view table, keeping only its first item."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    drain(analytics.start_item_views(messages, warehouse, options))
    return warehouse.item_views.read()


def stream_views_and_spend(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Populate the item-view table and the spend log from a single topic stream.

    Returns, for each user in either table, a summary of their views and their last logged total.
    """
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    drain(analytics.start_analytics(messages, warehouse, options))
    views = warehouse.analytics_views.read()
    spend_log = analytics.advance_spend_log(warehouse.analytics_spend)
    view_stats = views.groupBy("user_id").agg(
        count("*").alias("view_rows"),
        count_distinct("item_id").alias("viewed_items"),
        F.max("event_datetime").alias("last_view"),
    )
    spend_stats = spend_log.groupBy("user_id").agg(
        count("*").alias("spend_rows"),
        max_by("summed_value", "purchase_count").alias("summed_value"),
    )
    user_stats = view_stats.join(spend_stats, "user_id", "full")
    return user_stats.fillna(0, ["view_rows", "viewed_items", "spend_rows"])


def run_three_consumers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Run raw landing, typed ingestion and analytics as independent consumers of the topic.

    Fails if the sinks do not reconcile with the topic. Returns each sink's row count, and whether
    it has reached the 1,000-row threshold for useful training.
    """
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    if options.every is not None:
        supervise(*ingestion.start_consumers(messages, warehouse, options))
    _drain_consumers(messages, warehouse)
    topic = read_table(spark, data_dir, "topic_messages", spread=False)
    return sink_counts(_reconciled_sinks(topic, warehouse))


def collect_and_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Run end-to-end ingestion: publish tracking tag requests, then run the three topic consumers.

    Returns row counts for the topic, the rejected requests and each consumer's sinks.
    """
    warehouse = Warehouse(spark, work_dir)
    posts = read_stream(spark, data_dir, "tag_posts")
    messages = warehouse.topic.stream()
    if options.every is not None:
        supervise(
            ingestion.start_publishing(posts, warehouse, options),
            *ingestion.start_consumers(messages, warehouse, options),
        )
    drain(ingestion.start_publishing(posts, warehouse))
    _drain_consumers(messages, warehouse)
    topic = warehouse.topic.read()
    publisher_sinks = {"topic": topic, "refused_posts": warehouse.refused_posts.read()}
    return sink_counts(publisher_sinks | _reconciled_sinks(topic, warehouse))


def _drain_consumers(messages: DataFrame, warehouse: Warehouse) -> None:
    """Run the three consumers to the end of the topic so that their sinks can be reconciled."""
    raw_query, typed_query, analytics_query = ingestion.start_consumers(
        messages, warehouse
    )
    try:
        drain(analytics_query)
        analytics.advance_spend_log(warehouse.analytics_spend)
    finally:
        drain(raw_query, typed_query)


def _reconciled_sinks(topic: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    sinks = {
        "raw_messages": warehouse.raw_messages.read(),
        "typed_events": warehouse.topic_events.read(),
        "rejects": warehouse.topic_rejects.read(),
        "item_views": warehouse.analytics_views.read(),
        "user_spend": warehouse.analytics_spend.log.read(),
    }
    assert_sinks_reconciled(topic, sinks["raw_messages"])
    assert_sinks_reconciled(topic, sinks["typed_events"], sinks["rejects"])
    return sinks
