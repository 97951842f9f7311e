"""Streaming ingestion of events from the tracking tag to the topic, and from there into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.models.registry import ModelRegistry
from shoptrail.operators.envelopes import parse_deliveries
from shoptrail.operators.event_table import store_parsed
from shoptrail.operators.events import usable_purchases, with_weekday
from shoptrail.operators.posts import minify_bodies
from shoptrail.operators.wire import (
    drop_accepted_input,
    parse_events,
    split_rejects,
    to_messages,
)
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.analytics import start_analytics
from shoptrail.streaming.consumer import (
    CATCH_UP,
    StreamOptions,
    deduplicate_stream,
    start_append_stream,
    start_foreach_batch,
)
from shoptrail.streaming.periods import split_batch_by_period


def start_publishing(
    posts: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Publish valid JSON bodies of tag requests to `topic`, and route the rest to `refused_posts`.

    Each message inherits its request's ID and timestamp. Consumers read it with `topic.stream()`.
    """

    def publish_batch(batch: DataFrame, label: str) -> None:
        messages = batch.selectExpr(
            "request_id message_id", "received_at publish_time", "data"
        )
        warehouse.topic.append(messages.filter("data IS NOT NULL"), label)
        warehouse.refused_posts.append(batch.filter("data IS NULL"), label)

    return start_foreach_batch(
        minify_bodies(posts), publish_batch, warehouse, "publishing", options
    )


def start_raw_landing(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Append every message to `raw_messages` unmodified, including invalid ones."""
    return start_append_stream(
        messages, warehouse.raw_messages, warehouse, "raw_landing", options
    )


def start_deduplication(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Append the first delivery of each message to `unique_messages`."""
    deduplicated = deduplicate_stream(messages, options)
    return start_append_stream(
        deduplicated, warehouse.unique_messages, warehouse, "deduplication", options
    )


def start_history_loading(
    events: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Append typed historical events to `events`, adding a weekday column."""
    append = warehouse.events.append
    return start_foreach_batch(
        with_weekday(events), append, warehouse, "history", options, cache=False
    )


def start_replay(
    events: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Append one message for each typed event to `replay_topic`."""
    append = warehouse.replay_topic.append
    return start_foreach_batch(
        to_messages(events), append, warehouse, "replay", options, cache=False
    )


def start_typed_ingestion(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Append the topic's valid events to `topic_events`, and the rest to `topic_rejects`."""

    def write_batch(batch: DataFrame, label: str) -> None:
        store_parsed(batch, warehouse.topic_events, warehouse.topic_rejects, label)

    parsed = drop_accepted_input(parse_events(messages), "data")
    return start_foreach_batch(
        parsed, write_batch, warehouse, "typed_ingestion", options
    )


def start_consumers(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> list[StreamingQuery]:
    """Start raw landing, typed ingestion and analytics, each with its own checkpoint."""
    return [
        start_raw_landing(messages, warehouse, options),
        start_typed_ingestion(messages, warehouse, options),
        start_analytics(messages, warehouse, options),
    ]


def start_push_ingestion(
    deliveries: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
    score_with: Sequence[ModelRegistry] = (),
) -> StreamingQuery:
    """Write pushed events to `pushed_events` and invalid envelopes to `rejected_deliveries`.

    Each registry in `score_with` also scores the purchases, using the model version active when the
    batch is written. The flag is null if there is none. A newly published version needs no restart.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        for sub_batch_label, sub_batch in split_batch_by_period(
            batch, label, warehouse
        ).items():
            store_and_score(sub_batch, warehouse, score_with, sub_batch_label)

    parsed = drop_accepted_input(parse_deliveries(deliveries), "envelope")
    return start_foreach_batch(
        parsed, write_batch, warehouse, "push_ingestion", options
    )


def store_and_score(
    parsed: DataFrame,
    warehouse: Warehouse,
    registries: Sequence[ModelRegistry],
    label: str,
) -> None:
    """Write parsed deliveries before their scores, so that every score has a matching event."""
    store_parsed(parsed, warehouse.pushed_events, warehouse.rejected_deliveries, label)
    accepted, _ = split_rejects(parsed)
    for registry in registries:
        _score(accepted, warehouse, registry, label)


def backfill_scores(warehouse: Warehouse, registry: ModelRegistry) -> None:
    """Score the batches in `pushed_events` that this detector has not scored yet."""
    events_table = warehouse.pushed_events
    scored_labels = {
        write.label for write in warehouse.delivery_scores(registry.name).writes()
    }
    for version, mode, label in events_table.writes():
        if mode == "append" and label not in scored_labels:
            _score(
                events_table.appended(version - 1, version), warehouse, registry, label
            )


def _score(
    events: DataFrame, warehouse: Warehouse, registry: ModelRegistry, label: str
) -> None:
    purchases = usable_purchases(events, "delivery_id", "message_id")
    version = registry.current_version()
    scored = purchases if version is None else registry.load(version).score(purchases)
    scores = scored.withColumn("model_version", lit(version).cast("int"))
    warehouse.delivery_scores(registry.name).append(scores, label)
