"""Helpers for running streaming consumers with exactly-once semantics across restarts."""

import threading
import time
import zlib
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryException,
)

from shoptrail.functions.arrow_batches import drop_copies
from shoptrail.functions.times import format_interval
from shoptrail.session import cached, is_local, scoped_settings
from shoptrail.sources.tables import AppendTable, KeyedTable, SinkTable
from shoptrail.sources.warehouse import Warehouse

# Use RocksDB to keep unbounded state off the JVM heap. Explicit session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_PARTITION_UPPER_BOUND = 10_000_000
_SUPERVISION_SECONDS = 1
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and deduplication settings for a consumer.

    `every` is the processing-time trigger interval. If unset, the consumer processes the available
    data and stops. `remember_ids` is the TTL for deduplication state; a duplicate that arrives
    after it expires is processed again. If unset, message IDs are retained indefinitely.
    """

    every: timedelta | None = None
    remember_ids: timedelta | None = None


CATCH_UP = StreamOptions()


def start_append_stream(
    df: DataFrame,
    table: SinkTable,
    warehouse: Warehouse,
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Append a stream to a table using Spark's file sink."""
    writer = (
        df.to(table.schema)
        .writeStream.format("parquet")
        .option("path", table.folder.path)
    )
    return _start(writer, warehouse, name, options)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    name: str,
    options: StreamOptions,
    cache: bool = True,
) -> StreamingQuery:
    """Call `handler` with each micro-batch's new or updated rows and a label for idempotent writes.

    A replayed batch gets the same label, so tables that already committed it skip the write. Each
    batch is cached to avoid recomputation. Disable `cache` only for a stateless stream whose
    handler reads the batch once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with ExitStack() as stack:
            if cache:
                # Each partition must be read to commit its state, even if all writes are skipped.
                stack.enter_context(cached(batch)).write.format("noop").mode(
                    "append"
                ).save()
            # Stateful streams disable AQE, which the handlers need to mitigate skew.
            stack.enter_context(
                scoped_settings(spark, {"spark.sql.adaptive.enabled": "true"})
            )
            handler(batch, f"{name}-{query_id[:8]}-{batch_id}")

    # A batch with hash output partitioning misses the cache when one query reads it twice.
    # This coalesce clears the partitioning metadata without merging any partitions.
    writer = df.coalesce(_PARTITION_UPPER_BOUND).writeStream
    return _start(
        writer.outputMode("update").foreachBatch(process_batch),
        warehouse,
        name,
        options,
    )


def last_processed_version(table: AppendTable | KeyedTable) -> int:
    """Return the last staging table version applied to `table`, as recorded in its write labels."""
    return max(
        (int(write.label) for write in table.writes() if write.mode == "append"),
        default=0,
    )


def drain(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise failures[0]


def supervise(
    *queries: StreamingQuery, meanwhile: Callable[[], object] = lambda: None
) -> None:
    """Wait for any query to terminate, then stop the others and raise its failure, if any.

    This prevents a failed query from going unnoticed while the others keep running. The
    `meanwhile` callback runs about once per second while all queries are active.
    """
    try:
        while all(query.isActive for query in queries):
            meanwhile()
            time.sleep(_SUPERVISION_SECONDS)
        terminated = [query for query in queries if not query.isActive]
    finally:
        for query in queries:
            query.stop()
    drain(*terminated)


def deduplicate_stream(df: DataFrame, options: StreamOptions) -> DataFrame:
    """Deduplicate by `message_id`, keeping the first delivery. Rows are never dropped as late."""
    # Streaming deduplication has no map-side step, so drop duplicates before the shuffle to keep
    # a heavily duplicated message from overloading one task.
    locally_deduped = df.mapInArrow(drop_copies, df.schema)
    if options.remember_ids is None:
        return locally_deduped.dropDuplicates(["message_id"])
    # Watermark on processing time so that IDs expire without any row being treated as late.
    return (
        locally_deduped.withColumn("_seen_at", current_timestamp())
        .withWatermark("_seen_at", format_interval(options.remember_ids))
        .dropDuplicatesWithinWatermark(["message_id"])
        .drop("_seen_at")
    )


def _start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, options: StreamOptions
) -> StreamingQuery:
    spark = warehouse.spark
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    interval = options.every
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": format_interval(interval)}
    )
    writer = (
        writer.queryName(f"{name}_{zlib.crc32(warehouse.folder.path.encode()):08x}")
        .option("checkpointLocation", warehouse.checkpoint(name).path)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the defaults are only needed for `start()`.
    with _START_LOCK:
        unset = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with scoped_settings(spark, unset):
            return writer.start()
