"""Writing, reading and maintaining the day-partitioned event table."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, unix_date

from shoptrail.functions.times import date_partition_filter
from shoptrail.operators.deliveries import ids_in_range, new_messages
from shoptrail.operators.events import deduplicate_messages, with_weekday
from shoptrail.operators.wire import (
    drop_accepted_input,
    parse_events,
    reparse_timestamps,
    split_rejects,
)
from shoptrail.session import cached, checkpointed, run_concurrently
from shoptrail.sources.tables import AppendTable


def store_parsed(
    parsed: DataFrame, table: AppendTable, quarantine: AppendTable, label: str
) -> None:
    """Append valid events with their weekday, and quarantine the rest with their reject reason."""
    accepted, rejected = split_rejects(parsed)
    run_concurrently(
        parsed.sparkSession,
        lambda: table.append(with_weekday(accepted), label),
        lambda: quarantine.append(rejected, label),
    )


def scan_range(table: AppendTable, start: datetime, end: datetime) -> DataFrame:
    """Read events from `start` (inclusive) to `end` (exclusive), with partition pruning."""
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("the range needs times with a zone")
    first_day = start.astimezone(timezone.utc).date()
    last_day = (end.astimezone(timezone.utc) - timedelta(microseconds=1)).date()
    event_time = col("event_datetime")
    events = table.read().filter(col("event_date").between(first_day, last_day))
    return events.filter((event_time >= start) & (event_time < end))


def merge_messages(
    messages: DataFrame, table: AppendTable, quarantine: AppendTable
) -> None:
    """Insert new valid messages and quarantine new invalid ones. Expects deduplicated input.

    Only partitions with new events get new files. Idempotent: a rerun writes nothing.
    """
    stored_ids = (
        table.read().select("message_id").union(quarantine.read().select("message_id"))
    )
    unseen = messages.join(
        ids_in_range(stored_ids, messages), "message_id", "left_anti"
    )
    with cached(drop_accepted_input(parse_events(unseen), "data")) as parsed:
        accepted, rejected = split_rejects(parsed)
        _append_if_not_empty(table, with_weekday(accepted))
        _append_if_not_empty(quarantine, rejected)


def quarantine_invalid(messages: DataFrame, quarantine: AppendTable) -> None:
    """Deduplicate invalid messages and append those that are not already quarantined."""
    _, rejected = split_rejects(parse_events(messages))
    with cached(rejected.select(*quarantine.schema.names)) as invalid:
        _append_if_not_empty(quarantine, new_messages(invalid, quarantine.read()))


def recover_timestamps(quarantine: AppendTable, table: AppendTable) -> DataFrame:
    """Append quarantined events whose only error is an unambiguous timestamp in another format.

    Returns all messages rejected only for their timestamp, which is null if still unparseable.
    The quarantine keeps every rejected message; use `filter_not_stored` to find unresolved ones.
    """
    bad_timestamps = deduplicate_messages(
        quarantine.read().filter("reject_reason = 'bad_timestamp'")
    )
    candidates = checkpointed(with_weekday(reparse_timestamps(bad_timestamps)))
    recovered = candidates.filter("event_datetime IS NOT NULL")
    _append_if_not_empty(table, new_messages(recovered, table.read()))
    return candidates


def compact(table: AppendTable, rows_per_step: int = 2_000_000_000) -> None:
    """Rewrite the date partitions that contain duplicates so that each message occurs once.

    Partitions are replaced in batches of about `rows_per_step` rows. Each batch is atomic, so an
    interruption loses no messages, and a rerun only processes partitions that still have
    duplicates. A stream may append concurrently.
    """
    version = table.version()
    events = table.read(version)
    daily_counts = events.groupBy(unix_date("event_date").alias("number")).agg(
        count("*").alias("rows"), count_distinct("message_id").alias("messages")
    )
    for batch in _steps(
        daily_counts.filter("rows > messages").collect(), rows_per_step
    ):
        deduplicated = deduplicate_messages(
            events.filter(date_partition_filter("event_date", batch))
        )
        table.replace_partitions(deduplicated, version, rebalance=len(batch) > 1)


def _steps(
    daily_counts: Sequence[Row], rows_per_step: int
) -> Iterator[list[int | None]]:
    batch, row_count = [], 0
    for day in daily_counts:
        if batch and row_count + day.rows > rows_per_step:
            yield batch
            batch, row_count = [], 0
        batch.append(day.number)
        row_count += day.rows
    if batch:
        yield batch


def _append_if_not_empty(table: AppendTable, df: DataFrame) -> None:
    if df.count():
        table.append(df)
