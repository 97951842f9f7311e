"""Streaming consumers for sessionization and abandoned cart detection.

Session windows and stream-stream joins need a watermark, which would drop late events. These
consumers upsert into their tables instead, so the results reflect all events received so far.
The tables are partitioned by day, and a batch reads only the partitions near its event times.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import (
    DAY,
    HOUR,
    date_partition_filter,
    period_number,
    add_elapsed_time,
    utc_date,
)
from shoptrail.operators.carts import (
    added_items,
    bought_items,
    cart_activity,
    with_conversion_flag,
)
from shoptrail.operators.sessions import (
    IDLE_GAP,
    VISITOR_KEY,
    event_spans,
    merge_sessions,
)
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.consumer import (
    CATCH_UP,
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)


def start_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
    gap: timedelta = IDLE_GAP,
) -> StreamingQuery:
    """Maintain one row per session in `sessions`. A late event can extend a session or merge two.

    Sessions are partitioned by start date. The few that last over a day go to the null partition,
    which every batch reads.
    """
    table = warehouse.sessions
    partition_date = when(
        col("ended_at") <= add_elapsed_time("started_at", DAY), utc_date("started_at")
    )

    def upsert_sessions(batch: DataFrame, label: str) -> None:
        days = _days_around(batch, "started_at", before=DAY + gap, after=gap)
        existing_sessions = table.matching(batch, on=VISITOR_KEY).filter(
            date_partition_filter("filed_under", [*days, None])
        )
        merged_sessions = merge_sessions(
            batch.unionByName(existing_sessions, allowMissingColumns=True), gap
        )
        table.upsert(
            merged_sessions.withColumn("filed_under", partition_date),
            label,
            removed=existing_sessions,
        )

    deduplicated = deduplicate_stream(event_spans(events), options)
    return start_foreach_batch(
        deduplicated, upsert_sessions, warehouse, "sessions", options
    )


def start_abandoned_carts(
    events: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
    conversion_window: timedelta = HOUR,
) -> StreamingQuery:
    """Track cart additions with no purchase within `conversion_window` in `abandoned_additions`.

    Purchases are stored by day in `bought_items`, as they may arrive before their cart addition.
    A redelivered event only writes its own rows again, so no deduplication state is needed.
    """
    table = warehouse.abandoned_additions

    def upsert_abandoned_additions(batch: DataFrame, label: str) -> None:
        additions = added_items(batch)
        purchases = bought_items(batch)
        warehouse.bought_items.append(purchases, label)
        days = _days_around(
            batch, "event_datetime", before=conversion_window, after=conversion_window
        )
        candidate_purchases = warehouse.bought_items.read().filter(
            date_partition_filter("bought_on", days)
        )
        unconverted = with_conversion_flag(
            additions, candidate_purchases, conversion_window
        ).filter("NOT settled")
        existing_additions = table.matching(
            purchases, on=["user_id", "item_id"]
        ).filter(date_partition_filter("added_on", days))
        converted = with_conversion_flag(
            existing_additions, purchases, conversion_window
        ).filter("settled")
        table.upsert(unconverted, label, removed=converted)

    return start_foreach_batch(
        cart_activity(events),
        upsert_abandoned_additions,
        warehouse,
        "abandoned_carts",
        options,
    )


def _days_around(
    df: DataFrame, time_col: str, before: timedelta, after: timedelta
) -> list[int]:
    """Return the distinct epoch days spanned by [time - before, time + after] across all rows."""
    bounds = (
        period_number(add_elapsed_time(time_col, offset), DAY)
        for offset in (-before, after)
    )
    return [
        day for (day,) in df.select(explode(sequence(*bounds))).distinct().collect()
    ]
