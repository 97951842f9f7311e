"""Streaming consumers that flatten product views and track spend per user.

Running totals are stored in warehouse tables because per-key streaming state would send all
purchases for a hot key through a single task.

Backlog files may be out of order, so spend consumers only parse and stage purchases in bounded
micro-batches. `advance_spend_log` then processes all staged purchases in order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.deliveries import filter_not_stored
from shoptrail.operators.events import deduplicate_messages, item_views, purchase_values
from shoptrail.operators.spend import spend_milestones, spend_per_user
from shoptrail.operators.wire import (
    drop_accepted_input,
    parse_events,
    split_rejects,
    valid_events,
)
from shoptrail.schemas import PURCHASE, VIEW
from shoptrail.session import cached, run_concurrently
from shoptrail.sources.warehouse import SpendTables, Warehouse
from shoptrail.streaming.consumer import (
    CATCH_UP,
    StreamOptions,
    deduplicate_stream,
    last_processed_version,
    start_foreach_batch,
)


def start_item_views(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Append one flattened row per product view to `item_views`."""
    views = item_views(valid_events(messages, VIEW))
    append = warehouse.item_views.append
    return start_foreach_batch(
        views, append, warehouse, "item_views", options, cache=False
    )


def start_spend_log(
    messages: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
    history: DataFrame | None = None,
    purchases_per_row: int = 10,
) -> StreamingQuery:
    """Log each user's cumulative spend every `purchases_per_row` purchases in the `spend` tables.

    A long-running consumer advances the log after each micro-batch. After a catch-up run, call
    `advance_spend_log`. If `history` is given, user totals are initialized from those events,
    messages already in it are skipped, and the `resumed_spend` tables are used instead.
    """
    name = "spend" if history is None else "resumed_spend"
    tables = getattr(warehouse, name)
    if history is not None and not tables.totals.writes():
        tables.totals.upsert(
            spend_per_user(purchase_values(history, "user_id")), label="0"
        )

    def stage_batch(batch: DataFrame, label: str) -> None:
        new_purchases = batch if history is None else filter_not_stored(batch, history)
        _stage_purchases(new_purchases, tables, label, options, purchases_per_row)

    purchases = purchase_values(
        valid_events(messages, PURCHASE), "message_id", "user_id"
    )
    return start_foreach_batch(
        purchases, stage_batch, warehouse, name, options, cache=history is not None
    )


def start_analytics(
    messages: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
    purchases_per_row: int = 10,
) -> StreamingQuery:
    """Parse the topic once for `analytics_views`, `analytics_spend` and `analytics_rejects`.

    Combines `start_item_views` and `start_spend_log`, and advances its spend log the same way.
    """
    spend_tables = warehouse.analytics_spend

    def write_batch(batch: DataFrame, label: str) -> None:
        events, rejected = split_rejects(batch)
        purchases = purchase_values(events, "message_id", "user_id")
        run_concurrently(
            batch.sparkSession,
            lambda: warehouse.analytics_rejects.append(rejected, label),
            lambda: warehouse.analytics_views.append(item_views(events), label),
            lambda: _stage_purchases(
                purchases, spend_tables, label, options, purchases_per_row
            ),
        )

    # Cache only the nested fields used downstream: a view's first item and a purchase's value.
    ecommerce = struct(
        F.slice("ecommerce.items", 1, 1).alias("items"),
        struct("ecommerce.purchase.value").alias("purchase"),
    )
    pruned_events = (
        drop_accepted_input(parse_events(messages), "data")
        .filter(col("event").isin(VIEW, PURCHASE) | isnotnull("reject_reason"))
        .withColumn("ecommerce", ecommerce)
    )
    return start_foreach_batch(
        pruned_events, write_batch, warehouse, "analytics", options
    )


def advance_spend_log(tables: SpendTables, purchases_per_row: int = 10) -> DataFrame:
    """Process staged purchases not yet in the totals, in `message_id` order, and return the log.

    Late purchases are never dropped: any staged after this call are processed by the next. The log
    is written before the totals, and a run interrupted between the two writes is completed first.
    """
    for version in (last_processed_version(tables.log), tables.purchases.version()):
        if version > (processed_version := last_processed_version(tables.totals)):
            purchases = tables.purchases.appended(processed_version, version)
            with cached(tables.totals.matching(purchases)) as prior_totals:
                milestones = spend_milestones(
                    purchases, purchases_per_row, prior_totals
                )
                tables.log.append(milestones, str(version))
                tables.totals.accumulate(
                    spend_per_user(purchases), str(version), stored=prior_totals
                )
    return tables.log.read()


def _stage_purchases(
    purchases: DataFrame,
    tables: SpendTables,
    label: str,
    options: StreamOptions,
    per_row: int,
) -> None:
    tables.purchases.append(purchases, label)
    if options.every is not None:
        advance_spend_log(tables, per_row)


def start_current_spend(
    messages: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Backfill `current_spend` from `history`, then add each new streamed purchase once."""

    def aggregate_spend(purchases: DataFrame, streamed: bool) -> DataFrame:
        return purchases.groupBy("user_id").agg(
            count("*").alias("purchase_count"),
            F.sum("value").alias("summed_value"),
            F.max("event_datetime").alias("last_purchase_at"),
            count_if(lit(streamed)).alias("streamed_count"),
        )

    def merge_batch(batch: DataFrame, label: str) -> None:
        batch_totals = aggregate_spend(filter_not_stored(batch, history), streamed=True)
        warehouse.current_spend.accumulate(
            batch_totals, label, combine={"last_purchase_at": F.max}
        )

    columns = ("message_id", "user_id", "event_datetime")
    if not warehouse.current_spend.writes():
        historical_purchases = deduplicate_messages(purchase_values(history, *columns))
        warehouse.current_spend.upsert(
            aggregate_spend(historical_purchases, streamed=False)
        )
    purchases = purchase_values(valid_events(messages, PURCHASE), *columns)
    deduped = deduplicate_stream(purchases, options)
    return start_foreach_batch(
        deduped, merge_batch, warehouse, "current_spend", options
    )
