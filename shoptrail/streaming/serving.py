"""Score the topic's purchases with the active anomaly detector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.models.registry import Service
from shoptrail.operators.events import is_usable
from shoptrail.operators.wire import drop_accepted_input, parse_events, split_rejects
from shoptrail.schemas import FEATURES, PURCHASE, REJECTED_MESSAGE, SERVED_SCORE
from shoptrail.session import run_concurrently
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.consumer import (
    CATCH_UP,
    StreamOptions,
    last_processed_version,
    start_foreach_batch,
)


def start_serving(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Append purchase anomaly flags to `served_scores`, and invalid messages to `serving_rejects`.

    Redelivered messages are scored again. The active release is looked up for every batch, so a new
    one needs no restart. While there is none, purchases stay staged in `serving_purchases`; they
    are scored with the first batch after a release, or by `score_pending`.
    """
    registry = Service(warehouse)

    def process_batch(batch: DataFrame, label: str) -> None:
        accepted, rejected = split_rejects(batch)
        run_concurrently(
            batch.sparkSession,
            lambda: warehouse.serving_purchases.append(accepted, label),
            lambda: warehouse.serving_rejects.append(rejected, label),
        )
        score_pending(warehouse, registry)

    feature_cols = (f"ecommerce.purchase.{name}" for name in FEATURES)
    purchases_and_rejects = (
        drop_accepted_input(parse_events(messages), "data")
        .select(*REJECTED_MESSAGE.names, "event", *feature_cols)
        .filter(isnotnull("reject_reason") | (col("event") == PURCHASE) & is_usable())
    )
    return start_foreach_batch(
        purchases_and_rejects, process_batch, warehouse, "serving", options
    )


def score_pending(warehouse: Warehouse, registry: Service) -> None:
    """Score the staged purchases that have not been scored yet, if there is an active release."""
    staging_table = warehouse.serving_purchases
    scores_table = warehouse.served_scores
    release = registry.current()
    processed_version = last_processed_version(scores_table)
    end_version = staging_table.version()
    if release is None or processed_version == end_version:
        return
    provenance = {
        name: lit(value).cast(SERVED_SCORE[name].dataType)
        for name, value in release._asdict().items()
        if name in SERVED_SCORE.names
    }
    scored = registry.load(release).score(
        staging_table.appended(processed_version, end_version)
    )
    scores_table.append(scored.withColumns(provenance), str(end_version))
