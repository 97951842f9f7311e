"""Streaming consumers whose models change at runtime, through redeployment or online learning."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import utc_date
from shoptrail.models.centroids import Deployments, is_anomalous
from shoptrail.models.following import (
    DailyCentroid,
    DailyStreamingKMeans,
    model_from_centroids,
)
from shoptrail.models.registry import ModelRegistry
from shoptrail.operators.events import usable_purchases
from shoptrail.operators.wire import valid_events
from shoptrail.schemas import DAILY_CENTROID, PURCHASE
from shoptrail.session import create_small_df
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.consumer import (
    CATCH_UP,
    StreamOptions,
    deduplicate_stream,
    last_processed_version,
    start_foreach_batch,
)

ONLINE_CLUSTER_MODEL = "following_cluster"


def start_versioned_scoring(
    messages: DataFrame,
    read_centroids: Callable[[], DataFrame],
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Append each purchase to `versioned_scores`, scored by the model active at its publish time.

    The deployed centroids are reloaded for every batch, so a deployment needs no restart.
    """

    def score_batch(batch: DataFrame, label: str) -> None:
        assigned = Deployments.load(read_centroids()).assign_as_of(
            batch, "publish_time"
        )
        warehouse.versioned_scores.append(
            assigned.withColumn("anomaly", is_anomalous()), label
        )

    purchases = usable_purchases(
        valid_events(messages, PURCHASE), "message_id", "publish_time"
    )
    return start_foreach_batch(
        purchases, score_batch, warehouse, "versioned_scoring", options, cache=False
    )


def start_online_clustering(
    messages: DataFrame,
    kmeans: DailyStreamingKMeans,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Deduplicate the topic's purchases and stage them for streaming k-means.

    A long-running consumer updates the model after each batch. After a catch-up run, call
    `update_centroids`, which processes the whole backlog in date order.
    """

    def stage_batch(batch: DataFrame, label: str) -> None:
        warehouse.published_purchases.append(batch, label)
        if options.every is not None:
            update_centroids(kmeans, warehouse)

    publish_date = utc_date("publish_time").alias("publish_date")
    purchases = usable_purchases(
        valid_events(messages, PURCHASE), "message_id", publish_date
    )
    deduplicated = deduplicate_stream(purchases, options)
    return start_foreach_batch(
        deduplicated, stage_batch, warehouse, "centroid_following", options
    )


def update_centroids(kmeans: DailyStreamingKMeans, warehouse: Warehouse) -> None:
    """Update the model incrementally with unprocessed staged purchases.

    The centroids for each publish date are upserted into `daily_centroids` and saved as a model
    version. A late purchase causes subsequent days to be recomputed; earlier days are not read.
    """
    staging_table = warehouse.published_purchases
    centroids_table = warehouse.daily_centroids
    end_version = staging_table.version()
    new_purchases = staging_table.appended(
        last_processed_version(centroids_table), end_version
    )
    affected_dates = {
        row.publish_date
        for row in new_purchases.select("publish_date").distinct().collect()
    }
    if not affected_dates:
        return
    date_col = col("publish_date")
    min_date = min(affected_dates)
    stored_centroids = centroids_table.read()
    start_date = (
        stored_centroids.filter(date_col < min_date).agg(F.max(date_col)).first()[0]
        or min_date
    )
    previous_centroids = [
        DailyCentroid(*row)
        for row in stored_centroids.filter(date_col >= start_date).collect()
    ]
    centroids_by_date = kmeans.revise(
        previous_centroids,
        new_purchases,
        affected_dates,
        staging_table.read(end_version),
    )

    registry = ModelRegistry(warehouse, ONLINE_CLUSTER_MODEL)
    for date, centroids in centroids_by_date.items():
        model_version = registry.save(
            model_from_centroids(centroids), publish_date=date.isoformat()
        )
    registry.publish(model_version)
    rows = [
        centroid._asdict()
        for centroids in centroids_by_date.values()
        for centroid in centroids
    ]
    centroids_table.upsert(
        create_small_df(warehouse.spark, rows, DAILY_CENTROID), str(end_version)
    )
