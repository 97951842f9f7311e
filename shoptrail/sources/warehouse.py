"""Warehouse layout: one root directory for a deployment's tables, checkpoints and models."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.session import get_checkpoint_dir
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import AppendTable, KeyedTable, SinkTable


class SpendTables(NamedTuple):
    """A consumer's staged purchases, and the spend log and per-user totals built from them."""

    purchases: AppendTable
    log: AppendTable
    totals: KeyedTable

    @classmethod
    def within(cls, tables_dir: Folder, prefix: str) -> "SpendTables":
        """Define the three tables under `tables_dir` with a common name prefix."""
        return cls(
            AppendTable(tables_dir / f"{prefix}_purchases", schemas.USER_PURCHASE),
            AppendTable(tables_dir / f"{prefix}_log", schemas.SPEND_MILESTONE),
            KeyedTable(
                tables_dir / f"{prefix}_totals", schemas.USER_SPEND, ["user_id"]
            ),
        )


class Warehouse:
    """Catalog of job outputs. Each table's directory is created on first write.

    Each consumer has its own tables, so jobs can share a warehouse and run in any order.
    Jobs restarted with the same `root` resume where they stopped. If `root` is omitted, the
    warehouse uses a new directory under the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, root or f"{get_checkpoint_dir(spark)}/shoptrail-{uuid.uuid4().hex}"
        )
        self.models = self.folder / "models"
        self._tables = tables = self.folder / "tables"

        self.topic = AppendTable(tables / "topic", schemas.MESSAGE)
        self.replay_topic = AppendTable(tables / "replay_topic", schemas.MESSAGE)
        self.refused_posts = AppendTable(tables / "refused_posts", schemas.REQUEST)
        self.raw_messages = SinkTable(tables / "raw_messages", schemas.MESSAGE)
        self.unique_messages = SinkTable(tables / "unique_messages", schemas.MESSAGE)

        self.events = AppendTable(tables / "events", schemas.STORED_EVENT, "event_date")
        self.rejected_messages = AppendTable(
            tables / "rejected_messages", schemas.REJECTED_MESSAGE
        )
        self.topic_events = AppendTable(
            tables / "topic_events", schemas.STORED_EVENT, "event_date"
        )
        self.topic_rejects = AppendTable(
            tables / "topic_rejects", schemas.REJECTED_MESSAGE
        )
        self.pushed_events = AppendTable(
            tables / "pushed_events", schemas.PUSHED_EVENT, "event_date"
        )
        self.rejected_deliveries = AppendTable(
            tables / "rejected_deliveries", schemas.REJECTED_DELIVERY
        )
        self.delivery_audit = AppendTable(
            tables / "delivery_audit", schemas.REJECTED_DELIVERY
        )
        self.clean_events = AppendTable(
            tables / "clean_events",
            schemas.record(schemas.STORED_EVENT, changed=schemas.BOOLEAN),
            "event_date",
        )
        self.unusable_events = AppendTable(
            tables / "unusable_events", schemas.CLICK_EVENT
        )

        self.item_views = AppendTable(tables / "item_views", schemas.ITEM_VIEW)
        self.analytics_views = AppendTable(
            tables / "analytics_views", schemas.ITEM_VIEW
        )
        self.analytics_rejects = AppendTable(
            tables / "analytics_rejects", schemas.REJECTED_MESSAGE
        )
        self.analytics_spend = SpendTables.within(tables, "analytics_spend")
        self.spend = SpendTables.within(tables, "spend")
        self.resumed_spend = SpendTables.within(tables, "resumed_spend")
        self.history_spend_log = AppendTable(
            tables / "history_spend_log", schemas.SPEND_MILESTONE
        )
        self.current_spend = KeyedTable(
            tables / "current_spend", schemas.CURRENT_SPEND, ["user_id"]
        )

        self.minute_revenue = KeyedTable(
            tables / "minute_revenue", schemas.MINUTE_REVENUE, ["minute_start"]
        )
        self.hour_revenue = KeyedTable(
            tables / "hour_revenue", schemas.HOUR_REVENUE, ["hour_start"]
        )
        self.revenue_corrections = AppendTable(
            tables / "revenue_corrections", schemas.REVENUE_CORRECTION
        )
        self.minute_traffic = KeyedTable(
            tables / "minute_traffic", schemas.MINUTE_TRAFFIC, ["minute_start"]
        )
        self.trending_items = KeyedTable(
            tables / "trending_items", schemas.TRENDING_ITEM, ["window_start", "place"]
        )
        self.sessions = KeyedTable(
            tables / "sessions",
            schemas.SESSION,
            ["user_id", "client_id", "started_at", "filed_under"],
            partition_by="filed_under",
        )
        self.bought_items = AppendTable(
            tables / "bought_items", schemas.BOUGHT_ITEM, "bought_on"
        )
        self.abandoned_additions = KeyedTable(
            tables / "abandoned_additions",
            schemas.CART_ADDITION,
            ["user_id", "item_id", "message_id", "added_on"],
            partition_by="added_on",
        )
        self.daily_users = KeyedTable(
            tables / "daily_users", schemas.DAILY_USERS, ["event_date"]
        )

        self.versioned_scores = AppendTable(
            tables / "versioned_scores", schemas.VERSIONED_SCORE
        )
        self.serving_purchases = AppendTable(
            tables / "serving_purchases", schemas.PURCHASE_FEATURES
        )
        self.serving_rejects = AppendTable(
            tables / "serving_rejects", schemas.REJECTED_MESSAGE
        )
        self.served_scores = AppendTable(tables / "served_scores", schemas.SERVED_SCORE)
        self.hour_anomalies = KeyedTable(
            tables / "hour_anomalies", schemas.HOUR_ANOMALIES, ["hour_start"]
        )
        self.published_purchases = AppendTable(
            tables / "published_purchases", schemas.PUBLISHED_PURCHASE, "publish_date"
        )
        self.daily_centroids = KeyedTable(
            tables / "daily_centroids",
            schemas.DAILY_CENTROID,
            ["publish_date", "centroid_no"],
        )
        self.prediction_responses = AppendTable(
            tables / "prediction_responses", schemas.PREDICTION_RESPONSE
        )
        self.training_purchases = AppendTable(
            tables / "training_purchases", schemas.PURCHASE_FEATURES
        )
        self.training_runs = AppendTable(tables / "training_runs", schemas.TRAINING_RUN)
        self.promotion_decisions = AppendTable(
            tables / "promotion_decisions", schemas.PROMOTION_DECISION
        )

    def ingested_events(self) -> DataFrame:
        """Return the union of events ingested from the topic and from push deliveries."""
        return self.topic_events.read().unionByName(
            self.pushed_events.read().drop("delivery_id")
        )

    def labeled_purchases(self, model_name: str) -> AppendTable:
        """Return the training table labeled by the given clustering model."""
        return AppendTable(
            self._tables / f"labeled_by_{model_name}", schemas.LABELED_PURCHASE
        )

    def delivery_scores(self, detector: str) -> AppendTable:
        """Return the table of anomaly flags a detector assigned to pushed purchases on arrival."""
        return AppendTable(self._tables / f"{detector}_scores", schemas.DELIVERY_SCORE)

    def history_scores(self, detector: str) -> KeyedTable:
        """Return the table of a detector's current anomaly flag for each stored purchase."""
        return KeyedTable(
            self._tables / f"{detector}_history_scores",
            schemas.CURRENT_SCORE,
            ["message_id"],
        )

    def create_views(self) -> list[str]:
        """Register snapshots of existing named tables as temp views and return the view names."""
        attributes = dict(vars(self))
        for name, group in vars(self).items():
            if isinstance(group, SpendTables):
                attributes |= {
                    f"{name}_{field}": table for field, table in group._asdict().items()
                }
        tables = {
            name: table
            for name, table in attributes.items()
            if isinstance(table, AppendTable | KeyedTable | SinkTable)
            and table.folder.exists()
        }
        for name, table in tables.items():
            table.read().createOrReplaceTempView(name)
        return list(tables)

    def checkpoint(self, consumer: str) -> Folder:
        """Return the checkpoint directory for a streaming consumer's offsets and state."""
        return self.folder / "checkpoints" / consumer
