"""Pipelines that train, version and publish purchase anomaly detectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shoptrail.models.centroids import ClusterModel
from shoptrail.models.classifiers import Classifier, is_held_out
from shoptrail.models.evaluation import evaluate_detector
from shoptrail.models.kmeans import fit_clusters
from shoptrail.models.registry import (
    CLUSTERS,
    TREE,
    Detector,
    ModelRegistry,
    Release,
    Service,
)
from shoptrail.operators.events import usable_purchases
from shoptrail.operators.skew import with_slices, with_prefix_sums
from shoptrail.schemas import PROMOTION_DECISION
from shoptrail.session import cached, create_small_df
from shoptrail.sources.tables import AppendTable
from shoptrail.sources.warehouse import Warehouse

MIN_ACCURACY = 0.95


def train_clusters(
    purchases: DataFrame, registry: ModelRegistry, k: int = 2, standardize: bool = False
) -> ClusterModel | None:
    """Fit a cluster model, publish it as a new version and return it reloaded from storage.

    With fewer than k distinct purchases, returns None and leaves the deployed model unchanged.
    """
    fit = fit_clusters(purchases, [k], standardize).get(k)
    if fit is None:
        return None
    return registry.deploy(
        fit.model, training_rows=sum(fit.sizes.values()), cost=fit.cost
    )


def train_tree(
    labeled: DataFrame, registry: ModelRegistry, min_accuracy: float | None = None
) -> int:
    """Train a tree with a 25% holdout, save it with its holdout accuracy and return the version.

    The version is published if `min_accuracy` is None or the holdout accuracy meets it.
    """
    tree = Classifier.fit(labeled.filter(~is_held_out()))
    accuracy = evaluate_detector(tree, labeled.filter(is_held_out())).accuracy
    version = registry.save(tree, accuracy=accuracy)
    if min_accuracy is None or (accuracy is not None and accuracy >= min_accuracy):
        registry.publish(version)
    return version


def train_detectors(
    purchases: DataFrame, warehouse: Warehouse, min_accuracy: float = MIN_ACCURACY
) -> dict | None:
    """Cluster purchases, store them with the smaller cluster labeled anomalous, and train the tree.

    Returns the run's metrics, or None if there are too few distinct purchases to cluster.
    """
    cluster_registry = ModelRegistry(warehouse, CLUSTERS)
    tree_registry = ModelRegistry(warehouse, TREE)
    model = train_clusters(purchases, cluster_registry)
    if model is None:
        return None
    table = warehouse.labeled_purchases(f"version_{cluster_registry.current_version()}")
    table.create(model.score(purchases))
    labeled = table.read()
    version = train_tree(labeled, tree_registry, min_accuracy)
    metrics = labeled.withColumn("is_test", is_held_out()).selectExpr(
        "count(*) AS purchases",
        "count_if(anomaly) AS anomalies",
        "avg(value) FILTER (WHERE anomaly) AS anomaly_mean",
        "avg(value) FILTER (WHERE NOT anomaly) AS normal_mean",
        "count_if(NOT is_test) AS train_rows",
        "count_if(is_test) AS test_rows",
    )
    return metrics.first().asDict() | {
        "accuracy": tree_registry.notes(version)["accuracy"],
        "published": tree_registry.current_version() == version,
    }


def train_for_service(
    events: AppendTable, warehouse: Warehouse, min_accuracy: float = MIN_ACCURACY
) -> Release | None:
    """Train both detectors and deploy the tree if it meets `min_accuracy`, else the cluster model.

    Returns the active release, which is unchanged if `events` has no new purchases since that
    release or too few distinct ones to cluster. Publishing the release is the final step, so an
    interrupted run leaves the previous release active and the next run retrains.
    """
    serving = Service(warehouse)
    end_version = events.version()
    current = serving.current()
    if (
        current
        and usable_purchases(
            events.appended(current.events_version, end_version)
        ).isEmpty()
    ):
        return current
    with cached(usable_purchases(events.read(end_version), "message_id")) as purchases:
        metrics = train_detectors(purchases, warehouse, min_accuracy)
    if metrics is None:
        return current
    served_by = "tree" if metrics["published"] else "clusters"
    version = serving.registries[served_by].current_version()
    serving.publish(
        Release(
            served_by, version, metrics["purchases"], metrics["accuracy"], end_version
        )
    )
    return serving.current()


def train_challenger(
    labeled: DataFrame,
    champion: Detector,
    registry: ModelRegistry,
    decisions: AppendTable,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Train a challenger tree on the older labels and promote it if it outperforms `champion`.

    Both are evaluated on the 25% of distinct messages with the highest ids. The challenger must
    also meet `min_accuracy`. The decision is appended to `decisions` and returned.
    """
    with cached(labeled):
        total_rows = labeled.count()
        train_rows = total_rows * 3 // 4
        is_test = _is_after_first(labeled, train_rows)
        challenger = Classifier.fit(labeled.filter(~is_test))
        champion_accuracy, accuracy = (
            evaluate_detector(detector, labeled.filter(is_test)).accuracy
            for detector in (champion, challenger)
        )
    decision = {
        "train_rows": train_rows,
        "test_rows": total_rows - train_rows,
        "current_accuracy": champion_accuracy,
        "candidate_accuracy": accuracy,
        "promoted": accuracy is not None
        and accuracy >= min_accuracy
        and accuracy > (champion_accuracy or 0),
    }
    if decision["promoted"]:
        registry.publish(registry.save(challenger, accuracy=accuracy))
    decision_df = create_small_df(labeled.sparkSession, [decision], PROMOTION_DECISION)
    decisions.append(decision_df)
    return decision_df


def _is_after_first(messages: DataFrame, count: int) -> Column:
    """Return a predicate that excludes the `count` messages with the lowest ids."""
    ids = with_slices(messages.select("message_id", lit(1).alias("one")), "message_id")
    ranked = with_prefix_sums(ids, [], "message_id", {"earlier": "one"})
    boundary = ranked.agg(
        F.min(when(col("earlier") >= count, col("message_id")))
    ).first()[0]
    return col("message_id") >= lit(boundary)
