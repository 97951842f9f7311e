"""Detector evaluation: classification metrics, model comparison and cluster quality."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr, lit, sqrt

from shoptrail.models.centroids import ClusterModel, Deployments, is_anomalous
from shoptrail.models.classifiers import (
    Classifier,
    decision_tree,
    assign_fold,
    is_held_out,
)
from shoptrail.models.registry import Detector
from shoptrail.operators.skew import join_lookup, top_n_per_group
from shoptrail.schemas import BIGINT, BOOLEAN, CENTROID, DOUBLE, INT, STRING, record
from shoptrail.session import cached, run_concurrently, create_small_df

_CONFUSION_CONDITIONS = {
    "true_pos": "predicted AND anomaly",
    "false_pos": "predicted AND NOT anomaly",
    "false_neg": "NOT predicted AND anomaly",
    "true_neg": "NOT predicted AND NOT anomaly",
}
_COMPARISON_SCHEMA = record(
    model=STRING,
    usable_rows=BIGINT,
    **dict.fromkeys(_CONFUSION_CONDITIONS, BIGINT),
    accuracy=DOUBLE,
)
_DEPTH_TRIAL_SCHEMA = record(
    max_depth=INT,
    fold=INT,
    usable_rows=BIGINT,
    test_rows=BIGINT,
    correct=BIGINT,
    depth_accuracy=DOUBLE,
    chosen=BOOLEAN,
)


def compute_confusion_matrix(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion counts and `accuracy` (null if empty) for `predicted` versus `anomaly`."""
    counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _CONFUSION_CONDITIONS.items()
    )
    return scored.groupBy(*group_cols).agg(
        *counts, expr("avg(int(predicted = anomaly)) AS accuracy")
    )


def evaluate_detector(detector: Detector, labeled: DataFrame) -> Row:
    """Return a detector's confusion counts and accuracy on labeled purchases."""
    return compute_confusion_matrix(detector.score(labeled, "predicted")).first()


def evaluate_deployments(labeled: DataFrame, centroids: DataFrame) -> DataFrame:
    """Evaluate every deployed model in a single pass over the labeled data."""
    assigned = Deployments.load(centroids).assign_to_each(labeled)
    counts = compute_confusion_matrix(
        assigned.withColumn("predicted", is_anomalous()), "deployed_at"
    )
    return (
        centroids.select("deployed_at")
        .distinct()
        .join(counts, "deployed_at", "left")
        .fillna(0, list(_CONFUSION_CONDITIONS))
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS anomaly_precision",
            "try_divide(true_pos, true_pos + false_neg) AS anomaly_recall",
        )
    )


def profile_deployments(purchases: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute size, value and spread statistics for each cluster of every deployed model."""
    keys = ["deployed_at", "centroid_no"]
    cluster_stats = (
        Deployments.load(centroids)
        .assign_to_each(purchases)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("purchases"),
            F.min("value").alias("min_value"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            avg("squared_distance").alias("mean_squared_distance"),
        )
    )
    return join_lookup(centroids.select(*keys), cluster_stats, keys).fillna(
        0, ["purchases"]
    )


def describe_clusters(model: ClusterModel, purchases: DataFrame) -> DataFrame:
    """Return each centroid with its purchase count and cost (sum of squared distances)."""
    centroids = [centroid._asdict() for centroid in model.centroids]
    stats = (
        model.assign(purchases)
        .groupBy("centroid_no")
        .agg(F.count("*").alias("purchases"), F.sum("squared_distance").alias("cost"))
        .collect()
    )
    stats_by_centroid = {row.centroid_no: row.asDict() for row in stats}
    defaults = {
        "purchases": 0,
        "cost": 0,
        "training_rows": sum(row.purchases for row in stats),
    }
    rows = [
        row | defaults | stats_by_centroid.get(row["centroid_no"], {})
        for row in centroids
    ]
    schema = record(CENTROID, purchases=BIGINT, cost=DOUBLE, training_rows=BIGINT)
    return create_small_df(purchases.sparkSession, rows, schema)


def rank_cluster_outliers(
    model: ClusterModel, purchases: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank each cluster's `top_n` most distant purchases, breaking ties by lowest message id."""
    assigned = model.assign(purchases).withColumn("distance", sqrt("squared_distance"))
    ranked = top_n_per_group(
        assigned, "centroid_no", [desc("distance"), "message_id"], top_n
    )
    return ranked.filter(lit(bool(model.centroids))).select(
        "centroid_no", "place", *purchases.columns, "distance"
    )


def compare_estimators(
    labeled: DataFrame, estimators: Mapping[str, Estimator]
) -> DataFrame:
    """Fit and evaluate every estimator on the same 75/25 train/test split."""

    def run_trial(name: str) -> dict:
        classifier = Classifier.fit(labeled.filter(~is_held_out()), estimators[name])
        metrics = evaluate_detector(classifier, labeled.filter(is_held_out()))
        return {"model": name, "usable_rows": usable_rows, **metrics.asDict()}

    with cached(labeled):
        usable_rows = labeled.count()
        rows = run_concurrently(
            labeled.sparkSession, *(partial(run_trial, name) for name in estimators)
        )
    return create_small_df(labeled.sparkSession, rows, _COMPARISON_SCHEMA)


def cross_validate_depths(
    labeled: DataFrame, depths: Sequence[int] = (1, 2, 4, 8, 16), num_folds: int = 4
) -> DataFrame:
    """Cross-validate tree depths and select the most accurate, preferring the shallowest on ties.

    Trees grow greedily from the root, so each shallower tree is a truncation of the deepest. Each
    fold therefore needs only one fit and one per-leaf row count, regardless of the number of depths.
    """

    def evaluate_fold(fold: int) -> list[dict]:
        is_test = assign_fold(num_folds) == fold
        tree = Classifier.fit(labeled.filter(~is_test), decision_tree(max(depths)))
        assigned = tree.with_leaf(labeled.withColumn("is_test", is_test))
        leaf_counts = assigned.groupBy("leaf", "is_test", "anomaly").count().collect()
        test_rows = sum(row["count"] for row in leaf_counts if row.is_test)
        paths = tree.leaf_paths()
        return [
            {
                "max_depth": depth,
                "fold": fold,
                "test_rows": test_rows,
                "correct": _count_correct_at_depth(depth, leaf_counts, paths),
            }
            for depth in depths
        ]

    with cached(labeled):
        usable_rows = labeled.count()
        trials = (partial(evaluate_fold, fold) for fold in range(1, num_folds + 1))
        rows = [
            row
            for rows in run_concurrently(labeled.sparkSession, *trials)
            for row in rows
        ]
    correct = Counter()
    for row in rows:
        correct[row["max_depth"]] += row["correct"]
    best_depth = max(sorted(depths), key=correct.get)
    for row in rows:
        row["usable_rows"] = usable_rows
        row["depth_accuracy"] = (
            correct[row["max_depth"]] / usable_rows if usable_rows else None
        )
        row["chosen"] = row["max_depth"] == best_depth
    return create_small_df(labeled.sparkSession, rows, _DEPTH_TRIAL_SCHEMA)


def _count_correct_at_depth(
    depth: int, leaf_counts: Sequence[Row], paths: Sequence[str]
) -> int:
    """Count the test rows that match the majority training label of their node at `depth`."""
    train_counts, test_counts = Counter(), Counter()
    for leaf, is_test, anomaly, count in leaf_counts:
        (test_counts if is_test else train_counts)[
            paths[leaf][:depth], anomaly
        ] += count
    return sum(
        count
        for (node, anomaly), count in test_counts.items()
        if anomaly == (train_counts[node, True] > train_counts[node, False])
    )
