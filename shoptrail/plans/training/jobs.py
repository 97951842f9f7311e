"""Jobs that explore purchase features and train the anomaly detectors.

The features are tax, shipping and value. A purchase is usable if all three are finite.
Jobs that accept `ingested` train on `click_events` by default, or on the events ingested into
their warehouse when it is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros, when

from shoptrail.models import evaluation, kmeans, training
from shoptrail.models.centroids import ClusterModel, Deployments
from shoptrail.models.classifiers import (
    candidate_estimators,
    is_held_out,
    select_valid_examples,
)
from shoptrail.models.registry import CLUSTERS, TREE, ModelRegistry
from shoptrail.operators import events, sketches, spend
from shoptrail.schemas import BIGINT, CENTROID, DOUBLE, INT, TRAINING_RUN, record
from shoptrail.session import checkpointed, create_small_df
from shoptrail.sources.inputs import read_table
from shoptrail.sources.warehouse import Warehouse

_CANDIDATE_CLUSTER = record(
    record(k=INT), CENTROID, purchases=BIGINT, total_cost=DOUBLE, training_rows=BIGINT
)
_REFINED_CENTROID = record(record(deployed_at=BIGINT), CENTROID, purchases=BIGINT)


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each purchase's features from the nested struct and flag whether they are usable."""
    stored_events = read_table(spark, data_dir, "click_events")
    features = events.purchase_features(stored_events, "message_id", "user_id")
    return features.withColumn("usable", events.is_usable())


def purchase_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of purchase values (bucket width 100) to help choose the cluster count."""
    stored_events = read_table(spark, data_dir, "click_events")
    return spend.value_distribution(events.purchase_values(stored_events))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature percentiles to inspect the tails before configuring the detectors."""
    stored_events = read_table(spark, data_dir, "click_events")
    return sketches.feature_percentiles(events.purchase_features(stored_events))


def choose_cluster_count(
    spark: SparkSession, data_dir: str, max_k: int = 6
) -> DataFrame:
    """Fit k-means for k from 2 to `max_k` and return the centroids and cost for each k."""
    # A loose convergence tolerance is sufficient for comparing costs.
    fits = kmeans.fit_clusters(
        _purchases(spark, data_dir), range(2, max_k + 1), tolerance=1e-3
    )
    rows = [
        {
            "k": k,
            **centroid._asdict(),
            "purchases": fit.sizes[centroid.centroid_no],
            "total_cost": fit.cost,
            "training_rows": sum(fit.sizes.values()),
        }
        for k, fit in fits.items()
        for centroid in fit.model.centroids
    ]
    return create_small_df(spark, rows, _CANDIDATE_CLUSTER)


def train_cluster_detector(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    standardize: bool = False,
    ingested: bool = False,
) -> DataFrame:
    """Fit k-means (k=2) on the stored purchases and publish the model as the anomaly detector.

    Returns the centroids of the reloaded model, with their purchase counts and costs. Cluster 1 is
    the smaller, anomalous cluster.
    """
    warehouse = Warehouse(spark, work_dir)
    registry = ModelRegistry(warehouse, CLUSTERS)
    purchases = events.usable_purchases(_read_events(data_dir, warehouse, ingested))
    model = training.train_clusters(purchases, registry, standardize=standardize)
    return evaluation.describe_clusters(model or ClusterModel(), purchases)


def fit_scaled_clusters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    ingested: bool = False,
) -> DataFrame:
    """Train the cluster detector on standardized features so all three are weighted equally.

    The scaling parameters are saved with the model. Centroids are reported in their original units
    and costs in standardized units.
    """
    return train_cluster_detector(
        spark, data_dir, work_dir, standardize=True, ingested=ingested
    )


def refine_centroids(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Refit each deployed model on the stored purchases, warm-starting from its numbered centroids.

    Returns the centroids after the final Lloyd iteration, with that iteration's purchase counts.
    """
    deployments = Deployments.load(read_table(spark, data_dir, "deployed_centroids"))
    fits = kmeans.run_lloyd(_purchases(spark, data_dir), deployments.models, iterations)
    rows = [
        {
            "deployed_at": micros,
            **centroid._asdict(),
            "purchases": fit.sizes[centroid.centroid_no],
        }
        for micros, fit in fits.items()
        for centroid in fit.moved.centroids
    ]
    refined_centroids = create_small_df(spark, rows, _REFINED_CENTROID)
    return refined_centroids.withColumn("deployed_at", timestamp_micros("deployed_at"))


def label_purchase_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Label stored purchases with the deployed clusters to create the classifier's training table.

    Fails if the table for that deployment already exists.
    """
    deployments = Deployments.load_latest(
        read_table(spark, data_dir, "deployed_centroids")
    )
    table = Warehouse(spark, work_dir).labeled_purchases(
        f"deployment_{deployments.latest_key}"
    )
    table.create(deployments.latest.score(_purchases(spark, data_dir, "message_id")))
    return table.read()


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labeled purchases to a deterministic 75/25 train/test split by message ID."""
    split_name = when(is_held_out(), "test").otherwise("train")
    return read_table(spark, data_dir, "labeled_purchases").withColumn(
        "side", split_name
    )


def train_tree_detector(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a decision tree on the labeled purchases, evaluate it on a 25% holdout, and publish it.

    Returns each message's label and the reloaded model's prediction, along with the accuracy.
    """
    registry = ModelRegistry(Warehouse(spark, work_dir), TREE)
    examples = _load_training_examples(spark, data_dir)
    version = training.train_tree(examples, registry)
    accuracy = lit(registry.notes(version)["accuracy"]).cast("double").alias("accuracy")
    predictions = registry.load(version).score(examples, "predicted")
    is_test = is_held_out().alias("is_test")
    return predictions.select("message_id", "anomaly", is_test, "predicted", accuracy)


def train_detectors_end_to_end(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    ingested: bool = False,
) -> DataFrame:
    """Cluster and label the stored purchases, train a tree, and publish it if accurate enough.

    Returns one row with the cluster sizes, the train/test split sizes and the tree's accuracy.
    """
    warehouse = Warehouse(spark, work_dir)
    purchases = events.usable_purchases(
        _read_events(data_dir, warehouse, ingested), "message_id"
    )
    metrics = training.train_detectors(purchases, warehouse)
    return create_small_df(spark, [metrics] if metrics else [], TRAINING_RUN)


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best decision tree depth from 1 to 16 using 4-fold cross-validation."""
    return evaluation.cross_validate_depths(_load_training_examples(spark, data_dir))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tree with random forest, GBT and logistic regression on the same split."""
    return evaluation.compare_estimators(
        _load_training_examples(spark, data_dir), candidate_estimators()
    )


def promotion_gate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a tree and publish it only if it beats the deployed cluster model on the latest labels.

    Tree scoring jobs run with `trained` then use the published tree. Returns the decision.
    """
    warehouse = Warehouse(spark, work_dir)
    champion = Deployments.load_latest(
        read_table(spark, data_dir, "deployed_centroids")
    ).latest
    registry = ModelRegistry(warehouse, TREE)
    decisions = warehouse.promotion_decisions
    return training.train_challenger(
        _load_training_examples(spark, data_dir), champion, registry, decisions
    )


def _read_events(data_dir: str, warehouse: Warehouse, ingested: bool) -> DataFrame:
    if ingested:
        return warehouse.ingested_events()
    return read_table(warehouse.spark, data_dir, "click_events")


def _purchases(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return events.usable_purchases(
        read_table(spark, data_dir, "click_events"), *extra_cols
    )


def _load_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(
        select_valid_examples(read_table(spark, data_dir, "labeled_purchases"))
    )
