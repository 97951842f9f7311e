"""Jobs that score purchases with the anomaly detectors and monitor the models.

A cluster model flags purchases whose nearest centroid is number 1. The deployed model is the one
in `deployed_centroids` with the latest `deployed_at`, and the decision tree is trained on all
`labeled_purchases`. If `trained` is set, a job instead uses the detectors that the training jobs
have published to its warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.models import evaluation, scoring
from shoptrail.models.centroids import ClusterModel, Deployments
from shoptrail.models.classifiers import Classifier, select_valid_examples
from shoptrail.models.following import DailyStreamingKMeans
from shoptrail.models.registry import (
    CLUSTERS,
    DEPLOYED_CLUSTERS,
    LABELED_TREE,
    TREE,
    ModelRegistry,
    Service,
)
from shoptrail.models.training import train_for_service
from shoptrail.operators.deliveries import ids_in_range
from shoptrail.operators.drift import population_stability
from shoptrail.operators.events import (
    deduplicate_messages,
    purchase_features,
    purchase_values,
    usable_purchases,
)
from shoptrail.operators.wire import valid_events
from shoptrail.schemas import FEATURES, PURCHASE
from shoptrail.session import checkpointed
from shoptrail.sources.inputs import read_stream, read_table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import dashboards, detection, ingestion, retraining, serving
from shoptrail.streaming.consumer import CATCH_UP, StreamOptions, drain, supervise


def ingest_and_score_clusters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trained: bool = False,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest all pushed events and score incoming purchases with the deployed cluster model."""
    warehouse = Warehouse(spark, work_dir)
    registry = _prepare_cluster_registry(data_dir, warehouse, trained)
    return _ingest_and_score(data_dir, warehouse, registry, options)


def ingest_and_score_tree(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trained: bool = False,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest all pushed events and score incoming purchases with the saved decision tree."""
    warehouse = Warehouse(spark, work_dir)
    registry = _prepare_tree_registry(data_dir, warehouse, trained)
    return _ingest_and_score(data_dir, warehouse, registry, options)


def ingest_train_and_serve(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest pushed events, train both detectors on them, and serve one to score the topic.

    Serves the tree if it reaches 95% accuracy on the held-out cluster labels, and the cluster model
    otherwise. Returns each purchase in the topic with its anomaly flag and the serving model's
    metrics. The result is empty until two distinct purchases are stored. A rerun retrains only if
    there are new purchases. In continuous mode, training is retried only until a model exists.
    """
    warehouse = Warehouse(spark, work_dir)
    serving_registry = Service(warehouse)
    deliveries = read_stream(spark, data_dir, "push_envelopes")
    messages = read_stream(spark, data_dir, "topic_messages")
    train = partial(train_for_service, warehouse.pushed_events, warehouse)
    drain(ingestion.start_push_ingestion(deliveries, warehouse))
    train()
    if options.every is None:
        drain(serving.start_serving(messages, warehouse))
    else:
        supervise(
            ingestion.start_push_ingestion(deliveries, warehouse, options),
            serving.start_serving(messages, warehouse, options),
            meanwhile=lambda: serving_registry.current() or train(),
        )
    serving.score_pending(warehouse, serving_registry)
    return warehouse.served_scores.read().drop("model_version")


def retrain_while_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Score pushed purchases with both detectors, retraining weekly on the growing event table.

    In catch-up mode, each week is scored by models trained on the preceding weeks. In continuous
    mode, scoring never blocks on retraining. The job ends once the last models are published.
    Returns each scored delivery with both anomaly flags and the corresponding model versions.
    """
    warehouse = Warehouse(spark, work_dir)
    deliveries = read_stream(spark, data_dir, "push_envelopes")
    with retraining.Retrainer(
        read_stream(spark, data_dir, "click_events"), warehouse
    ) as retrainer:
        drain(retraining.start_retrained_scoring(deliveries, retrainer, options))
    for registry in retrainer.registries:
        ingestion.backfill_scores(warehouse, registry)
    cluster_scores, tree_scores = (
        warehouse.delivery_scores(name)
        .read()
        .withColumnsRenamed(
            {"anomaly": f"{name}_anomaly", "model_version": f"{name}_version"}
        )
        for name in (CLUSTERS, TREE)
    )
    return cluster_scores.join(tree_scores.drop("message_id", *FEATURES), "delivery_id")


def stream_score_by_model_version(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Score each purchase in the topic with the model version active at its publish time."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    read_centroids = partial(_read_centroids, spark, data_dir)
    drain(
        detection.start_versioned_scoring(messages, read_centroids, warehouse, options)
    )
    return warehouse.versioned_scores.read()


def stream_anomaly_rate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Compute the hourly anomaly rate and the revenue from normal and anomalous purchases."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    model = _load_deployed_model(spark, data_dir)
    drain(dashboards.start_hour_anomalies(messages, model, warehouse, options))
    return warehouse.hour_anomalies.read()


def stream_centroid_updates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update the deployed centroids daily from the topic, using streaming k-means with decay."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    streaming_kmeans = DailyStreamingKMeans(_load_deployed_model(spark, data_dir))
    drain(
        detection.start_online_clustering(
            messages, streaming_kmeans, warehouse, options
        )
    )
    detection.update_centroids(streaming_kmeans, warehouse)
    return warehouse.daily_centroids.read()


def answer_prediction_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trained: bool = False,
) -> DataFrame:
    """Batch-score prediction requests with the saved tree, writing one response per request.

    Returns one row per instance, or a single row for a request with no parseable instances.
    """
    warehouse = Warehouse(spark, work_dir)
    tree = _prepare_tree_registry(data_dir, warehouse, trained).current()
    instances = scoring.parse_request_instances(
        read_table(spark, data_dir, "prediction_requests")
    )
    predictions = checkpointed(tree.score(instances))
    table = warehouse.prediction_responses
    table.append(
        scoring.build_responses(predictions).join(
            table.read(), "request_id", "left_anti"
        )
    )
    return predictions


def score_history_with_both_detectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trained: bool = False,
) -> DataFrame:
    """Score the stored purchases with both detectors and compare their predictions."""
    warehouse = Warehouse(spark, work_dir)
    registries = [
        prepare(data_dir, warehouse, trained)
        for prepare in (_prepare_cluster_registry, _prepare_tree_registry)
    ]
    purchases = checkpointed(_distinct_purchases(spark, data_dir))
    for registry in registries:
        warehouse.history_scores(registry.name).upsert(
            registry.current().score(purchases)
        )
    cluster_scores, tree_scores = (
        warehouse.history_scores(registry.name).read() for registry in registries
    )
    return (
        cluster_scores.selectExpr("message_id", *FEATURES, "anomaly AS cluster_anomaly")
        .join(
            tree_scores.selectExpr("message_id", "anomaly AS tree_anomaly"),
            "message_id",
        )
        .withColumn("agree", col("cluster_anomaly") == col("tree_anomaly"))
    )


def rescore_after_deploy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rescore purchases with the latest model, updating stale flags and inserting missing scores.

    The score table is initialized using the model that was active at each purchase's event time.
    """
    score_table = Warehouse(spark, work_dir).history_scores("rescored")
    deployments = Deployments.load(_read_centroids(spark, data_dir))
    purchases = checkpointed(_distinct_purchases(spark, data_dir, "event_datetime"))
    if not score_table.writes():
        score_table.upsert(scoring.score_at_event_time(purchases, deployments))
    rescored = scoring.rescore(score_table, purchases, deployments)
    return rescored.select("message_id", "value", "old_anomaly", "anomaly", "outcome")


def user_spend_without_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per user, separating out purchases flagged by the deployed model."""
    columns = (
        "message_id",
        "user_id",
        "ecommerce.purchase.tax",
        "ecommerce.purchase.shipping",
    )
    purchases = purchase_values(read_table(spark, data_dir, "click_events"), *columns)
    return scoring.spend_by_flag(
        deduplicate_messages(purchases), _load_deployed_model(spark, data_dir)
    )


def centroid_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 purchases farthest from the centroid in each deployed cluster, for review."""
    purchases = _distinct_purchases(spark, data_dir, "user_id")
    return evaluation.rank_cluster_outliers(
        _load_deployed_model(spark, data_dir), purchases
    )


def profile_deployed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster size and fit metrics for every deployed model on the stored purchases."""
    purchases = usable_purchases(read_table(spark, data_dir, "click_events"))
    return evaluation.profile_deployments(purchases, _read_centroids(spark, data_dir))


def evaluate_deployed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall for every deployed model on the labeled purchases."""
    examples = select_valid_examples(read_table(spark, data_dir, "labeled_purchases"))
    return evaluation.evaluate_deployments(examples, _read_centroids(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI over deciles) from stored to new purchases, to decide when to retrain."""
    stored_events = read_table(spark, data_dir, "click_events")
    messages = read_table(spark, data_dir, "topic_messages")
    baseline, incoming = (
        deduplicate_messages(purchase_features(events, "message_id"))
        for events in (stored_events, valid_events(messages, PURCHASE))
    )
    new_purchases = incoming.join(
        ids_in_range(stored_events, messages), "message_id", "left_anti"
    )
    return population_stability(baseline, new_purchases)


def _read_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deployed_centroids")


def _load_deployed_model(spark: SparkSession, data_dir: str) -> ClusterModel:
    return Deployments.load_latest(_read_centroids(spark, data_dir)).latest


def _distinct_purchases(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    stored_events = read_table(spark, data_dir, "click_events")
    return deduplicate_messages(
        usable_purchases(stored_events, "message_id", *extra_cols)
    )


def _prepare_cluster_registry(
    data_dir: str, warehouse: Warehouse, trained: bool
) -> ModelRegistry:
    if trained:
        return _get_published_registry(warehouse, CLUSTERS)
    registry = ModelRegistry(warehouse, DEPLOYED_CLUSTERS)
    if registry.current() != (
        deployed_model := _load_deployed_model(warehouse.spark, data_dir)
    ):
        registry.deploy(deployed_model)
    return registry


def _prepare_tree_registry(
    data_dir: str, warehouse: Warehouse, trained: bool
) -> ModelRegistry:
    if trained:
        return _get_published_registry(warehouse, TREE)
    registry = ModelRegistry(warehouse, LABELED_TREE)
    registry.deploy(
        Classifier.fit(read_table(warehouse.spark, data_dir, "labeled_purchases"))
    )
    return registry


def _get_published_registry(warehouse: Warehouse, name: str) -> ModelRegistry:
    registry = ModelRegistry(warehouse, name)
    if registry.current_version() is None:
        raise ValueError(
            f"no training job has published a {name} detector in this warehouse"
        )
    return registry


def _ingest_and_score(
    data_dir: str, warehouse: Warehouse, registry: ModelRegistry, options: StreamOptions
) -> DataFrame:
    deliveries = read_stream(warehouse.spark, data_dir, "push_envelopes")
    drain(
        ingestion.start_push_ingestion(
            deliveries, warehouse, options, score_with=[registry]
        )
    )
    ingestion.backfill_scores(warehouse, registry)
    return warehouse.delivery_scores(registry.name).read().drop("model_version")
