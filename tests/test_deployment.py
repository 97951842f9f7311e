"""Tests for model versioning and model reloading in running streaming queries."""

import threading
from datetime import timedelta

import pytest

from shoptrail.models import centroids
from shoptrail.models.centroids import Centroid, ClusterModel, Deployments
from shoptrail.models.registry import CLUSTERS, ModelRegistry
from shoptrail.plans.ingestion import jobs as ingestion
from shoptrail.plans.scoring import jobs as scoring
from shoptrail.plans.training import jobs as training
from shoptrail.sources.inputs import read_stream, read_table
from shoptrail.streaming import retraining
from shoptrail.streaming.consumer import StreamOptions
from shoptrail.streaming.detection import start_versioned_scoring
from shoptrail.streaming.ingestion import start_push_ingestion
from tests.builders import (
    START,
    at,
    deliveries,
    envelope,
    messages,
    model,
    purchase,
    stored,
)

FAST_TRIGGER = StreamOptions(every=timedelta(milliseconds=200))


def clusters(anomaly_value: float, normal_value: float) -> ClusterModel:
    return ClusterModel(
        (Centroid(1, 1.0, 2.0, anomaly_value), Centroid(2, 1.0, 2.0, normal_value))
    )


def test_current_model_changes_only_on_publish_and_can_be_rolled_back(warehouse):
    first = clusters(1e6, 0.1 + 0.2)
    second = clusters(1e3, 10.0)
    registry = ModelRegistry(warehouse, CLUSTERS)
    assert registry.deploy(first) == first
    assert (registry.save(second, reason="trial"), registry.current()) == (2, first)
    registry.publish(2)
    assert ModelRegistry(warehouse, CLUSTERS).current() == second
    registry.publish(1)
    assert (registry.current(), registry.notes(2)["reason"]) == (first, "trial")
    with pytest.raises(ValueError, match="no version 3"):
        registry.publish(3)


def test_exceeding_centroid_limit_raises_instead_of_truncating(
    spark, data, monkeypatch
):
    monkeypatch.setattr(centroids, "MAX_DEPLOYED_CENTROIDS", 2)
    data.add(deployed_centroids=model(START, 1.0, 2.0, 3.0))
    with pytest.raises(ValueError, match="over 2 centroids"):
        Deployments.load(read_table(spark, data.path, "deployed_centroids"))

    data.add(
        deployed_centroids=model(at(days=1), 1e3, 1.0),
        click_events=stored([purchase(900.0)]),
    )
    assert (
        scoring.user_spend_without_anomalies(spark, data.path).first().flagged_purchases
        == 1
    )


def test_running_stream_scores_with_newly_published_version(spark, data, warehouse):
    registry = ModelRegistry(warehouse, CLUSTERS)
    envelopes_df = read_stream(spark, data.path, "push_envelopes")
    query = start_push_ingestion(
        envelopes_df, warehouse, FAST_TRIGGER, score_with=[registry]
    )
    try:
        for delivery_id, anomaly_value in enumerate([1e6, 1e3], 1):
            ModelRegistry(warehouse, CLUSTERS).deploy(clusters(anomaly_value, 10.0))
            data.add(
                push_envelopes=deliveries([envelope(purchase(900.0))], delivery_id)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    scores_df = (
        warehouse.delivery_scores(CLUSTERS).read().select("model_version", "anomaly")
    )
    assert sorted(scores_df.collect()) == [(1, False), (2, True)]


def test_running_stream_selects_model_by_message_publish_time(spark, data, warehouse):
    def make_messages(*hours: int) -> list[dict]:
        return [messages([purchase(900.0)], hour, at(hours=hour))[0] for hour in hours]

    data.add(
        deployed_centroids=model(at(hours=1), 1e6, 10.0),
        topic_messages=make_messages(0, 1),
    )
    query = start_versioned_scoring(
        read_stream(spark, data.path, "topic_messages"),
        lambda: read_table(spark, data.path, "deployed_centroids"),
        warehouse,
        FAST_TRIGGER,
    )
    try:
        query.processAllAvailable()
        data.add(
            deployed_centroids=model(at(hours=3), 1e3, 10.0),
            topic_messages=make_messages(2, 3),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    scores = warehouse.versioned_scores.read().orderBy("message_id").collect()
    assert [row.anomaly for row in scores] == [None, False, False, True]


def pushed_purchases(values: list[float], first_id: int, days: int = 0) -> list[dict]:
    return deliveries(
        [envelope(purchase(value)) for value in values], first_id, at(days=days)
    )


def test_retraining_uses_pushed_events_and_is_idempotent_across_restarts(
    spark, data, work_dir, warehouse, crashes
):
    # 1,000 is an outlier in the historical data but is normal after the first week.
    data.add(
        click_events=stored([purchase(10.0)] * 80 + [purchase(1e3)] * 20),
        push_envelopes=pushed_purchases([1e3] + [1e6] * 30, 1000),
    )

    def run_job():
        return scoring.retrain_while_scoring(spark, data.path, work_dir)

    assert crashes.run(work_dir, 5, run_job)
    run_job()
    data.add(push_envelopes=pushed_purchases([1e3], 2000, days=7))
    scores_df = run_job()
    columns = ["cluster_version", "cluster_anomaly", "tree_version", "tree_anomaly"]
    assert scores_df.count() == warehouse.pushed_events.read().count() == 32
    assert sorted(scores_df.filter("value = 1000").select(*columns).collect()) == [
        (1, True, 1, True),
        (2, False, 2, False),
    ]
    run_job()
    runs = warehouse.training_runs.read().collect()
    assert sorted(run.purchases for run in runs) == [100, 131, 132]


def test_each_backlog_week_is_scored_with_previous_week_models(
    spark, data, work_dir, warehouse
):
    backlog = pushed_purchases([1e3], 2000, days=7) + pushed_purchases(
        [1e3] + [1e6] * 30, 1000
    )
    backlog[-1]["received_at"] = None
    history = stored([purchase(10.0)] * 80 + [purchase(1e3)] * 20)
    data.add(click_events=history, push_envelopes=backlog)
    scores_df = scoring.retrain_while_scoring(spark, data.path, work_dir)
    columns = [
        "delivery_id",
        "cluster_version",
        "cluster_anomaly",
        "tree_version",
        "tree_anomaly",
    ]
    assert scores_df.count() == 32
    assert sorted(scores_df.filter("value = 1000").select(*columns).collect()) == [
        (1000, 1, True, 1, True),
        (2000, 2, False, 2, False),
    ]
    runs = warehouse.training_runs.read().collect()
    assert sorted(run.purchases for run in runs) == [100, 131, 132]


def test_push_ingestion_resumes_backlog_interrupted_between_weeks(
    spark, data, warehouse, monkeypatch
):
    def inject_failure(*args):
        raise RuntimeError("stopped between weeks")

    data.add(
        push_envelopes=pushed_purchases([1.0], 1) + pushed_purchases([2.0], 2, days=7)
    )
    envelopes_df = read_stream(spark, data.path, "push_envelopes")
    retrainer = retraining.Retrainer(
        read_stream(spark, data.path, "click_events"), warehouse
    )
    monkeypatch.setattr(retrainer, "notice", inject_failure)
    with pytest.raises(Exception, match="stopped between weeks"):
        retraining.start_retrained_scoring(envelopes_df, retrainer).awaitTermination()
    assert warehouse.pushed_events.read().count() == 1
    start_push_ingestion(envelopes_df, warehouse).awaitTermination()
    assert sorted(
        row.message_id for row in warehouse.pushed_events.read().collect()
    ) == [1, 2]


def test_scoring_continues_during_training_and_failed_run_is_not_recorded(
    spark, data, warehouse, monkeypatch
):
    training_started = threading.Event()
    unblock_training = threading.Event()

    def block_then_fail(*args):
        training_started.set()
        unblock_training.wait(120)
        raise RuntimeError("training broke")

    data.add(click_events=stored([purchase(10.0)] * 80 + [purchase(1e3)] * 20))
    retrainer = retraining.Retrainer(
        read_stream(spark, data.path, "click_events"), warehouse
    )
    with pytest.raises(RuntimeError, match="training broke"), retrainer:
        monkeypatch.setattr(retraining, "train_detectors", block_then_fail)
        envelopes_df = read_stream(spark, data.path, "push_envelopes")
        query = retraining.start_retrained_scoring(
            envelopes_df, retrainer, FAST_TRIGGER
        )
        try:
            for count in (1, 2):
                data.add(push_envelopes=pushed_purchases([1e3], 1000 + count))
                query.processAllAvailable()
                assert training_started.wait(60)
                assert (
                    warehouse.delivery_scores(CLUSTERS).read().filter("anomaly").count()
                    == count
                )
        finally:
            query.stop()
            unblock_training.set()
    assert warehouse.training_runs.read().count() == 1

    monkeypatch.undo()
    scoring.retrain_while_scoring(spark, data.path, warehouse.folder.path)
    assert sorted(
        run.purchases for run in warehouse.training_runs.read().collect()
    ) == [100, 102]


def test_retraining_handles_amounts_that_overflow_when_squared(
    spark, data, work_dir, warehouse
):
    data.add(
        click_events=stored([purchase(10.0), purchase(20.0)] * 50 + [purchase(1e200)]),
        push_envelopes=pushed_purchases([900.0, 4e199, 6e199], 1000),
    )
    scores = (
        scoring.retrain_while_scoring(spark, data.path, work_dir)
        .orderBy("value")
        .collect()
    )
    assert [row.cluster_anomaly for row in scores] == [False, False, True]
    assert None not in {row.tree_anomaly for row in scores}
    assert ModelRegistry(warehouse, CLUSTERS).current_version() == 2
    for job in (training.train_cluster_detector, training.fit_scaled_clusters):
        centroids_df = (
            job(spark, data.path).orderBy("centroid_no").select("value", "purchases")
        )
        assert centroids_df.collect() == [(1e200, 1), (pytest.approx(15), 100)]


def test_models_trained_on_ingested_events_score_later_deliveries(
    spark, data, work_dir, warehouse
):
    def get_predictions(job, **options) -> dict[float, bool]:
        scores_df = job(spark, data.path, work_dir, **options).filter(
            "delivery_id >= 1000"
        )
        return dict(scores_df.select("value", "anomaly").collect())

    # The anomaly is 1,000,000 in the deployed model, 1,000 in ingested events and 10 in the labels.
    data.add(
        deployed_centroids=model(START, 1e6, 10.0),
        push_envelopes=pushed_purchases([10.0] * 80 + [1e3] * 20, 1),
        labeled_purchases=stored(
            {"tax": 1.0, "shipping": 2.0, "value": value, "anomaly": value < 100}
            for value in [10.0, 1e3] * 20
        ),
    )
    ingestion.ingest_push_events(spark, data.path, work_dir)
    with pytest.raises(ValueError, match="no training job"):
        get_predictions(scoring.ingest_and_score_clusters, trained=True)
    (run,) = training.train_detectors_end_to_end(
        spark, data.path, work_dir, True
    ).collect()
    assert (run.purchases, run.anomalies, run.published) == (100, 20, True)

    data.add(push_envelopes=pushed_purchases([10.0, 1e3], 1000))
    assert get_predictions(scoring.ingest_and_score_clusters) == {10: False, 1e3: False}
    assert get_predictions(scoring.ingest_and_score_clusters, trained=True) == {
        10: False,
        1e3: True,
    }
    assert get_predictions(scoring.ingest_and_score_tree) == {10: True, 1e3: False}
    assert get_predictions(scoring.ingest_and_score_tree, trained=True) == {
        10: False,
        1e3: True,
    }

    assert training.promotion_gate(spark, data.path, work_dir).first().promoted
    data.add(push_envelopes=pushed_purchases([11.0], 2000))
    assert get_predictions(scoring.ingest_and_score_tree, trained=True)[11]
    data.add(deployed_centroids=model(at(days=1), 10.0, 1e3))
    assert not training.promotion_gate(spark, data.path, work_dir).first().promoted
