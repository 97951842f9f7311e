"""End-to-end tests of push ingestion, model training and scoring of topic messages."""

import itertools
from datetime import timedelta

import numpy as np
import pytest

from shoptrail.models.classifiers import is_held_out
from shoptrail.models.registry import Service
from shoptrail.models.training import train_for_service
from shoptrail.plans.catalog import expected_sql
from shoptrail.plans.scoring.jobs import ingest_train_and_serve
from shoptrail.plans.training.jobs import train_detectors_end_to_end
from shoptrail.schemas import FEATURES
from shoptrail.sources.inputs import read_stream
from shoptrail.streaming.consumer import StreamOptions
from shoptrail.streaming.ingestion import start_push_ingestion
from shoptrail.streaming.serving import start_serving
from tests.builders import deliveries, envelope, event, messages, purchase, stored
from tests.support import run_sql

FAST_TRIGGER_OPTIONS = StreamOptions(every=timedelta(milliseconds=200))


def make_purchase_deliveries(values: list[float], first_id: int = 1) -> list[dict]:
    return deliveries([envelope(purchase(value)) for value in values], first_id)


def collect_anomaly_flags(scores_df) -> list[tuple]:
    return sorted(
        scores_df.select(
            "message_id", "training_rows", "served_by", "anomaly"
        ).collect()
    )


def test_all_topic_purchases_are_scored_consistently_with_cluster_labels(
    spark, shop_dir, warehouse
):
    result_df = ingest_train_and_serve(spark, shop_dir, warehouse.folder.path)
    assert result_df.schema.simpleString() == (
        "struct<message_id:bigint,tax:double,shipping:double,value:double,training_rows:bigint,"
        "accuracy:double,served_by:string,anomaly:boolean>"
    )
    scores_pdf = result_df.toPandas()
    training_data, scoring_data = (
        run_sql(shop_dir, expected_sql()[name])
        for name in ("ingest_and_score_clusters", "stream_score_by_model_version")
    )
    assert sorted(scores_pdf.message_id) == sorted(
        scoring_data["message_id"].to_pylist()
    )
    assert (set(scores_pdf.training_rows), set(scores_pdf.served_by)) == (
        {training_data.num_rows},
        {"tree"},
    )
    assert scores_pdf.accuracy.min() >= 0.98

    centroids = Service(warehouse).registries["clusters"].current().centroids
    offsets = scores_pdf[list(FEATURES)].to_numpy()[:, None] - [
        centroid.position for centroid in centroids
    ]
    assert (
        np.mean(((offsets**2).sum(axis=2).argmin(axis=1) == 0) == scores_pdf.anomaly)
        >= 0.98
    )


def test_scoring_waits_for_model_and_skips_unevaluated_tree(spark, data, warehouse):
    def run_job():
        return ingest_train_and_serve(spark, data.path, warehouse.folder.path)

    train_ids_df = spark.range(20).toDF("message_id").where(~is_held_out())
    normal_id, anomaly_id = (row.message_id for row in train_ids_df.take(2))
    topic_messages = messages(
        [purchase(20.0), purchase(900.0), purchase(None), event(), "{"]
    )
    data.add(
        push_envelopes=make_purchase_deliveries([10.0], normal_id) * 2,
        topic_messages=topic_messages + topic_messages[:1],
    )
    assert run_job().count() == 0

    data.add(
        push_envelopes=make_purchase_deliveries([1e3], anomaly_id)
        + deliveries(["{}"], 99)
    )
    scores_df = run_job()
    assert collect_anomaly_flags(scores_df) == [(1, 3, "clusters", False)] * 2 + [
        (2, 3, "clusters", True)
    ]
    assert scores_df.where("accuracy IS NOT NULL").isEmpty()
    assert [
        row.reject_reason for row in warehouse.serving_rejects.read().collect()
    ] == ["bad_json"]
    assert warehouse.rejected_deliveries.read().count() == 1


def test_rows_are_written_exactly_once_across_crashes(
    spark, data, work_dir, warehouse, crashes
):
    def run_job():
        return ingest_train_and_serve(spark, data.path, work_dir)

    data.add(
        push_envelopes=make_purchase_deliveries([10.0] * 80 + [1e3] * 20),
        topic_messages=messages([purchase(10.0), purchase(1e3)]),
    )
    assert crashes.run(work_dir, 1, run_job) and crashes.run(work_dir, 1, run_job)
    expected = [(1, 100, "tree", False), (2, 100, "tree", True)]
    assert collect_anomaly_flags(run_job()) == expected
    release = Service(warehouse).current()

    data.add(
        push_envelopes=deliveries([envelope(event())], 500),
        topic_messages=messages([purchase(1e3), "{"], 3),
    )
    crashed_runs = itertools.takewhile(
        bool, (crashes.run(work_dir, 1, run_job) for _ in range(10))
    )
    assert 3 <= sum(crashed_runs) <= 5
    assert collect_anomaly_flags(warehouse.served_scores.read()) == [
        *expected,
        (3, 100, "tree", True),
    ]
    assert warehouse.pushed_events.read().count() == 101
    assert warehouse.serving_rejects.read().count() == 1
    assert Service(warehouse).current() == release


def test_running_streams_use_latest_published_release(spark, data, warehouse):
    def add_and_process(**tables: list[dict]) -> None:
        data.add(**tables)
        for query in queries:
            query.processAllAvailable()

    queries = [
        start_push_ingestion(
            read_stream(spark, data.path, "push_envelopes"),
            warehouse,
            FAST_TRIGGER_OPTIONS,
        ),
        start_serving(
            read_stream(spark, data.path, "topic_messages"),
            warehouse,
            FAST_TRIGGER_OPTIONS,
        ),
    ]
    try:
        add_and_process(topic_messages=messages([purchase(1e3)], 1))
        add_and_process(
            push_envelopes=make_purchase_deliveries([10.0] * 80 + [1e3] * 20)
        )
        first_release = train_for_service(warehouse.pushed_events, warehouse)
        add_and_process(
            push_envelopes=make_purchase_deliveries([1e6] * 10, 500),
            topic_messages=messages([purchase(1e3)], 2),
        )
        train_for_service(warehouse.pushed_events, warehouse, min_accuracy=1.1)
        add_and_process(topic_messages=messages([purchase(1e3)], 3))
        Service(warehouse).publish(first_release)
        add_and_process(topic_messages=messages([purchase(1e3)], 4))
    finally:
        for query in queries:
            query.stop()
    assert collect_anomaly_flags(warehouse.served_scores.read()) == [
        (1, 100, "tree", True),
        (2, 100, "tree", True),
        (3, 110, "clusters", False),
        (4, 100, "tree", True),
    ]
    with pytest.raises(ValueError, match="no version 9"):
        Service(warehouse).publish(first_release._replace(model_version=9))


def test_train_test_split_keeps_duplicate_messages_together(spark, data):
    unique_events = stored(purchase(1e3 if i % 10 == 0 else 10.0) for i in range(2000))
    data.add(click_events=unique_events + unique_events[:1] * 999)
    (metrics,) = train_detectors_end_to_end(spark, data.path).collect()
    holdout_rows = (
        spark.range(1, 2001).toDF("message_id").where(is_held_out()).collect()
    )
    assert metrics.test_rows == sum(
        1000 if row.message_id == 1 else 1 for row in holdout_rows
    )
    assert abs(len(holdout_rows) - 500) <= (3 * 2000) ** 0.5
    assert (metrics.purchases, metrics.accuracy) == (2999, 1.0)
