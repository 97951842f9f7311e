"""Test classifiers against held-out labels and an exact NumPy reference decision tree."""

import json
import math

import numpy as np
import pytest

from shoptrail.models.centroids import Deployments
from shoptrail.models.classifiers import (
    Classifier,
    decision_tree,
    assign_fold,
    select_valid_examples,
)
from shoptrail.models.evaluation import evaluate_detector
from shoptrail.models.registry import CLUSTERS, TREE, ModelRegistry
from shoptrail.models.training import train_tree
from shoptrail.plans.scoring import jobs as scoring
from shoptrail.plans.training import jobs as training
from shoptrail.schemas import FEATURES, LABELED_PURCHASE
from shoptrail.sources.inputs import read_table
from shoptrail.sources.warehouse import Warehouse
from tests.builders import START, make_df, model


def fit_reference_tree(features: np.ndarray, labels: np.ndarray):
    """Fit an unpruned Gini tree by exhaustive split search and return its predict function."""
    best_split = None
    for column in range(features.shape[1] if 0 < labels.sum() < len(labels) else 0):
        order = np.argsort(features[:, column])
        values = features[order, column]
        left_pos = np.cumsum(labels[order])[:-1]
        n_left = np.arange(1, len(labels))
        n_right = len(labels) - n_left
        right_pos = labels.sum() - left_pos
        impurity = left_pos * (1 - left_pos / n_left) + right_pos * (
            1 - right_pos / n_right
        )
        impurity[values[:-1] == values[1:]] = np.inf
        split = impurity.argmin()
        if impurity[split] < (best_split[0] if best_split else np.inf):
            best_split = (
                impurity[split],
                column,
                (values[split] + values[split + 1]) / 2,
            )
    if best_split is None:
        return lambda point: labels.mean() > 0.5
    _, column, threshold = best_split
    left_mask = features[:, column] <= threshold
    left, right = (
        fit_reference_tree(features[mask], labels[mask])
        for mask in (left_mask, ~left_mask)
    )
    return lambda point: left(point) if point[column] <= threshold else right(point)


def is_near_a_quarter(flags) -> bool:
    return abs(np.mean(flags) - 0.25) <= 4 * math.sqrt(0.25 * 0.75 / len(flags))


def make_labeled_rows(values, is_anomaly) -> list[dict]:
    return [
        {
            "message_id": i,
            "anomaly": is_anomaly(value),
            "tax": 1.0,
            "shipping": 2.0,
            "value": value,
        }
        for i, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def examples(spark, shop_dir):
    return select_valid_examples(read_table(spark, shop_dir, "labeled_purchases"))


@pytest.fixture(scope="module")
def agreement(examples):
    """Return a function computing the agreement rate with a reference tree fit on all examples."""
    train_data = np.array(examples.select(*FEATURES, "anomaly").collect())
    predict = fit_reference_tree(train_data[:, :3], train_data[:, 3])
    return lambda rows, prediction_col: np.mean(
        [
            row[prediction_col] == predict([row[name] for name in FEATURES])
            for row in rows
        ]
    )


@pytest.fixture(scope="module")
def served_dir(tmp_path_factory) -> str:
    """Return a shared warehouse path. The first scoring job trains the tree; the rest load it."""
    return str(tmp_path_factory.mktemp("served"))


def test_split_holds_out_uniform_25_percent_independent_of_other_rows(
    spark, shop_dir, data
):
    rows = training.split_train_test(spark, shop_dir).collect()
    distinct = sorted(
        {(row.message_id, row.anomaly, row.side == "test") for row in rows}
    )
    ids, labels, is_test = map(np.array, zip(*distinct))
    assert len(rows) == read_table(spark, shop_dir, "labeled_purchases").count()
    assert len(set(ids)) == len(ids)
    for subset in (
        is_test,
        is_test[labels],
        is_test[~labels],
        *np.array_split(is_test, 2),
    ):
        assert is_near_a_quarter(subset)

    data.add(labeled_purchases=[row.asDict() for row in rows[::-7]])
    assert set(training.split_train_test(spark, data.path).collect()) == set(rows[::-7])


def test_saved_tree_halves_majority_baseline_errors(spark, shop_dir, examples):
    rows = training.train_tree_detector(spark, shop_dir).collect()
    test_rows = [row for row in rows if row.is_test]
    errors = sum(row.predicted != row.anomaly for row in test_rows)
    assert len(rows) == examples.count()
    assert is_near_a_quarter([row.is_test for row in rows])
    assert 0 < errors <= sum(row.anomaly for row in test_rows) / 2
    assert list({row.accuracy for row in rows}) == [
        pytest.approx(1 - errors / len(test_rows))
    ]


def test_overfit_tree_is_saved_but_not_published(spark, warehouse):
    rng = np.random.default_rng(0)
    noise = make_labeled_rows(np.arange(200.0), lambda value: bool(rng.integers(2)))
    registry = ModelRegistry(warehouse, TREE)
    version = train_tree(
        make_df(spark, noise, LABELED_PURCHASE), registry, min_accuracy=0.95
    )
    assert registry.notes(version)["accuracy"] < 0.75
    assert (registry.versions(), registry.current_version()) == ([1], None)


def test_end_to_end_run_clusters_labels_trains_and_publishes(
    spark, shop_dir, work_dir, warehouse
):
    (run,) = training.train_detectors_end_to_end(spark, shop_dir, work_dir).collect()
    rows = warehouse.labeled_purchases("version_1").read().collect()
    anomaly_values = [row.value for row in rows if row.anomaly]
    assert (run.purchases, run.anomalies) == (len(rows), len(anomaly_values))
    assert run.anomaly_mean == pytest.approx(np.mean(anomaly_values))
    assert min(anomaly_values) > max(row.value for row in rows if not row.anomaly)
    assert run.train_rows + run.test_rows == run.purchases
    assert 0.19 <= run.test_rows / run.purchases <= 0.31
    assert run.accuracy >= 0.98 and run.published
    assert [
        ModelRegistry(warehouse, name).current_version() for name in (CLUSTERS, TREE)
    ] == [1, 1]


def test_cross_validation_matches_independent_fit_per_depth(spark, shop_dir, examples):
    rows = training.tune_tree_depth(spark, shop_dir).collect()
    is_test = assign_fold(4) == 2
    for row in (row for row in rows if row.fold == 2):
        tree = Classifier.fit(examples.filter(~is_test), decision_tree(row.max_depth))
        metrics = evaluate_detector(tree, examples.filter(is_test))
        assert row.correct == metrics.true_pos + metrics.true_neg

    example_count = examples.count()
    anomaly_count = examples.filter("anomaly").count()
    best = min(rows, key=lambda row: (-row.depth_accuracy, row.max_depth))
    chosen = [row for row in rows if row.chosen]
    assert len(rows) == 20
    assert [row.max_depth for row in chosen] == [best.max_depth] * 4
    assert sum(row.test_rows for row in chosen) == best.usable_rows == example_count
    assert best.depth_accuracy == sum(row.correct for row in chosen) / example_count
    assert (1 - best.depth_accuracy) * example_count <= anomaly_count / 2


def test_compared_classifiers_share_test_set_and_meet_majority_baseline(
    spark, shop_dir
):
    rows = training.compare_classifiers(spark, shop_dir).collect()
    ((positives, negatives),) = {
        (r.true_pos + r.false_neg, r.true_neg + r.false_pos) for r in rows
    }
    assert len({row.model for row in rows}) == 4
    for row in rows:
        errors = row.false_pos + row.false_neg
        assert errors <= (
            positives if row.model == "logistic_regression" else positives / 2
        )
        assert row.accuracy == pytest.approx(1 - errors / (positives + negatives))


def test_promotion_gate_promotes_tree_with_higher_accuracy_on_latest_25_percent(
    spark, shop_dir, work_dir, warehouse, examples
):
    (decision,) = training.promotion_gate(spark, shop_dir, work_dir).collect()
    test_df = examples.orderBy("message_id", ascending=False).limit(
        math.ceil(examples.count() / 4)
    )
    registry = ModelRegistry(warehouse, TREE)
    deployed = Deployments.load(
        read_table(spark, shop_dir, "deployed_centroids")
    ).latest
    assert (
        decision.test_rows == test_df.count() == examples.count() - decision.train_rows
    )
    assert decision.current_accuracy == evaluate_detector(deployed, test_df).accuracy
    assert (
        decision.candidate_accuracy
        == evaluate_detector(registry.load(1), test_df).accuracy
    )
    assert decision.promoted and registry.current_version() == 1
    assert warehouse.promotion_decisions.read().collect() == [decision]


def test_promotion_gate_keeps_current_model_on_accuracy_tie(
    spark, data, work_dir, warehouse
):
    data.add(
        labeled_purchases=make_labeled_rows(
            [5.0, 1e6] * 10 + [5.0], lambda value: value > 10
        ),
        deployed_centroids=model(START, 1e6, 5.0),
    )
    decisions = training.promotion_gate(spark, data.path, work_dir).collect()
    assert decisions == [(15, 6, 1.0, 1.0, False)]
    assert ModelRegistry(warehouse, TREE).versions() == []


def test_pushed_purchase_predictions_match_reference_tree(
    spark, shop_dir, served_dir, agreement
):
    rows = scoring.ingest_and_score_tree(spark, shop_dir, served_dir).collect()
    events_df = (
        Warehouse(spark, served_dir).pushed_events.read().filter("event = 'purchase'")
    )
    valid_df = events_df.select("delivery_id", "ecommerce.purchase.*").dropna(
        subset=list(FEATURES)
    )
    assert sorted(row.delivery_id for row in rows) == sorted(
        row[0] for row in valid_df.collect()
    )
    assert agreement(rows, "anomaly") >= 0.97


def test_prediction_responses_match_reference_tree(
    spark, shop_dir, served_dir, agreement
):
    rows = sorted(
        scoring.answer_prediction_requests(spark, shop_dir, served_dir).collect()
    )
    assert all((row.anomaly is None) == (row.status != "ok") for row in rows)
    assert agreement([row for row in rows if row.status == "ok"], "anomaly") >= 0.97

    responses = Warehouse(spark, served_dir).prediction_responses.read().collect()
    assert len(responses) == read_table(spark, shop_dir, "prediction_requests").count()
    for response in (response for response in responses if response.body):
        predictions = [
            row.anomaly for row in rows if row.request_id == response.request_id
        ]
        assert json.loads(response.body) == {"predictions": predictions}


def test_history_is_scored_by_both_detectors(spark, shop_dir, served_dir, agreement):
    rows = scoring.score_history_with_both_detectors(
        spark, shop_dir, served_dir
    ).collect()
    cluster_labels_df = training.label_purchase_history(spark, shop_dir, served_dir)
    predictions = sorted((row.message_id, row.cluster_anomaly) for row in rows)
    assert predictions == sorted(
        set(cluster_labels_df.select("message_id", "anomaly").collect())
    )
    assert agreement(rows, "tree_anomaly") >= 0.97
    assert all(row.agree == (row.tree_anomaly == row.cluster_anomaly) for row in rows)
    with pytest.raises(FileExistsError):
        training.label_purchase_history(spark, shop_dir, served_dir)


def test_learns_single_anomaly_under_extreme_class_imbalance(spark):
    # The anomaly's feature values are each common, so they survive binning; only the mix is rare.
    df = spark.range(2_500_000).selectExpr(
        "double(id % 3 = 1 OR id = 0) AS tax",
        "double(id % 3 = 2 OR id = 0) AS shipping",
        "10d AS value",
        "id = 0 AS anomaly",
    )
    assert Classifier.fit(df).score(df.filter("anomaly"), "predicted").first().predicted
