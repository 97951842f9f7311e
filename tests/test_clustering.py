"""Test cluster models against exhaustive search and multi-restart k-means in NumPy."""

import itertools
from datetime import date, timedelta

import numpy as np
import pytest

from shoptrail.models.centroids import Deployments
from shoptrail.models.kmeans import fit_clusters
from shoptrail.models.registry import CLUSTERS, ModelRegistry
from shoptrail.operators.events import usable_purchases
from shoptrail.plans.scoring import jobs as scoring
from shoptrail.plans.training import jobs as training
from shoptrail.schemas import FEATURE_VALUES, FEATURES
from shoptrail.sources.inputs import read_table
from shoptrail.streaming.detection import ONLINE_CLUSTER_MODEL
from tests.builders import START, at, make_df, messages, model, purchase, stored
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def points(spark, shop_dir) -> np.ndarray:
    return np.array(
        usable_purchases(read_table(spark, shop_dir, "click_events")).collect()
    )


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def lloyd(
    points: np.ndarray, centers: np.ndarray, iterations: int
) -> tuple[np.ndarray, ...]:
    """Run Lloyd's algorithm and return the centers and cluster sizes from the last iteration."""
    for _ in range(iterations):
        nearest = squared_distances(points, centers).argmin(axis=1)
        groups = [points[nearest == index] for index in range(len(centers))]
        centers = np.array(
            [g.mean(axis=0) if len(g) else c for g, c in zip(groups, centers)]
        )
    return centers, np.array([len(group) for group in groups])


def min_kmeans_cost(points: np.ndarray, k: int, restarts: int = 60) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            weights = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append(
            squared_distances(points, lloyd(points, centers, 15)[0]).min(axis=1).sum()
        )
    return min(costs)


def centers_of(rows) -> np.ndarray:
    return np.array([[row[name] for name in FEATURES] for row in rows])


@pytest.mark.parametrize(
    "job", [training.train_cluster_detector, training.fit_scaled_clusters]
)
def test_two_clusters_converge_near_min_cost_and_are_numbered_by_size(
    spark, shop_dir, points, job
):
    rows = sorted(job(spark, shop_dir).collect())
    scale = points.std(axis=0, ddof=1) if job is training.fit_scaled_clusters else 1
    scaled = points / scale
    centers = centers_of(rows) / scale
    means, sizes = lloyd(scaled, centers, 1)
    cost = sum(row.cost for row in rows)

    assert [(row.centroid_no, row.purchases) for row in rows] == [
        (1, min(sizes)),
        (2, max(sizes)),
    ]
    assert {row.training_rows for row in rows} == {len(points)}
    assert centers == pytest.approx(means, rel=1e-9)
    assert cost == pytest.approx(squared_distances(scaled, centers).min(axis=1).sum())
    assert cost <= 1.01 * min_kmeans_cost(scaled, 2)


def test_cost_decreases_with_k_and_stays_near_minimum(spark, shop_dir, points):
    rows = sorted(training.choose_cluster_count(spark, shop_dir).collect())
    costs = []
    for k in range(2, 7):
        model_rows = [row for row in rows if row.k == k]
        sizes = lloyd(points, centers_of(model_rows), 1)[1]
        costs.append(
            squared_distances(points, centers_of(model_rows)).min(axis=1).sum()
        )
        assert [row.centroid_no for row in model_rows] == list(range(1, k + 1))
        assert [row.purchases for row in model_rows] == list(sizes) == sorted(sizes)
        assert [row.total_cost for row in model_rows] == pytest.approx([costs[-1]] * k)
        assert costs[-1] <= 1.1 * min_kmeans_cost(points, k)
    assert costs == sorted(costs, reverse=True)


def test_clustering_is_optimal_with_outliers_across_magnitudes(spark):
    values = np.array([1, 2, 4, 1e3, 1e6, 1e9, 1e12, 1e15])
    weights = np.array([500] * 3 + [1] * 5)
    rows = [
        {"tax": 1.0, "shipping": 2.0, "value": value}
        for value in values.repeat(weights)
    ]
    fits = fit_clusters(make_df(spark, rows, FEATURE_VALUES), [2, 4, 7, 8, 9])

    def cost(split_indices: tuple[int, ...]) -> float:
        groups = zip(np.split(values, split_indices), np.split(weights, split_indices))
        return sum(w @ (v - np.average(v, weights=w)) ** 2 for v, w in groups)

    assert list(fits) == [2, 4, 7, 8]
    for k, fit in fits.items():
        assert fit.cost == pytest.approx(
            min(map(cost, itertools.combinations(range(1, 8), k - 1)))
        )


@pytest.mark.parametrize("rows, partitions", [(1, 1), (2, 1), (7, 3)])
def test_clustering_handles_partitions_with_one_or_two_rows(spark, rows, partitions):
    ids_df = spark.range(rows, numPartitions=partitions)
    fits = fit_clusters(
        ids_df.selectExpr("1d AS tax", "2d AS shipping", "id + 1d AS value")
    )
    assert [sum(fit.sizes.values()) for fit in fits.values()] == (
        [rows] if rows > 1 else []
    )


def test_identical_purchases_produce_no_model_and_size_tie_flags_higher_value(
    spark, data, work_dir, warehouse
):
    registry = ModelRegistry(warehouse, CLUSTERS)
    data.add(click_events=stored([purchase(0.1)] * 3))
    assert training.train_cluster_detector(spark, data.path, work_dir).isEmpty()
    assert registry.current() is None

    data.add(click_events=stored([purchase(1e6)] * 3, first_id=4))
    jobs = [training.train_cluster_detector, training.fit_scaled_clusters]
    for version, job in enumerate(jobs, 1):
        rows = sorted(job(spark, data.path, work_dir).collect())
        assert centers_of(rows) == pytest.approx(np.array([[1, 2, 1e6], [1, 2, 0.1]]))
        assert registry.current_version() == version
    assert registry.current().scale[:2] == (0, 0)


def test_refine_centroids_matches_lloyds_algorithm_for_each_deployed_model(
    spark, shop_dir, points
):
    deployments = Deployments.load(read_table(spark, shop_dir, "deployed_centroids"))
    rows = iter(sorted(training.refine_centroids(spark, shop_dir).collect()))
    for _, deployed in sorted(deployments.models.items()):
        model_rows = list(itertools.islice(rows, len(deployed.centroids)))
        centers, sizes = lloyd(
            points, np.array([c.position for c in deployed.centroids]), 20
        )
        assert centers_of(model_rows) == pytest.approx(centers, rel=1e-9)
        assert [row.purchases for row in model_rows] == list(sizes)


def test_refine_centroids_respects_iteration_limit_and_leaves_empty_cluster_unchanged(
    spark, data
):
    values = np.arange(100.0)
    data.add(
        click_events=stored(map(purchase, values)),
        deployed_centroids=model(START, 0, 1, 1e9),
    )
    rows = sorted(training.refine_centroids(spark, data.path, iterations=3).collect())
    centers, sizes = lloyd(values[:, None], np.array([[0], [1], [1e9]]), 3)
    assert [row.value for row in rows] == pytest.approx(centers[:, 0])
    assert [row.purchases for row in rows] == list(sizes)


def test_streaming_centroid_updates_are_independent_of_batching_and_arrival_order(
    spark, data, work_dir, warehouse, crashes
):
    batches = [
        [(0, 400.0), (0, 520.0), (1, 480.0)],
        [(1, 497.0), (1, 90_000.0), (4, 600.0)],
        [(0, -70_000.0), (2, 450.0), (5, 20.0)],
    ]
    data.add(deployed_centroids=model(START, 1000.0, 0.0))

    def run_job():
        return scoring.stream_centroid_updates(spark, data.path, work_dir)

    ids = itertools.count()
    for batch in batches:
        rows = [
            messages([purchase(value)], next(ids), at(days=day))[0]
            for day, value in batch
        ]
        data.add(topic_messages=rows * 2)
        assert batch is batches[0] or crashes.run(work_dir, 1, run_job)
        actual_df = run_job()

    centers = np.array([1000.0, 0.0])
    weights = np.array([100.0, 100.0])
    expected = []
    for day, group in itertools.groupby(
        sorted(sum(batches, [])), key=lambda event: event[0]
    ):
        values = np.array([value for _, value in group])
        nearest = squared_distances(values[:, None], centers[:, None]).argmin(axis=1)
        counts = np.bincount(nearest, minlength=2)
        sums = np.bincount(nearest, values, minlength=2)
        centers = (0.9 * weights * centers + sums) / (0.9 * weights + counts)
        weights = 0.9 * weights + counts
        for i, row in enumerate(
            zip(counts.tolist(), weights.tolist(), centers.tolist()), 1
        ):
            publish_date = date(2024, 3, 9) + timedelta(days=day)
            expected.append(
                dict(
                    zip(
                        actual_df.columns, (publish_date, i, *row[:2], 1.0, 2.0, row[2])
                    )
                )
            )
    assert_same_rows(actual_df, expected)
    current = ModelRegistry(warehouse, ONLINE_CLUSTER_MODEL).current()
    assert [centroid.value for centroid in current.centroids] == pytest.approx(centers)
