"""K-means clustering of purchase features.

Purchase values are heavy-tailed, so a single k-means run often converges to a poor local optimum,
and restarts on the full dataset are expensive. MLlib therefore first reduces the purchases to a few
dozen microclusters. Restarts on their weighted centers select the initial centroids, which Lloyd's
algorithm then refines on the full dataset, sharing each pass across all requested values of k.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, desc, expr, greatest

from shoptrail.models.centroids import (
    MAX_SAFE_MAGNITUDE,
    Centroid,
    ClusterModel,
    assign_to_each,
)
from shoptrail.schemas import FEATURES
from shoptrail.session import cached

_MICROCLUSTERS_PER_CLUSTER = 8
_MIN_MICROCLUSTERS = 32
_RESTARTS = 40
_SEEDING_ITERATIONS = 100


class FitResult(NamedTuple):
    """A model, its cluster sizes and cost, and the updated model after one Lloyd iteration."""

    model: ClusterModel
    sizes: dict[int, int]
    cost: float
    moved: ClusterModel

    def is_settled(self, tolerance: float) -> bool:
        """Check convergence: whether the update's relative cost decrease is at most `tolerance`."""
        shifts = [
            (self.sizes[old.centroid_no], (after - before) * factor)
            for old, new in zip(self.model.centroids, self.moved.centroids)
            for before, after, factor in zip(
                old.position, new.position, self.model.scale
            )
            # Ignore floating-point noise from summing the same rows in a different order.
            if not math.isclose(before, after, rel_tol=1e-13)
        ]
        cost_decrease = sum(size * shift * shift for size, shift in shifts)
        return cost_decrease == 0 or cost_decrease <= tolerance * self.cost


def evaluate_models(
    purchases: DataFrame, models: dict[int, ClusterModel]
) -> dict[int, FitResult]:
    """Evaluate all models in one pass over the purchases. Empty clusters keep their centroids."""
    cluster_stats = (
        assign_to_each(purchases.select(*FEATURES), models)
        .groupBy("model_key", "centroid_no")
        .agg(
            expr("count(*) AS size"),
            expr("sum(squared_distance) AS cost"),
            expr(f"array({', '.join(f'avg({name})' for name in FEATURES)}) AS mean"),
        )
        .collect()
    )
    fits = {}
    for key, model in models.items():
        stats = {row.centroid_no: row for row in cluster_stats if row.model_key == key}
        updated_centroids = tuple(
            (
                Centroid(old.centroid_no, *stats[old.centroid_no].mean)
                if old.centroid_no in stats
                else old
            )
            for old in model.centroids
        )
        sizes = {no: stats[no].size if no in stats else 0 for no, *_ in model.centroids}
        cost = sum(row.cost for row in stats.values())
        fits[key] = FitResult(
            model, sizes, cost, replace(model, centroids=updated_centroids)
        )
    return fits


def run_lloyd(
    purchases: DataFrame,
    models: dict[int, ClusterModel],
    max_iterations: int | None = None,
    tolerance: float = 0.0,
) -> dict[int, FitResult]:
    """Run Lloyd's algorithm on each model until convergence and return the final fits.

    A model has converged when an iteration lowers its cost by at most `tolerance` times that cost.
    If set, `max_iterations` caps the number of iterations.
    """
    fits = {}
    with cached(purchases):
        for _ in itertools.islice(itertools.count(), max_iterations):
            if not models:
                break
            fits |= evaluate_models(purchases, models)
            models = {
                key: fit.moved
                for key, fit in fits.items()
                if not fit.is_settled(tolerance)
            }
    return fits


def fit_clusters(
    purchases: DataFrame,
    k_values: Sequence[int] = (2,),
    standardize: bool = False,
    tolerance: float = 1e-14,
    seed: int = 42,
) -> dict[int, FitResult]:
    """Fit one model for each k in `k_values` that does not exceed the number of distinct points.

    Centroids are numbered from 1 by ascending cluster size, with ties broken by descending value,
    so cluster 1 is always the smallest. With `standardize`, distances are measured in standard
    deviations of each feature. The cost never increases with k, and is infinite on double overflow.
    """
    with cached(purchases.select(*FEATURES)) as points:
        moments = (array(*map(moment, FEATURES)) for moment in (avg, F.stddev))
        max_abs_expr = F.max(greatest(*map(F.abs, FEATURES)))
        row_count, max_abs, mean, stddevs = points.agg(
            F.count("*"), max_abs_expr, *moments
        ).first()
        if row_count == 0:
            return {}
        if max_abs > MAX_SAFE_MAGNITUDE:
            # Dividing by a power of two loses no precision, so the clusters are unchanged.
            divisor = 2.0 ** math.frexp(max_abs / MAX_SAFE_MAGNITUDE)[1]
            scaled = points.select(
                *((col(name) / divisor).alias(name) for name in FEATURES)
            )
            fits = fit_clusters(scaled, k_values, standardize, tolerance, seed)
            return {
                k: _rescale_fit(fit, divisor, standardize) for k, fit in fits.items()
            }
        scale = ClusterModel().scale
        if standardize:
            scale = tuple(1 / stddev if stddev else 0.0 for stddev in stddevs)
        num_microclusters = max(
            _MIN_MICROCLUSTERS, _MICROCLUSTERS_PER_CLUSTER * max(k_values)
        )
        centers, weights = _build_microclusters(
            points, mean, scale, num_microclusters, seed
        )
        rng = np.random.default_rng(seed)
        initial_models = {
            k: _build_cluster_model(
                _select_initial_centroids(centers, weights, np.array(scale), k, rng),
                scale,
            )
            for k in sorted(k_values)
            if k <= len(centers)
        }
        fits = run_lloyd(points, initial_models, tolerance=tolerance)
        for previous_k, k in zip(initial_models, list(initial_models)[1:]):
            if fits[k].cost > fits[previous_k].cost:
                warm_start = _add_farthest_centroids(
                    points, fits[previous_k].model, k - previous_k
                )
                fits |= run_lloyd(points, {k: warm_start}, tolerance=tolerance)
    return {k: _renumber_centroids(fit) for k, fit in fits.items()}


def _build_cluster_model(
    positions: Sequence[Sequence[float]], scale: tuple[float, ...]
) -> ClusterModel:
    centroids = (
        Centroid(no, *map(float, position)) for no, position in enumerate(positions, 1)
    )
    return ClusterModel(tuple(centroids), scale)


def _rescale_fit(fit: FitResult, divisor: float, standardized: bool) -> FitResult:
    """Convert a fit on features divided by `divisor` back to the original units."""
    scale = tuple(
        factor / divisor if standardized else factor for factor in fit.model.scale
    )
    model, updated = (
        _build_cluster_model(
            [np.multiply(centroid.position, divisor) for centroid in scaled.centroids],
            scale,
        )
        for scaled in (fit.model, fit.moved)
    )
    return FitResult(
        model,
        fit.sizes,
        fit.cost if standardized else fit.cost * divisor * divisor,
        updated,
    )


def _renumber_centroids(fit: FitResult) -> FitResult:
    pairs = sorted(
        zip(fit.model.centroids, fit.moved.centroids),
        key=lambda pair: (fit.sizes[pair[0].centroid_no], -pair[0].value),
    )
    return FitResult(
        _build_cluster_model([old.position for old, _ in pairs], fit.model.scale),
        {no: fit.sizes[old.centroid_no] for no, (old, _) in enumerate(pairs, 1)},
        fit.cost,
        _build_cluster_model([new.position for _, new in pairs], fit.model.scale),
    )


def _build_microclusters(
    points: DataFrame,
    mean: Sequence[float],
    scale: tuple[float, ...],
    k: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return about `k` microcluster centers, in original units, and their row counts."""
    scaled = array(*(col(name) * factor for name, factor in zip(FEATURES, scale)))
    # The block solver, which MLlib would choose, fails on a partition of one or two rows.
    estimator = KMeans(k=k, initSteps=3, maxIter=2, seed=seed, solver="row")
    fitted = estimator.fit(points.select(array_to_vector(scaled).alias("features")))
    centers = np.array(fitted.clusterCenters()) / [factor or 1.0 for factor in scale]
    # Constant features scaled to zero cannot be recovered from the centers, so use their mean.
    centers = np.where(np.array(scale) > 0, centers, mean)
    if len(centers) == k:
        weights = np.array(fitted.summary.clusterSizes)
    else:
        # Either there are few distinct points, or outliers dominated MLlib's initial sampling.
        model = _add_farthest_centroids(points, _build_cluster_model(centers, scale), k)
        centers = np.array([centroid.position for centroid in model.centroids])
        weights = np.array(list(evaluate_models(points, {0: model})[0].sizes.values()))
    return centers[weights > 0], weights[weights > 0]


def _add_farthest_centroids(
    points: DataFrame, model: ClusterModel, count: int
) -> ClusterModel:
    """Add the `count` distinct points farthest from their nearest centroid as new centroids."""
    farthest = model.assign(points.distinct()).orderBy(
        desc("squared_distance"), *FEATURES
    )
    new_positions = farthest.select(*FEATURES).take(count)
    return _build_cluster_model(
        [*(centroid.position for centroid in model.centroids), *new_positions],
        model.scale,
    )


def _select_initial_centroids(
    centers: np.ndarray,
    weights: np.ndarray,
    scale: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run weighted k-means++ restarts on the microclusters and return the lowest-cost centroids."""

    def squared_distances(means: np.ndarray) -> np.ndarray:
        return (((centers[:, None] - means) * scale) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        means = centers[[rng.integers(len(centers))]]
        while len(means) < k:
            sample_weights = weights * squared_distances(means).min(axis=1)
            sampled_index = np.argmax(
                sample_weights / rng.exponential(size=len(sample_weights))
            )
            means = np.vstack([means, centers[sampled_index]])
        for _ in range(_SEEDING_ITERATIONS):
            membership = np.eye(k)[squared_distances(means).argmin(axis=1)].T * weights
            totals = membership.sum(axis=1, keepdims=True)
            new_means = np.where(
                totals > 0, membership @ centers / np.maximum(totals, 1), means
            )
            if np.array_equal(new_means, means):
                break
            means = new_means
        return means

    runs = (run_kmeans() for _ in range(_RESTARTS))
    return min(runs, key=lambda means: weights @ squared_distances(means).min(axis=1))
