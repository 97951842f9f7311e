"""Cluster models and nearest-centroid assignment for purchases.

Models are small enough to embed in the query plan as literals, so assignment is a simple
projection. It needs no join or shuffle and works on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    timestamp_micros,
    try_element_at,
    unix_micros,
)
from pyspark.sql.types import ArrayType

from shoptrail.schemas import BIGINT, CENTROID, FEATURE_VALUES, FEATURES, record
from shoptrail.session import typed_literal
from shoptrail.sources.files import Folder

ANOMALOUS_CENTROID = 1
MAX_DEPLOYED_CENTROIDS = 100_000
# Values up to this magnitude can be squared and summed over any table without overflow.
MAX_SAFE_MAGNITUDE = 1e140

_MODEL_SCHEMA = record(key=BIGINT, centroids=ArrayType(CENTROID), scale=FEATURE_VALUES)


class Centroid(NamedTuple):
    """A cluster's number and center, in unscaled feature units."""

    centroid_no: int
    tax: float
    shipping: float
    value: float

    @property
    def position(self) -> tuple[float, ...]:
        """The centroid's coordinates, excluding `centroid_no`."""
        return self[1:]


@dataclass(frozen=True)
class ClusterModel:
    """Centroids sorted by number, and the per-feature scale factors used to compute distances."""

    centroids: tuple[Centroid, ...] = ()
    scale: tuple[float, ...] = (1.0, 1.0, 1.0)

    def assign(self, purchases: DataFrame) -> DataFrame:
        """Add the nearest `centroid_no` (lowest on ties) and the `squared_distance` to it."""
        model = typed_literal(_as_literal(self, 0), _MODEL_SCHEMA)
        return _with_nearest_centroid(purchases, model, [self]).drop("model_key")

    def score(self, purchases: DataFrame, output: str = "anomaly") -> DataFrame:
        """Flag purchases that are assigned to the anomalous centroid."""
        return self.assign(purchases).select(
            *purchases.columns, is_anomalous().alias(output)
        )

    def save(self, folder: Folder) -> None:
        """Save the numbered centroids and scale factors to a folder."""
        centroids = [centroid._asdict() for centroid in self.centroids]
        folder.write_json(
            "clusters.json", {"centroids": centroids, "scale": self.scale}
        )

    @classmethod
    def load(cls, folder: Folder) -> "ClusterModel":
        """Load a model written by `save`."""
        saved = folder.read_json("clusters.json")
        return cls(
            tuple(Centroid(**entry) for entry in saved["centroids"]),
            tuple(saved["scale"]),
        )


def is_anomalous() -> Column:
    """Return a predicate that is true for purchases assigned to the anomalous centroid."""
    return col("centroid_no") == ANOMALOUS_CENTROID


def assign_to_each(purchases: DataFrame, models: dict[int, ClusterModel]) -> DataFrame:
    """Assign purchases to clusters with every model in one pass, identified by `model_key`."""
    return _with_nearest_centroid(
        purchases, explode(_as_literals(models)), list(models.values())
    )


@dataclass(frozen=True)
class Deployments:
    """Deployed cluster models, keyed by deployment time in Unix microseconds."""

    models: dict[int, ClusterModel]

    @classmethod
    def load(cls, centroids: DataFrame) -> "Deployments":
        """Load a table of `deployed_at`, `centroid_no` and features, enforcing a size limit."""
        keyed = centroids.select(unix_micros("deployed_at"), *CENTROID.names)
        rows = keyed.take(MAX_DEPLOYED_CENTROIDS + 1)
        if len(rows) > MAX_DEPLOYED_CENTROIDS:
            raise ValueError(
                f"over {MAX_DEPLOYED_CENTROIDS} centroids; pass fewer model versions"
            )
        return cls(
            {
                deployed_at: ClusterModel(
                    tuple(Centroid(*row[1:]) for row in model_rows)
                )
                for deployed_at, model_rows in groupby(
                    sorted(set(rows)), key=lambda row: row[0]
                )
            }
        )

    @classmethod
    def load_latest(cls, centroids: DataFrame) -> "Deployments":
        """Load only the latest model, regardless of the number of earlier deployments."""
        latest = centroids.agg(F.max("deployed_at")).scalar()
        return cls.load(centroids.filter(col("deployed_at") == latest))

    @property
    def latest_key(self) -> int | None:
        """The deployment time of the latest model."""
        return max(self.models, default=None)

    @property
    def latest(self) -> ClusterModel:
        """The latest model or, if none is deployed, an empty model that assigns null."""
        return self.models.get(self.latest_key, ClusterModel())

    def assign_to_each(self, purchases: DataFrame) -> DataFrame:
        """Assign purchases to clusters with every model, identified by `deployed_at`."""
        return _with_deployed_at(assign_to_each(purchases, self.models))

    def assign_as_of(self, purchases: DataFrame, time: str) -> DataFrame:
        """Assign each purchase using the model active at its `time`, or null if there was none."""
        micros = unix_micros(time)
        deployed = F.filter(
            _as_literals(self.models), lambda model: model["key"] <= micros
        )
        active_model = try_element_at(deployed, lit(-1))
        return _with_deployed_at(
            _with_nearest_centroid(purchases, active_model, list(self.models.values()))
        )


def _with_deployed_at(assigned: DataFrame) -> DataFrame:
    return assigned.withColumn("deployed_at", timestamp_micros("model_key")).drop(
        "model_key"
    )


def _as_literal(model: ClusterModel, key: int) -> dict:
    centroids = [centroid._asdict() for centroid in model.centroids]
    return {
        "key": key,
        "centroids": centroids,
        "scale": dict(zip(FEATURES, model.scale)),
    }


def _as_literals(models: dict[int, ClusterModel]) -> Column:
    return typed_literal(
        [_as_literal(models[key], key) for key in sorted(models)],
        ArrayType(_MODEL_SCHEMA),
    )


def _with_nearest_centroid(
    purchases: DataFrame, model: Column, candidates: Sequence[ClusterModel]
) -> DataFrame:
    """Assign each row using its own `model`. Smaller models are padded with null distances."""
    indices = range(max([1, *(len(candidate.centroids) for candidate in candidates)]))
    # Rescale rows that would overflow when squared, so that their distances remain comparable.
    magnitudes = ", ".join(f"abs({name} * _model.scale.{name})" for name in FEATURES)
    unit_expr = (
        f"if(greatest({magnitudes}) > {MAX_SAFE_MAGNITUDE}, {2.0**520}, 1d) AS _unit"
    )
    distances = {
        f"_distance{i}": " + ".join(
            f"pow(({name} - get(_model.centroids, {i}).{name}) "
            f"* _model.scale.{name} / _unit, 2)"
            for name in FEATURES
        )
        for i in indices
    }
    min_distance = f"least({', '.join(distances)}, NULL)"
    when_clauses = " ".join(
        f"WHEN _distance{i} THEN get(_model.centroids, {i}).centroid_no"
        for i in indices
    )
    return (
        purchases.withColumn("_model", model)
        .selectExpr("*", unit_expr)
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in distances.items()))
        .selectExpr(
            f"* EXCEPT (_model, _unit, {', '.join(distances)})",
            f"{min_distance} * _unit * _unit AS squared_distance",
            "_model.key AS model_key",
            f"CASE {min_distance} {when_clauses} END AS centroid_no",
        )
    )
