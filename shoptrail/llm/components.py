"""Assign cluster IDs to near-duplicates using connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shoptrail.operators.identity import connected_components
from shoptrail.operators.skew import join_lookup

EDGE_SCHEMA = "high long, low long"

_EDGES_PER_TASK = 500_000


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Replace each node's `least_id` with `component_id`, the minimum within its component."""
    members_df = with_roots(nodes_df, edges_df)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return join_lookup(members_df, component_ids_df, ["root"]).drop("root", "least_id")


def with_roots(
    nodes_df: DataFrame, edges_df: DataFrame, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Add `root`, the minimum `node` in each component, given materialized `(high, low)` edges.

    Each task first contracts a bounded subset of the edges locally to reduce shuffle rounds.
    """
    num_partitions = max(1, math.ceil(edges_df.count() / links_per_task))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = np.empty((2, 0), np.int64)
        for batch in batches:
            if edges.shape[1] > links_per_task:
                yield to_edge_batch(edges)
                edges = edges[:, :0]
            edges = contract_to_stars(
                np.hstack([edges, [column.to_numpy() for column in batch.columns]])
            )
        yield to_edge_batch(edges)

    contracted_df = (
        edges_df.select("high", "low")
        .coalesce(num_partitions)
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )
    roots_df = connected_components(contracted_df).toDF("node", "root")
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a `(2, n)` edge array to a `(high, low)` record batch."""
    return pa.record_batch({"high": edges[0], "low": edges[1]})


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a `(2, n)` edge array into stars centered on each component's minimum node."""
    nodes, inverse = np.unique(edges, return_inverse=True)
    roots = nodes[label_components(len(nodes), *inverse.reshape(2, -1))]
    return np.stack([nodes, roots])[:, nodes != roots]


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `num_nodes - 1` with the minimum node in their connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels
