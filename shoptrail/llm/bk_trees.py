"""Vectorized BK-trees over 64-bit fingerprints, built and searched in batches, level by level.

A child is keyed by its Hamming distance to its parent (Burkhard and Keller, 1973). By the triangle
inequality, a search only needs to follow edges whose key is within the radius of the query's
distance to the current node.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shoptrail.llm.arrays import spans, run_offsets

_EDGE_KEYS_PER_NODE = 65
_VISITS_PER_STEP = 1 << 18


class BKForest(NamedTuple):
    """BK-trees stored contiguously in flat arrays, each starting with its root.

    A node's edge is encoded as `65 * parent + distance`, where `parent` is the parent's index
    relative to the root. Roots use -1.
    """

    fingerprints: np.ndarray
    edges: np.ndarray
    sizes: np.ndarray


def build_forest(fingerprints: np.ndarray, sizes: np.ndarray) -> BKForest:
    """Build one BK-tree per contiguous run of fingerprints."""
    roots = np.repeat(run_offsets(sizes), sizes)
    edges = np.full(len(fingerprints), -1, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    parents = roots[pending]
    while len(pending):
        edge_keys = parents * _EDGE_KEYS_PER_NODE + _distances(
            fingerprints[pending], fingerprints[parents]
        )
        # The first node with each edge key becomes the child; the rest descend into its subtree.
        unique_keys, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = unique_keys - roots[children] * _EDGE_KEYS_PER_NODE
        parents = children[inverse]
        is_pending = pending != parents
        pending = pending[is_pending]
        parents = parents[is_pending]
    return BKForest(fingerprints, edges, sizes)


def search(
    forest: BKForest, queries: np.ndarray, tree_ids: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Search each query's tree for fingerprints within Hamming distance `radius`.

    Yields arrays of shape `(2, n)`, with queries in row 0 and their matches in row 1.
    """
    roots = run_offsets(forest.sizes)
    children = np.flatnonzero(forest.edges >= 0)
    edges = (forest.edges + np.repeat(roots, forest.sizes) * _EDGE_KEYS_PER_NODE)[
        children
    ]
    order = np.argsort(edges)
    children, edges = children[order], edges[order]

    stack = [(queries, roots[tree_ids])]
    while stack:
        query_batch, nodes = stack.pop()
        distances = _distances(query_batch, forest.fingerprints[nodes])
        is_match = distances <= radius
        yield np.stack([query_batch[is_match], forest.fingerprints[nodes[is_match]]])

        low = np.searchsorted(
            edges, nodes * _EDGE_KEYS_PER_NODE + np.maximum(distances - radius, 0)
        )
        high = np.searchsorted(
            edges,
            nodes * _EDGE_KEYS_PER_NODE
            + np.minimum(distances + radius + 1, _EDGE_KEYS_PER_NODE),
        )
        query_batch = np.repeat(query_batch, high - low)
        nodes = children[spans(low, high - low)]
        for start in range(0, len(nodes), _VISITS_PER_STEP):
            chunk = slice(start, start + _VISITS_PER_STEP)
            stack.append((query_batch[chunk], nodes[chunk]))


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
