"""Test collision-counting LSH against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from shoptrail.llm.embedding_dedup import CollisionSearchConfig, embedding_groups
from tests.llm.corpus import min_component_ids, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("spread", [0.05, 0.16, 0.3], ids=["clique", "partly", "loose"])
def test_link_counts_and_groups_match_brute_force_with_skewed_clusters(spark, spread):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((150, 32))
    cluster_ids = np.append(rng.integers(150, size=400), np.zeros(200, int))
    vectors = centroids[cluster_ids] + spread * rng.standard_normal((600, 32))
    vectors = np.vstack([vectors, vectors[::10], 3 * vectors[::50]])
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = min_component_ids(ids, np.argwhere(adjacency))

    embeddings = make_embeddings_df(spark, zip(ids, vectors.tolist()))
    result = embedding_groups(
        embeddings, CollisionSearchConfig(recall=1 - 1e-7, cell_size=40)
    ).collect()
    expected = zip(
        ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids)
    )
    assert sorted(map(tuple, result)) == sorted(expected)


def test_finds_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((1000, 64)))
    orthogonal = rng.standard_normal((1000, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9 + 1e-9, 0.9 - 1e-9], [800, 200])[:, None]
    rotated = cosines * base + np.sqrt(1 - cosines**2) * orthogonal

    embeddings = make_embeddings_df(
        spark, enumerate(np.vstack([base, rotated]).tolist())
    )
    result = (
        embedding_groups(embeddings, CollisionSearchConfig(cell_size=128))
        .sort("vec_id")
        .collect()
    )
    link_counts = [row.n_links for row in result[:1000]]
    assert set(link_counts[:800]) <= {0, 1} and sum(link_counts[:800]) >= 795
    assert not any(link_counts[800:])


def test_counts_links_in_large_cluster_without_comparing_all_pairs(spark):
    embedding_expr = (
        "array(1 + sin(id) / 99, 2 + cos(id) / 99, 3 + id / 1e6, 0 + sin(7 * id) / 99)"
    )
    result = embedding_groups(
        spark.range(50_000).selectExpr("id AS vec_id", f"{embedding_expr} AS embedding")
    )
    assert result.groupBy("n_links", "component_id").count().collect() == [
        (49_999, 0, 50_000)
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
        (None, [-1.0, -1.0]),
    ]
    result = embedding_groups(
        make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_rows])
    ).collect()
    assert Counter(map(tuple, result)) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]]
        + [
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
        + [(None, 0, None, False)]
    )


def test_empty_table_returns_no_groups(spark):
    assert embedding_groups(make_embeddings_df(spark, [])).collect() == []
