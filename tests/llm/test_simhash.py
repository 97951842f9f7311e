"""Test SimHash fingerprints, BK-trees and grouping against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from shoptrail.llm import bk_trees
from shoptrail.llm.components import with_roots
from shoptrail.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_groups,
)
from tests.llm.corpus import documents, min_component_ids, edge_case_rows, random_text


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_radius(
    fingerprints: list[int], radius: int = 4
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(fingerprints), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprint chains with Hamming distances both within and beyond the radius."""
    rng, fingerprints = random.Random(4), [0]
    while len(fingerprints) < count:
        base = rng.choice(fingerprints) if rng.random() < 0.97 else rng.getrandbits(64)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        )
    return sorted({value - 2**63 for value in fingerprints})


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rng = random.Random(6)
    originals = [random_text(rng, 300) for _ in range(10)]
    texts = [
        f"{rng.choice(originals)} {random_text(rng, rng.randint(1, 12))}"
        for _ in range(90)
    ]
    rows = [*enumerate(texts + [texts[0].upper()]), *edge_case_rows()]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = zip(
        ids, fingerprints, min_component_ids(ids, pairs_within_radius(fingerprints))
    )

    result = simhash_groups(documents(spark, rows)).collect()
    assert Counter((a, b % 2**64, c) for a, b, c in result) == Counter(expected)
    assert 15 < len({row.component_id for row in result}) < 90


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(shard_size=8),
        SimHashConfig(radius=3, shard_size=8, broadcast_bytes=0),
    ],
)
def test_skewed_buckets_preserve_components_with_broadcast_or_shuffle(spark, settings):
    fingerprints = clustered_fingerprints(500)
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    roots = with_roots(
        nodes, find_near_duplicate_edges(nodes, settings), links_per_task=50
    )
    expected = min_component_ids(
        fingerprints, pairs_within_radius(fingerprints, settings.radius)
    )
    assert dict(roots.collect()) == dict(zip(fingerprints, expected))


def test_bk_tree_radius_search_matches_brute_force():
    fingerprints = np.array(clustered_fingerprints(400))
    forest = bk_trees.build_forest(fingerprints, np.array([1, len(fingerprints) - 1]))
    matches = np.hstack(
        list(bk_trees.search(forest, fingerprints, np.ones(len(fingerprints), int), 4))
    )
    distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints[1:]).view(np.uint64)
    )
    expected = [
        (fingerprints[i], fingerprints[j + 1]) for i, j in np.argwhere(distances <= 4)
    ]
    assert sorted(zip(*matches)) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(7)
    a, b, c = (random_text(rng, 50) for _ in range(3))
    rows = [
        (2, a),
        (1, a),
        (1, a),
        (None, a),
        (1, b),
        (None, c),
        (None, c),
        (4, None),
        (5, " "),
    ]
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(row[:2] for row in deduped.collect()) == Counter(
        [(1, a), (1, b), (None, c), (4, None)]
    )


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
