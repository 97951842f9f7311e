"""Test the edit embedding against a reference walk, and grouping against all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, levenshtein

from shoptrail.llm.edit_distance import edit_distance, edit_distance_upper_bound
from shoptrail.llm.edit_fingerprints import (
    EditSearchConfig,
    compare_texts,
    edit_distance_groups,
)
from shoptrail.llm.edit_screen import EditDistanceFilter
from tests.llm.corpus import (
    WORDS,
    documents,
    min_component_ids,
    edge_case_rows,
    random_text,
)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def replace_random_words(rng: random.Random, text: str, fraction: float) -> str:
    # The corruption is synthetic test data.
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), int(fraction * len(words))):
        words[pos] = rng.choice(WORDS)
    return " ".join(words)


@settings(max_examples=1000)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 12))
def test_bounded_edit_distance_matches_full_dp_table(first, second, limit):
    row = list(range(len(second) + 1))
    for char_a in first:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(second):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    assert edit_distance(first, second, limit) == (
        row[-1] if row[-1] <= limit else None
    )


@settings(max_examples=1000)
@given(
    *[st.lists(st.sampled_from(["a", "😀", "ab" * 5, "a long piece"]))] * 2,
    st.integers(0, 40),
)
def test_upper_bound_is_never_below_edit_distance(first, second, limit):
    first, second = "".join(first), "".join(second)
    bound = edit_distance_upper_bound(first, second, limit)
    assert bound is None or edit_distance(first, second, limit) <= bound <= limit
    assert edit_distance_upper_bound(f"{first}#{second}", first + second, 1) == 1


def test_fingerprints_match_sampled_reference_walks():
    embedding = EditSearchConfig().embedding()
    rng = random.Random(11)
    texts = [
        "a",
        "😀é\x00",
        random_text(rng, 5),
        random_text(rng, 700),
        *(random_text(rng, 60) for _ in range(300)),
    ]
    repeats = embedding._stays.reshape(2, -1, 256)
    fingerprints = embedding.fingerprints(texts)
    for text in texts[:10]:
        for walk in range(2):
            output = []
            for symbol in (ord(char) % 255 + 1 for char in text):
                output += [symbol] * repeats[
                    walk, len(output) % repeats.shape[1], symbol
                ]
            expected = bytes(
                output[step] for step in embedding._steps[walk] if step < len(output)
            )
            assert fingerprints[text][walk::2].rstrip(b"\0") == expected


def test_similarity_decreases_with_edits_and_candidates_are_verified(spark):
    rng, rows = random.Random(12), []
    for _ in range(60):
        text, other = random_text(rng, 400), random_text(rng, 400)
        half_replaced = text[: len(text) // 2] + other[: len(text) // 2]
        variants = [text, apply_random_edits(rng, text, 2), half_replaced, other]
        rows += [
            (variant_id, text, variant) for variant_id, variant in enumerate(variants)
        ]
    grouped = compare_texts(
        documents(spark, rows, ", other string"), ["other"]
    ).groupBy("doc_id")
    stats = grouped.agg(avg("near_other"), count("other_edits"), F.max("other_edits"))
    _, mean_similarities, verified_counts, max_edits = zip(*sorted(stats.collect()))
    assert mean_similarities == pytest.approx((1, 0.94, 0.52, 0.07), abs=0.05)
    assert verified_counts == pytest.approx((60, 59, 0, 0), abs=1)
    assert max_edits == (0, 2, None, None)


def test_edge_case_rows_preserve_columns_and_identical_texts_match(spark):
    rows = [(doc_id, text, text or "") for doc_id, text in edge_case_rows()]
    result = compare_texts(
        documents(spark, rows, ", other string"), ["other"]
    ).collect()
    assert [row[:3] for row in result] == rows
    assert all(row.fingerprint == row.other_fingerprint for row in result)
    assert {(row.near_other, row.other_edits) for row in result} == {(1, 0)}
    assert len({bytes(row.fingerprint) for row in result}) == len(
        {row.other for row in result}
    )


def test_groups_match_brute_force_when_all_bands_collide(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.edit_fingerprints._TEXTS_PER_BLOCK", 8)
    rng = random.Random(13)
    texts = [random_text(rng, 20) for _ in range(5)]
    for _ in range(60):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 5)))
    docs = documents(spark, enumerate(texts))
    pairs = docs.selectExpr("doc_id AS a", "text AS own").crossJoin(docs)
    edges = pairs.filter("levenshtein(own, text) <= 3").select("a", "doc_id").collect()

    result = edit_distance_groups(
        docs, EditSearchConfig(max_edits=3, bands_per_walk=1, band_size=0)
    )
    assert [
        row.component_id for row in result.sort("doc_id").collect()
    ] == min_component_ids(range(len(texts)), edges)


def test_groups_only_near_duplicates(spark):
    rng = random.Random(14)
    texts = [random_text(rng, 300) for _ in range(100)]
    texts += [
        apply_random_edits(rng, texts[i % 100 if i < 100 else 0], 4) for i in range(200)
    ]
    result = edit_distance_groups(
        documents(spark, [*enumerate(texts), *edge_case_rows()])
    ).collect()
    component_ids = dict(result)
    assert len(result) == len(texts) + len(edge_case_rows())
    assert all(
        component_ids[doc_id] == doc_id for doc_id in [*range(100), 9002, 9004, 9005]
    )
    assert sum(component_ids[100 + i] == i for i in range(100)) >= 95
    assert sum(component_ids[200 + i] == 0 for i in range(100)) >= 95
    assert component_ids[9003] == 9002


def test_edit_threshold_scales_with_text_length(spark):
    rng = random.Random(15)
    texts = [random_text(rng, 900) for _ in range(6)]
    copies = [
        replace_random_words(rng, *args)
        for args in zip(texts, (0.2, 0.01, 0.02, 0.03, 0.05, 0.1))
    ]
    pairs = spark.createDataFrame(zip(texts, copies), "text string, copy string")
    distances = [
        distance for (distance,) in pairs.select(levenshtein("text", "copy")).collect()
    ]
    assert min(distances) > 30
    assert list(map(EditSearchConfig().verify, texts, copies)) == [
        None,
        *distances[1:5],
        None,
    ]

    docs = documents(spark, enumerate(texts + copies))
    result = edit_distance_groups(
        docs, EditSearchConfig(bands_per_walk=1, band_size=0)
    ).sort("doc_id")
    assert [row.component_id for row in result.collect()] == [
        *range(6),
        6,
        1,
        2,
        3,
        4,
        11,
    ]


def test_finds_near_duplicates_at_max_edit_ratio_across_lengths(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.edit_fingerprints._SKETCHES_PER_BLOCK", 2)
    rng = random.Random(16)
    texts = [
        random_text(rng, num_words)
        for num_words in (4, 15, 80, 500, 3000)
        for _ in range(12)
    ]
    texts += ["x" * 2000, "ha " * 700]
    # Synthetic corruption: edits are either random or evenly spaced to break the most q-grams.
    copies = [
        (
            apply_random_edits(rng, text, len(text) // 20)
            if i % 2
            else re.sub("(.{19}).", r"\1#", text)
        )
        for i, text in enumerate(texts)
    ]
    result = edit_distance_groups(documents(spark, enumerate(texts + copies))).sort(
        "doc_id"
    )
    assert [row.component_id for row in result.collect()] == [*range(len(texts))] * 2

    pairs = spark.createDataFrame(zip(texts, copies), "text string, copy string")
    assert compare_texts(pairs, ["copy"]).filter("copy_edits IS NULL").count() == 0


def test_groups_match_brute_force_with_skewed_band_buckets(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.edit_fingerprints._SKETCHES_PER_BLOCK", 8)
    rng = random.Random(17)
    shared_prefix = random_text(rng, 20)
    texts = [shared_prefix + random_text(rng, 20) for _ in range(10)]
    for _ in range(110):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(8, 18)))
    docs = documents(spark, enumerate(texts))
    pairs = docs.selectExpr("doc_id AS a", "text AS own").crossJoin(docs)
    edges = pairs.filter(
        "20 * levenshtein(own, text) <= greatest(length(own), length(text))"
    )
    expected = min_component_ids(
        range(len(texts)), edges.select("a", "doc_id").collect()
    )

    result = edit_distance_groups(docs).sort("doc_id")
    assert [row.component_id for row in result.collect()] == expected


def test_groups_loose_cluster_without_verifying_every_pair(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.edit_fingerprints._TEXTS_PER_BLOCK", 32)
    rng = random.Random(18)
    verify_calls = spark.sparkContext.accumulator(0)

    class CountingSearchConfig(EditSearchConfig):
        def verify(self, first, second):
            verify_calls.add(1)
            return super().verify(first, second)

    original = random_text(rng, 100)
    texts = [
        replace_random_words(rng, original, rng.uniform(0, 0.12)) for _ in range(120)
    ]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    edges = [
        (i, j)
        for i, j in pairs
        if EditSearchConfig().verify(texts[i], texts[j]) is not None
    ]
    expected = min_component_ids(range(len(texts)), edges)
    assert 30 < len(set(expected)) < 90

    result = edit_distance_groups(
        documents(spark, enumerate(texts)), CountingSearchConfig(walks=4)
    )
    assert [row.component_id for row in result.sort("doc_id").collect()] == expected
    assert 0 < verify_calls.value < 8 * len(texts)


@pytest.mark.parametrize("length", [0, 3, 64, 65, 130, 700])
@pytest.mark.parametrize("letters", ["a", "ab", "abcdé😀 "])
def test_filter_keeps_exactly_the_pairs_within_edit_limit(length, letters):
    rng = random.Random(length)
    sizes = [0, 0, 1, 5, 70, 140]
    # Both the texts and their edits are synthetic.
    texts = ["".join(rng.choices(letters, k=length))]
    for _ in range(12):
        text, insertion = rng.choice(texts), "".join(
            rng.choices(letters + "#", k=rng.choice(sizes))
        )
        pos = rng.choice([0, len(text), rng.randint(0, len(text))])
        texts.append(text[:pos] + insertion + text[pos + rng.choice(sizes) :])
    pairs = np.array(np.triu_indices(len(texts)))
    distances = np.array([edit_distance(texts[i], texts[j], 2000) for i, j in pairs.T])

    limits = np.concatenate(
        [distances, distances - 1, distances // 2, distances + 70]
    ).clip(min=0)
    is_candidate = EditDistanceFilter(texts, 0).may_be_within(np.tile(pairs, 4), limits)
    assert is_candidate.tolist() == (np.tile(distances, 4) <= limits).tolist()


def test_character_collisions_in_filter_do_not_cause_false_matches(spark):
    text = random_text(random.Random(19), 100)
    # Append synthetic suffixes whose code points all map to the same byte.
    texts = [
        text + chr(0x4E00 + 254 * 64 * i) * (len(text) // 15) for i in range(3, 11)
    ]
    result = edit_distance_groups(documents(spark, enumerate(texts))).sort("doc_id")
    assert [row.component_id for row in result.collect()] == [*range(len(texts))]


def test_finds_truncated_copies_at_max_edit_ratio_across_lengths(spark, monkeypatch):
    monkeypatch.setattr(
        "shoptrail.llm.edit_fingerprints._pairs_with_leaders",
        lambda df: df.selectExpr("node AS high", "node AS low").limit(0),
    )
    rng = random.Random(20)
    texts = [random_text(rng, 200)[:length] for length in range(100, 300)]
    copies = [text[len(text) // 20 :] for text in texts]
    result = edit_distance_groups(documents(spark, enumerate(texts + copies))).sort(
        "doc_id"
    )
    assert [row.component_id for row in result.collect()] == [*range(len(texts))] * 2


def test_empty_tables(spark):
    assert compare_texts(documents(spark, [])).collect() == []
    assert edit_distance_groups(documents(spark, [])).collect() == []
