"""Test ordinal regression on held-out documents, and the size limits of its training sample."""

import random

import numpy as np
import pytest

from shoptrail.llm.fitting import SampleLimits, sample_by_label
from shoptrail.llm.quality import fit_quality, grade_documents
from tests.llm.corpus import documents, edge_case_rows, random_text


def make_graded_docs(spark, seed: int, grades=(0, 1, 2, 3)):
    """Generate synthetic documents in which lower grades have more corrupted words."""
    rng, rows = random.Random(seed), []
    for doc_id, grade in enumerate(grades * 60):
        words = random_text(rng, 150).split()
        noisy = [
            f"{word.upper()}###" if rng.random() < (3 - grade) / 4 else word
            for word in words
        ]
        rows.append((doc_id, " ".join(noisy), grade))
    return documents(spark, rows, ", grade int")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_graded_docs(spark, seed=18)
    return fit_quality(docs, docs, grades=4)


def test_predicts_grades_of_held_out_documents(spark, model):
    result = grade_documents(
        make_graded_docs(spark, seed=19), model, least_grade=2
    ).collect()
    assert np.all(np.diff(model.thresholds) > 0)
    assert np.mean([round(row.expected_grade) == row.grade for row in result]) > 0.95
    assert np.mean([row.kept == (row.grade >= 2) for row in result]) > 0.97


def test_expected_grade_is_sum_of_non_increasing_tail_probabilities(spark, model):
    docs = make_graded_docs(spark, seed=20)
    results = [
        grade_documents(docs, model, min_grade).collect() for min_grade in (1, 2, 3)
    ]
    tail_probs = np.array([[row.tail_probability for row in rows] for rows in results])
    assert np.all(np.diff(tail_probs, axis=0) <= 0)
    np.testing.assert_allclose(
        tail_probs.sum(axis=0), [row.expected_grade for row in results[0]]
    )


def test_thresholds_stay_ordered_when_grades_are_missing_from_training_data(spark):
    docs = make_graded_docs(spark, seed=21, grades=(0, 3))
    model = fit_quality(docs, docs, grades=4)
    assert np.all(np.diff(model.thresholds) > 0)
    assert all(
        row.kept == (row.grade == 3) for row in grade_documents(docs, model).collect()
    )


def test_grades_edge_case_rows_and_rejects_blank_texts(spark, model):
    result = grade_documents(documents(spark, edge_case_rows()), model).collect()
    assert [row[:2] for row in result] == edge_case_rows()
    for row in result:
        assert (row.expected_grade == 0) == (not (row.text or "").strip())
        assert row.kept == (row.tail_probability >= 0.5)


def test_empty_tables(spark):
    empty_docs = documents(spark, [], ", grade int")
    model = fit_quality(empty_docs, empty_docs, grades=3)
    assert grade_documents(empty_docs, model).collect() == []
    (row,) = grade_documents(documents(spark, [(1, "words")]), model).collect()
    assert (row.expected_grade, row.kept) == (pytest.approx(1), True)


def test_sample_respects_limits_and_weights_preserve_label_distribution(spark):
    rng = random.Random(22)
    rows = [
        (n, random_text(rng, 400 if n < 30 else 10), int(n < 30)) for n in range(120)
    ]
    rows += [(200, random_text(rng, 10), 0)] * 60 + [
        (None, "a", 0),
        (201, "b", None),
        (202, "c", 7),
    ]
    docs = documents(spark, rows, ", label int")
    sample = sample_by_label(
        docs, docs, 2, SampleLimits(rows_per_label=20, bytes_per_label=10_000)
    )
    assert np.bincount(sample.labels).tolist() == [20, 3]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(30 / 121)
