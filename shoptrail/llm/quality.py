"""Document quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each document a latent score, and ordered
thresholds map that score to grades: `P(grade >= k) = sigmoid(score - threshold[k - 1])`.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.llm.arrays import run_indices, splitmix64
from shoptrail.llm.fitting import (
    FITTING_CHUNK_BYTES,
    Sample,
    SampleLimits,
    sample_by_label,
    minimize,
    sigmoid,
)
from shoptrail.llm.texts import hash_strings, map_texts, iter_chunk_slices, split_words

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_SHAPE_TESTS = ("alpha", "digit", "alnum", "lower", "upper", "title")


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, score_grads: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * score_grads[self.rows], _FEATURES
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    l2_penalty: float = 0.1,
    sample_limits: SampleLimits = SampleLimits(1500, 6 << 20),
) -> QualityModel:
    """Fit a quality model to `(doc_id, grade)` ratings from 0 (worst) to `grades - 1`.

    Trains on a sample capped by `sample_limits`. With no ratings, all grades are equally likely.
    """
    if grades < 2:
        raise ValueError("ratings need at least two grades")
    labels = ratings.select("doc_id", col("grade").alias("label"))
    return _fit(
        sample_by_label(docs, labels, grades, sample_limits), grades, l2_penalty
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    least_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the `expected_grade`, `tail_probability` and `kept` columns.

    `tail_probability` is `P(grade >= least_grade)`, and `kept` is true when it is at least
    `min_probability`. Null or blank text gets grade 0 with probability 1. The grade depends only
    on the row's full `text`, so duplicate rows get the same result. Other columns pass through
    unless an output column has the same name. Empty input returns no rows.
    """
    if not 1 <= least_grade <= len(model.thresholds):
        raise ValueError(f"least_grade must be 1 to {len(model.thresholds)}")

    def predict_batch(texts: pa.Array) -> pa.Array:
        features = _features(texts)
        tail_probs = sigmoid(features.times(model.weights)[:, None] - model.thresholds)
        tail_probs[np.bincount(features.rows, minlength=len(texts)) == 0] = 0
        return pa.StructArray.from_arrays(
            [tail_probs.sum(axis=1), tail_probs[:, least_grade - 1]],
            ["expected", "tail"],
        )

    prediction = map_texts("text", predict_batch, "expected double, tail double")
    return docs.withColumns(
        {
            "expected_grade": prediction["expected"],
            "tail_probability": prediction["tail"],
            "kept": prediction["tail"] >= min_probability,
        }
    )


def _features(texts: pa.Array) -> _SparseFeatures:
    """Build hashed word, word-shape and shape-bigram features, scaled as sqrt(count / word count).

    Word shapes capture all-caps text, menus and symbol noise in any language. A word that repeats
    the previous word gets a dedicated feature.
    """
    vocabulary, word_ids, word_counts = split_words(texts)
    rows = run_indices(word_counts)
    shapes = _hash_word_shapes(vocabulary)[word_ids]
    shape_bigrams = np.where(
        word_ids[1:] == word_ids[:-1], 1, shapes[:-1] * 3 + shapes[1:]
    )
    same_text = rows[1:] == rows[:-1]
    groups = [
        (rows, hash_strings(vocabulary)[word_ids]),
        (rows, shapes),
        (rows[1:][same_text], splitmix64(shape_bigrams[same_text])),
    ]
    keys = [
        row << _FEATURE_BITS | (hashes % _FEATURES).view(np.int64)
        for row, hashes in groups
    ]
    keys, feature_counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = (keys >> _FEATURE_BITS).astype(np.int32)
    columns = (keys % _FEATURES).astype(np.int32)
    values = np.sqrt(feature_counts / word_counts[rows], dtype=np.float32)
    return _SparseFeatures(rows, columns, values, len(texts))


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's character classes, log2 length bucket and trailing symbol, if any."""
    last_chars = pc.utf8_slice_codeunits(words, -1).dictionary_encode()
    symbols = pc.if_else(
        pc.utf8_is_alnum(last_chars.dictionary), "", last_chars.dictionary
    )
    shapes = np.log2(pc.utf8_length(words).to_numpy()).astype(np.uint64)
    for predicate in _SHAPE_TESTS:
        shapes = shapes * 2 + np.asarray(
            pc.call_function(f"utf8_is_{predicate}", [words])
        )
    return splitmix64(shapes + hash_strings(symbols)[last_chars.indices.to_numpy()])


def _fit(sample: Sample, grades: int, l2_penalty: float) -> QualityModel:
    """Fit weights and thresholds by minimizing the L2-regularized negative log-likelihood.

    One featureless pseudo-observation per grade keeps the thresholds finite and distinct, even
    when a grade has no training examples.
    """
    blocks = [
        (chunk, _features(sample.texts[chunk]))
        for chunk in iter_chunk_slices(sample.texts, FITTING_CHUNK_BYTES)
    ]
    labels = np.append(sample.labels, np.arange(grades))
    row_weights = np.append(sample.weights, np.ones(grades))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:_FEATURES]
        cutpoints = np.r_[-np.inf, params[_FEATURES:], np.inf]
        scores = np.concatenate(
            [*(block.times(weights) for _, block in blocks), np.zeros(grades)]
        )
        p_ge = sigmoid(scores - cutpoints[labels])
        p_gt = sigmoid(scores - cutpoints[labels + 1])
        likelihoods = p_ge - p_gt
        if likelihoods.min() <= 0:
            return np.inf, params
        lower_terms = row_weights * p_ge * (1 - p_ge) / likelihoods
        upper_terms = row_weights * p_gt * (1 - p_gt) / likelihoods
        score_grads = upper_terms - lower_terms
        weight_grads = sum(
            block.transposed_times(score_grads[chunk]) for chunk, block in blocks
        )
        threshold_grads = (
            np.bincount(labels, lower_terms)[1:] - np.bincount(labels, upper_terms)[:-1]
        )
        loss = l2_penalty * (weights @ weights) / 2 - row_weights @ np.log(likelihoods)
        return loss, np.append(weight_grads + l2_penalty * weights, threshold_grads)

    cdf = np.cumsum(np.bincount(labels, row_weights))[:-1] / row_weights.sum()
    solution = minimize(
        objective, np.append(np.zeros(_FEATURES), np.log(cdf / (1 - cdf)))
    )
    return QualityModel(solution[:_FEATURES].astype(np.float32), solution[_FEATURES:])
