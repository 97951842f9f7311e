"""Utilities for fitting classifiers on a bounded sample of labelled documents."""

import functools
from collections import Counter, deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from shoptrail.llm.arrays import splitmix64, run_offsets
from shoptrail.llm.steps import stored
from shoptrail.llm.texts import (
    hash_strings,
    iter_chunk_slices,
    split_words,
    sanitize_text,
)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

FITTING_CHUNK_BYTES = 1 << 20

_LBFGS_HISTORY_SIZE = 8
_MINHASH_BANDS = 8


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the rows and text bytes held in memory during fitting."""

    rows_per_label: int = 3000
    bytes_per_label: int = 12 << 20


class Sample(NamedTuple):
    """Texts sorted by label, with sample weights that restore the original label distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_by_label(
    docs: DataFrame, labels: DataFrame, num_classes: int, limits: SampleLimits
) -> Sample:
    """Sample texts for each `label` from 0 to `num_classes - 1`, in `doc_id` hash order.

    Labels that are null, out of range or have no matching document are ignored. If an id has
    multiple labels or texts, the maximum is used. Near duplicates are removed within each label so
    that the model does not overfit to the words of a heavily duplicated text.
    """
    valid_labels = stored(
        labels.filter(col("label").between(0, num_classes - 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    per_label_samples = (
        valid_labels.filter(col("label") == label)
        .orderBy("draw")
        .limit(limits.rows_per_label)
        for label in range(num_classes)
    )
    sampled_docs = stored(
        docs.select("doc_id", "text")
        .join(broadcast(functools.reduce(DataFrame.union, per_label_samples)), "doc_id")
        .groupBy("label", "draw")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )

    bytes_used, excluded_hashes = Counter(), []
    for label, id_hash, num_bytes in sorted(
        sampled_docs.withColumn("text", octet_length("text")).collect()
    ):
        if bytes_used[label] + num_bytes <= limits.bytes_per_label:
            bytes_used[label] += num_bytes
        else:
            excluded_hashes.append(str(id_hash))
    if excluded_hashes:
        sampled_docs = sampled_docs.filter(
            f"draw NOT IN ({', '.join(excluded_hashes)})"
        )
    table = sampled_docs.toArrow().sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    texts, sample_labels = table["text"].combine_chunks(), table["label"].to_numpy()
    keep_mask = _near_dedup_mask(texts, sample_labels)
    texts, sample_labels = texts.filter(keep_mask), sample_labels[keep_mask]

    label_counts = dict(valid_labels.groupBy("label").count().collect())
    weights = (
        np.array([label_counts[label] for label in sample_labels])
        / np.bincount(sample_labels)[sample_labels]
    )
    weights *= len(sample_labels) / max(weights.sum(), 1)
    return Sample(texts, sample_labels, weights)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimize a convex function with L-BFGS. `objective` must return its value and gradient."""
    x = x0
    value, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(x + step)
        while not new_value <= value + 1e-4 * (gradient @ step) and step.any():
            step /= 2
            new_value, new_gradient = objective(x + step)
        x = x + step
        if not value - new_value > tolerance * abs(value):
            break
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        value, gradient = new_value, new_gradient
    return x


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of texts that share no MinHash band with an earlier text of the same label."""
    bands = np.hstack(
        [
            _minhash_bands(texts[chunk])
            for chunk in iter_chunk_slices(texts, FITTING_CHUNK_BYTES)
        ]
    )
    first_indices = [
        np.unique(band + labels.astype(np.uint64), return_index=True)[1]
        for band in bands
    ]
    return (
        np.bincount(np.concatenate(first_indices), minlength=len(texts))
        == _MINHASH_BANDS
    )


def _minhash_bands(texts: pa.Array) -> np.ndarray:
    """Compute each text's band hashes, each the sum of three MinHash values over word bigrams."""
    vocabulary, indices, counts = split_words(texts)
    starts = run_offsets(counts)[counts > 0]
    word_hashes = hash_strings(vocabulary)[indices]
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[starts] = 0
    bigram_hashes = splitmix64(prev_hashes * 3 + word_hashes)
    bands = np.zeros((_MINHASH_BANDS, len(texts)), np.uint64)
    for band in [*bands] * 3:
        bigram_hashes *= 0x9E3779B97F4A7C15
        band[counts > 0] += np.minimum.reduceat(bigram_hashes, starts)
    return bands


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
