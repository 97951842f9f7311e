"""Test the Bloom filter language model against exact n-gram counts computed in pure Python."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import bloom
from shoptrail.llm.language_model import Smoothing, fit_language_model, score_texts
from tests.llm.corpus import WORDS, documents, edge_case_rows


def chain(rng: random.Random, length: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    word_ids = [rng.randrange(50)]
    while len(word_ids) < length:
        word_ids.append((word_ids[-1] * 7 + rng.choice((1, 2))) % 50)
    return " ".join(WORDS[word_id] for word_id in word_ids)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    padded = (b"", *tokens(text))
    ends = range(2, len(padded) + 1)
    return [
        [padded[end - n : end] for n in range(1, min(order, end) + 1)] for end in ends
    ]


def reference_scores(
    train_texts: list, texts: list, smoothing: Smoothing
) -> list[tuple]:
    ngram_counts = Counter(
        g for t in train_texts for grams in ngrams(t, smoothing.order) for g in grams
    )
    token_counts = Counter(token for text in train_texts for token in tokens(text))
    total_tokens = token_counts.total()
    denominator = total_tokens + len(token_counts) + 1

    def quantized_count(ngram: tuple) -> float:
        upper_bound = 2 ** ngram_counts[ngram].bit_length()
        return math.sqrt(upper_bound / 2 * (upper_bound - 1))

    def estimate_probability(unigram: tuple, *higher_order_ngrams: tuple) -> float:
        estimate = (quantized_count(unigram) + 1) / denominator
        for ngram in higher_order_ngrams:
            if context_count := quantized_count(ngram[:-1]):
                weight = (
                    smoothing.trust
                    * context_count
                    / (context_count + smoothing.caution)
                )
                estimate = (
                    weight * quantized_count(ngram) / context_count
                    + (1 - weight) * estimate
                )
        return estimate

    return [
        (
            len(tokens(text)),
            sum(token in token_counts for token in tokens(text)),
            total_tokens,
            sum(
                math.log10((token_counts[token] + 1) / denominator)
                for token in tokens(text)
            ),
            sum(
                math.log10(estimate_probability(*grams))
                for grams in ngrams(text, smoothing.order)
            ),
        )
        for text in texts
    ]


@pytest.mark.parametrize(
    ("order", "limits"),
    [(2, ()), (3, (0, 600)), (1, (0, 0))],
    ids=["broadcast", "mixed", "shuffle"],
)
def test_scores_match_reference_with_broadcast_or_shuffle(
    spark, monkeypatch, order, limits
):
    monkeypatch.setattr(bloom, "_KEYS_PER_SEGMENT", 20_000 if order > 1 else 3)
    rng = random.Random(9)
    train_rows = [(doc_id, chain(rng, 40)) for doc_id in range(40)] + edge_case_rows()
    texts = [text for _, text in train_rows] + [chain(rng, 30) + " Unseen WORDS"]
    smoothing = Smoothing(order)
    model = fit_language_model(
        documents(spark, train_rows), smoothing, bits_per_entry=4000
    )

    result = (
        score_texts(documents(spark, enumerate(texts)), model, *limits)
        .sort("doc_id")
        .collect()
    )
    expected = reference_scores([text for _, text in train_rows], texts, smoothing)
    np.testing.assert_allclose([row[1:] for row in result], expected, rtol=1e-9)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(10)
    model = fit_language_model(
        documents(spark, [(n, chain(rng, 100)) for n in range(50)])
    )
    text = chain(rng, 200)
    shuffled_text = " ".join(rng.sample(text.split(), 200))
    rows = [(None, text), (None, text), (1, shuffled_text)]
    original, duplicate, shuffled = (
        score_texts(documents(spark, rows), model).sort("doc_id").collect()
    )
    assert original == duplicate
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > 0.6 * original.base_score
        and shuffled.score < shuffled.base_score
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels(spark):
    rng = np.random.default_rng(3)
    keys = np.sort(rng.integers(2**64, size=40_000, dtype=np.uint64))
    counts = rng.integers(1, 100, size=20_000, dtype=np.int32)
    table = pa.Table.from_batches(
        [bloom.group_by_segment(keys[::2], 7, counts=counts)] * 2
    )
    bloom_filter = bloom.build_filter(
        spark.createDataFrame(table), 7, bits_per_entry=10
    )

    errors = bloom.probe_levels(keys, *bloom_filter.gathered()).astype(int)
    errors[::2] -= [int(2 * count).bit_length() for count in counts]
    assert errors.min() == 0 and (errors > 0).mean() < 0.025


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    model = fit_language_model(empty_docs)
    assert score_texts(empty_docs, model).collect() == []
    assert score_texts(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
