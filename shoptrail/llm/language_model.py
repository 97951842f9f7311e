"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by one end token. The end token also serves
as the context of the first word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from shoptrail.llm.arrays import build_list_array, splitmix64, spans, run_offsets
from shoptrail.llm.bloom import (
    KEY_COUNTS_SCHEMA,
    BloomFilter,
    build_filter,
    group_by_segment,
    estimate_counts,
    probe_levels,
    choose_segment_count,
)
from shoptrail.llm.steps import stored
from shoptrail.llm.texts import (
    Words,
    hash_strings,
    iter_chunk_slices,
    split_words,
    sanitize_text,
)
from shoptrail.operators.skew import join_lookup

# Words are never empty, so the end token cannot collide with one.
_END_TOKEN = ""
_WORD_CHUNK_BYTES = 8 << 20
_NGRAM_CHUNK_BYTES = 1 << 20
_SCORE_TOTALS_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<string>, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Interpolation parameters for n-grams up to `order`, on top of an add-one unigram model.

    For a context seen c times, its estimate has weight `trust * c / (c + caution)`, and the
    lower-order estimate gets the remaining weight.
    """

    order: int = 2
    trust: float = 0.3
    caution: float = 20.0


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram Bloom filter and an exact `(word, count)` table with its total and row count."""

    smoothing: Smoothing
    ngrams: BloomFilter
    words: DataFrame
    tokens: int
    distinct: int


def fit_language_model(
    docs: DataFrame, smoothing: Smoothing = Smoothing(), bits_per_entry: float = 10
) -> LanguageModel:
    """Count all n-grams in `text` without pruning, and size the Bloom filter to hold them.

    Counts are pre-aggregated before the shuffle. At 10 bits per entry, probes for an absent level
    have a false positive rate of about 2%. Null text is treated as empty, and rows are not
    deduplicated.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, _WORD_CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            yield pa.record_batch(
                {"word": tokens.vocabulary, "count": np.bincount(tokens.indices)}
            )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            ngrams = _Ngrams(chunk["text"], smoothing.order)
            keys, counts = np.unique(ngrams.keys[ngrams.whole], return_counts=True)
            yield group_by_segment(keys, n_segments, counts=counts.astype(np.int32))

    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(count_words, "word string, count long")
    words = stored(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    n_tokens, vocab_size = words.agg(expr("ifnull(sum(count), 0)"), count("*")).first()
    n_segments = choose_segment_count(vocab_size + n_tokens * (smoothing.order - 1))
    partial_counts = texts.mapInArrow(count_ngrams, KEY_COUNTS_SCHEMA)
    ngrams = build_filter(partial_counts, n_segments, bits_per_entry)
    return LanguageModel(smoothing, ngrams, words, n_tokens, vocab_size)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    filter_broadcast_bytes: int = 128 << 20,
    word_broadcast_bytes: int = 24 << 20,
) -> DataFrame:
    """Return each row's `doc_id` and the log10 probability of its full `text` as `score`.

    `base_score` comes from the exact add-one unigram model, a baseline free of Bloom filter
    errors. Also returns `n_tokens`, `n_known` (those seen in training) and `train_tokens`.

    A filter within `filter_broadcast_bytes` is broadcast; a larger one is probed via a shuffle.
    Likewise, the most frequent words are broadcast and the rest joined. The results are the same.

    Null or empty text is a single end token. Each input row yields one output row, regardless of
    its ID. Other columns are ignored, and empty input returns no rows. A model trained on no data
    scores every text as 0.
    """
    sc = docs.sparkSession.sparkContext
    denominator = model.tokens + model.distinct + 1
    frequent_words = sc.broadcast(
        _collect_frequent_words(model.words, word_broadcast_bytes)
    )
    scorer = _Scorer(model.smoothing, model.tokens, denominator, frequent_words)
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORE_TOTALS_SCHEMA}"
    score_fn = (
        _score_by_broadcast
        if model.ngrams.size_bytes <= filter_broadcast_bytes
        else _score_by_shuffle
    )
    sums = score_fn(texts, model.ngrams, scorer, schema)
    sums = stored(sums.withColumn("row", monotonically_increasing_id()))

    rare_word_sums = (
        join_lookup(
            sums.selectExpr("row", "explode(rare) AS word"),
            model.words,
            ["word"],
            "inner",
        )
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            expr("sum(log10(count + 1)) AS rare_log_counts"),
        )
    )
    log_counts = expr("log_counts + ifnull(rare_log_counts, 0)")
    return sums.join(rare_word_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + ifnull(rare_known, 0) AS n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log10(lit(denominator))).alias("base_score"),
        "score",
    )


class _Ngrams:
    """Hash keys of the n-grams ending at each token, per order; `whole` marks complete n-grams."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        self.tokens = _tokenize(texts)
        self.word_hashes = hash_strings(self.tokens.vocabulary)
        keys = [self.word_hashes[self.tokens.indices]]
        for _ in range(1, order):
            keys.append(splitmix64(np.roll(keys[-1], 1) * 3 + keys[0]))
        self.keys = np.stack(keys)
        positions = spans(np.zeros_like(self.tokens.counts), self.tokens.counts)
        self.whole = positions >= np.arange(-1, order - 1)[:, None]


@dataclass(frozen=True)
class _Scorer:
    """Scores record batches within a task, given a function that probes the Bloom filter."""

    smoothing: Smoothing
    tokens: int
    denominator: int
    frequent: Broadcast

    def sums(
        self, batch: pa.RecordBatch, probe: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        ngrams = _Ngrams(batch["text"], self.smoothing.order)
        vocabulary, indices, lengths = ngrams.tokens
        exact_counts = self._exact_counts(vocabulary, ngrams.word_hashes)
        starts = run_offsets(lengths)
        is_known = (exact_counts > 0)[indices]
        n_known = np.add.reduceat(is_known, starts, dtype=np.int64)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": n_known,
                "log_counts": np.add.reduceat(
                    np.log10(exact_counts + 1)[indices], starts
                ),
                "rare": build_list_array(
                    vocabulary.take(indices[~is_known]), lengths - n_known
                ),
                "score": np.add.reduceat(
                    np.log10(self._probabilities(ngrams, probe)), starts
                ),
            }
        )

    def _probabilities(self, ngrams: _Ngrams, probe: Callable) -> np.ndarray:
        keys, inverse = np.unique(ngrams.keys[ngrams.whole], return_inverse=True)
        counts = np.zeros(ngrams.keys.shape)
        counts[ngrams.whole] = estimate_counts(probe(keys))[inverse]
        capped_counts = np.minimum(counts[0], self.tokens)
        probabilities = (capped_counts + 1) / self.denominator
        for raw_counts, is_complete in zip(counts[1:], ngrams.whole[1:], strict=True):
            context_counts = np.roll(capped_counts, 1) * is_complete
            # An n-gram is no more frequent than its parts; this cap removes many false positives.
            capped_counts = np.minimum(
                raw_counts, np.minimum(context_counts, capped_counts)
            )
            weights = self.smoothing.trust / (context_counts + self.smoothing.caution)
            probabilities += weights * (capped_counts - context_counts * probabilities)
        return probabilities

    def _exact_counts(
        self, vocabulary: pa.Array, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Look up counts in the broadcast table of frequent words; other words get 0."""
        known_hashes, words, counts = self.frequent.value
        if not len(words):
            return np.zeros(len(vocabulary), np.int64)
        indices = np.searchsorted(known_hashes, word_hashes) % len(words)
        return counts[indices] * np.asarray(pc.equal(words.take(indices), vocabulary))


def _score_by_broadcast(
    texts: DataFrame, ngrams: BloomFilter, scorer: _Scorer, schema: str
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(ngrams.gathered())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            yield scorer.sums(
                chunk, lambda keys: probe_levels(keys, *broadcast_filter.value)
            )

    return texts.mapInArrow(score, schema)


def _score_by_shuffle(
    texts: DataFrame, ngrams: BloomFilter, scorer: _Scorer, schema: str
) -> DataFrame:
    """Shuffle each chunk's distinct n-grams to the filter segments and join the results back."""
    n_segments = ngrams.segments

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            yield pa.record_batch(
                {
                    "rows": build_list_array(
                        chunk.to_struct_array(), np.array([len(chunk)])
                    )
                }
            )

    def unpack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, pa.Scalar]]:
        for batch in batches:
            for chunk, chunk_metadata in zip(*batch.columns, strict=True):
                yield pa.RecordBatch.from_struct_array(chunk.values), chunk_metadata

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_id in unpack(batches):
            chunk_ngrams = _Ngrams(chunk["text"], scorer.smoothing.order)
            keys = np.unique(chunk_ngrams.keys[chunk_ngrams.whole], return_counts=True)[
                0
            ]
            probes = group_by_segment(keys, n_segments)
            yield probes.append_column("asker", pa.repeat(chunk_id, len(probes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, segment_levels in unpack(batches):
            levels = np.frombuffer(b"".join(segment_levels.as_py()), np.uint8)
            yield scorer.sums(chunk, lambda keys, levels=levels: levels)

    chunks = texts.mapInArrow(pack, f"rows array<{texts.schema.simpleString()}>")
    chunks = stored(chunks.withColumn("asker", monotonically_increasing_id()))
    probe_results = (
        ngrams.answers(
            chunks.mapInArrow(emit_probes, "segment int, keys array<long>, asker long")
        )
        .groupBy("asker")
        .agg(expr("sort_array(collect_list(struct(segment, levels))).levels AS levels"))
    )
    return (
        chunks.join(probe_results, "asker")
        .select("rows", "levels")
        .mapInArrow(score, schema)
    )


def _collect_frequent_words(
    words: DataFrame, max_bytes: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Collect words using the lowest power-of-two count threshold at which they fit `max_bytes`."""
    bucket = floor(log2("count")).alias("octave")
    sizes = words.groupBy(bucket).agg(F.sum(octet_length("word") + 20)).collect()
    buckets, sizes = np.array(sorted(sizes, reverse=True), np.int64).reshape(-1, 2).T
    table = words.filter(
        bucket >= int(buckets[np.cumsum(sizes) <= max_bytes].min(initial=64))
    ).toArrow()
    frequent_words = table["word"].combine_chunks()
    order = np.argsort(word_hashes := hash_strings(frequent_words))
    return (
        word_hashes[order],
        frequent_words.take(order),
        table["count"].to_numpy()[order],
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], size: int = _NGRAM_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[part]
        for batch in batches
        for part in iter_chunk_slices(batch["text"], size)
    )


def _tokenize(texts: pa.Array) -> Words:
    vocabulary, indices, counts = split_words(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([vocabulary, pa.array([_END_TOKEN], vocabulary.type)]),
        np.insert(indices, np.cumsum(counts), len(vocabulary)),
        counts + 1,
    )
