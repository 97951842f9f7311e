"""A log-frequency Bloom filter (Talbot and Osborne, 2007), with segments built in parallel.

A key with count c is inserted once for each level from 1 to `1 + floor(log2(c))`. Its count is
estimated by probing successive levels until one is absent. False positives can only raise a level.

Keys are uniform 64-bit hashes, range-partitioned into segments that are each sized for their own
load. All bits of a probe are in the same 64-bit word, so each probe costs one memory access.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from shoptrail.llm.arrays import flatten_list_array, build_list_array, splitmix64
from shoptrail.llm.steps import stored

KEY_COUNTS_SCHEMA = "segment int, keys array<long>, counts array<int>"

_KEYS_PER_SEGMENT = 500_000
_BITS_PER_PROBE = 5
_KEYS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class BloomFilter:
    """A materialized `(segment, words)` table with its segment count and total size in bytes."""

    table: DataFrame
    segments: int
    size_bytes: int

    def gathered(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect the filter to the driver as a word array and per-segment `(offset, length)`.

        Check `size_bytes` first to make sure it fits in memory.
        """
        # The first word stays zero as a placeholder for empty segments.
        words = np.zeros(1 + self.size_bytes // 8, np.uint64)
        end = 1
        extents = np.tile(np.array([0, 1], np.uint64), (self.segments, 1))
        for segment, segment_bytes in self.table.toLocalIterator():
            start, end = end, end + len(segment_bytes) // 8
            words[start:end] = np.frombuffer(segment_bytes, np.uint64)
            extents[segment] = start, end - start
        return words, extents

    def answers(self, queries_df: DataFrame) -> DataFrame:
        """Look up `(asker, segment, keys)` rows via a shuffle, replacing `keys` with `levels`."""

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_cache: dict[int, bytes] = {}
            for batch in batches:
                levels = []
                for segment, keys, words in zip(
                    *batch.drop_columns("asker").columns, strict=True
                ):
                    if words.is_valid:
                        segment_cache = {segment.as_py(): words.as_py()}
                    else:
                        levels.append(
                            _probe_segment(
                                keys, segment_cache.get(segment.as_py(), bytes(8))
                            )
                        )
                query_batch = batch.select(["asker", "segment"]).filter(
                    batch["words"].is_null()
                )
                yield query_batch.append_column("levels", pa.array(levels, pa.binary()))

        # Segment rows have a null `asker`, so each sorts before the queries for that segment.
        return (
            queries_df.unionByName(self.table, allowMissingColumns=True)
            .select("asker", "segment", "keys", "words")
            .repartition("segment")
            .sortWithinPartitions("segment", "asker")
            .mapInArrow(probe_partition, "asker long, segment int, levels binary")
        )


def choose_segment_count(max_keys: int) -> int:
    """Choose a segment count that keeps each segment small enough to build in one task."""
    return max(1, math.ceil(max_keys / _KEYS_PER_SEGMENT))


def group_by_segment(
    keys: np.ndarray, num_segments: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group sorted keys and any aligned columns into one row of lists per segment."""
    segment_ids, sizes = _segment_runs(keys, num_segments)
    arrays = {"keys": keys.view(np.int64), **columns}
    return pa.record_batch(
        {
            "segment": segment_ids,
            **{
                name: build_list_array(values, sizes) for name, values in arrays.items()
            },
        }
    )


def build_filter(
    counts_df: DataFrame, num_segments: int, bits_per_entry: float
) -> BloomFilter:
    """Aggregate partial counts (`KEY_COUNTS_SCHEMA` rows) and insert every key's levels."""

    def build_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _sum_counts_by_key(batches)
        words = _build_bit_array(keys, np.frexp(counts)[1], bits_per_entry)
        yield pa.record_batch(
            {
                "segment": _segment_runs(keys[:1], num_segments)[0],
                "words": [words.tobytes()],
            }
        )

    table = stored(
        counts_df.groupBy("segment").applyInArrow(
            build_segment, "segment int, words binary"
        )
    )
    return BloomFilter(
        table, num_segments, table.agg(F.sum(length("words"))).first()[0] or 0
    )


def probe_levels(
    keys: np.ndarray, words: np.ndarray, extents: np.ndarray
) -> np.ndarray:
    """Return each key's frequency level from a collected filter. Level 0 means it is absent."""
    levels = np.zeros(len(keys), np.uint8)
    starts, sizes = extents[_segment_ids(keys, len(extents))].T
    for offset in range(0, len(keys), _KEYS_PER_STEP):
        level = 0
        active = np.arange(offset, min(offset + _KEYS_PER_STEP, len(keys)))
        while len(active) and level < 64:
            level += 1
            word_indices, masks = _word_and_bits(keys[active], level, sizes[active])
            active = active[words[starts[active] + word_indices] & masks == masks]
            levels[active] = level
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate each count as the geometric mean of its level's minimum and maximum counts."""
    upper_bounds = np.exp2(levels, dtype=np.float64)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))


def _segment_ids(keys: np.ndarray, num_segments: int) -> np.ndarray:
    return ((keys >> 32) * num_segments >> 32).astype(np.int32)


def _segment_runs(keys: np.ndarray, num_segments: int) -> tuple[np.ndarray, np.ndarray]:
    segment_ids = _segment_ids(keys, num_segments)
    starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    return segment_ids[starts], np.diff(starts, append=len(keys))


def _sum_counts_by_key(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.empty(0, np.int64), np.empty(0)
    for batch in batches:
        keys, inverse = np.unique(
            np.append(keys, flatten_list_array(batch["keys"])[0]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.append(counts, flatten_list_array(batch["counts"])[0])
        )
    return keys.view(np.uint64), counts


def _build_bit_array(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: float
) -> np.ndarray:
    words = np.zeros(math.ceil(levels.sum() * bits_per_entry / 64), np.uint64)
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_word_and_bits(keys, level, len(words)))
    return words


def _probe_segment(keys: pa.ListScalar, segment: bytes) -> bytes:
    words = np.frombuffer(segment, np.uint64)
    extents = np.array([[0, len(words)]], np.uint64)
    return probe_levels(
        keys.values.to_numpy().view(np.uint64), words, extents
    ).tobytes()


def _word_and_bits(
    keys: np.ndarray, level: int, size: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    hashes = splitmix64(keys + level)
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_PROBE):
        masks |= 1 << (hashes >> 6 * i & 63)
    return (hashes >> 32) * size >> 32, masks
