"""Text sanitization, word splitting and batch processing helpers shared by the operators."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    split,
)

from shoptrail.llm.arrays import run_indices

# Words are separated by ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

CHUNK_BYTES = 1 << 20


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, with the word count of each text."""

    vocabulary: pa.Array
    indices: np.ndarray
    counts: np.ndarray


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"{NOT_SPACE}+")), lit(0)).cast("long")


def truncate_words(text: Column, max_words: Column) -> Column:
    """Truncate a text to `max_words` words, preserving whitespace up to that point."""
    return array_join(
        F.slice(split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, max_words), ""
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to the sanitized text as an Arrow UDF, in chunks of about `chunk_bytes`."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch at text boundaries, so memory scales with `chunk_bytes` or the longest text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    counts = word_lists.value_lengths().to_numpy().astype(np.int64)
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string.
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        counts -= np.bincount(run_indices(counts)[is_empty], minlength=len(counts))
        words = words.filter(~is_empty)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each string."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to an unsigned 64-bit integer."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )
