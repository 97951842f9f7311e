"""Character n-gram hashing and MinHash sketches. An edit only affects the n-grams it overlaps."""

import math

import numpy as np

from shoptrail.llm.arrays import splitmix64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_AFFECTED_GRAM_FRACTION = 0.4
_MAX_GRAM_SIZE = 16
_BAND_SIZE = 3
_CELLS_PER_BLOCK = 1 << 17


class GramSketcher:
    """MinHash sketcher sized to find texts within relative edit distance `share` at `recall`.

    Regardless of their position or the text length, edits affect at most a fraction `size * share`
    of the n-grams, which bounds the probability that a MinHash value matches. The false negative
    budget is split evenly between LSH banding and the comparison of full sketches.
    """

    def __init__(self, share: float, recall: float, seed: int) -> None:
        if not (0 <= share < 1 and 0 < recall < 1):
            raise ValueError(
                "the share of edits and the recall must lie between 0 and 1"
            )
        share = max(share, _AFFECTED_GRAM_FRACTION / _MAX_GRAM_SIZE)
        miss_rate = (1 - recall) / 2
        self._size = max(1, round(_AFFECTED_GRAM_FRACTION / share))
        p_match = (1 - self._size * share) / (1 + self._size * share)
        n_hashes = _BAND_SIZE * math.ceil(
            math.log(miss_rate) / math.log1p(-(p_match**_BAND_SIZE))
        )

        match_count_pmf = np.ones(1)
        for _ in range(n_hashes):
            match_count_pmf = np.convolve(match_count_pmf, [1 - p_match, p_match])
        self._least_agreeing = np.searchsorted(match_count_pmf.cumsum(), miss_rate)

        rng = np.random.default_rng(seed)
        self._factors = rng.integers(1 << 32, size=(n_hashes, 1), dtype=np.uint32) | 1
        self._salts = rng.integers(1 << 63, size=n_hashes, dtype=np.uint64)

    def sketch(self, text: str) -> tuple[np.ndarray, bytes]:
        """Return a text's LSH band hashes and its sketch, which has one byte per MinHash value."""
        grams = gram_hashes(text, self._size).astype(np.uint32) | 1
        minhashes = np.empty(len(self._salts), np.uint32)
        rows_per_block = _CELLS_PER_BLOCK // (len(grams) + 1) + 1
        for start in range(0, len(minhashes), rows_per_block):
            block = slice(start, start + rows_per_block)
            (self._factors[block] * grams).min(
                axis=1, initial=(1 << 32) - 1, out=minhashes[block]
            )
        hashes = splitmix64(self._salts + minhashes)
        bands = hashes.reshape(-1, _BAND_SIZE).sum(axis=1).view(np.int64)
        return bands, hashes.astype(np.uint8).tobytes()

    def alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag the sketch pairs with enough matching bytes to be near-duplicate candidates."""
        return np.count_nonzero(left == right, axis=-1) >= self._least_agreeing


def gram_hashes(text: str, size: int) -> np.ndarray:
    """Hash the `len(text) + size - 1` n-grams of the padded text; repeats get distinct hashes."""
    padding = "\0" * (size - 1)
    chars = np.frombuffer(f"{padding}{text}{padding}".encode("utf-32-le"), np.uint32)
    chars = chars.astype(np.uint64)
    positions = np.arange(len(text) + size - 1, dtype=np.uint64)
    grams = np.ones(len(positions), np.uint64)
    for start in range(size):
        grams += chars[start : start + len(grams)]
        grams *= _BASE
    grams.sort()
    run_starts = np.maximum.accumulate(
        positions * np.append(True, grams[1:] != grams[:-1])
    )
    return splitmix64(grams + positions - run_starts)


def edit_distance_lower_bound(first: str, second: str, size: int) -> int:
    """Return a lower bound on the edit distance, based on the n-grams the texts do not share."""
    left = gram_hashes(first, size)
    right = gram_hashes(second, size)
    n_unmatched = max(len(left), len(right)) - len(
        np.intersect1d(left, right, assume_unique=True)
    )
    return -(-n_unmatched // size)
