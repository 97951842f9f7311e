"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002) and its Nyström features."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import splitmix64, spans, run_offsets

_FEATURE_BITS = 21
FEATURES = 1 << _FEATURE_BITS

_WORDS_PER_STEP = 256


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity from shared subsequences of the given `lengths`, including boundary markers.

    Each skipped character multiplies a subsequence's weight by `decay`, with at most `max_gaps`
    skips in total. Subsequences are hashed, and each word's weights are L2-normalized.
    """

    lengths: tuple[int, ...] = (4, 5)
    decay: float = 0.8
    max_gaps: int = 2

    @property
    def shortest_word(self) -> int:
        """The minimum word length that produces any subsequences."""
        return max(1, min(self.lengths) - 2)

    def features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of word indices, subsequence hashes (a column per word) and row weights."""
        word_lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        joined = "".join(words.to_numpy(zero_copy_only=False))
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = run_offsets(word_lengths)
        # A subsequence's hash is the sum of its character hashes, each salted by position within it.
        salts = (
            np.arange(1, max(self.lengths) + 1, dtype=np.uint64)[:, None, None] << 32
        )
        for word_length in np.unique(word_lengths[word_lengths >= self.shortest_word]):
            patterns, weights = self._patterns(word_length + 2)
            same_length_ids = np.flatnonzero(word_lengths == word_length)
            for word_ids in np.array_split(
                same_length_ids, len(same_length_ids) // _WORDS_PER_STEP + 1
            ):
                padded = np.zeros((word_length + 2, len(word_ids)), np.uint64)
                padded[1:-1] = chars[starts[word_ids] + np.arange(word_length)[:, None]]
                char_hashes = splitmix64(padded + salts).astype(np.uint32)
                subsequence_hashes = [
                    sum(
                        char_hashes[i, positions] for i, positions in enumerate(pattern)
                    )
                    for pattern in patterns
                ]
                yield word_ids, np.vstack(subsequence_hashes) >> (
                    32 - _FEATURE_BITS
                ), weights

    def apply(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's hashed subsequence features with `coefficients`."""
        scores = np.zeros(len(words), np.float32)
        for word_ids, subsequences, weights in self.features(words):
            scores[word_ids] = weights @ coefficients.take(subsequences)
        return scores

    def _patterns(self, padded_len: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the character positions and weights of all subsequences for a padded length."""
        patterns = [
            np.array(
                [
                    (first, *rest)
                    for first in range(padded_len)
                    for rest in itertools.combinations(
                        range(
                            first + 1, min(padded_len, first + length + self.max_gaps)
                        ),
                        length - 1,
                    )
                ]
            ).T
            for length in self.lengths
            if length <= padded_len
        ]
        gaps = np.concatenate(
            [pattern[-1] - pattern[0] + 1 - len(pattern) for pattern in patterns]
        )
        weights = self.decay**gaps
        return patterns, (weights / np.linalg.norm(weights)).astype(np.float32)


class Nystroem:
    """A feature map built from landmark words, whose inner products approximate the kernel."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: pa.Array) -> None:
        self._kernel, self._count = kernel, len(landmarks)
        entries = [_sparse_entries(*batch) for batch in kernel.features(landmarks)]
        landmark_ids, subsequences, weights = map(
            np.concatenate, zip(*entries, strict=True)
        )
        order = np.argsort(subsequences, kind="stable")
        self._owners = landmark_ids[order]
        self._weights = weights[order]
        self._subsequences = subsequences[order]
        self._holders = np.bincount(subsequences, minlength=FEATURES).astype(np.int32)
        self._first_holders = run_offsets(self._holders).astype(np.int32)
        gram_matrix = self.similarities(landmarks) + 1e-4 * np.eye(self._count)
        self._whitening = np.linalg.inv(np.linalg.cholesky(gram_matrix)).T.astype(
            np.float32
        )

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between the words and the landmarks."""
        kernel_matrix = np.zeros((len(words), self._count), np.float32)
        for word_ids, *batch in self._kernel.features(words):
            rows, subsequences, weights = _sparse_entries(
                np.arange(len(word_ids)), *batch
            )
            match_counts = self._holders[subsequences]
            matches = spans(self._first_holders[subsequences], match_counts)
            flat_indices = (
                np.repeat(rows, match_counts) * self._count + self._owners[matches]
            )
            products = np.repeat(weights, match_counts) * self._weights[matches]
            sums = np.bincount(flat_indices, products, len(word_ids) * self._count)
            kernel_matrix[word_ids] = sums.reshape(len(word_ids), -1)
        return kernel_matrix

    def coordinates(self, words: pa.Array) -> np.ndarray:
        """Return each word's Nyström features."""
        return self.similarities(words) @ self._whitening

    def table(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert linear coefficients over the coordinates into one weight per hashed subsequence.

        This makes the cost of scoring a word independent of the number of landmarks.
        """
        weights = self._weights * (self._whitening @ coefficients)[self._owners]
        return np.bincount(self._subsequences, weights, FEATURES).astype(np.float32)


def _sparse_entries(
    word_ids: np.ndarray, subsequences: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    return [
        array.ravel()
        for array in np.broadcast_arrays(word_ids, subsequences, weights[:, None])
    ]
