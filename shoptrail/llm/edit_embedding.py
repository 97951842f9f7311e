"""Embed edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits the current character and advances based on a random bit that
depends on the step and the character. All texts use the same random bits, so two walks quickly
resynchronize after an edit and their outputs differ in few positions.

A fingerprint samples each walk's output at fixed steps: one from each of 16 intervals per doubling
of the step number. It therefore covers the whole text, and its size is logarithmic in the text
length. Symbol 0 pads the steps after a walk ends.
"""

from collections.abc import Sequence

import numpy as np

from shoptrail.llm.arrays import splitmix64, run_offsets

_STRETCHES = 16
_DOUBLINGS = 30
_SYMBOLS = 256
_COIN_PERIOD = 1024
_CHARACTERS_PER_GROUP = 1 << 23
_CELLS_PER_BLOCK = 1 << 16


class EditEmbedding:
    """Seeded random walks, their sampled steps, and the samples that form each LSH band."""

    def __init__(
        self, walks: int, bands_per_walk: int, band_size: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        self._walks = walks
        self._widths = np.repeat(np.append(1, 1 << np.arange(_DOUBLINGS)), _STRETCHES)
        shape = (walks, len(self._widths))
        self._steps = run_offsets(self._widths) + rng.integers(self._widths, size=shape)

        # A state is a (walk, step) pair. State and symbol determine the dwell time and next state.
        advances = rng.random((walks, _COIN_PERIOD, _SYMBOLS)) < 0.5
        dwell_steps = np.ones(advances.shape, np.uint8)
        pending = ~advances
        while pending.any():
            dwell_steps += pending
            pending &= ~(advances := np.roll(advances, -1, axis=1))
        self._stays = dwell_steps.ravel()
        self._first_states = np.arange(walks)[:, None] * _COIN_PERIOD * _SYMBOLS
        next_steps = (np.arange(_COIN_PERIOD)[:, None] + dwell_steps) % _COIN_PERIOD
        self._next_states = (
            self._first_states[:, None] + next_steps * _SYMBOLS
        ).ravel()

        # Each sample picks the lowest-priority interval present in the fingerprint. This is
        # uniform over its steps, and texts of similar length pick the same interval.
        sample_shape = (walks, bands_per_walk, band_size, len(self._widths))
        priorities = rng.exponential(size=sample_shape) / self._widths
        is_running_min = priorities == np.minimum.accumulate(priorities, axis=-1)
        intervals = np.maximum.accumulate(
            is_running_min * np.arange(len(self._widths)), axis=-1
        )
        self._draws = (
            np.moveaxis(intervals, -1, 0) * walks + np.arange(walks)[:, None, None]
        )
        self._salts = rng.integers(1 << 63, size=sample_shape[:-1], dtype=np.uint64)

    def fingerprints(self, texts: Sequence[str]) -> dict[str, bytes]:
        """Return a fingerprint for each distinct text, batching texts of similar length."""
        pending = sorted(set(texts) - {""}, key=len)
        fingerprints = {"": bytes(self._walks)}
        while pending:
            batch_size = min(
                len(pending), _CHARACTERS_PER_GROUP // len(pending[-1]) + 1
            )
            batch = [pending.pop() for _ in range(batch_size)]
            fingerprints.update(zip(batch, self._walk(batch), strict=True))
        return fingerprints

    def likeness(self, first: bytes, second: bytes) -> float:
        """Estimate the fraction of steps at which two outputs match, over the longer output."""
        size = max(len(first), len(second))
        left, right = (
            np.frombuffer(fp.ljust(size, b"\0"), np.uint8) for fp in (first, second)
        )
        widths = self._widths[: size // self._walks].repeat(self._walks)
        return 1 - (widths @ (left != right)) / max(widths @ (left | right > 0), 1)

    def bands(self, fingerprint: bytes) -> np.ndarray:
        """Hash the sampled symbols of each band. Near duplicates are likely to share a hash."""
        positions = self._draws[len(fingerprint) // self._walks - 1]
        symbols = np.frombuffer(fingerprint, np.uint8)[positions]
        return splitmix64(self._salts + symbols).sum(axis=-1).ravel().view(np.int64)

    def _walk(self, texts: list[str]) -> list[bytes]:
        """Fingerprint a batch with vectorized walks. `texts` must be sorted longest first."""
        lengths = np.array([len(text) for text in texts])
        symbols = np.zeros((len(texts), lengths[0] + 1), np.uint8)
        for row, text in zip(symbols, texts, strict=True):
            code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            row[: len(text)] = code_points % (_SYMBOLS - 1) + 1

        dwell_steps = np.empty((self._walks, *symbols.shape), np.uint8)
        states = self._first_states.repeat(len(texts), axis=1)
        start = 0
        while num_active := np.count_nonzero(lengths > start):
            block = slice(start, start := start + _CELLS_PER_BLOCK // num_active + 1)
            lookup_indices = (
                symbols[:num_active, block]
                .T[:, None]
                .repeat(self._walks, axis=1)
                .astype(np.intp)
            )
            states = states[:, :num_active]
            for lookup_idx in lookup_indices:
                lookup_idx += states
                states = self._next_states[lookup_idx]
            dwell_steps[:, :num_active, block] = self._stays[lookup_indices].transpose(
                1, 2, 0
            )

        fingerprints = []
        for text_idx, length in enumerate(lengths):
            last_steps = (
                dwell_steps[:, text_idx, :length].cumsum(axis=1, dtype=np.int64) - 1
            )
            positions = np.array([*map(np.searchsorted, last_steps, self._steps)]).T
            fingerprints.append(
                symbols[text_idx, positions[positions.min(axis=1) < length]].tobytes()
            )
        return fingerprints
