"""Vectorized edit-distance prefilter for text pairs, with no false negatives.

Each pair's dynamic programming (DP) matrix is computed along a diagonal band, with 64 rows per
machine word (Myers, 1999). Each word lags one column behind the word above it, so a single array
operation updates all words of all pairs. The band moves down one word per pass of 65 steps.
"""

from collections.abc import Sequence

import numpy as np

from shoptrail.llm.arrays import run_offsets

_ROWS_PER_WORD = 64
_COLUMNS_PER_PASS = _ROWS_PER_WORD + 1
_BEFORE, _AFTER, _SYMBOLS = 254, 255, 256
_BITS = np.uint64(1) << np.arange(_ROWS_PER_WORD, dtype=np.uint64)
_LOW_BITS = np.append(np.uint64(0), _BITS.cumsum())
_WORDS_PER_BATCH = 1 << 15
_SMALL_BATCH_PAIRS = 12
_PAIRS_PER_TEXT_FOR_PIVOT = 4


class EditDistanceFilter:
    """Prefilter for pairs of `texts`. Works best if `pivot` indexes a representative text."""

    def __init__(self, texts: Sequence[str], pivot: int) -> None:
        self._folded = _ByteEncodedTexts(texts)
        self._pivot = pivot
        self._from_pivot: np.ndarray | None = None

    def may_be_within(self, pairs: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose edit distance may be within their limit.

        Each column of `pairs` holds two text indices. There are no false negatives. False positives
        are possible because characters are hashed to bytes, and because small batches skip the
        distance computation: they are faster to verify individually.
        """
        lengths = self._folded.lengths
        if self._from_pivot is None and len(limits) > _PAIRS_PER_TEXT_FOR_PIVOT * len(
            lengths
        ):
            pivot_pairs = np.stack(
                [np.arange(len(lengths)), np.full(len(lengths), self._pivot)]
            )
            self._from_pivot = self._distances(
                pivot_pairs, np.full(len(lengths), 2 * limits.max())
            )
        # The difference in length, or in pivot distance (triangle inequality), is a lower bound.
        first, second = (lengths if self._from_pivot is None else self._from_pivot)[
            pairs
        ]
        is_candidate = np.abs(first - second) <= limits
        if np.count_nonzero(is_candidate) > _SMALL_BATCH_PAIRS:
            is_candidate[is_candidate] = (
                self._distances(pairs[:, is_candidate], limits[is_candidate])
                <= limits[is_candidate]
            )
        return is_candidate

    def _distances(self, pairs: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the edit distance of each byte-encoded pair, capped at its limit plus one."""
        first_lengths, second_lengths = self._folded.lengths[pairs]
        pairs = np.where(first_lengths > second_lengths, pairs[::-1], pairs)
        distances = limits + 1
        pending = np.flatnonzero(np.abs(first_lengths - second_lengths) <= limits)
        pending = pending[np.argsort(-limits[pending])]
        while len(pending):
            batch_size = _WORDS_PER_BATCH // _band_words(limits[pending[0]]) + 1
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            distances[batch] = _compute_banded_distances(
                self._folded, *pairs[:, batch], limits[batch]
            )
        return distances


class _ByteEncodedTexts:
    """Texts encoded as one byte per character. Collisions can only lower an edit distance."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._starts = run_offsets(self.lengths + 2) + 1
        self._symbols = np.full((self.lengths + 2).sum(), _AFTER, np.uint8)
        self._symbols[self._starts - 1] = _BEFORE
        for start, text in zip(self._starts, texts, strict=True):
            code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            self._symbols[start : start + len(text)] = code_points % _BEFORE

    def at(self, text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at `positions`, with sentinels for out-of-range positions."""
        return self._symbols[
            self._starts[text_indices] + positions.clip(-1, self.lengths[text_indices])
        ]

    def masks(self, text_indices: np.ndarray, word_idx: int) -> np.ndarray:
        """Return, per text and symbol, a bitmask of the matching rows in one machine word."""
        masks = np.zeros((len(text_indices), _SYMBOLS), np.uint64)
        symbols = self.at(
            text_indices[:, None], word_idx * _ROWS_PER_WORD + np.arange(_ROWS_PER_WORD)
        )
        np.add.at(masks, (np.arange(len(text_indices))[:, None], symbols), _BITS)
        return masks


def _band_words(limit: int) -> int:
    return limit // _COLUMNS_PER_PASS + 2


def _compute_banded_distances(
    encoded: _ByteEncodedTexts,
    shorter: np.ndarray,
    longer: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Compute banded edit distances, stopping early for pairs that exceed their limit.

    The shorter text indexes the DP rows. Distances never decrease along the diagonal through the
    final cell and are constant beyond it, where both texts have the same padding. That diagonal
    can therefore be read after any pass.
    """
    length_diffs = encoded.lengths[longer] - encoded.lengths[shorter]
    lookahead = (limits + length_diffs) // 2
    num_words = _band_words(limits.max())
    slots = np.arange(num_words)[:, None]
    rows_to_diagonal = lookahead - length_diffs + _COLUMNS_PER_PASS * (1 - slots)
    text_indices, inverse = np.unique(shorter, return_inverse=True)
    masks = np.array(
        [encoded.masks(text_indices, word_idx) for word_idx in range(num_words)]
    )

    state = np.zeros((4, num_words, len(limits)), np.uint64)
    state[0] = _LOW_BITS[-1]
    distances = np.zeros_like(limits)
    active = np.arange(len(limits))
    # The band stays at the top until pass 0. `top_distances` is measured just above its first word.
    top_distances = np.zeros_like(limits)
    pass_idx = -lookahead.max() // _COLUMNS_PER_PASS
    while len(active):
        positions = (
            _COLUMNS_PER_PASS * pass_idx
            - max(pass_idx, 0)
            + np.arange(1 - num_words, _COLUMNS_PER_PASS)[:, None]
        )
        columns = encoded.at(longer[active], positions + lookahead[active])
        offsets = (
            (slots + max(pass_idx, 0)) % num_words * len(text_indices) + inverse[active]
        ) * _SYMBOLS
        _advance_columns(state, masks.ravel(), offsets, columns)
        top_distances += (columns[num_words - 1 :] != _BEFORE).sum(axis=0)
        pass_idx += 1
        if pass_idx <= 0:
            continue

        rows = rows_to_diagonal[:, active]
        carries = (state[2] - state[3]).view(np.int64)
        deltas = _net_delta(
            state[:2] & _LOW_BITS[rows.clip(0, _ROWS_PER_WORD)]
        ) - carries * (rows > _ROWS_PER_WORD)
        distances[active] = top_distances + deltas.sum(axis=0)
        unfinished = (distances[active] <= limits[active]) & (
            pass_idx * _ROWS_PER_WORD < encoded.lengths[shorter[active]]
        )

        top_distances += _net_delta(state[:2, 0]) - carries[0]
        active = active[unfinished]
        top_distances = top_distances[unfinished]
        state = np.roll(state.compress(unfinished, 2), -1, 1)
        state[0, -1], state[1:, -1] = _LOW_BITS[-1], 0
        masks[(pass_idx - 1) % num_words] = encoded.masks(
            text_indices, pass_idx - 1 + num_words
        )
    return np.minimum(distances, limits + 1)


def _net_delta(delta_bits: np.ndarray) -> np.ndarray:
    increments, decrements = np.bitwise_count(delta_bits).astype(np.int64)
    return increments - decrements


def _advance_columns(
    state: np.ndarray, masks: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> None:
    """Advance every word by one pass of columns, updating `state` in place.

    `state` holds the positive and negative vertical delta bit vectors (`vp`, `vn`), followed by the
    horizontal deltas (`hp`, `hn`) of each word's last row in the latest column, which carry into
    the word below. `d0` marks the rows with a zero diagonal delta.
    """
    vp, vn, hp_carry, hn_carry = state
    columns, has_started = columns.astype(np.intp), columns[len(vp) - 1 :] != _BEFORE
    (d0, hp, hn), mask_indices = np.empty_like(state[:3]), np.empty_like(offsets)
    for step in range(_COLUMNS_PER_PASS):
        np.add(offsets, columns[step : step + len(vp)][::-1], out=mask_indices)
        matches = masks.take(mask_indices, mode="wrap")
        matches[1:] |= hn_carry[:-1]
        np.bitwise_and(matches, vp, out=d0)
        d0 += vp
        d0 ^= vp
        d0 |= matches
        d0 |= vn
        np.invert(np.bitwise_or(d0, vp, out=hp), out=hp)
        hp |= vn
        np.bitwise_and(d0, vp, out=hn)

        np.add(hp, hp, out=vn)
        np.add(hn, hn, out=vp)
        vn[0] |= has_started[step]
        vn[1:] |= hp_carry[:-1]
        vp[1:] |= hn_carry[:-1]
        np.right_shift(hp, _ROWS_PER_WORD - 1, out=hp_carry)
        np.right_shift(hn, _ROWS_PER_WORD - 1, out=hn_carry)
        vp |= np.invert(np.bitwise_or(d0, vn, out=hp), out=hp)
        vn &= d0
