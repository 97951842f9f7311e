"""Exact bounded edit distance using a banded diagonal algorithm (Landau and Vishkin, 1989)."""

import numpy as np

from shoptrail.llm.grams import edit_distance_lower_bound

_GRAM_SIZE = 7
_SMALL_SHIFT_LIMIT = 4
_ANCHOR_SIZE = 8


def edit_distance(source: str, target: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `max_edits`."""
    length_diff = len(target) - len(source)
    if (
        abs(length_diff) > max_edits
        or edit_distance_lower_bound(source, target, _GRAM_SIZE) > max_edits
    ):
        return None
    source_codes, target_codes = (
        np.append(np.frombuffer(text.encode("utf-32-le"), np.int32), np.int32(sentinel))
        for text, sentinel in ((source, -1), (target, -2))
    )
    # Track the furthest source position reachable on each diagonal with the current edit count.
    diagonals = np.arange(-max_edits - 1, max_edits + 2)
    center = max_edits + 1
    furthest = np.full(len(diagonals), -1)
    ends = np.minimum(len(source), len(target) - diagonals)
    for edits in range(max_edits + 1):
        # Prune diagonals that cannot reach the final diagonal within the remaining edits.
        low = center + max(-edits, -len(source), length_diff - max_edits + edits)
        high = center + min(edits, len(target), length_diff + max_edits - edits) + 1
        positions = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        positions = np.minimum(
            np.maximum(positions, furthest[low - 1 : high - 1]), ends[low:high]
        )
        furthest[low:high] = positions
        active = (
            low
            + (
                source_codes[positions] == target_codes[positions + diagonals[low:high]]
            ).nonzero()[0]
        )
        while len(active) > _SMALL_SHIFT_LIMIT:
            furthest[active] = positions = furthest[active] + 1
            active = active[
                source_codes[positions] == target_codes[positions + diagonals[active]]
            ]
        for i in active.tolist():
            furthest[i] = _extend_match(
                source, target, int(furthest[i]) + 1, i - center
            )
        if furthest[center + length_diff] == len(source):
            return edits
    return None


def edit_distance_upper_bound(source: str, target: str, max_edits: int) -> int | None:
    """Return a single-pass upper bound on the edit distance, or None if it exceeds `max_edits`.

    At each mismatch, greedily replace everything up to the nearest anchor where the strings match.
    """
    pos = shift = edits = 0
    while True:
        pos = _extend_match(source, target, pos, shift)
        remaining = max(len(source), len(target) - shift) - pos
        edit_budget = max_edits - edits
        if remaining <= edit_budget:
            return edits + remaining
        start, skipped, best_skips = pos + shift, 0, None
        while skipped <= edit_budget and pos + skipped < len(source):
            anchor = source[pos + skipped : pos + skipped + _ANCHOR_SIZE]
            if (
                match_pos := target.find(
                    anchor, start, start + edit_budget + len(anchor)
                )
            ) >= 0:
                best_skips = skipped, match_pos - start
                edit_budget = max(best_skips) - 1
            skipped += 1
        if best_skips is None:
            return None
        source_skip, target_skip = best_skips
        pos = pos + source_skip
        shift = shift + target_skip - source_skip
        edits = edits + max(best_skips)


def _extend_match(source: str, target: str, pos: int, shift: int) -> int:
    """Return the end of the matching run starting at `pos`, using exponential search."""
    end = min(len(source), len(target) - shift)
    stride = 1
    while stride and pos < end:
        if source[pos : pos + stride] == target[pos + shift : pos + shift + stride]:
            pos, stride = pos + stride, stride * 2
        else:
            stride //= 2
    return min(pos, end)
