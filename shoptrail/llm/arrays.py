"""NumPy helpers for work on ragged data inside tasks."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over all bits, with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Give the position at which each run begins when runs of these lengths lie end to end."""
    return np.cumsum(counts) - counts


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Give the number of its run to each element of runs that lie end to end."""
    return np.repeat(np.arange(len(counts)), counts)


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    return np.arange(counts.sum()) + np.repeat(starts - run_offsets(counts), counts)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Split a list column without nulls into its values and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Cut values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
