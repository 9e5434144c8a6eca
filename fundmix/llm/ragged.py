"""Helpers for ragged arrays stored as one flat array, where segment ``i`` spans ``bounds[i]:bounds[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    non_empty = np.diff(bounds) > 0
    non_empty_sums = np.add.reduceat(values, bounds[:-1][non_empty], axis=-1)
    totals = np.zeros((*values.shape[:-1], len(non_empty)), non_empty_sums.dtype)
    totals[..., non_empty] = non_empty_sums
    return totals


def count_distinct_pairs(
    segment_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (segment, value) pairs and their counts. Inputs must be non-negative integers."""
    stride = int(values.max(initial=0)) + 1
    keys, counts = np.unique(
        segment_indices.astype(np.int64) * stride + values, return_counts=True
    )
    return *np.divmod(keys, stride), counts


def to_list_array(
    segment_indices: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.ListArray:
    """Build an Arrow array of ``count`` lists. ``values`` must already be sorted by segment index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_indices, np.arange(count + 1)).astype(np.int32), values
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``budget``. An oversized item gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop
