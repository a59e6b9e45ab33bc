"""NumPy helpers for ragged arrays, stored as flat values plus offsets.

List `i` of such an array is `values[offsets[i] : offsets[i + 1]]`, as in Arrow.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finaliser constants.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_to_offsets(parent_indices: np.ndarray, lists: int) -> np.ndarray:
    """Convert `parent_indices`, which must be sorted, to offsets. `lists` is the list count."""
    return np.searchsorted(parent_indices, np.arange(lists + 1))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def count_leading_true(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values before the first false value in each list."""
    stops = np.append(np.flatnonzero(~flags), len(flags))
    return (
        np.minimum(stops[np.searchsorted(stops, offsets[:-1])], offsets[1:])
        - offsets[:-1]
    )


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets; the inverse of `from_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or `default` if it is missing. `keys` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each sliding window, in `log(width)` passes."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < width:
        return values[:0]
    if width == 0:
        return np.zeros(len(values) + 1, np.uint64)
    if width == 1:
        return values
    if width % 2:
        return (
            window_hashes(values, width - 1)[:-1] * np.uint64(_GOLDEN_RATIO_64)
            + values[width - 1 :]
        )
    half = width // 2
    half_hashes = window_hashes(values, half)
    return (
        half_hashes[:-half] * np.uint64(pow(_GOLDEN_RATIO_64, half, 2**64))
        + half_hashes[half:]
    )


def merge_spans(
    parent_indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans with the same parent index; the result is sorted."""
    if not len(parent_indices):
        return parent_indices, start, end
    stride = int(end.max()) + 1
    start = parent_indices * stride + start
    end = parent_indices * stride + end
    order = np.argsort(start)
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_first = np.concatenate([[True], start[1:] > max_end[:-1]])
    return (
        start[is_first] // stride,
        start[is_first] % stride,
        max_end[np.roll(is_first, -1)] % stride,
    )


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each node to its connected component's minimum, omitting self-loops."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root, (left, right) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    non_root = root != np.arange(len(nodes))
    return nodes[non_root], nodes[root[non_root]]
