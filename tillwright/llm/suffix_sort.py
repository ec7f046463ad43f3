"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for an in-memory block of bytes within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwright.llm.batches import is_run_start

_WORD_BYTES = 8


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first `depth` bytes.

    Only S-type suffixes, those smaller than their successors, are sorted by comparison. Each L-type suffix
    is one byte followed by a smaller suffix, so its position can be induced in a single scan over the buckets.
    """
    if not len(data):
        return np.empty(0, np.int64)
    s_type_mask = is_s_type(data)
    return _induced_sort(
        data, s_type_mask, _comparison_sort(data, np.flatnonzero(s_type_mask), depth)
    )


def lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the one before it, capped at `depth`."""
    words = _read_machine_words(data, depth, "<u8")
    lcp = np.zeros(len(suffixes), np.int64)
    pending = np.arange(1, len(suffixes))
    for offset in range(0, depth, _WORD_BYTES):
        diff_bits = (
            words[suffixes[pending - 1] + offset] ^ words[suffixes[pending] + offset]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[pending] = offset + trailing_zeros.astype(np.int64) // 8
        pending = pending[diff_bits == 0]
    shorter_length = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(np.minimum(lcp, shorter_length), depth)


def is_s_type(data: np.ndarray) -> np.ndarray:
    """Return whether each suffix is smaller than the next. In a run of equal bytes, the first different byte decides."""
    run_starts = np.flatnonzero(is_run_start(data))
    run_values = data[run_starts]
    return np.repeat(
        np.append(run_values[:-1] < run_values[1:], False),
        np.diff(run_starts, append=len(data)),
    )


def _comparison_sort(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first machine word, breaking ties by the remaining bytes and then shortest first."""
    first_words = _read_machine_words(data, depth, ">u8")[starts].astype(np.uint64)
    order = np.argsort(first_words)
    starts = starts[order]
    is_group_start = is_run_start(first_words[order])
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    tied_starts = np.sort(starts[is_tied])[::-1]
    width = max(depth, _WORD_BYTES)
    prefixes = sliding_window_view(np.pad(data, (0, width)), width)[tied_starts]
    starts[is_tied] = tied_starts[
        np.argsort(prefixes.view(f"S{width}").ravel(), kind="stable")
    ]
    return starts


def _induced_sort(
    data: np.ndarray, s_type_mask: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Induce the full order by scanning buckets in ascending byte order. In each bucket, L-type precedes S-type."""
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    queues[data[-1]].append(np.array([len(data) - 1]))
    sorted_parts = []

    def scan(suffixes: np.ndarray) -> None:
        sorted_parts.append(suffixes)
        predecessors = suffixes[suffixes > 0] - 1
        l_type = predecessors[~s_type_mask[predecessors]]
        l_type = l_type[np.argsort(data[l_type], kind="stable")]
        buckets = data[l_type]
        bounds = np.flatnonzero(is_run_start(buckets)).tolist()
        for start, stop in zip(bounds, [*bounds[1:], len(l_type)], strict=False):
            queues[buckets[start]].append(l_type[start:stop])

    s_type_bounds = np.searchsorted(data[sorted_s_type], np.arange(257))
    for byte in np.flatnonzero(np.bincount(data)).tolist():
        while queues[byte]:
            parts, queues[byte] = queues[byte], []
            scan(np.concatenate(parts))
        scan(sorted_s_type[s_type_bounds[byte] : s_type_bounds[byte + 1]])
    return np.concatenate(sorted_parts)


def _read_machine_words(data: np.ndarray, depth: int, dtype: str) -> np.ndarray:
    """Read the eight bytes at each position as an integer, zero-padded for `depth` positions past the end."""
    padded = np.pad(data, (0, depth + _WORD_BYTES))
    return np.ndarray(len(data) + depth, dtype, padded, strides=(1,))
