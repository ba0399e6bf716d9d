"""Suffix array construction for a single shard, using two-stage induced sorting.

Only S-type suffixes (those smaller than the next suffix) are sorted by comparison. The order of the
remaining L-type suffixes is induced from them in one scan over the first-byte buckets (Itoh and
Tanaka, "An efficient method for in memory construction of suffix arrays", 1999).
"""

from __future__ import annotations

import numpy as np

from tiffin.llm import arrays


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first `depth` bytes.

    `data` must be non-empty and end with a non-zero byte, since reads past the end are zero-padded.
    """
    is_s_type = _is_s_type(data)
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_offsets = arrays.lengths_to_offsets(bucket_sizes)

    # Within a bucket, S-type suffixes sort after L-type suffixes.
    s_suffixes = _sort_by_prefix(data, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffixes = np.empty(len(data), np.int64)
    suffixes[arrays.concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    next_free = bucket_offsets[:-1].copy()

    def induce_l_type(scanned: np.ndarray) -> None:
        """Append the L-type predecessors of `scanned` to their buckets, preserving order."""
        predecessors = scanned[scanned > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        counts = np.bincount(data[predecessors], minlength=256)
        suffixes[arrays.concat_ranges(next_free, counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        next_free[:] += counts

    induce_l_type(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = bucket_offsets[byte]
        # Runs of a repeated byte append to the current bucket while it is being scanned.
        while scan_start < (scan_end := next_free[byte]):
            induce_l_type(suffixes[scan_start:scan_end])
            scan_start = scan_end
        induce_l_type(suffixes[scan_start : bucket_offsets[byte + 1]])
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous suffix.

    Lengths are in bytes and capped at `depth`. The first entry is 0.
    """
    words = arrays.sliding_byte_view(data, "<u8", depth).copy()
    lcp = np.zeros(len(suffixes), np.int64)
    pairs = np.arange(1, len(suffixes))
    left = suffixes[:-1]
    right = suffixes[1:]
    for offset in range(0, depth, 8):
        diff_bits = words[offset:][left] ^ words[offset:][right]
        mismatched = np.flatnonzero(diff_bits)
        trailing_zeros = np.bitwise_count(
            ~diff_bits[mismatched] & (diff_bits[mismatched] - 1)
        )
        lcp[pairs[mismatched]] = offset + trailing_zeros.astype(np.int64) // 8
        matched = np.flatnonzero(diff_bits == 0)
        pairs = pairs[matched]
        left = left[matched]
        right = right[matched]
    lcp[pairs] = depth
    shorter_lengths = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lcp, np.minimum(shorter_lengths, depth))


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, whose first byte is less than the next differing byte."""
    run_starts = np.flatnonzero(arrays.mark_run_starts(data))
    is_s_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(data)))


def _sort_by_prefix(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as integers, breaking ties on `depth` bytes."""
    sort_keys = arrays.sliding_byte_view(data, ">u8")[starts].astype(np.uint64)
    order = np.argsort(sort_keys)
    starts = starts[order]
    is_run_start = arrays.mark_run_starts(sort_keys[order])
    tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    prefixes = arrays.sliding_byte_view(data, f"S{depth}")[starts[tied]]
    starts[tied] = starts[tied][np.argsort(prefixes, kind="stable")]
    return starts
