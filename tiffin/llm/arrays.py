"""NumPy utilities for ragged arrays: variable-length sequences stored in one flat array.

`offsets` always has one more entry than there are sequences: sequence i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Mask n keeps the first n bytes of a little-endian word.
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def iter_batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) slices of sequences with at most `max_size` values in total.

    A sequence longer than `max_size` gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_run_start], max_ends[np.roll(is_run_start, -1)]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any half-open span."""
    boundaries = np.column_stack(merge_spans(starts, ends)).ravel()
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each query in sorted, non-empty `keys`; return the indices and a match mask."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def sliding_byte_view(data: np.ndarray, dtype: str, padding: int = 0) -> np.ndarray:
    """Return the `dtype` value at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate(
        [data, np.zeros(np.dtype(dtype).itemsize + padding, np.uint8)]
    )
    return np.ndarray(len(data) + padding, dtype, padded, strides=1)


def mix_hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(_GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    combined = first * _MULTIPLIER_1
    combined += second
    combined ^= combined >> 32
    combined *= _MULTIPLIER_2
    return combined


def hash_windows(
    symbols: np.ndarray, window_size: int, seed: int = 0, span: int = 1
) -> np.ndarray:
    """Hash each sliding window of `window_size` symbols; each input value already covers `span`."""
    hashes = mix_hash64(symbols, seed)
    while span < window_size:
        step = min(span, window_size - span)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        span += step
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span. Spans must be non-empty."""
    words64 = sliding_byte_view(data, "<u8")
    lengths = ends - starts
    hashes = mix_hash64(words64[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    tail_word_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_word_counts)
    byte_offsets = 8 * concat_ranges(1, tail_word_counts)
    tail_words = (
        words64[starts[span_indices] + byte_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix_hash64(tail_words ^ mix_hash64(byte_offsets)),
        lengths_to_offsets(tail_word_counts)[:-1],
    )
    return hashes
