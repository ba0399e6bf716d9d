"""Vectorized byte-level and word-level operations on Arrow text columns."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffin.llm import arrays

# Target bytes of text per block. Task memory scales with this or the longest text, if larger.
BLOCK_BYTES = 4 * 2**20


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy have separate allocators, and each retains freed memory. Spark reuses its Python
    workers, so later tasks would otherwise inherit the peak usage of both allocators.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of non-null texts, each covering about `block_bytes` bytes.

    Texts are never split. Unused memory is released before and after each slice is processed.
    """
    offsets = arrays.lengths_to_offsets(pc.binary_length(texts).to_numpy())
    release_memory()
    for start, end in arrays.iter_batch_slices(offsets, block_bytes):
        yield slice(start, end)
        release_memory()


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about `block_bytes` bytes of `text` each."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], block_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key_column].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield combined[:last_key_start]
        pending = [combined[last_key_start:]]
    yield from pending


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. This is the inverse of `as_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode by exact equality, returning the distinct values and each input's index."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def to_numpy_mask(condition: pa.BooleanArray) -> np.ndarray:
    return condition.to_numpy(zero_copy_only=False)


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like `np.isin`, but by hashing instead of sorting."""
    return to_numpy_mask(pc.is_in(pa.array(values), pa.array(value_set)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a hash of each string. The strings must be non-empty."""
    data, offsets = as_bytes(strings)
    return arrays.hash_spans(data, offsets[:-1], offsets[1:])


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. Word i is `data[starts[i]:ends[i]]`."""

    data: np.ndarray
    byte_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        data, offsets = as_bytes(texts)
        return cls._runs(data, offsets, (data != 0x20) & ~_between(data, "\t", "\r"))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Extract runs of Unicode letters, marks and digits. `1,234.5` counts as one word."""
        data, offsets = as_bytes(texts)
        is_digit = _between(data, "0", "9")
        in_word = is_digit | _between(data | 0x20, "a", "z")

        separators = 1 + np.flatnonzero(is_digit[:-2] & is_digit[2:])
        separators = separators[np.isin(data[separators], list(b".,"))]
        in_word[
            separators[
                ~np.isin(separators, offsets) & ~np.isin(separators + 1, offsets)
            ]
        ] = True

        non_ascii = np.flatnonzero(data >= 0x80)
        code_points, char_ids = distinct(pa.array(to_code_points(data[non_ascii])))
        is_word_char = [
            unicodedata.category(chr(c))[0] in "LMN" for c in code_points.to_pylist()
        ]
        byte_to_char = np.cumsum(data[non_ascii] >= 0xC0) - 1
        in_word[non_ascii] = np.array(is_word_char, bool)[char_ids][byte_to_char]
        return cls._runs(data, offsets, in_word)

    @classmethod
    def _runs(cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, offsets, in_word, starts, ends, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        return from_bytes(self.data[self.in_word], offsets).view(pa.string())

    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self.data, self.starts, self.ends)


def sliding_windows(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start offset of every window of `length` values within a row."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), arrays.concat_ranges(
        offsets[:-1], counts
    )


def maximal_runs(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge each row's overlapping or adjacent spans into row-relative (`start`, `end`) runs."""
    # Shift each row by its index so that spans in adjacent rows are not merged.
    shifted_offsets = offsets + np.arange(len(offsets))
    starts, ends = arrays.merge_spans(starts + rows, ends + rows)
    run_offsets = np.searchsorted(starts, shifted_offsets)
    row_starts = shifted_offsets[arrays.offsets_to_parent_indices(run_offsets)]
    return as_lists(
        as_structs(start=starts - row_starts, end=ends - row_starts), run_offsets
    )
