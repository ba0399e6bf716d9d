"""Shingling, b-bit MinHash signatures and multi-index hashing.

A signature has one b-bit symbol per hash function (Li and Koenig, "b-bit minwise hashing", 2010).
It is split into chunks. By the pigeonhole principle, two signatures that differ in at most
`radius` symbols have a chunk with at most `chunk_errors` differences. Indexing each chunk once for
every combination of that many ignored symbols therefore gives all such pairs a shared key (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa

from tiffin.llm import arrays
from tiffin.llm.texts import Words

# Number of shingles per MinHash batch, sized to fit in the CPU cache.
_STRIDE = 2**16

# Number of signatures expanded into all their keys per batch when looking up a key's chunk.
_SIGNATURE_BATCH_SIZE = 2**10


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's word shingles, and per-text offsets.

    A text with fewer than `shingle_size` words forms a single shingle, or none if it has no words.
    """
    words = Words.between_blanks(texts)
    # Pad short texts to the shingle size with a sentinel symbol.
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    symbols = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    hashes = arrays.hash_windows(symbols, shingle_size)
    starts = arrays.lengths_to_offsets(words.counts + padding)[:-1]
    counts = np.maximum(words.counts + padding - shingle_size + 1, 0)

    shingles = np.concatenate(
        [np.sort(hashes[i : i + n]) for i, n in zip(starts, counts)]
    )
    offsets = arrays.lengths_to_offsets(counts)
    is_first = arrays.mark_run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], arrays.lengths_to_offsets(
        arrays.totals(is_first, offsets)
    )


@dataclass(frozen=True)
class MultiIndex:
    """Layout of MinHash signatures and their multi-index.

    Longer chunks reduce collisions between unrelated documents; more chunks make it less likely
    that the signatures of similar documents fall outside the radius.
    """

    chunks: int = 32
    chunk_length: int = 6
    chunk_errors: int = 1
    bits: int = 8

    def __post_init__(self):
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(
                "An index needs chunks that are longer than their allowed errors."
            )
        if not 1 <= self.bits <= 16:
            raise ValueError("A symbol has 1 to 16 bits.")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which a pair always shares a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def _words_per_plane(self) -> int:
        return math.ceil(self.length / 64)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            math.comb(self.length, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (self.length - n)
            for n in range(self.radius + 1, self.length + 1)
        )

    def symbols(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of b-bit MinHash values per shingle set. Sets must be non-empty."""
        multipliers = (arrays.mix_hash64(np.arange(self.length)) | 1).astype(np.uint32)
        values = (shingles >> 32).astype(np.uint32)
        minima = np.empty((self.length, len(offsets) - 1), np.uint32)
        for start, end in arrays.iter_batch_slices(offsets, _STRIDE):
            batch = values[offsets[start] : offsets[end]]
            set_starts = offsets[start:end] - offsets[start]
            for row, multiplier in zip(minima, multipliers):
                row[start:end] = np.minimum.reduceat(batch * multiplier, set_starts)
        # A product's low bits depend only on the shingle's low bits. Without rehashing, unrelated
        # short texts could collide under all hash functions at once.
        symbols = np.empty(minima.shape, np.uint16)
        for row, minimum in zip(symbols, minima):
            row[:] = arrays.mix_hash64(minimum) % 2**self.bits
        return symbols.T

    def pack(self, symbols: np.ndarray) -> np.ndarray:
        """Pack signatures into rows of 64-bit words, with bit planes stored consecutively."""
        planes = np.zeros(
            (len(symbols), self.bits, 64 * self._words_per_plane), np.uint8
        )
        for bit in range(self.bits):
            planes[:, bit, : self.length] = symbols >> bit & 1
        packed = np.packbits(planes.ravel()).view(np.int64)
        return packed.reshape(len(symbols), self.bits * self._words_per_plane)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        planes = np.unpackbits(packed.ravel().view(np.uint8))
        planes = planes.reshape(-1, self.bits, 64 * self._words_per_plane)[
            :, :, : self.length
        ]
        return sum(planes[:, bit].astype(np.uint16) << bit for bit in range(self.bits))

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return a row of keys per signature: one per chunk and combination of ignored symbols."""
        hashes = arrays.mix_hash64(symbols + (np.arange(self.length) << self.bits))
        hashes = hashes.reshape(len(symbols), self.chunks, self.chunk_length)
        subsets = combinations(
            range(self.chunk_length), self.chunk_length - self.chunk_errors
        )
        return np.hstack(
            [sum(hashes[:, :, pos] for pos in positions) for positions in subsets]
        )

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a bitmask of the differing symbols for each pair of packed signatures."""
        planes = (
            (left ^ right).view(np.uint64).reshape(-1, self.bits, self._words_per_plane)
        )
        return reduce(np.bitwise_or, planes.swapaxes(0, 1))

    def is_close(self, diff_masks: np.ndarray) -> np.ndarray:
        return sum(np.bitwise_count(diff_masks).T.astype(np.int32)) <= self.radius

    def first_shared_chunks(self, diff_masks: np.ndarray) -> np.ndarray:
        """Return the index of the first chunk with a shared key for each pair within the radius."""
        positions = np.arange(64 * self._words_per_plane)
        first_chunks = np.zeros(len(diff_masks), np.int64)
        pending = np.arange(len(diff_masks))
        for chunk in range(self.chunks):
            chunk_mask = np.packbits(positions // self.chunk_length == chunk).view(
                np.uint64
            )
            errors = sum(np.bitwise_count(diff_masks[pending] & chunk_mask).T)
            pending = pending[errors > self.chunk_errors]
            first_chunks[pending] += 1
        return first_chunks

    def chunks_of(self, keys: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """Return the chunk index of each key, given a packed signature that produces that key."""
        key_idx = np.empty(len(keys), np.int64)
        for start in range(0, len(keys), _SIGNATURE_BATCH_SIZE):
            rows = slice(start, start + _SIGNATURE_BATCH_SIZE)
            key_idx[rows] = (
                self.keys(self.unpack(signatures[rows])) == keys[rows, None]
            ).argmax(1)
        return key_idx % self.chunks

    def distance_sql(self, left: str, right: str) -> str:
        """Build SQL for the Hamming distance, in symbols, between two packed signature columns."""
        n_words = self._words_per_plane
        xors = [f"({left}[{i}] ^ {right}[{i}])" for i in range(self.bits * n_words)]
        return " + ".join(
            f"bit_count({' | '.join(xors[i::n_words])})" for i in range(n_words)
        )
