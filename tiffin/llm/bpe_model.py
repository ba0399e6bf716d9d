"""Word-level BPE model loaded from a tokenizer file: pre-tokenization and merge rules."""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tiffin.llm import arrays, texts

_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Visible Latin characters, whose categories and case mappings are stable across Unicode versions.
_PLAIN_TEXT_PATTERN = r"^[\x{21}-\x{7E}\x{A1}-\x{17F}]+$"

# Words up to this many bytes use vectorized merging; longer ones are merged one by one with a heap.
SHORT_WORD_LIMIT = 64

_NO_MERGE_RANK = 2**30

# Chunks converted to Python strings per batch. These use several times the memory of Arrow strings.
_SPLIT_BATCH_CHUNKS = 2**14


@dataclass(frozen=True)
class WordSplitter:
    """Normalizes text and splits it into words. Each special token becomes a separate word."""

    pattern: str
    special_tokens: tuple[str, ...]

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ASCII-whitespace-delimited chunks, returning the words and per-chunk offsets."""
        starts = range(0, max(len(chunks), 1), _SPLIT_BATCH_CHUNKS)
        words, counts = zip(
            *(self._split(chunks.slice(i, _SPLIT_BATCH_CHUNKS)) for i in starts)
        )
        return pa.concat_arrays(words), arrays.lengths_to_offsets(
            np.concatenate(counts)
        )

    def _split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split one batch of chunks, returning the words and the word count per chunk."""
        find_words = regex.compile(self.pattern).findall
        plain_mask = texts.to_numpy_mask(
            pc.match_substring_regex(chunks, _PLAIN_TEXT_PATTERN)
        )
        for token in self.special_tokens:
            plain_mask &= ~texts.to_numpy_mask(pc.match_substring(chunks, token))

        # Python's Unicode tables differ from the tokenizer's, so non-plain chunks use `tokenizers`.
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        special_token_re = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        words, offsets = [], [0]
        for chunk, is_plain in zip(
            chunks.to_numpy(zero_copy_only=False), plain_mask.tolist()
        ):
            if is_plain:
                words += find_words(chunk.lower())
            else:
                for i, part in enumerate(special_token_re.split(chunk)):
                    if i % 2:
                        words.append(part)
                    else:
                        pre_tokens = splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                        words += [word for word, _ in pre_tokens]
            offsets.append(len(words))
        return pa.array(words, pa.string()), np.diff(offsets)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules. The lowest-ranked pair is merged first, and ties go to the leftmost."""

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    def apply(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words as token ids and word indices, keeping order within each word."""
        data, offsets = texts.as_bytes(words)
        symbols = self.byte_ids[data]
        word_idx = arrays.offsets_to_parent_indices(offsets)
        symbols[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]

        is_short = np.diff(offsets) <= SHORT_WORD_LIMIT
        parts = self._merge_short(
            symbols[is_short[word_idx]], word_idx[is_short[word_idx]]
        )
        if not is_short.all():
            ranks = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
            for i in np.flatnonzero(~is_short):
                ids = self._merge_long(
                    symbols[offsets[i] : offsets[i + 1]].tolist(), ranks
                )
                parts.append((np.array(ids), np.full(len(ids), i)))
        ids, word_idx = zip(*parts)
        return np.concatenate(ids), np.concatenate(word_idx)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices, found = arrays.search_sorted_keys(self.pairs, left << 32 | right)
        return np.where(found, self.pair_ranks[indices], _NO_MERGE_RANK)

    def _merge_short(self, symbols: np.ndarray, word_idx: np.ndarray) -> list[tuple]:
        """Apply one merge per word on each iteration, moving fully merged words to the output."""
        ranks = np.full(len(symbols), _NO_MERGE_RANK)
        stale = np.arange(len(symbols))
        finished = [(symbols[:0], word_idx[:0])]
        while len(symbols):
            stale = stale[(stale >= 0) & (stale < len(symbols) - 1)]
            stale = stale[word_idx[stale] == word_idx[stale + 1]]
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])

            word_starts = np.flatnonzero(arrays.mark_run_starts(word_idx))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), word_starts)
            can_merge = best >> 32 < _NO_MERGE_RANK
            active = np.repeat(can_merge, np.diff(word_starts, append=len(word_idx)))
            finished.append((symbols[~active], word_idx[~active]))

            pos = best[can_merge] & 0xFFFFFFFF
            symbols[pos], ranks[pos], active[pos + 1] = (
                self.merged_ids[ranks[pos]],
                _NO_MERGE_RANK,
                False,
            )
            active_idx = np.flatnonzero(active)
            symbols = symbols[active_idx]
            word_idx = word_idx[active_idx]
            ranks = ranks[active_idx]
            pos = np.searchsorted(active_idx, pos)
            stale = np.concatenate([pos - 1, pos])
        return finished

    def _merge_long(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Apply merges to one word using a linked list, marking removed symbols with -1."""
        count = len(symbols)
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 1))

        def get_rank(pos: int) -> int:
            if pos < 0 or symbols[pos] < 0 or next_pos[pos] == count:
                return _NO_MERGE_RANK
            return ranks.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], _NO_MERGE_RANK
            )

        heap = sorted((get_rank(pos), pos) for pos in range(count))
        while heap[0][0] < _NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                symbols[pos], symbols[next_pos[pos]] = int(self.merged_ids[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return [symbol for symbol in symbols if symbol >= 0]


@dataclass(frozen=True)
class BpeModel:
    splitter: WordSplitter
    merges: MergeTable
    special_ids: dict[str, int]
    tokens: pa.Array

    @classmethod
    def load(cls, path: str) -> BpeModel:
        """Load a `tokenizers` JSON file for lowercase, byte-level BPE with an end-of-word suffix.

        Its split pattern must drop whitespace. Raises ValueError for other tokenizer types.
        """
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            not model.get("end_of_word_suffix")
            or (spec["normalizer"] or {}).get("normalizers") != _SUPPORTED_NORMALIZERS
            or [step["type"] for step in steps] != ["Split", "ByteLevel"]
            or spec["decoder"] is not None
        ):
            raise ValueError(
                f"{path} is not a lower-case BPE tokenizer with word ends."
            )

        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"] | special_ids
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )
        merges = MergeTable(
            byte_ids=np.array([vocab[c] for c in _bytes_to_unicode()]),
            last_byte_ids=np.array(
                [vocab[c + model["end_of_word_suffix"]] for c in _bytes_to_unicode()]
            ),
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs),
            merged_ids=np.array(
                [vocab[left + right] for left, right in model["merges"]]
            ),
        )
        splitter = WordSplitter(steps[0]["pattern"]["Regex"], tuple(special_ids))
        tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        return cls(splitter, merges, special_ids, tokens)


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, the rest to U+0100 and up."""
    fallback_chars = map(chr, range(0x100, 0x200))
    visible_chars = (
        c if c.isprintable() and c != " " else None for c in map(chr, range(0x100))
    )
    return [char or next(fallback_chars) for char in visible_chars]
