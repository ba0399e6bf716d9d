"""Deduplication of passages that occur in an earlier document, by probe length doubling.

A window of words can only be a duplicate if all its n-grams are, so the search starts with one
short probe per window. At each level, only the duplicated probes are extended to twice their
length, until no candidates remain or the probes cover their whole windows. Longer duplicate
passages are unions of such windows.

A window's first probe is its minimizer: the n-gram with the smallest hash. Identical windows
therefore select identical probes and no duplicate is missed, while adjacent windows mostly share a
probe. The only level that scans the whole corpus shuffles one row per twenty words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import arrays, corpus, probes, texts
from tiffin.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tiffin.llm.probes import PROBE_SCHEMA
from tiffin.llm.texts import Words
from tiffin.sources.scratch import materialize

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, using a 128-bit hash of the window.
    Windows are matched against the original input. Returns one row per document: `doc_id`, `text`
    (the remaining words joined by spaces), `n_words`, `n_removed` and `removed` (half-open ranges
    of word indices).

    Null text has no words. Rows with the same id are never deduplicated against each other, and
    rows with a null id are excluded from matching. Other columns are ignored, and an empty input
    gives an empty result.
    """
    lengths = get_probe_lengths(first_length, window)
    rows = corpus.select_keyed_text(documents)
    rows_with_id = rows.filter("doc_id IS NOT NULL").drop("doc_id")

    with corpus.working_space(documents.sparkSession) as scratch:
        duplicates = scratch.materialize(
            _find_duplicates_at_level(rows_with_id, lengths[:1], window)
        )
        candidates = scratch.materialize(
            corpus.join_on_key(rows_with_id, duplicates).dropDuplicates(KEY_COLUMNS)
        )
        candidate_texts = candidates.drop("repeated")
        for level in range(2, len(lengths) + 1):
            if duplicates.isEmpty():
                break
            duplicates = scratch.materialize(
                _find_duplicates_at_level(candidates, lengths[:level], window)
            )
            candidates = corpus.join_on_key(candidate_texts, duplicates)
        duplicates = materialize(duplicates)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_windows(block, window) for block in texts.blocks(batches)
        )

    return corpus.join_on_key(rows, duplicates, "left").mapInArrow(
        deduplicate_batches, _RESULT_SCHEMA
    )


def get_probe_lengths(first_length: int, window: int) -> list[int]:
    """Return the probe length for each level, doubling up to a final length of `window`."""
    if first_length < 1 or window < 1:
        raise ValueError("Windows and probes have at least one word.")
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _find_duplicates_at_level(
    candidates: DataFrame, lengths: Sequence[int], window: int
) -> DataFrame:
    """Return each document's duplicate fingerprints (`repeated`) at the last of the `lengths`.

    After the first level, `candidates` must include the previous level's `repeated` column.
    """
    is_last_level = lengths[-1] == window

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            words = Words.between_blanks(block["text"])
            word_hashes = words.hashes()
            row_indices, window_starts = texts.sliding_windows(words.offsets, window)
            *previous_starts, probe_starts = _iter_probe_starts(
                word_hashes, window_starts, lengths, window
            )
            if previous_starts:
                previous_fingerprints = arrays.hash_windows(word_hashes, lengths[-2])[
                    previous_starts[-1]
                ]
                is_candidate = texts.is_in(
                    previous_fingerprints, _get_duplicate_fingerprints(block)
                )
                row_indices = row_indices[is_candidate]
                probe_starts = probe_starts[is_candidate]
            is_new = arrays.mark_run_starts(probe_starts)
            row_indices = row_indices[is_new]
            probe_starts = probe_starts[is_new]
            fingerprints = arrays.hash_windows(word_hashes, lengths[-1])[probe_starts]
            if is_last_level:
                check_hashes = arrays.hash_windows(word_hashes, window, seed=1)[
                    probe_starts
                ]
                yield probes.build_precedence_probes(
                    block.select(KEY_COLUMNS), row_indices, fingerprints, check_hashes
                )
            else:
                yield probes.build_occurrence_probes(
                    block.select(KEY_COLUMNS), row_indices, fingerprints
                )

    # Sorting also ensures a retried task forms the same blocks and picks the same representatives.
    sorted_candidates = candidates.sortWithinPartitions(*KEY_COLUMNS)
    schema = f"{KEY_SCHEMA}, {PROBE_SCHEMA}"
    if is_last_level:
        matches = probes.find_previously_seen_probes(
            sorted_candidates.mapInArrow(generate_probes, f"{schema}, check bigint")
        )
    else:
        matches = probes.find_duplicate_probes(
            sorted_candidates.mapInArrow(generate_probes, schema)
        )
    return (
        matches.repartition(*KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
        .agg(F.collect_set("fingerprint").alias("repeated"))
    )


def _iter_probe_starts(
    word_hashes: np.ndarray,
    window_starts: np.ndarray,
    lengths: Sequence[int],
    window: int,
) -> Iterator[np.ndarray]:
    """For each probe length, yield the start offset of every window's probe."""
    sort_keys = arrays.hash_windows(word_hashes, lengths[0]) >> 32 << 32
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    minimizers = arrays.sliding_min(sort_keys, window - lengths[0] + 1)
    probe_starts = (minimizers[window_starts] & 0xFFFFFFFF).astype(np.int64)
    yield probe_starts
    for previous_length, length in pairwise(lengths):
        # Extend the probe to the right if it fits in the window, otherwise to the left.
        probe_starts = np.where(
            probe_starts + length <= window_starts + window,
            probe_starts,
            np.maximum(probe_starts + previous_length - length, window_starts),
        )
        yield probe_starts


def _get_duplicate_fingerprints(block: pa.RecordBatch) -> np.ndarray:
    return block["repeated"].flatten().to_numpy().view(np.uint64)


def _remove_duplicate_windows(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Remove from each text the windows whose fingerprints are in that row's `repeated` list."""
    words = Words.between_blanks(block["text"])
    row_indices, starts = texts.sliding_windows(words.offsets, window)
    duplicate_counts = block["repeated"].value_lengths().fill_null(0).to_numpy()
    row_indices, starts = (
        row_indices[duplicate_counts[row_indices] > 0],
        starts[duplicate_counts[row_indices] > 0],
    )
    row_salts = arrays.mix_hash64(np.arange(block.num_rows))
    salted_hashes = (
        arrays.hash_windows(words.hashes(), window)[starts] ^ row_salts[row_indices]
    )
    is_duplicate = texts.is_in(
        salted_hashes,
        _get_duplicate_fingerprints(block) ^ np.repeat(row_salts, duplicate_counts),
    )
    row_indices = row_indices[is_duplicate]
    starts = starts[is_duplicate]

    keep_mask = ~arrays.span_coverage_mask(starts, starts + window, len(words.starts))
    kept_counts = arrays.totals(keep_mask, words.offsets)
    kept_words = texts.as_lists(
        words.strings().filter(keep_mask), arrays.lengths_to_offsets(kept_counts)
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "text": pc.binary_join(kept_words, " "),
            "n_words": words.counts,
            "n_removed": words.counts - kept_counts,
            "removed": texts.maximal_runs(
                row_indices, starts, starts + window, words.offsets
            ),
        }
    )
