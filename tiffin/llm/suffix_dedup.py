"""Exact substring deduplication using sharded suffix arrays.

The suffix array of a whole corpus does not fit on one machine, but suffixes only need to be
co-located if they share their first `length` bytes. Each window of `length` bytes is keyed by its
anchor (minimizer), the smallest hash among its fixed-size substrings, so equal windows have equal
anchors. Consecutive windows usually share an anchor and are shuffled together as one segment.

1. Count anchors. Segments whose anchor occurs once cannot contain a duplicate and are not shuffled.
2. Split hot anchors, whose distinct text exceeds the shard size, using longer anchors. The longest
   anchor covers the whole window, so shard size is always bounded.
3. Collapse identical segments into one row with a count. Build a suffix array for each shard of
   distinct segments, and find duplicate windows from its longest common prefix (LCP) array.
4. Join the duplicate spans back to every document that contains the segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import arrays, corpus, probes, suffix_array, texts
from tiffin.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tiffin.llm.probes import PROBE_SCHEMA
from tiffin.operators.joins import skew_safe_join
from tiffin.sources.scratch import Scratch, materialize

# Maximum windows per segment. Needed because periodic text has the same anchor throughout.
_SEGMENT_STRINGS = 1024

# Positions per batch when computing anchors, sized to keep the hashes in the CPU cache.
_STRIDE = 2**15

# Never occurs in UTF-8.
_SEPARATOR = 0xFF

_SPANS = "array<struct<start: bigint, end: bigint>>"
_SEGMENT_SCHEMA = (
    f"{KEY_SCHEMA}, position bigint, anchor bigint, text binary, recurs boolean"
)
_RESULT_SCHEMA = (
    f"doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, removed {_SPANS}"
)


class _Segments(NamedTuple):
    """Runs of windows that share an anchor. `recurs` marks runs in which the anchor repeats."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def remove_repeated_strings(
    documents: DataFrame, length: int = 200, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in the corpus.

    Text is UTF-8, and null is treated as empty. All occurrences are removed, including those that
    overlap or are in the same document. Substrings never cross document boundaries. Returns one row
    per document: `doc_id`, the remaining bytes in `kept` (removal may split a character),
    `n_bytes`, `n_removed`, and the merged half-open spans in `removed`.

    IDs may be null or duplicated. Each row is a separate document, so duplicate rows count as
    duplicate text. Other columns are ignored, and empty input produces an empty result.
    `shard_bytes` bounds memory per task and does not affect the result.
    """
    if not 1 <= length <= shard_bytes:
        raise ValueError("A string has at least one byte, and must fit in a shard.")
    initial_size, *longer_sizes = get_anchor_sizes(length)
    keyed_docs = corpus.select_keyed_text(documents)

    with corpus.working_space(documents.sparkSession) as scratch:
        anchors = scratch.materialize(
            _find_duplicate_anchors(keyed_docs, length, initial_size)
        )
        candidates = corpus.join_on_key(keyed_docs, anchors).withColumn(
            "position", F.lit(0)
        )
        parts = [
            scratch.materialize(_split_into_segments(candidates, length, initial_size))
        ]
        for anchor_size in longer_sizes:
            cold_segments, hot_segments = _split_hot_anchors(
                parts.pop(), shard_bytes, scratch
            )
            parts.append(cold_segments)
            if hot_segments is None:
                break
            parts.append(
                scratch.materialize(
                    _split_into_segments(hot_segments, length, anchor_size)
                )
            )
        segments = parts.pop()
        for part in parts:
            segments = segments.unionByName(part)
        duplicates = scratch.materialize(
            _find_duplicates_in_shards(segments, length, shard_bytes)
        )
        spans = materialize(_group_spans_by_document(segments, duplicates))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, texts.blocks(batches))

    return corpus.join_on_key(keyed_docs, spans, "left").mapInArrow(
        deduplicate_batches, _RESULT_SCHEMA
    )


def get_anchor_sizes(length: int) -> list[int]:
    """Return ascending anchor sizes. Longer anchors are more selective but shorten segments."""
    return sorted(
        {max(length * 8 // 25, 1), length - length // 6, length - length // 32, length}
    )


def _find_duplicate_anchors(
    keyed_docs: DataFrame, length: int, anchor_size: int
) -> DataFrame:
    """Collect each document's anchors that occur at least twice in the corpus into `wanted`."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            segments = _find_segments(
                *texts.as_bytes(block["text"]), length, anchor_size
            )
            doc_keys = block.select(KEY_COLUMNS)
            yield probes.build_occurrence_probes(
                doc_keys, segments.rows, segments.anchors, 1 + segments.recurs
            )

    # Sort so that a retried task builds the same blocks and therefore picks the same leader rows.
    anchor_probes = keyed_docs.sortWithinPartitions(*KEY_COLUMNS).mapInArrow(
        build_probes, f"{KEY_SCHEMA}, {PROBE_SCHEMA}"
    )
    duplicates = probes.find_duplicate_probes(anchor_probes).repartition(*KEY_COLUMNS)
    return duplicates.groupBy(KEY_COLUMNS).agg(
        F.collect_set("fingerprint").alias("wanted")
    )


def _split_into_segments(df: DataFrame, length: int, anchor_size: int) -> DataFrame:
    """Split each `text`, which starts at byte offset `position` in its document, into segments.

    If a `wanted` column is present, only segments with those anchors are returned.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            data, offsets = texts.as_bytes(block["text"])
            candidates = _find_segments(data, offsets, length, anchor_size)
            selected = np.arange(len(candidates.rows))
            if "wanted" in block.schema.names:
                duplicate_anchors = block["wanted"].flatten().to_numpy().view(np.uint64)
                selected = selected[texts.is_in(candidates.anchors, duplicate_anchors)]
            position_shifts = block["position"].to_numpy() - offsets[:-1]
            for start, end in arrays.iter_batch_slices(
                arrays.lengths_to_offsets(candidates.sizes[selected]), 2**20
            ):
                chunk = _Segments(
                    *(column[selected[start:end]] for column in candidates)
                )
                segment_bytes = data[arrays.concat_ranges(chunk.starts, chunk.sizes)]
                yield pa.record_batch(
                    {
                        **{name: block[name].take(chunk.rows) for name in KEY_COLUMNS},
                        "position": chunk.starts + position_shifts[chunk.rows],
                        "anchor": chunk.anchors.view(np.int64),
                        "text": texts.from_bytes(
                            segment_bytes, arrays.lengths_to_offsets(chunk.sizes)
                        ),
                        "recurs": chunk.recurs,
                    }
                )

    segments = df.mapInArrow(split_batches, _SEGMENT_SCHEMA)
    return segments.withColumns({"digest": _segment_digest(), "size": F.length("text")})


def _segment_digest() -> Column:
    """Return a hash that identifies a segment within its anchor.

    64 bits are enough because an anchor has at most one shard's worth of distinct segments.
    """
    return F.xxhash64("text").alias("digest")


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_size: int
) -> _Segments:
    """Find the segments of concatenated texts, using anchors of `anchor_size` bytes."""
    n_windows = max(len(data) - length + 1, 0)
    symbols, span = (
        (arrays.sliding_byte_view(data, "<u8"), 8) if anchor_size >= 8 else (data, 1)
    )
    anchors = np.empty(n_windows, np.uint64)
    is_anchor_start = np.empty(n_windows, bool)
    for start in range(0, n_windows, _STRIDE):
        end = min(start + _STRIDE, n_windows)
        hashes = arrays.hash_windows(
            symbols[start : end + length - span], anchor_size, span=span
        )
        anchors[start:end] = arrays.sliding_min(hashes, length - anchor_size + 1)
        is_anchor_start[start:end] = anchors[start:end] == hashes[: end - start]

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.append(arrays.mark_run_starts(anchors), True)
    is_boundary[np.minimum(np.append(offsets, start_limits), n_windows)] = True
    boundaries = np.flatnonzero(is_boundary)
    n_splits = (np.diff(boundaries) - 1) // _SEGMENT_STRINGS + 1
    starts = np.repeat(
        boundaries[:-1], n_splits
    ) + _SEGMENT_STRINGS * arrays.concat_ranges(0, n_splits)
    ends = np.append(starts, n_windows)[1:]
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[rows]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]

    # If a run continues after its anchor slides out of the window, the anchor must occur again.
    anchor_starts = np.flatnonzero(is_anchor_start)
    recurs = np.searchsorted(anchor_starts, starts) < np.searchsorted(
        anchor_starts, ends - 1
    )
    return _Segments(rows, starts, ends - starts + length - 1, anchors[starts], recurs)


def _split_hot_anchors(
    segments: DataFrame, shard_bytes: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Split segments into (cold, hot) by whether their anchor's distinct text fits in a shard.

    The second element is None if there are no hot anchors.
    """
    bytes_per_anchor = (
        segments.select("anchor", "digest", "size")
        .distinct()
        .groupBy("anchor")
        .sum("size")
    )
    hot_anchors = scratch.materialize(
        bytes_per_anchor.filter(F.col("sum(size)") > shard_bytes).select("anchor")
    )
    if hot_anchors.isEmpty():
        return segments, None
    return (
        skew_safe_join(
            segments,
            hot_anchors,
            ["anchor"],
            "left_anti",
            spread_by=F.struct(*KEY_COLUMNS),
        ),
        skew_safe_join(
            segments,
            hot_anchors,
            ["anchor"],
            "left_semi",
            spread_by=F.struct(*KEY_COLUMNS),
        ),
    )


def _find_duplicates_in_shards(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return `anchor`, `digest` and duplicate `spans` for each distinct segment that has any."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            spans = _find_duplicate_spans(
                shard["text"], shard["copies"].to_numpy(), length
            )
            segment_spans = shard.select(["anchor", "digest"]).append_column(
                "spans", spans
            )
            yield segment_spans.filter(spans.value_lengths().to_numpy() > 0)

    return (
        segments.groupBy("anchor", "text", "recurs")
        .agg(F.count("*").alias("copies"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .withColumn("digest", _segment_digest())
        .mapInArrow(search_shards, f"anchor bigint, digest bigint, spans {_SPANS}")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group segments into shards, keeping each anchor's segments together.

    The input must be sorted by anchor. Anchors that occur only once are dropped.
    """
    for segments in texts.rebatch_by_key(batches, "anchor"):
        group_starts = np.flatnonzero(
            arrays.mark_run_starts(segments["anchor"].to_numpy())
        )
        group_offsets = np.append(group_starts, segments.num_rows)
        occurrences = segments["copies"].to_numpy() + texts.to_numpy_mask(
            segments["recurs"]
        )
        is_duplicate = arrays.totals(occurrences, group_offsets) > 1
        segments = segments.filter(np.repeat(is_duplicate, np.diff(group_offsets)))
        group_offsets = arrays.lengths_to_offsets(np.diff(group_offsets)[is_duplicate])
        _, byte_offsets = texts.as_bytes(segments["text"])
        for start, end in arrays.iter_batch_slices(
            byte_offsets[group_offsets], shard_bytes
        ):
            yield segments[group_offsets[start] : group_offsets[end]]


def _find_duplicate_spans(
    segments: pa.Array, copy_counts: np.ndarray, length: int
) -> pa.ListArray:
    """Return each segment's spans covered by windows that occur at least twice in the shard."""
    data, offsets = texts.as_bytes(segments)
    data = np.insert(data, offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    rows, starts = texts.sliding_windows(offsets, length + 1)
    occurrences = np.zeros(len(data), np.int64)
    occurrences[starts] = copy_counts[rows]

    suffixes = suffix_array.build_suffix_array(data, length)
    lcp = suffix_array.build_lcp_array(data, suffixes, length)
    group_offsets = np.append(np.flatnonzero(lcp < length), len(data))
    counts = np.diff(arrays.lengths_to_offsets(occurrences[suffixes])[group_offsets])
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffixes] = np.repeat(counts > 1, np.diff(group_offsets))

    mask = is_duplicate[starts]
    return texts.maximal_runs(rows[mask], starts[mask], starts[mask] + length, offsets)


def _group_spans_by_document(segments: DataFrame, duplicates: DataFrame) -> DataFrame:
    segment_positions = segments.select(*KEY_COLUMNS, "position", "anchor", "digest")
    spans = skew_safe_join(segment_positions, duplicates, ["anchor", "digest"]).select(
        *KEY_COLUMNS, "position", F.inline("spans")
    )
    document_span = F.expr(
        "named_struct('start', position + start, 'end', position + end)"
    )
    return spans.groupBy(KEY_COLUMNS).agg(F.collect_set(document_span).alias("spans"))


def _remove_spans(block: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = texts.as_bytes(block["text"])
    span_counts = block["spans"].value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(block.num_rows), span_counts)
    starts, ends = (
        offsets[rows] + bound.to_numpy() for bound in block["spans"].flatten().flatten()
    )
    runs = texts.maximal_runs(rows, starts, ends, offsets)
    run_sizes = (
        runs.values.field("end").to_numpy() - runs.values.field("start").to_numpy()
    )
    n_bytes = np.diff(offsets)
    n_removed = arrays.totals(run_sizes, runs.offsets.to_numpy())
    remaining_bytes = data[~arrays.span_coverage_mask(starts, ends, len(data))]
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "kept": texts.from_bytes(
                remaining_bytes, arrays.lengths_to_offsets(n_bytes - n_removed)
            ),
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed": runs,
        }
    )
