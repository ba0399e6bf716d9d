"""Detect benchmark contamination in a corpus, even when numbers, names and units were changed.

Texts are converted to templates in which each number, name and unit is a typed placeholder. Sliding
windows (n-grams) of the document templates are hash-joined with those of the benchmark items.
Matches on the same diagonal (relative offset) form an alignment, which counts only if its slots are
consistent: each item value must map to a single document value.

Any capitalised word is treated as a name, so a change of case could hide a match. Each text is
therefore also matched literally, in lowercase and without placeholders.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import arrays, corpus, texts
from tiffin.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tiffin.llm.texts import Words
from tiffin.operators.joins import skew_safe_join
from tiffin.sources.scratch import materialize

# English words that are treated as numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".split()

# Units of length, mass, volume, time, currency, etc. Plurals with a trailing "s" also match.
UNITS = """
    mm cm km millimeter centimeter meter metre kilometer kilometre inch inches foot feet yard mile
    mg kg gram kilogram ounce oz pound lb ton tonne
    ml liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro yen rupee peso naira usd eur gbp
    percent degree mph kph watt volt joule calorie
""".split()

_NUMBER, _NAME, _UNIT = 1, 2, 3

# Item window hashes are sent to all tasks as a bitmap of at most 2 ** this many bits (32 MB).
_MAX_FILTER_BITS = 28

_WINDOW_SCHEMA = (
    "window bigint, view int, start bigint, values array<bigint>, n_tokens bigint"
)


class _TokenView(NamedTuple):
    """A literal or template view of texts: the `symbols` to match on and the actual `values`."""

    symbols: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_overlap: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) found in it.

    An item has leaked if consistent alignments cover at least `min_overlap` of its tokens, or all
    of them for a shorter item. Tokens are alphanumeric runs. Items shorter than `min_item_tokens`
    are too common to be meaningful and, like null texts, never match.

    The output has the document's key and `doc_id`, `item_id`, `matched_tokens`, `overlap` (the
    fraction of the item matched) and `reparameterised` (whether any slot value differs from the
    item's). Duplicate rows in either input count once, and ids may be null.
    """
    if not 1 <= min_item_tokens <= window:
        raise ValueError(
            "The shortest item has at least one token, and at most a window."
        )
    lengths = range(min_item_tokens, window + 1)
    items = corpus.select_keyed_text(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()

    with corpus.working_space(documents.sparkSession) as scratch:
        item_windows = scratch.materialize(_extract_windows(items, lengths))
        used_lengths = [
            row[0] for row in item_windows.select(F.size("values")).distinct().collect()
        ]
        doc_windows = scratch.materialize(
            _extract_windows(
                corpus.select_keyed_text(documents),
                used_lengths,
                _build_bitmap_filter(item_windows),
            )
        )

        item = F.struct(*KEY_COLUMNS, F.col("doc_id").alias("id")).alias("item")
        item_lookup = item_windows.select(
            "window", F.struct(item, "start", "values", "n_tokens")
        )
        matches = skew_safe_join(
            doc_windows.drop("n_tokens"),
            item_lookup.toDF("window", "wanted"),
            ["window"],
        )
        coverage = (
            _find_consistent_alignments(matches)
            .groupBy(*KEY_COLUMNS, "doc_id", "item", "view", "n_tokens")
            .agg(
                F.size(F.collect_set("place")).alias("matched"),
                F.max("changed").alias("changed"),
            )
            .filter(F.col("matched") >= F.least("n_tokens", F.lit(min_overlap)))
        )
        leaks = coverage.groupBy(*KEY_COLUMNS, "doc_id", "item").agg(
            F.max("matched").alias("matched_tokens"),
            F.max(F.col("matched") / F.col("n_tokens")).alias("overlap"),
            F.max("changed").alias("reparameterised"),
        )
        return materialize(leaks.withColumn("item_id", F.col("item.id")).drop("item"))


def score_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids`, `overlap` and `reparameterised` per document.

    `overlap` is the maximum over all leaked items, or 0 for a clean document. Null and empty texts
    are clean, as are all documents if the benchmark is empty. Duplicate rows get the same result,
    and other columns are ignored. See `find_leaks` for the options.
    """
    doc_scores = (
        find_leaks(documents, benchmark, **options)
        .groupBy(KEY_COLUMNS)
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    return (
        corpus.select_keyed_text(documents)
        .join(doc_scores, KEY_COLUMNS, "left")
        .selectExpr(
            "doc_id",
            "overlap IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(overlap, 0D) AS overlap",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving the input columns."""
    contaminated_keys = find_leaks(documents, benchmark, **options).select(*KEY_COLUMNS)
    return (
        corpus.pack_rows(documents)
        .join(contaminated_keys, KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _find_consistent_alignments(matches: DataFrame) -> DataFrame:
    """Return one row per item token position (`place`) covered by a slot-consistent alignment."""
    tokens = matches.selectExpr(
        *KEY_COLUMNS,
        "doc_id",
        "wanted.item",
        "view",
        "wanted.n_tokens",
        "start - wanted.start AS diagonal",
        "inline(arrays_zip(sequence(wanted.start, wanted.start + size(values) - 1), "
        "wanted.values, values)) AS (place, item_value, value)",
    )
    alignments = tokens.groupBy(
        *KEY_COLUMNS, "doc_id", "item", "view", "n_tokens", "diagonal"
    ).agg(
        F.collect_set("place").alias("places"),
        F.size(F.collect_set("item_value")).alias("slots"),
        F.size(F.collect_set(F.xxhash64("item_value", "value"))).alias("fillings"),
        F.max(F.col("item_value") != F.col("value")).alias("changed"),
    )
    consistent_df = alignments.filter("slots = fillings")
    return consistent_df.withColumn("place", F.explode("places")).drop("places")


def _build_bitmap_filter(windows: DataFrame) -> np.ndarray:
    """Build a bitmap with one bit set per window hash, to prefilter corpus windows for the join.

    Its size is capped, so a very large benchmark only raises the false positive rate.
    """
    index_bits = min(windows.count().bit_length() + 10, _MAX_FILTER_BITS)
    bitmap_words = (
        windows.select(F.shiftrightunsigned("window", 64 - index_bits).alias("bit"))
        .groupBy(F.expr("bit div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**index_bits // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _extract_windows(
    df: DataFrame, lengths: Sequence[int], bitmap: np.ndarray | None = None
) -> DataFrame:
    """Extract the windows that pass the bitmap filter from both views of each text.

    Without a bitmap, the texts are treated as benchmark items. These use the longest window length,
    and a shorter one only if it equals their token count.
    """

    def select_windows(
        tokens: _TokenView, hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if bitmap is None:
            row_idx, starts = texts.sliding_windows(tokens.offsets, length)
            is_valid = (length == max(lengths)) | (
                np.diff(tokens.offsets)[row_idx] == length
            )
        else:
            bit_idx = (hashes // (2**64 // (8 * len(bitmap)))).view(np.int64)
            starts = np.flatnonzero(
                bitmap[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8) & 1
            )
            row_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
            is_valid = starts + length <= tokens.offsets[row_idx + 1]
        return row_idx[is_valid], starts[is_valid]

    def build_batch(
        block: pa.RecordBatch, view: int, tokens: _TokenView, length: int
    ) -> pa.RecordBatch:
        hashes = arrays.hash_windows(tokens.symbols, length, seed=2 * length + view)
        row_idx, starts = select_windows(tokens, hashes, length)
        # Drop windows that are mostly placeholders, which match any numeric table or list of names.
        token_idx = starts[:, None] + np.arange(length)
        is_specific = (
            2 * (tokens.symbols[token_idx] == tokens.values[token_idx]).sum(axis=1)
            >= length - 2
        )
        row_idx, starts, token_idx = (
            row_idx[is_specific],
            starts[is_specific],
            token_idx[is_specific],
        )
        values = tokens.values[token_idx.ravel()].view(np.int64)
        return pa.record_batch(
            {
                **{
                    name: block[name].take(row_idx) for name in (*KEY_COLUMNS, "doc_id")
                },
                "window": hashes[starts].view(np.int64),
                "view": np.full(len(starts), view, np.int32),
                "start": starts - tokens.offsets[row_idx],
                "values": texts.as_lists(values, length * np.arange(len(starts) + 1)),
                "n_tokens": np.diff(tokens.offsets)[row_idx],
            }
        )

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            for view, tokens in enumerate(_build_token_views(block["text"])):
                yield from (
                    build_batch(block, view, tokens, length) for length in lengths
                )

    return df.mapInArrow(
        generate_windows, f"{KEY_SCHEMA}, doc_id bigint, {_WINDOW_SCHEMA}"
    )


def _build_token_views(block: pa.Array) -> tuple[_TokenView, _TokenView]:
    """Tokenize a block of texts and return its literal view and its template view."""
    words = Words.alphanumeric(block)
    vocab, vocab_idx = texts.distinct(words.strings())
    lowered = pc.utf8_lower(vocab)
    is_number = pc.or_(
        pc.match_substring_regex(lowered, r"^\d"),
        pc.is_in(lowered, pa.array(NUMBER_WORDS)),
    )
    is_unit = pc.is_in(
        lowered, pa.array([unit + suffix for unit in UNITS for suffix in ("", "s")])
    )
    conditions = [
        texts.to_numpy_mask(c) for c in (is_number, is_unit, pc.utf8_is_title(vocab))
    ]
    slot_types = np.select(conditions, [_NUMBER, _UNIT, _NAME]).astype(np.uint8)[
        vocab_idx
    ]
    values = texts.hash_strings(lowered)[vocab_idx]

    # Collapse values such as "Mary Ann" and "twenty-one" into one slot, keeping the last word.
    drop_idx = np.flatnonzero(
        (slot_types[:-1] == slot_types[1:]) & (slot_types[1:] > 0)
    )
    drop_idx = drop_idx[words.ends[drop_idx] + 1 == words.starts[drop_idx + 1]]
    drop_idx = drop_idx[np.isin(words.data[words.ends[drop_idx]], list(b" -"))]
    drop_idx = drop_idx[~np.isin(drop_idx + 1, words.offsets)]
    template = _TokenView(
        np.delete(np.where(slot_types > 0, slot_types, values), drop_idx),
        np.delete(values, drop_idx),
        words.offsets - np.searchsorted(drop_idx, words.offsets),
    )
    return _TokenView(values, values, words.offsets), template
