"""Toxicity scoring based on maximal-scoring segments.

Each word's log-odds of appearing in toxic text is estimated from labelled documents with a
Dirichlet prior. All maximal-scoring segments of a document are found in one linear scan (Ruzzo and
Tompa, 1999). In clean text of n words, the expected number of segments scoring above s (the
E-value) is K n exp(-lambda s), so the top score follows an extreme value distribution (Karlin and
Altschul, 1990 and 1993). This distribution is fitted on clean documents and used to identify
significant passages. The segments' negative log E-values are summed and calibrated into the
probability that the document is toxic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import arrays, corpus, texts
from tiffin.llm.minhash import compute_shingle_sets
from tiffin.llm.texts import Words
from tiffin.sources.scratch import Scratch

# Number of cross-validation folds. Calibration uses out-of-fold scores.
_FOLDS = 4

# Out-of-vocabulary words fall back to the log-odds of a prefix, e.g. "idiot-" for "idiotic".
_STEM_LENGTHS = (7, 5)

# A word repeated within this window adds no evidence, so repetition does not inflate the score.
_SHINGLE_WORDS = 4

# Feature selection thresholds: minimum log-odds and log-likelihood ratio over all examples.
_MIN_LOG_ODDS = 1.0
_MIN_SUPPORT = 10.0

_SEGMENT_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())]
)
_PASSAGES_SCHEMA = "struct<n_words: bigint, passages: array<struct<start: bigint, end: bigint, log_odds: double>>>"


@dataclass(frozen=True)
class WordScores:
    """Positive log-odds for selected words and stems, and a negative default for all others."""

    log_odds: Mapping[str, float]
    background: float


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution: clean text has `rate * exp(-decay * s)` segments per word above score s."""

    decay: float
    rate: float


@dataclass(frozen=True)
class ToxicityModel:
    words: WordScores
    law: ExtremeValueDistribution
    intercept: float
    slope: float


class _CandidateSegment(NamedTuple):
    """A segment with the cumulative scores before (`low`) and after (`high`) it.

    `lower` is the stack index of the nearest earlier candidate with a smaller `low`.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_words: int = 50_000,
    prior: float = 1.0,
) -> ToxicityModel:
    """Train on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Examples are sampled by a hash of the id. Conflicting labels resolve to 1; null ids and labels
    are ignored. The vocabulary is capped at `max_words` words and stems. `prior` is each word's
    Dirichlet pseudo-count, split between the classes in proportion to their size. If either class
    has no examples, the model predicts the smoothed toxic base rate for every text.
    """
    with corpus.working_space(documents.sparkSession) as scratch:
        examples = _sample_deduplicated_examples(
            documents, labels, max_examples, scratch
        )
        counts = _FoldCounts.of(examples, max_words, scratch)
        scored_folds = (
            _with_segments(
                examples.filter(F.col("fold") == fold), counts.scores(prior, fold)
            )
            for fold in range(_FOLDS)
        )
        held_out = scratch.materialize(
            reduce(DataFrame.union, scored_folds).drop("text")
        )
        distribution = _fit_extreme_value_distribution(held_out.filter("toxic = 0"))
        evidence = F.round(_evidence_score(distribution), 2)
        histogram = (
            held_out.groupBy(evidence).agg(F.sum("toxic"), F.count("*")).collect()
        )
    return ToxicityModel(
        counts.scores(prior), distribution, *_fit_logistic(sorted(histogram))
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add `score`, `n_words` and `passages`, replacing any existing columns with those names.

    `score` is the probability that the text is toxic. `passages` lists every maximal segment whose
    `p_value`, the probability of such a segment in clean text of the same length, is at most
    `significance`. Each has its `log_odds` and half-open `start` and `end` offsets in code points.
    Null and empty texts get the minimum score, like any text with no vocabulary matches. Only
    `text` is read, so null ids, duplicate rows and empty DataFrames pass through.
    """

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", -F.expm1(-F.exp(-_neg_log_e_value(segment, model.law)))
        )

    log_odds = model.intercept + model.slope * _evidence_score(model.law)
    scored_passages = F.transform("passages", with_p_value)
    return _with_segments(documents, model.words).withColumns(
        {
            "score": 1 / (1 + F.exp(-log_odds)),
            "passages": F.filter(
                scored_passages, lambda passage: passage["p_value"] <= significance
            ),
        }
    )


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background: float
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (first position, last position, score) tuples.

    Words at the ascending `positions` have the positive `scores`; all others score `background`.
    """
    stack: list[_CandidateSegment] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        first = position
        low = total + (position - prev_position - 1) * background
        total, prev_position = low + score, position
        lower_index = len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index].low >= low:
                lower_index = stack[lower_index].lower
            if lower_index < 0 or stack[lower_index].high >= total:
                break
            to_merge = stack[lower_index]
            del stack[lower_index:]
            first = to_merge.first
            low = to_merge.low
            lower_index = to_merge.lower
        stack.append(_CandidateSegment(first, position, low, total, lower_index))
    return [
        (segment.first, segment.last, segment.high - segment.low) for segment in stack
    ]


def _extract_features(words: Words) -> tuple[list[pa.Array], np.ndarray]:
    """Return the distinct lowercase words and their stems, plus each input word's index into them.

    A stem is null if its word is too short, so stems of different lengths never collide.
    """
    distinct_words, word_ids = texts.distinct(words.strings())
    lowercase, lowercase_ids = texts.distinct(pc.utf8_lower(distinct_words))

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lowercase, 0, length), "-", ""
        )
        return pc.if_else(
            pc.greater_equal(pc.utf8_length(lowercase), length), stems, None
        )

    return [lowercase, *map(extract_stems, _STEM_LENGTHS)], lowercase_ids[word_ids]


def _with_segments(documents: DataFrame, scores: WordScores) -> DataFrame:
    """Add `n_words` and a `passages` column containing all maximal segments."""
    vocabulary = pa.array(scores.log_odds, pa.string())
    weights = np.array([*scores.log_odds.values(), 0.0])
    background = scores.background

    def find_segments(block: pa.Array) -> pa.Array:
        words = Words.alphanumeric(block)
        features, word_ids = _extract_features(words)
        vocab_indices = pc.coalesce(
            *(pc.index_in(feature, vocabulary) for feature in features)
        )
        word_scores = weights[vocab_indices.fill_null(-1).to_numpy()]
        hits = np.flatnonzero((word_scores > 0)[word_ids])
        doc_starts = words.offsets[np.searchsorted(words.offsets, hits, "right") - 1]
        lookback = hits[:, None] - np.arange(1, _SHINGLE_WORDS + 1)
        is_repeat = (lookback >= doc_starts[:, None]) & (
            word_ids[lookback.clip(0)] == word_ids[hits, None]
        )
        hits = hits[~is_repeat.any(axis=1)]

        hit_offsets = np.searchsorted(hits, words.offsets)
        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        segments = [[] for _ in range(len(block))]
        for row in np.flatnonzero(np.diff(hit_offsets)):
            row_hits = hits[hit_offsets[row] : hit_offsets[row + 1]]
            base = words.offsets[row]
            positions = (row_hits - base).tolist()
            log_odds = word_scores[word_ids[row_hits]].tolist()
            for first, last, score in find_maximal_segments(
                positions, log_odds, background
            ):
                byte_offsets = [
                    words.byte_offsets[row],
                    words.starts[base + first],
                    words.ends[base + last],
                ]
                origin, start, end = byte_offsets - np.searchsorted(
                    continuation_bytes, byte_offsets
                )
                segments[row].append((start - origin, end - origin, score))
        return texts.as_structs(
            n_words=words.counts, passages=pa.array(segments, pa.list_(_SEGMENT_TYPE))
        )

    def get_segment_finder() -> Callable[[pa.Array], pa.Array]:
        return find_segments

    return corpus.expand_struct(
        documents, corpus.apply_text_udf(get_segment_finder, _PASSAGES_SCHEMA)
    )


def _neg_log_e_value(segment: Column, distribution: ExtremeValueDistribution) -> Column:
    """Return the negative log of the expected count of such segments in equally long clean text."""
    return distribution.decay * segment["log_odds"] - F.log(
        distribution.rate * F.col("n_words")
    )


def _evidence_score(distribution: ExtremeValueDistribution) -> Column:
    """Sum the softplus of each segment's negative log E-value and return log1p of the total."""

    def add_softplus(acc: Column, segment: Column) -> Column:
        neg_log_e = _neg_log_e_value(segment, distribution)
        return (
            acc + F.greatest(neg_log_e, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_log_e)))
        )

    return F.log1p(F.aggregate("passages", F.lit(0.0), add_softplus))


def _sample_deduplicated_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, scratch: Scratch
) -> DataFrame:
    """Sample examples (`text`, `toxic`, `fold`), dropping most exact and near duplicates.

    Otherwise every word in a heavily duplicated toxic text would look toxic. Examples are
    deduplicated on three MinHash values in turn, since few duplicates differ in all three.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def compute_minhash(block: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(pc.ascii_lower(block), 5)
        non_empty = np.diff(offsets) > 0
        signatures = np.zeros((len(block), 3), np.uint64)
        for seed in range(3):
            hashes = arrays.mix_hash64(shingles, seed)
            signatures[non_empty, seed] = np.minimum.reduceat(
                hashes, offsets[:-1][non_empty]
            )
        return texts.as_lists(
            signatures.ravel().view(np.int64), 3 * np.arange(len(block) + 1)
        )

    examples = scratch.materialize(
        corpus.select_keyed_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn(
            "sketch", corpus.apply_text_udf(lambda: compute_minhash, "array<bigint>")
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )
    deduped = examples.select("key_hash", "serial", "toxic", "sketch")
    for hash_index in range(3):
        buckets = deduped.groupBy("toxic", F.col("sketch")[hash_index])
        deduped = buckets.agg(F.min(F.struct(*deduped.columns)).alias("first")).select(
            "first.*"
        )
    row_ids = scratch.materialize(
        deduped.orderBy("key_hash").limit(max_examples).select("serial")
    )
    return examples.join(F.broadcast(row_ids), "serial", "left_semi").select(
        "text", "toxic", F.pmod("key_hash", F.lit(_FOLDS)).alias("fold")
    )


@dataclass(frozen=True)
class _FoldCounts:
    """Feature document frequencies, feature totals and word totals per fold and class."""

    features: list[str]
    examples: np.ndarray
    feature_totals: np.ndarray
    word_totals: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, max_words: int, scratch: Scratch) -> _FoldCounts:
        """Count all features and collect the `max_words` most associated with the toxic class."""
        count_cols = [
            f"{label}_{fold}" for fold in range(_FOLDS) for label in ("clean", "toxic")
        ]
        schema = ", ".join(["feature string", *(f"{col} bigint" for col in count_cols)])

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in texts.blocks(batches):
                for features, counts in _count_block_features(block):
                    yield pa.record_batch([features, *counts], ["feature", *count_cols])

        sums = [F.coalesce(F.sum(col), F.lit(0)).alias(col) for col in count_cols]
        block_counts = examples.mapInArrow(count_features, schema)
        counts_df = scratch.materialize(block_counts.groupBy("feature").agg(*sums))
        totals = np.zeros((2, len(count_cols)))
        for is_word_total, *row in (
            counts_df.groupBy(F.col("feature").isNull()).agg(*sums).collect()
        ):
            totals[int(is_word_total)] = row
        feature_totals, word_totals = totals.reshape(2, _FOLDS, 2)

        toxic_share = feature_totals[:, 1].sum() / max(feature_totals.sum(), 1)
        n_toxic = F.expr(" + ".join(count_cols[1::2]))
        n_total = F.expr(" + ".join(count_cols))
        association = (n_toxic - n_total * toxic_share) / F.sqrt(n_total)
        candidates = counts_df.filter(F.col("feature").isNotNull() & (n_toxic > 1))
        top = (
            candidates.orderBy(association.desc(), "feature").limit(max_words).toArrow()
        )
        counts = np.column_stack([top[col].to_numpy() for col in count_cols]).reshape(
            -1, _FOLDS, 2
        )
        return cls(top["feature"].to_pylist(), counts, feature_totals, word_totals)

    def scores(self, prior: float, held_out_fold: int | None = None) -> WordScores:
        is_train = np.arange(_FOLDS) != held_out_fold
        sizes = self.feature_totals[is_train].sum(axis=0)
        n_words = self.word_totals[is_train].sum(axis=0)
        if not sizes.all():
            return WordScores({}, -1.0)
        counts = self.examples[:, is_train].sum(axis=1)
        class_shares = sizes / sizes.sum()
        log_clean, log_toxic = np.log(counts / class_shares + prior).T
        expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_shares
        llr = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
        selected = np.flatnonzero(
            (log_toxic - log_clean >= _MIN_LOG_ODDS) & (llr >= _MIN_SUPPORT)
        )

        whole_words = [i for i in selected if not self.features[i].endswith("-")]
        log_background = np.log1p(-counts[whole_words].sum(axis=0) / (n_words + prior))
        log_odds = {
            self.features[i]: float(log_toxic[i] - log_clean[i]) for i in selected
        }
        return WordScores(
            log_odds, min(float(log_background[1] - log_background[0]), -0.001)
        )


def _count_block_features(
    block: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield features with their document frequencies per fold and class.

    The null feature holds the total word counts.
    """
    words = Words.alphanumeric(block["text"])
    group_ids = 2 * block["fold"].to_numpy() + block["toxic"].to_numpy()
    word_counts = np.bincount(group_ids, words.counts, 2 * _FOLDS).astype(np.int64)
    yield pa.nulls(1, pa.string()), word_counts[:, None]

    features, word_ids = _extract_features(words)
    row_indices = arrays.offsets_to_parent_indices(words.offsets)
    for feature in features:
        encoded = feature.dictionary_encode()
        names = encoded.dictionary
        feature_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
        packed_keys = np.sort((row_indices << 32 | feature_ids)[feature_ids >= 0])
        packed_keys = packed_keys[arrays.mark_run_starts(packed_keys)]
        bins = group_ids[packed_keys >> 32] * len(names) + (packed_keys & 0xFFFFFFFF)
        counts = np.bincount(bins, minlength=2 * _FOLDS * len(names))
        yield names, counts.reshape(2 * _FOLDS, len(names))


def _fit_extreme_value_distribution(clean_docs: DataFrame) -> ExtremeValueDistribution:
    """Fit the exponential tail to all segments of clean documents.

    One pseudo-observation shrinks the decay towards 1, the theoretical value for true log-odds.
    """
    excess = F.aggregate(
        "passages.log_odds", F.lit(0.0), lambda acc, x: acc + x - _MIN_LOG_ODDS
    )
    sums = clean_docs.agg(
        F.sum(F.size("passages")), F.sum(excess.cast("decimal(20,6)")), F.sum("n_words")
    ).first()
    n_segments, excess, n_words = (float(value or 0) + 1 for value in sums)
    decay = min(n_segments / excess, 1.0)
    return ExtremeValueDistribution(
        decay, n_segments / n_words * math.exp(decay * _MIN_LOG_ODDS)
    )


def _fit_logistic(histogram: Sequence[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit an intercept and slope to (evidence, toxic, count) rows using Platt's smoothed targets."""
    evidence, toxic, count = np.array(histogram, float).reshape(-1, 3).T
    positives = toxic.sum()
    negatives = (count - toxic).sum()
    targets = toxic * (positives + 1) / (positives + 2) + (count - toxic) / (
        negatives + 2
    )
    design = np.column_stack([np.ones(len(evidence)), evidence])

    # Scale steps by the inverse of an upper bound on the Hessian so they cannot overshoot.
    inverse_bound = np.linalg.pinv(design.T * count / 4 @ design)
    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-6:
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        step = inverse_bound @ design.T @ (targets - count * probabilities)
        weights += step
    return float(weights[0]), max(float(weights[1]), 0.0)
