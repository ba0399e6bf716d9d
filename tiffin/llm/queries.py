"""Queries that run each operator with its production settings on a folder of Parquet tables.

Every query returns one row per document. Texts and token lists are reported as SHA-256 digests so
that two runs can be compared cheaply; the operators themselves return them in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import arrays, bpe, pii, texts, toxicity
from tiffin.llm.bpe_model import BpeModel
from tiffin.llm.corpus import read_table, resolve_tokenizer_path, expand_struct
from tiffin.llm.decontamination import score_contamination
from tiffin.llm.exact_dedup import duplicate_groups
from tiffin.llm.language_id import identify_language, learn_dictionaries
from tiffin.llm.near_dedup import JaccardSimilarity, near_duplicate_groups
from tiffin.llm.substring_dedup import remove_repeated_passages
from tiffin.llm.suffix_dedup import remove_repeated_strings
from tiffin.llm.token_counts import UnigramModel, count_tokens

BPE_FILE = "word_bpe_49k.json"
UNIGRAM_FILE = "piece_bpe_32k.model"

TOXIC_FROM = 0.7


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    groups = duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_bpe_digests(documents, tokenizer_dir).drop("text", "token_ids")


def with_bpe_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add `token_ids`, `n_tokens`, `ids_sha256` and `decoded_sha256`.

    The ids are hashed as little-endian unsigned 32-bit integers.
    """

    def compute_sha256(buffers: Iterable) -> pa.Array:
        return pa.array([hashlib.sha256(buffer).hexdigest() for buffer in buffers])

    def compute_digests(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_lists, decoded in (block.flatten() for block in blocks):
            counts = token_lists.value_lengths().cast(pa.int64())
            ids = token_lists.flatten().to_numpy().astype("<u4")
            yield texts.as_structs(
                token_ids=token_lists,
                n_tokens=counts,
                ids_sha256=compute_sha256(
                    ids[start:end]
                    for start, end in pairwise(arrays.lengths_to_offsets(counts))
                ),
                decoded_sha256=compute_sha256(text.as_buffer() for text in decoded),
            )

    model = BpeModel.load(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    round_trip = bpe.with_decoded_text(
        bpe.token_ids(bpe.compile_lexicon(documents, model)), model
    )
    schema = "token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return expand_struct(documents, F.arrow_udf(compute_digests, schema)(round_trip))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with a third of the labels held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    model = toxicity.train(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component at 80% Jaccard similarity over two-word shingles."""
    documents = read_table(spark, folder, "documents")
    return near_duplicate_groups(
        documents, JaccardSimilarity(shingle_words=2, percent=80)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
        )
        return F.array_join(span_strings, ",")

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return pii.detect_pii(documents).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains benchmark items, and their comma-separated ids."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    item_ids = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return score_contamination(*tables).withColumn("item_ids", item_ids)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 50-word windows seen in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, with a fifth held out from dictionary training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    dictionaries = learn_dictionaries(documents.filter(~held_out))
    return identify_language(documents.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and likelihood under the unigram model."""
    model = UnigramModel.load(resolve_tokenizer_path(UNIGRAM_FILE, tokenizer_dir))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, model).drop("text")


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once."""
    deduplicated = remove_repeated_strings(
        read_table(spark, folder, "documents"), length=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo `of` equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
