"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and
`sf_dir` is the directory containing `documents.parquet` and `benchmark.parquet`. Every stage but
the last preserves the input schema. Null ids, duplicate rows, extra columns and empty tables
are handled as documented by the operators in `tiffin.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.llm.corpus import read_table
from tiffin.llm.decontamination import drop_contaminated
from tiffin.llm.exact_dedup import drop_duplicates
from tiffin.llm.language_id import drop_unidentified, learn_dictionaries
from tiffin.llm.near_dedup import JaccardSimilarity, drop_near_duplicates
from tiffin.llm.queries import with_bpe_digests
from tiffin.sources.scratch import Scratch


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no clearly identified language.

    The language dictionaries are trained on the documents with a non-null `lang`.
    """
    return drop_unidentified(docs, learn_dictionaries(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even with different numbers, names or units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_round_trip(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens`, and digests of the ids and decoded text."""
    return with_bpe_digests(docs).drop("text")


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_round_trip", bpe_round_trip),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
