"""Exact deduplication using pre-aggregation and salting to handle skew.

Duplicates are merged in three stages, each of which compares the full content as well as the
digest:

1. Pre-aggregate each block to one survivor per content, so a text is shuffled at most once per
   block.
2. Merge the block survivors by digest and salt. Only the most skewed digests get multiple salts.
3. Merge the salted survivors by digest: one row per salt, regardless of the number of duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm import arrays, corpus, texts
from tiffin.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tiffin.operators.joins import get_salt_count
from tiffin.sources.scratch import materialize

# Maximum digests to salt. Any other accounts for under 1 / SALTED_DIGESTS of the shuffled text.
SALTED_DIGESTS = 20_000

BLOCK_BYTES = 16 * 2**20

_GROUP_SCHEMA = (
    f"digest string, content string, {KEY_SCHEMA}, keep_id bigint, group_size bigint, "
    "doc_ids array<bigint>"
)


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def duplicate_groups(
    documents: DataFrame, digest: Callable[[bytes], str] = sha256_hex
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each document.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
    Each group keeps its largest `doc_id`, with null ids ranked lowest. Every row counts towards
    `group_size`, and exactly one row per group is `kept`, even if several share that id. Other
    columns are ignored, and empty input gives an empty result.
    """
    members = _resolve_block_groups(documents, digest).select(
        "*", F.posexplode("doc_ids").alias("place", "doc_id")
    )
    is_kept = F.expr("wins AND place = 0").alias("kept")
    return members.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that `duplicate_groups` marks as kept, preserving the input columns."""
    survivors = _resolve_block_groups(documents, sha256_hex).filter("wins")
    return corpus.deduplicate_by_keys(documents, survivors)


def _resolve_block_groups(
    documents: DataFrame, digest: Callable[[bytes], str]
) -> DataFrame:
    """Return block-level groups with their global survivor and group size.

    `wins` marks the block-level group that contains the survivor.
    """
    spark = documents.sparkSession
    block_groups = _preaggregate_blocks(corpus.select_keyed_text(documents), digest)
    with corpus.working_space(spark) as scratch:
        skewed_digests = scratch.materialize(_find_skewed_digests(block_groups))
        # The salt depends only on the input partition, so a retried task assigns the same salts.
        salt = F.when(
            F.col("salted"), 1 + F.spark_partition_id() % get_salt_count(spark)
        ).otherwise(0)
        salted_df = block_groups.join(
            F.broadcast(skewed_digests), "digest", "left"
        ).withColumn("salt", salt)
        merged_df = _merge(
            salted_df.drop("salted").repartition("digest", "salt"), "digest", "salt"
        )
        needs_final_merge = F.expr("salt > 0 AND wins")
        merged_df = scratch.materialize(
            merged_df.withColumn("content", F.when(needs_final_merge, F.col("content")))
        )

        join_keys = ["digest", "salt", *KEY_COLUMNS]
        salt_survivors = merged_df.filter(needs_final_merge).withColumn(
            "origin", F.struct(*join_keys)
        )
        global_results = _merge(salt_survivors, "digest").select(
            "origin.*", "keep_id", "group_size", F.col("wins").alias("salt_wins")
        )
        resolved_df = (
            merged_df.filter("salt > 0")
            .drop("keep_id", "group_size")
            .join(global_results, join_keys)
            .withColumn("wins", F.expr("wins AND salt_wins"))
        )
        columns = ["digest", *KEY_COLUMNS, "keep_id", "group_size", "doc_ids", "wins"]
        return materialize(
            merged_df.filter("salt = 0")
            .select(columns)
            .union(resolved_df.select(columns))
        )


def _preaggregate_blocks(rows: DataFrame, digest: Callable[[bytes], str]) -> DataFrame:
    """Aggregate to one row per block and content. `doc_ids` lists its members, survivor first."""
    block_bytes = BLOCK_BYTES
    sort_keys = [
        ("group", "ascending"),
        ("doc_id", "descending"),
        ("key_hash", "descending"),
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches, block_bytes):
            contents, group_ids = texts.distinct(pc.ascii_lower(block["text"]))
            members = block.drop_columns("text").append_column(
                "group", pa.array(group_ids)
            )
            members = members.sort_by(sort_keys)
            offsets = arrays.lengths_to_offsets(np.bincount(group_ids))
            survivors = members.take(offsets[:-1])
            yield pa.record_batch(
                {
                    "digest": [
                        digest(content.as_py())
                        for content in contents.cast(pa.binary())
                    ],
                    "content": contents,
                    **{name: survivors[name] for name in KEY_COLUMNS},
                    "keep_id": survivors["doc_id"],
                    "group_size": np.diff(offsets),
                    "doc_ids": texts.as_lists(members["doc_id"], offsets),
                }
            )

    return rows.mapInArrow(aggregate_batches, _GROUP_SCHEMA)


def _find_skewed_digests(groups: DataFrame) -> DataFrame:
    """Return the digests that span multiple blocks and would shuffle the most text to one task."""
    digest_stats = groups.groupBy("digest").agg(
        F.count("*").alias("blocks"), F.sum(F.octet_length("content") + 1).alias("load")
    )
    skewed_df = (
        digest_stats.filter("blocks > 1")
        .orderBy(F.desc("load"), "digest")
        .limit(SALTED_DIGESTS)
    )
    return skewed_df.select("digest", F.lit(True).alias("salted"))


def _merge(groups: DataFrame, *partition_cols: str) -> DataFrame:
    """Assign one survivor and total size to groups with the same `partition_cols` and content."""
    rank_window = Window.partitionBy(*partition_cols, "content").orderBy(
        F.desc_nulls_last("keep_id"), F.desc("key_hash")
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups.withColumns(
        {
            **{
                name: F.first(name).over(full_window)
                for name in (*KEY_COLUMNS, "keep_id")
            },
            "group_size": F.sum("group_size").over(full_window),
            "wins": F.row_number().over(rank_window) == 1,
        }
    )
