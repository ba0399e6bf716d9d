"""Spark helpers shared by the operators: document keys, joins back to documents, scratch space.

Ids may be null or duplicated, so results are joined back to documents on `KEY_COLUMNS`, a composite
key of the id and a hash of the text. Rows with the same id and text share a key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm import texts
from tiffin.sources.files import escape_glob
from tiffin.sources.scratch import Scratch

KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id bigint, key_hash bigint"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("key_id"),
        F.xxhash64(doc_id.isNull(), F.col("text").cast("string")).alias("key_hash"),
    ]


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select only the key, `doc_id` and `text` to avoid name collisions with operator columns."""
    return documents.select(
        *key_columns(), F.col("doc_id").cast("bigint"), sanitized_text()
    )


def join_on_key(
    keyed_df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join keyed rows to results that have one row per key.

    Results grow with the corpus and are much larger in memory than their file size suggests, so
    they are never broadcast.
    """
    return keyed_df.join(results_df.hint("merge"), KEY_COLUMNS, how)


def pack_rows(documents: DataFrame) -> DataFrame:
    """Select the key and pack all original columns into a `row` struct."""
    return documents.select(*key_columns(), F.struct("*").alias("row"))


def deduplicate_by_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full document per key in `keys_df`, breaking ties on the non-text columns."""
    sort_cols = [F.col("row")[name] for name in documents.columns if name != "text"]
    rank = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(F.struct(*sort_cols).cast("string"))
    )
    deduped_df = pack_rows(documents).withColumn("rank", rank).filter("rank = 1")
    return join_on_key(deduped_df, keys_df.select(*KEY_COLUMNS), "left_semi").select(
        "row.*"
    )


def apply_text_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    block_bytes: int = texts.BLOCK_BYTES,
) -> Column:
    """Apply an Arrow UDF to `text`. Each task builds the transform once and calls it per block."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            for block_slice in texts.iter_slices(batch, block_bytes):
                yield transform(batch[block_slice])

    # Mark as nondeterministic, or Spark would evaluate it for both a filter and the projection.
    return F.arrow_udf(transform_batches, return_type).asNondeterministic()(
        sanitized_text()
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = f"fields_{uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch space in the shared folder for one operator's intermediate results.

    A materialized step no longer needs its shuffle files, so within this context Spark deletes
    them as each step finishes instead of waiting for garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
