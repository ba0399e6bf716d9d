"""Join utilities for skewed and null keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.constraints import all_not_null
from tiffin.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. Sampling only affects how work is distributed and
# never changes the result.
_SAMPLE_SHARE = 0.01

# Keys with fewer sampled rows than this are too small to cause a straggler task.
_MIN_SAMPLED = 20

_MIN_SALTS = 64

# Spark estimates sizes from compressed files, so millions of keys can look small enough to
# broadcast. Keys are therefore also counted, and above this limit the join shuffles as usual.
_MAX_BROADCAST_KEYS = 100_000


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str | Column = "*",
    like: DataFrame | None = None,
    hot_keys: Sequence[int] | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key, salting hot keys to handle skew.

    Skew is harmless if either side is small enough to broadcast. Otherwise, `rows` is sampled
    eagerly to detect hot keys. The rows of each hot key are salted with a hash of `spread_by`, and
    the matching lookup row is replicated for every salt value.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. If `rows` is expensive to compute, pass a
    cheaper DataFrame with the same keys as `like` to sample instead. To join the same rows
    repeatedly, call `find_hot_keys` once and pass its result as `hot_keys`.

    If `may_broadcast` is false, even a small lookup table is shuffled, with hot keys salted; see
    `disable_broadcast`.
    """
    like = rows if like is None else like
    lookup_df = lookup_df if may_broadcast else disable_broadcast(lookup_df)
    if _can_broadcast(like) or (may_broadcast and _can_broadcast(lookup_df)):
        return rows.join(lookup_df, list(on), how)

    cast_keys = [
        F.col(name).try_cast(rows.schema[name].dataType).alias(name) for name in on
    ]
    if hot_keys is None:
        hot_keys = find_hot_keys(
            like.select(*cast_keys), on, with_nulls=how in ("left", "left_anti")
        )
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)

    num_salts = F.when(
        F.xxhash64(*cast_keys).isin(*hot_keys), get_salt_count(rows.sparkSession)
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], with_nulls: bool = False
) -> list[int]:
    """Return the `xxhash64` of each key that holds more than one task's share of the rows.

    At most `get_salt_count` keys can qualify. Keys containing a null never match and never reach
    the shuffle of an inner join, so they are counted only if `with_nulls` is true.
    """
    num_salts = get_salt_count(rows.sparkSession)
    candidate_df = rows if with_nulls else rows.filter(all_not_null(*on))
    sample_df = candidate_df.select(F.xxhash64(*on).alias("key")).sample(
        _SAMPLE_SHARE, seed=0
    )
    sorted_counts = sample_df.rollup("key").count().orderBy(F.desc("count"), "key")
    top_counts = dict(sorted_counts.take(1 + num_salts))
    threshold = max(top_counts.pop(None, 0) / num_salts, _MIN_SAMPLED)
    return [key_hash for key_hash, count in top_counts.items() if count >= threshold]


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values used to distribute a hot key across tasks."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_SALTS)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so `rows` stays on the executors regardless of its estimated size.

    A broadcast would collect the rows on the driver again for every join.
    """
    return rows.hint("merge")


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop unmatched rows before a join if `other_df` has few enough keys to broadcast.

    This may count `other_df` eagerly, so it is best materialized first.
    """
    keys = other_df.select(*on)
    if (
        _can_broadcast(keys)
        and not _can_broadcast(rows)
        and keys.count() <= _MAX_BROADCAST_KEYS
    ):
        return rows.join(keys, list(on), "left_semi")
    return rows


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether `keys` is small enough to broadcast.

    This may count `keys` eagerly, so it is best materialized first.
    """
    return _can_broadcast(keys) and keys.count() <= _MAX_BROADCAST_KEYS


def build_compact_key(distinct_keys: DataFrame, columns: Sequence[str]) -> Column:
    """Build a collision-free key that is cheaper to shuffle than the given string columns.

    `distinct_keys` must have one row for every possible key, including nulls, and is evaluated
    eagerly. Returns a 64-bit hash, or a struct of the original columns if any hashes collide.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    key_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    collisions = distinct_keys.groupBy(key_hash).count().filter("count > 1")
    return key_hash if collisions.isEmpty() else F.struct(*columns)


def with_size_stats(rows: DataFrame) -> DataFrame:
    """Give the join planner reliable size statistics for a DataFrame that is probably small.

    Spark overestimates sizes after aggregations and filters, and would shuffle the other side
    unnecessarily. If the estimate is too large to broadcast, materialize to get the actual size.
    """
    return rows if _can_broadcast(rows) else materialize(rows)


def _can_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with null-safe equality, so null keys match each other."""
    aliases = {column: f"_right_{column}" for column in on}
    condition = " AND ".join(
        f"`{column}` <=> `{alias}`" for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition)).drop(
        *aliases.values()
    )
