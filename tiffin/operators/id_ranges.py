"""Id range filters that prune a stored table to the rows a much smaller batch could match."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.constraints import all_not_null

# Buckets per doubling of the distance between ids, giving about a thousand buckets in total.
_BUCKETS_PER_OCTAVE = 8

# Above this limit, the closest ranges are merged to keep the filter predicate short.
_MAX_RANGES = 16


class IdRanges:
    """The id ranges covered by a batch.

    Ids increase roughly with time, so most of a stored table falls outside these ranges. Predicate
    pushdown lets the Parquet scan skip those row groups instead of shuffling them.

    Ids are bucketed by their log distance from an arbitrary reference id in the batch, and each
    bucket records its minimum and maximum id. An outlier therefore gets its own narrow range.
    """

    def __init__(self, batch_df: DataFrame, columns: Sequence[str]):
        ref_ids = batch_df.filter(all_not_null(*columns)).select(*columns).first() or [
            0
        ] * len(columns)
        stack_args = (
            f"'{c}', {c}, double({c}) - {ref_id}D"
            for c, ref_id in zip(columns, ref_ids)
        )
        log_distance = F.log2(1 + F.abs("distance"))
        self._buckets = (
            batch_df.selectExpr(
                f"stack({len(columns)}, {', '.join(stack_args)}) AS (name, id, distance)"
            )
            .filter("id IS NOT NULL")
            .groupBy(
                "name", F.sign("distance") * F.ceil(_BUCKETS_PER_OCTAVE * log_distance)
            )
            .agg(F.min("id").alias("low"), F.max("id").alias("high"))
            .collect()
        )

    def narrow(self, stored_df: DataFrame, column: str) -> DataFrame:
        """Return the stored rows whose id falls within the batch's ranges."""
        buckets = sorted(
            (row.low, row.high) for row in self._buckets if row.name == column
        )
        if not buckets:
            return stored_df.filter("false")
        gaps = [
            (high, low) for (_, high), (low, _) in pairwise(buckets) if low > high + 1
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        bounds = [
            buckets[0][0],
            *(bound for gap in sorted(widest_gaps) for bound in gap),
            buckets[-1][1],
        ]
        ranges = zip(bounds[::2], bounds[1::2], strict=True)
        predicates = (
            f"{column} >= {low}L AND {column} <= {high}L" for low, high in ranges
        )
        return stored_df.filter(" OR ".join(predicates))


def filter_by_id_ranges(
    stored_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Return the stored rows whose id falls within the batch's ranges; see `IdRanges`."""
    return IdRanges(batch_df, [column]).narrow(stored_df, column)
