"""Allocation of surpluses to deficits without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import skew_safe_join
from tiffin.operators.running import with_running_totals
from tiffin.sources.scratch import materialize


def allocate(balances: DataFrame, within: Sequence[str]) -> DataFrame:
    """Transfer as much as possible from ids with positive to negative `balance` in each group.

    The largest surpluses are matched to the largest deficits first, with ties broken by `id`.
    Returns the group columns, `giver`, `taker` and `amount`, with fewer rows than ids per group.

    Cumulative sums map the surpluses and the deficits to two sequences of adjacent intervals. Each
    segment between consecutive endpoints is one transfer, whose giver and taker are found by
    counting the preceding endpoints. This needs only running totals and joins on rank, so a large
    group is distributed across many tasks.
    """
    nonzero_balances = balances.filter("balance != 0").select(
        F.struct(*within).alias("group"),
        "id",
        F.expr("balance > 0 AS gives"),
        F.abs("balance").alias("size"),
        F.lit(1).alias("parties"),
    )
    order_by = [F.desc("size"), F.asc("id")]
    intervals = materialize(
        with_running_totals(
            nonzero_balances, order_by, ["size", "parties"], ["group", "gives"]
        ).selectExpr(
            "group",
            "gives",
            "running_parties AS rank",
            "running_size AS end",
            "struct(id, running_size - size AS start) AS party",
        )
    )
    endpoints = intervals.groupBy("group", "end").agg(
        F.count_if("gives").alias("givers"), F.count_if(~F.col("gives")).alias("takers")
    )
    segments = with_running_totals(
        endpoints, [F.asc("end")], ["givers", "takers"], ["group"]
    ).selectExpr(
        "group",
        "end",
        "running_givers - givers + 1 AS giver_rank",
        "running_takers - takers + 1 AS taker_rank",
    )
    transfers = segments
    for role, predicate in (("giver", "gives"), ("taker", "NOT gives")):
        by_rank = intervals.filter(predicate).selectExpr(
            "group", f"rank AS {role}_rank", f"party AS {role}"
        )
        transfers = skew_safe_join(
            transfers, by_rank, ["group", f"{role}_rank"], like=segments
        )
    return transfers.selectExpr(
        "group.*",
        "giver.id AS giver",
        "taker.id AS taker",
        "end - greatest(giver.start, taker.start) AS amount",
    )
