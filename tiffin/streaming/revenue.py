"""Incremental revenue computation over the feed, order and delivery streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions import rules
from tiffin.functions.constraints import has_null_key
from tiffin.operators.id_ranges import filter_by_id_ranges
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.rows import first_per_key, union_all
from tiffin.schema import HISTORY, FEED_ORDER_COLUMNS, ddl
from tiffin.sources.files import materialize_parquet
from tiffin.sources.scratch import Scratch
from tiffin.sources.versions import PATCH, Version
from tiffin.streaming.base import MaterializedStream, cluster_by_keys


class WeeklyRevenue(MaterializedStream):
    """Totals weekly deliveries, cancellations and revenue over the first record per history key.

    Records are ordered by feed batch and position, not by arrival time. If a late record precedes
    one that was already counted, the superseded record is retracted from the totals. Only counted
    records therefore need to be stored as state.
    """

    _FIGURES = (
        *FEED_ORDER_COLUMNS,
        "week_number",
        "order_cost",
        "discount",
        "delivery_status",
    )
    _LINE = (*HISTORY.key, *_FIGURES)
    _TOTALS = ("delivery_count", "cancellations", "revenue", "lines_with_revenue")

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on the feed stream, ignoring records with a null key column."""
        return self._start(
            feed_df.filter(~has_null_key(HISTORY)).select(*self._LINE), interval
        )

    def read(self) -> DataFrame:
        revenue = F.when(F.col("lines_with_revenue") > 0, F.col("revenue"))
        return self._totals().withColumn("revenue", revenue).drop("lines_with_revenue")

    def _totals(self) -> DataFrame:
        schema = ", ".join(
            ["week_number int", *(f"{metric} bigint" for metric in self._TOTALS)]
        )
        return self._folder.read("totals", schema)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        keys = list(HISTORY.key)
        state_df = self._folder.read_appended("lines", ddl(self._LINE))
        with Scratch(self.spark) as scratch, self._folder.new_version(
            PATCH, version
        ) as path:
            incoming_df = scratch.materialize(
                first_per_key(batch_df, keys, FEED_ORDER_COLUMNS)
            )
            matched_df = filter_by_id_ranges(state_df, incoming_df, "order_id").join(
                incoming_df, keys, "left_semi"
            )
            existing_df = scratch.materialize(
                first_per_key(matched_df, keys, FEED_ORDER_COLUMNS)
            )
            feed_order = F.struct(*FEED_ORDER_COLUMNS)
            new_or_earlier_df = incoming_df.join(
                existing_df.select(*keys, feed_order.alias("rival")), keys, "left"
            ).filter(F.isnull("rival") | (feed_order < F.col("rival")))
            upserts_df = materialize_parquet(
                new_or_earlier_df.drop("rival"), f"{path}/lines"
            )
            superseded_df = existing_df.join(upserts_df, keys, "left_semi")
            (
                union_all(
                    [
                        self._totals(),
                        _compute_weekly_deltas(upserts_df, 1),
                        _compute_weekly_deltas(superseded_df, -1),
                    ]
                )
                .groupBy("week_number")
                .agg(*(F.sum(metric).alias(metric) for metric in self._TOTALS))
                .filter(F.col("delivery_count") > 0)
                .write.parquet(f"{path}/totals")
            )

    def _merge(self, versions: Sequence[Version]) -> dict[str, DataFrame]:
        lines_df = self._folder.read_appended("lines", ddl(self._LINE), versions)
        deduplicated_df = first_per_key(lines_df, HISTORY.key, FEED_ORDER_COLUMNS)
        return {
            "lines": cluster_by_keys(deduplicated_df, "order_id"),
            "totals": self._totals(),
        }


def _compute_weekly_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
    """Return per-record deltas for the weekly totals; `sign` is 1 to add or -1 to retract."""
    return lines_df.select(
        "week_number",
        F.lit(sign).alias("delivery_count"),
        F.when(rules.is_cancelled(), sign).otherwise(0).alias("cancellations"),
        (rules.revenue() * sign).alias("revenue"),
        F.when(rules.revenue().isNotNull(), sign)
        .otherwise(0)
        .alias("lines_with_revenue"),
    )


class OrderDeliveryJoin(MaterializedStream):
    """Joins deliveries to orders, appending each match and its revenue once both sides arrive.

    Either side can be arbitrarily late and an order can have any number of deliveries, so all
    orders are retained. An unmatched delivery is written once and looked up by the IDs of later
    orders. Once matched, its pending row is dropped the next time its version is compacted.
    """

    _ORDER = ("order_id", "customer_id", "week_number", "order_cost", "discount")
    _DELIVERY = ("delivery_id", "order_id", "delivery_status")
    _MATCH = (
        "delivery_id",
        "order_id",
        "customer_id",
        "week_number",
        "delivery_status",
    )

    def start(
        self,
        orders_df: DataFrame,
        deliveries_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on the order and delivery streams."""
        valid_deliveries_df = deliveries_df.filter(
            F.col("order_id").isNotNull()
        ).select(*self._DELIVERY)
        return self._start(
            union_all([orders_df.select(*self._ORDER), valid_deliveries_df]), interval
        )

    def read(self) -> DataFrame:
        return self._stored("deliveries/state=matched")

    def _stored(
        self, name: str, versions: Sequence[Version] | None = None
    ) -> DataFrame:
        schemas = {
            "orders": ddl(self._ORDER),
            "deliveries/state=waiting": ddl(self._DELIVERY),
            "deliveries/state=matched": f"{ddl(self._MATCH)}, revenue bigint",
        }
        return self._folder.read_appended(name, schemas[name], versions)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        is_order = F.col("delivery_id").isNull()
        deliveries_df = batch_df.filter(~is_order).select(*self._DELIVERY)

        with self._folder.new_version(PATCH, version) as path:
            new_orders_df = materialize_parquet(
                batch_df.filter(is_order).select(*self._ORDER), f"{path}/orders"
            )
            # Pending deliveries matched no stored order, so check them against new orders only.
            pending_df = filter_by_id_ranges(
                self._stored("deliveries/state=waiting"), new_orders_df, "order_id"
            )
            unmatched_df = union_all(
                [
                    deliveries_df,
                    skew_safe_join(
                        pending_df, new_orders_df, ["order_id"], "left_semi"
                    ),
                ]
            )
            orders_df = new_orders_df.union(
                filter_by_id_ranges(self._stored("orders"), deliveries_df, "order_id")
            )
            (
                skew_safe_join(
                    unmatched_df,
                    orders_df.selectExpr("*", "'matched' state"),
                    ["order_id"],
                    "left",
                )
                .select(*self._MATCH, rules.revenue().alias("revenue"), "state")
                .fillna("waiting", subset="state")
                .write.parquet(f"{path}/deliveries", partitionBy="state")
            )

    def _merge(self, versions: Sequence[Version]) -> dict[str, DataFrame]:
        orders_df = self._stored("orders", versions)
        pending_df = self._stored("deliveries/state=waiting", versions)
        unmatched_df = skew_safe_join(pending_df, orders_df, ["order_id"], "left_anti")
        return {
            "orders": cluster_by_keys(orders_df, "order_id"),
            "deliveries/state=waiting": cluster_by_keys(
                unmatched_df, "order_id", "delivery_id"
            ),
            "deliveries/state=matched": self._stored(
                "deliveries/state=matched", versions
            ),
        }
