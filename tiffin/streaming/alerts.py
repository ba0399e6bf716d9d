"""Streaming delivery alerts for high city cancellation rates and overworked employees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions import rules
from tiffin.functions.arithmetic import ratio, multiply_exact
from tiffin.functions.constraints import all_not_null
from tiffin.operators.id_ranges import filter_by_id_ranges
from tiffin.operators.rows import first_per_key
from tiffin.plans.views import get_restaurant_cities
from tiffin.sources.files import materialize_parquet
from tiffin.sources.versions import FULL, PATCH, Version
from tiffin.streaming.base import MaterializedStream, cluster_by_keys

_EMPLOYEE_COLUMN = "delivery_emp_id"


class CityCancellationAlerts(MaterializedStream):
    """Tracks weekly cancellation rates per city, setting `is_alert` at or above `min_rate`.

    Each micro-batch is pre-aggregated by restaurant before the join with the restaurant table, so
    high-volume restaurants do not skew the join.
    """

    _SCHEMA = (
        "city_name string, week_number int, all_orders bigint, cancelled_orders bigint, "
        "rate_of_cancellations double, is_alert boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        restaurants: DataFrame,
        min_rate: float = rules.CANCELLATION_ALERT_RATE,
    ):
        super().__init__(spark, location)
        self._cities = get_restaurant_cities(restaurants)
        self._min_rate = min_rate

    def start(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Deliveries from unknown restaurants are ignored."""
        projected_df = deliveries.select(
            "restaurant_id", "week_number", "delivery_status"
        )
        return self._start(projected_df, interval)

    def read(self) -> DataFrame:
        return self._folder.read("rates", self._SCHEMA)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        batch_counts = batch_df.groupBy("restaurant_id", "week_number").agg(
            F.count("*").alias("all_orders"),
            F.count_if(rules.is_cancelled()).alias("cancelled_orders"),
        )
        total_counts = (
            self.read()
            .unionByName(
                batch_counts.join(self._cities, "restaurant_id"),
                allowMissingColumns=True,
            )
            .groupBy("city_name", "week_number")
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("all_orders", "cancelled_orders")
                )
            )
        )
        rates = total_counts.withColumns(
            {
                "rate_of_cancellations": ratio("cancelled_orders", "all_orders"),
                "is_alert": F.col("cancelled_orders")
                >= multiply_exact("all_orders", self._min_rate),
            }
        )
        with self._folder.new_version(FULL, version) as path:
            rates.write.parquet(f"{path}/rates")


class EmployeeOverwork(MaterializedStream):
    """Tracks each employee's weeks worked, peak load, weeks over `limit` and longest such streak.

    Each micro-batch appends its own delivery counts per employee and week, and recomputes metrics
    only for the employees in that batch.
    """

    _LOADS = "delivery_emp_id bigint, week_number int, load bigint"
    _FIGURES = (
        "delivery_emp_id bigint, weeks_worked bigint, peak_load bigint, overworked_weeks bigint, "
        "longest_run bigint, batch bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        limit: int = rules.WEEKLY_LOAD_LIMIT,
    ):
        super().__init__(spark, location)
        self._limit = limit

    def start(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Deliveries with a null employee id or week are ignored."""
        keys = [_EMPLOYEE_COLUMN, "week_number"]
        return self._start(
            deliveries.filter(all_not_null(*keys)).select(*keys), interval
        )

    def read(self) -> DataFrame:
        return self._latest_figures().drop("batch")

    def _latest_figures(self, versions: Sequence[Version] | None = None) -> DataFrame:
        metrics_df = self._folder.read_appended("figures", self._FIGURES, versions)
        return first_per_key(metrics_df, [_EMPLOYEE_COLUMN], [-F.col("batch")])

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        stored_loads = self._folder.read_appended("loads", self._LOADS)
        overworked_weeks = F.collect_list(
            F.when(F.col("load") > self._limit, F.col("week_number"))
        )
        with self._folder.new_version(PATCH, version) as path:
            batch_loads = materialize_parquet(
                _sum_weekly_loads(batch_df.withColumn("load", F.lit(1))),
                f"{path}/loads",
            )
            prior_loads = filter_by_id_ranges(
                stored_loads, batch_loads, _EMPLOYEE_COLUMN
            ).join(batch_loads, _EMPLOYEE_COLUMN, "semi")
            (
                _sum_weekly_loads(prior_loads.unionByName(batch_loads))
                .groupBy(_EMPLOYEE_COLUMN)
                .agg(
                    F.count("*").alias("weeks_worked"),
                    F.max("load").alias("peak_load"),
                    F.size(overworked_weeks).cast("bigint").alias("overworked_weeks"),
                    _max_consecutive_weeks(overworked_weeks)
                    .cast("bigint")
                    .alias("longest_run"),
                    F.lit(version).cast("bigint").alias("batch"),
                )
                .write.parquet(f"{path}/figures")
            )

    def _merge(self, versions: Sequence[Version]) -> dict[str, DataFrame]:
        loads = _sum_weekly_loads(
            self._folder.read_appended("loads", self._LOADS, versions)
        )
        return {
            "loads": cluster_by_keys(loads, _EMPLOYEE_COLUMN),
            "figures": self._latest_figures(versions),
        }


def _sum_weekly_loads(loads: DataFrame) -> DataFrame:
    return loads.groupBy(_EMPLOYEE_COLUMN, "week_number").agg(
        F.sum("load").alias("load")
    )


def _max_consecutive_weeks(weeks: Column) -> Column:
    """Return the length of the longest streak of consecutive weeks in an array, or 0 if empty."""

    def update_streak(acc: Column, week: Column) -> Column:
        length = F.when(
            acc["end"].cast("bigint") + 1 == week, acc["length"] + 1
        ).otherwise(1)
        longest = F.greatest(acc["longest"], length)
        return F.struct(
            week.alias("end"), length.alias("length"), longest.alias("longest")
        )

    initial_state = F.expr("struct(int(NULL) AS end, 0 AS length, 0 AS longest)")
    return F.aggregate(
        F.sort_array(weeks), initial_state, update_streak, lambda acc: acc["longest"]
    )
