"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tiffin.plans import duckdb_sql, estimates, queries
from tiffin.sources.tables import TableFolder

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["large", "awkward", "empty"], indirect=True
)


@parametrize_datasets
def test_customer_estimates_within_tolerance_at_every_grain(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in collect_rows(run_sql(duckdb_sql.ACTIVE_CUSTOMERS, data_dir))
    }
    estimated = collect_rows(queries.approx_active_customers(spark, data_dir))
    assert len(estimated) == len(exact)
    for *group_key, order_count, estimate in estimated:
        exact_orders, exact_customers = exact[tuple(group_key)]
        assert order_count == exact_orders
        assert estimate == pytest.approx(
            exact_customers, rel=0.05, abs=2 if exact_customers else 0
        )


def test_customer_estimates_within_tolerance_at_high_cardinality(spark):
    orders = spark.range(600_000).selectExpr(
        "id % 300000 AS customer_id",
        "1L AS restaurant_id",
        "int(id % 7) AS week_number",
    )
    estimated = estimates.approx_active_customers(
        orders, orders.select("restaurant_id").limit(1)
    )
    assert estimated.filter("grain = 'total'").first()[-1] == pytest.approx(
        300_000, rel=0.05
    )


def test_customer_estimates_unaffected_by_duplicates_and_row_order(spark, large_dir):
    tables = TableFolder(spark, large_dir)
    baseline, with_duplicates = (
        estimates.approx_active_customers(orders, tables.restaurants).drop(
            "order_count"
        )
        for orders in (tables.orders, tables.orders.union(tables.orders).repartition(7))
    )
    assert_rows_equal(with_duplicates, collect_rows(baseline))


@parametrize_datasets
def test_cost_quantiles_within_rank_error_bound(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(duckdb_sql.SORTED_ORDER_COSTS, data_dir))
    }
    estimated = collect_rows(queries.approx_order_cost_quantiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for city, week, order_count, *quantiles in estimated:
        costs = exact[city, week]
        assert order_count == len(costs) and quantiles == sorted(quantiles)
        for probability, cost in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert cost in costs
            assert bisect_right(costs, cost) >= (probability - 0.005) * len(costs)
            assert bisect_left(costs, cost) <= (probability + 0.005) * len(costs)
