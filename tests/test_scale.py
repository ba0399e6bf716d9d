"""Check that query plans retain the optimisations needed for large and skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql
from tests.support.rows import create_feed_df, record
from tiffin.jobs import loads
from tiffin.jobs.checks import prune_by_id_range
from tiffin.jobs.ingest import load_week
from tiffin.jobs.publish import publish_sql_layer
from tiffin.jobs.repair import compact_table
from tiffin.jobs.staging import stage_batch
from tiffin.operators.id_ranges import filter_by_id_ranges
from tiffin.operators.joins import (
    can_broadcast_keys,
    find_hot_keys,
    skew_safe_join,
    prefilter_by_keys,
)
from tiffin.plans import duckdb_sql, queries
from tiffin.schema import (
    COLUMN_TYPES,
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    RESTAURANTS,
    Table,
)
from tiffin.sources.dumps import parse_dump
from tiffin.sources.scratch import Scratch
from tiffin.sources.tables import TableFolder, Tables
from tiffin.sources.warehouse import create_warehouse, open_warehouse

# Maximum method size, in bytes, that the JVM will JIT-compile.
JIT_LIMIT = 8000

FACT_ROWS = 60_000

JOIN_VIEWS = [
    "customer_orders",
    "order_restaurants",
    "delivery_orders",
    "delivery_restaurants",
]


class SkewedTables(Tables):
    """Synthetic tables in which every foreign key is 0 in a third of the rows."""

    def __init__(self, spark):
        self.spark = spark

    def read(self, table: Table) -> DataFrame:
        def build_column_expr(column: str) -> str:
            if column == table.id_column:
                return "id"
            if column.endswith("_id"):
                return f"if(id % 3 = 0, 0, pmod(hash(id, '{column}'), 5000))"
            return f"pmod(hash(id, '{column}'), {9 if 'rating' in column else 1000})"

        row_count = 5000 if table in (CUSTOMERS, RESTAURANTS) else FACT_ROWS
        select_exprs = (
            f"cast({build_column_expr(c)} AS {COLUMN_TYPES[c]}) AS {c}"
            for c in table.columns
        )
        return self.spark.range(0, row_count, numPartitions=8).selectExpr(*select_exprs)


@pytest.fixture
def nothing_is_small(configure):
    """Disable automatic broadcast joins and adaptive query execution."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def get_executed_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_no_partition_skew(df: DataFrame) -> None:
    partition_sizes = dict(
        df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == FACT_ROWS and max(partition_sizes) < FACT_ROWS / 10


@pytest.mark.parametrize("view", JOIN_VIEWS)
def test_join_view_avoids_partition_skew(spark, nothing_is_small, view):
    assert_no_partition_skew(getattr(queries, view)(spark, SkewedTables(spark)))


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("approx_order_cost_quantiles", {"restaurant_id"}),
        ("cuisine_weekly_demand", {"restaurant_id"}),
        ("discount_effectiveness", {"customer_id", "order_id"}),
        ("employee_workload_balance", {"restaurant_id"}),
        ("order_cost_outliers", {"restaurant_id"}),
        ("orphan_references", {"customer_id", "order_id", "restaurant_id"}),
    ],
)
def test_report_salts_joins_on_hot_keys(spark, nothing_is_small, name, keys):
    plan = (
        getattr(queries, name)(spark, SkewedTables(spark))
        ._jdf.queryExecution()
        .toString()
    )
    assert set(re.findall(r"hashpartitioning\((\w+)#\w+, _salt", plan)) == keys


def test_salting_is_skipped_without_hot_keys(spark, nothing_is_small, large_dir):
    assert "_salt" not in get_executed_plan(queries.total_revenue(spark, large_dir))


def test_join_with_small_restaurant_table_avoids_fact_shuffle(spark, large_dir):
    plan = get_executed_plan(queries.approx_order_cost_quantiles(spark, large_dir))
    assert "hashpartitioning(restaurant_id" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("weekly_revenue", "order_id week_number order_cost discount delivery_status"),
        ("country_revenue", "country_cd order_cost discount delivery_status"),
        ("high_cancellation_cities", "restaurant_id delivery_status city_name"),
    ],
)
def test_scans_prune_unused_columns(spark, configure, sample_dir, name, columns):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(getattr(queries, name)(spark, sample_dir))
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == set(columns.split())


def test_week_filter_on_view_prunes_warehouse_partitions(spark, warehouse):
    orders_df = queries.customer_orders(spark, warehouse).filter("week_number = 3")
    plan = orders_df._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"PartitionFilters: \[.*week_number#\d+ = 3", plan)


@pytest.mark.parametrize("strays_first", [True, False])
def test_outlier_ids_do_not_widen_scan_ranges(
    spark, configure, sample_dir, strays_first
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    outlier_ids = [5, 2**62]
    contiguous_ids = range(900, 1000)
    ids = (
        [*outlier_ids, *contiguous_ids]
        if strays_first
        else [*contiguous_ids, *outlier_ids]
    )
    batch_df = create_feed_df(spark, *map(record, ids))
    plan = get_executed_plan(
        prune_by_id_range(batch_df, TableFolder(spark, sample_dir))[ORDERS]
    )
    bounds = re.findall(r"ThanOrEqual\(order_id,(\d+)\)", plan)
    assert list(map(int, bounds)) == [5, 5, 900, 999, 2**62, 2**62]


def test_id_ranges_cover_all_sparse_ids(spark):
    ids = {-(2**63), 2**63 - 1, *((-3) ** power for power in range(39))}
    batch_df = spark.createDataFrame([(None,), *zip(ids)], "order_id bigint")
    assert {
        row.order_id
        for row in filter_by_id_ranges(batch_df, batch_df, "order_id").collect()
    } == ids


def test_resumed_load_does_not_broadcast_existing_rows(spark, warehouse, monkeypatch):
    feed_df = create_feed_df(
        spark, record(1), record(2, customer_id=2, restaurant_id=2)
    )
    load_week(warehouse, feed_df.filter("order_id = 1"), 1)
    plans = []
    original_materialize = Scratch.materialize

    def capture_plan(scratch, df):
        plans.append(get_executed_plan(df))
        return original_materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", capture_plan)
    assert list(load_week(warehouse, feed_df, 1, resume=True).values()) == [1] * 5
    join_strategies = [
        re.findall(r"(\w+Join) .*Left(?:Outer|Anti)", plan) for plan in plans
    ]
    assert join_strategies == [["SortMergeJoin"]] * 5


@pytest.mark.parametrize(("keys", "is_broadcast"), [(1000, True), (500_000, False)])
def test_prefilter_broadcasts_only_small_key_sets(spark, keys, is_broadcast):
    filtered_df = prefilter_by_keys(spark.range(5_000_000), spark.range(keys), ["id"])
    match_count_df = filtered_df.agg(F.count_if(F.col("id") < keys))
    assert ("BroadcastExchange" in get_executed_plan(match_count_df)) == is_broadcast
    assert match_count_df.first()[0] == keys


def test_large_key_set_is_not_broadcastable_despite_small_size_estimate(spark):
    assert can_broadcast_keys(spark.range(1000)) and not can_broadcast_keys(
        spark.range(500_000)
    )


def test_existing_restaurants_are_filtered_out_before_staging(
    spark, warehouse, monkeypatch
):
    warehouse.append(RESTAURANTS, create_feed_df(spark, record(1)))
    staged_ids = []

    def capture_staged_ids(df, columns):
        staged_ids.extend(row.restaurant_id for row in df.collect())
        return stage_batch(df, columns)

    monkeypatch.setattr(loads, "stage_batch", capture_staged_ids)
    feed_df = create_feed_df(spark, record(1), record(2), record(3, restaurant_id=20))
    loads.load_restaurants(warehouse, feed_df)
    assert staged_ids == [20] and warehouse.restaurants.count() == 2


def test_join_avoids_skew_when_small_table_broadcast_is_disallowed(
    spark, nothing_is_small, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    orders_df = SkewedTables(spark).orders
    customers_df = spark.range(5000).toDF("customer_id")
    joined_df = skew_safe_join(
        orders_df, customers_df, ["customer_id"], may_broadcast=False
    )
    assert "BroadcastExchange" not in get_executed_plan(joined_df)
    assert_no_partition_skew(joined_df)


def test_null_keys_are_salted_in_left_join_but_not_inner_join(spark, nothing_is_small):
    facts_df = spark.range(FACT_ROWS).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    keys_df = spark.range(100).toDF("key")
    assert "_salt" not in get_executed_plan(skew_safe_join(facts_df, keys_df, ["key"]))
    assert "_salt" in get_executed_plan(
        skew_safe_join(facts_df, keys_df, ["key"], "left")
    )


def test_all_keys_exceeding_average_partition_size_are_hot(spark, configure):
    configure({"spark.sql.shuffle.partitions": "400"})
    df = spark.range(3_000_000).selectExpr("id % 150 AS key")
    assert len(find_hot_keys(df, ["key"])) == 150


def test_published_views_avoid_partition_skew(spark, warehouse, request):
    for table in (CUSTOMERS, RESTAURANTS, ORDERS, DELIVERIES):
        warehouse.append(
            table, SkewedTables(spark).read(table).withColumn("week_number", F.lit(1))
        )
    publish_sql_layer(warehouse)
    request.getfixturevalue("nothing_is_small")
    for view in JOIN_VIEWS:
        assert_no_partition_skew(spark.table(warehouse.sql_name(view)))


def test_bucketed_fact_tables_join_without_shuffle(
    spark, configure, database, sample_dir, tmp_path
):
    warehouse = create_warehouse(spark, database, str(tmp_path), buckets=3)
    warehouse.move_in(TableFolder(spark, sample_dir))
    orphans_df = SkewedTables(spark).deliveries.withColumn("week_number", F.lit(1))
    warehouse.append(
        DELIVERIES, orphans_df.withColumn("order_id", F.lit(None).cast("bigint"))
    )
    compact_table(warehouse, ORDERS)
    compact_table(warehouse, DELIVERIES, weeks=[2, 3])
    spark.sql(f"DROP DATABASE {database} CASCADE")

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = queries.delivery_orders(
        spark, open_warehouse(spark, database, str(tmp_path))
    )
    assert "Exchange" not in get_executed_plan(joined_df)
    assert_matches_sql(joined_df, duckdb_sql.DELIVERY_ORDERS, sample_dir)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(stage_batch(TableFolder(spark, sample_dir).feed))
    assert "partial_min_by" in plan and plan.count("Exchange") == 1


def test_rollup_excludes_place_names_from_id_shuffle_keys(
    spark, nothing_is_small, sample_dir
):
    plan = get_executed_plan(queries.geography_rollup(spark, sample_dir))
    shuffle_keys = re.findall(r"hashpartitioning\(.*\brole#.*", plan)
    assert shuffle_keys and not any("locality" in key for key in shuffle_keys)


def test_top_restaurants_per_city_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(queries.top_restaurants_per_city(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_dump_is_parsed_once_and_codegen_stays_within_jit_limit(
    spark, configure, sample_dir
):
    configure({"spark.sql.adaptive.enabled": "false"})
    records_df = parse_dump(TableFolder(spark, sample_dir).dump_lines).records
    plan = get_executed_plan(records_df)
    assert plan.count("regexp_extract_all") == plan.count("from_csv") == 1
    stages = records_df._jdf.queryExecution().debug().codegenToSeq()
    assert all(
        stages.apply(n)._3().maxMethodCodeSize() < JIT_LIMIT
        for n in range(stages.size())
    )
