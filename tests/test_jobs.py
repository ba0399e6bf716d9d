"""Tests for the output and idempotency of the fault-tolerant load, repair and publish jobs."""

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_tables_equal, assert_rows_equal
from tests.support.rows import (
    to_feed_rows,
    create_feed_df,
    create_df,
    normalise_records,
    record,
    values,
    write_dump,
)
from tiffin.jobs import loads, publish, removals, repair
from tiffin.jobs.analyst_sql import StatementFailed, run_analyst_sql
from tiffin.jobs.dump_report import dumps_to_revenue_report
from tiffin.jobs.ingest import load_week
from tiffin.jobs.quarantine import ingest_with_quarantine
from tiffin.jobs.summary import RevenueSummary
from tiffin.schema import CUSTOMERS, DELIVERIES, FEED, HISTORY, ORDERS, RESTAURANTS
from tiffin.sources.warehouse import Warehouse


def append_tables(warehouse, tables: dict) -> None:
    for table, rows in tables.items():
        warehouse.append(table, create_df(warehouse.spark, table, rows))


def test_history_load_rejects_invalid_keys_and_is_idempotent(spark, warehouse):
    append_tables(warehouse, {HISTORY: [record(1)]})
    undated = record(2, week_number=None, file_week=1)
    feed_df = create_feed_df(
        spark, record(1, order_cost=5), undated, record(2), record(None)
    )

    rejected_df = loads.load_master(warehouse, feed_df).select("line_id", "reason")
    assert_rows_equal(
        rejected_df, [(1, "already_stored"), (3, "repeat"), (4, "null_key")]
    )
    loads.load_master(warehouse, feed_df)
    assert_tables_equal(warehouse, {HISTORY: [record(1), undated]})


@pytest.mark.parametrize(
    ("load", "table", "name"),
    [
        (loads.load_customers, CUSTOMERS, "customer_name"),
        (loads.load_restaurants, RESTAURANTS, "restaurant_name"),
    ],
)
def test_dimension_load_defers_conflicts_until_consistent_batch(
    spark, warehouse, load, table, name
):
    names = [(1, "Ann"), (1, "Bea"), (2, "cléo"), (2, "Cleo"), (3, "Dee")]
    lines = [
        record(n, week_number=week, **{name: text})
        for n, (week, text) in enumerate(names)
    ]

    conflicts_df = load(warehouse, create_feed_df(spark, *lines))
    assert_rows_equal(conflicts_df.select("file_week", name), names[:2])
    load(warehouse, create_feed_df(spark, *lines))
    assert_tables_equal(warehouse, {table: [lines[2]]})


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_dimension_load_handles_null_and_duplicate_ids(
    spark, warehouse, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    existing = [record(1), record(1), record(1, restaurant_id=None)]
    append_tables(warehouse, {RESTAURANTS: existing})
    null_name = record(2, restaurant_id=20, restaurant_name=None)
    duplicates = [
        null_name | {"restaurant_name": "Skipped"},
        null_name | {"order_id": 3},
    ]
    conflicts = [
        record(4, restaurant_id=30),
        record(5, restaurant_id=30, cuisines=None),
    ]
    null_keys = [record(None, restaurant_id=40), record(6, restaurant_id=None)]
    feed_df = create_feed_df(
        spark,
        null_name,
        *duplicates,
        *conflicts,
        *null_keys,
        record(7, locality="Moved"),
    )

    for batch_df in (feed_df.union(feed_df), feed_df):
        rejected_df = loads.load_restaurants(warehouse, batch_df).select(
            "line_id", "reason"
        )
        assert_rows_equal(rejected_df, [(4, "repeated"), (5, "repeated")])
    assert loads.load_restaurants(warehouse, create_feed_df(spark)).isEmpty()
    assert_tables_equal(warehouse, {RESTAURANTS: [*existing, null_name]})


@pytest.mark.parametrize(
    ("load", "table"),
    [(loads.load_orders, ORDERS), (loads.load_deliveries, DELIVERIES)],
)
def test_fact_load_filters_to_requested_week(spark, warehouse, load, table):
    append_tables(warehouse, {table: [record(1)]})
    valid = record(2, week_number=2)
    conflicts = [record(3, week_number=2, restaurant_id=n) for n in (10, 20)]
    others = [
        record(1, week_number=2),
        record(4, file_week=2),
        record(5, week_number=3),
    ]
    feed_df = create_feed_df(spark, valid, *conflicts, *others)

    rejected_df = load(warehouse, feed_df, week=2).select("order_id", "reason")
    assert_rows_equal(
        rejected_df, [(1, "already_stored"), (3, "repeated"), (3, "repeated")]
    )
    load(warehouse, feed_df, week=2)
    assert_tables_equal(warehouse, {table: [record(1), valid]})


def test_quarantine_preserves_all_fields_of_rejected_lines(spark, warehouse):
    append_tables(warehouse, normalise_records([record(1)]))
    late = record(2, customer_id=2, week_number=0, file_week=1)
    outcomes = [
        (record(None, customer_name="x" * 21), "null_key"),
        (late | {"country_cd": "x" * 16}, "too_long"),
        (late, "loaded"),
        (late, "repeat"),
        (record(1), "already_stored"),
        (record(1, delivery_id=900, discount=None), "conflict"),
    ]
    lines = to_feed_rows(line for line, _ in outcomes)
    feed_df = create_df(spark, FEED, lines)

    result_df = ingest_with_quarantine(warehouse, feed_df)
    assert_rows_equal(
        result_df, [(n, 1, outcome) for n, (_, outcome) in enumerate(outcomes, 1)]
    )
    lines_with_outcomes = zip(values(FEED, lines), outcomes, strict=True)
    assert_rows_equal(
        warehouse.side_table("quarantine").select(*FEED.columns, "reason"),
        [
            (*line, outcome)
            for line, (_, outcome) in lines_with_outcomes
            if outcome != "loaded"
        ],
    )
    ingest_with_quarantine(warehouse, feed_df)
    assert_tables_equal(warehouse, normalise_records([record(1), late]))


def test_interrupted_quarantine_load_completes_on_rerun(spark, warehouse, monkeypatch):
    original_append = warehouse.append

    def fail_for_deliveries(table, rows):
        if table is DELIVERIES:
            raise InterruptedError
        original_append(table, rows)

    lines = [record(1), record(2, customer_id=2)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "append", fail_for_deliveries)
        ingest_with_quarantine(warehouse, create_feed_df(spark, *lines))
    ingest_with_quarantine(warehouse, create_feed_df(spark, *lines))
    assert_tables_equal(warehouse, normalise_records(lines))


def test_rebuild_overwrites_tables_with_earliest_row_per_id(warehouse):
    earliest = record(5)
    later = record(2, week_number=2, customer_name="Bea")
    undated = record(1, week_number=None, customer_name="Cy", restaurant_id=20)
    stale_tables = normalise_records([record(99, customer_id=9)])
    append_tables(warehouse, stale_tables | {HISTORY: [undated, later, earliest]})

    repair.rebuild_model_from_history(warehouse)
    facts = dict.fromkeys([ORDERS, DELIVERIES], [earliest, later])
    assert_tables_equal(
        warehouse, normalise_records([earliest, later, undated]) | facts
    )


def test_backfill_inserts_non_conflicting_facts_once(warehouse):
    existing = record(1, order_cost=5)
    late = record(2, week_number=0)
    conflicts = [record(3), record(3, delivery_id=900, week_number=2)]
    history = [record(1), late, *conflicts, record(4, week_number=None)]
    append_tables(warehouse, {HISTORY: history, ORDERS: [existing]})

    repair.backfill_missing_facts(warehouse)
    assert_rows_equal(
        repair.backfill_missing_facts(warehouse), [("food_orders", 3, 1, 2, False)]
    )
    assert_tables_equal(warehouse, {ORDERS: [existing, late], DELIVERIES: history[:4]})


def test_corrections_upsert_deliveries_and_rewrite_only_affected_partitions(
    spark, warehouse
):
    unchanged = record(3, week_number=7)
    append_tables(
        warehouse, {DELIVERIES: [record(1), record(2, week_number=None), unchanged]}
    )
    files = {
        file for file in warehouse.deliveries.inputFiles() if "week_number=7" in file
    }
    corrected = [
        record(1, week_number=2, star_rating=None),
        record(2, week_number=2),
        record(4),
    ]
    feed_df = create_feed_df(spark, record(1, star_rating=1), *corrected)

    actions_df = repair.merge_delivery_corrections(warehouse, feed_df)
    assert_rows_equal(
        actions_df, [(501, "updated"), (502, "updated"), (504, "inserted")]
    )
    assert repair.merge_delivery_corrections(warehouse, feed_df).isEmpty()
    assert_tables_equal(warehouse, {DELIVERIES: [*corrected, unchanged]})
    assert files < set(warehouse.deliveries.inputFiles())


def test_compaction_merges_files_and_preserves_rows(warehouse):
    rows = [record(n, week_number=n % 2) for n in range(4)]
    for batch in (rows[:2], rows[2:]):
        append_tables(warehouse, {ORDERS: batch})

    repair.compact_table(warehouse, ORDERS, weeks=[1])
    assert len(warehouse.orders.inputFiles()) == 3
    repair.compact_table(warehouse, ORDERS)
    assert len(warehouse.orders.inputFiles()) == 2
    assert_tables_equal(warehouse, {ORDERS: rows})


def test_summary_counts_each_key_once_across_reruns(spark, tmp_path):
    RevenueSummary(spark, str(tmp_path)).build(create_df(spark, HISTORY, [record(1)]))
    lines = [
        record(1),
        record(2),
        record(3, week_number=None, delivery_status=9),
        record(None),
    ]
    batch_df = create_feed_df(spark, *(line | {"file_week": 5} for line in lines))
    for _ in range(2):
        summary = RevenueSummary(spark, str(tmp_path))
        summary.apply(batch_df)
        assert_rows_equal(summary.read(), [(10, 1, 2, 170, 5), (10, None, 1, None, 5)])


def test_published_views_reflect_later_loads_and_can_be_redefined(spark, warehouse):
    db = warehouse.database
    publish.publish_sql_layer(warehouse)
    append_tables(
        warehouse,
        normalise_records(
            [record(1), record(2, restaurant_id=20, city_name="L'Aquila")]
        ),
    )
    assert_rows_equal(spark.sql(f"SELECT order_id FROM {db}.city_orders"), [(1,)])

    publish.publish_sql_layer(warehouse, city="l'aquilà")
    repair.merge_delivery_corrections(
        warehouse, create_feed_df(spark, record(2, delivery_status=4))
    )
    result_df = spark.sql(f"""
        SELECT {db}.delivery_revenue(order_cost, discount, delivery_status),
               {db}.status_description(delivery_status), {db}.cost_bucket(order_cost)
        FROM {db}.delivery_orders SEMI JOIN {db}.city_orders USING (order_id)
    """)
    assert_rows_equal(result_df, [(0, "Order Cancelled", "Medium")])


def test_dump_pipeline_writes_tables_quarantines_and_report(spark, tmp_path):
    """The truncated line and the overlong name are synthetic."""
    accepted = [record(1), record(2), record(2, delivery_id=900, discount=0)]
    later = [record(3, week_number=2, order_cost=185), record(4)]
    write_dump(
        tmp_path / "in/z-week-1.csv", [record(1, customer_name="x" * 21), *accepted]
    )
    write_dump(tmp_path / "in/a-week-2.csv", [record(1, discount=1), *later, "2,1,Ada"])

    output_dir = str(tmp_path / "out")
    report_df = dumps_to_revenue_report(spark, str(tmp_path / "in"), output_dir)
    expected = [(1, 1, 85, None, None), (2, 1, 170, 85, 100.0)]
    assert_rows_equal(report_df, expected)

    def read_output(name: str, *columns: str):
        return publish.read_report(spark, output_dir, name).select(*columns or "*")

    assert_rows_equal(read_output("week_over_week_revenue"), expected)
    assert_rows_equal(
        read_output("order_history.parquet", *HISTORY.columns),
        values(HISTORY, accepted + later),
    )
    assert_rows_equal(
        read_output("quarantined_ids"), [("food_orders", 2, "several_versions", 2)]
    )
    assert_rows_equal(
        read_output("quarantined_lines", "file_name", "reason"),
        [("z-week-1.csv", "too_long"), ("a-week-2.csv", "field_count")],
    )


def test_backfill_reports_silently_failed_append(warehouse, monkeypatch):
    append_tables(warehouse, {HISTORY: [record(1)]})
    monkeypatch.setattr(Warehouse, "append", lambda *_: None)
    assert_rows_equal(
        repair.backfill_missing_facts(warehouse).select("appended"),
        [(False,), (False,)],
    )


def test_published_objects_are_available_in_later_session(spark, warehouse, tmp_path):
    append_tables(warehouse, normalise_records([record(1)]))
    publish.publish_sql_layer(warehouse, city="dubaï")
    publish.publish_city_monitor(warehouse)
    warehouse.set_aside("notes", spark.range(2))
    append_tables(warehouse, {ORDERS: [record(2)]})
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")

    def run_script(script: str):
        output_dir = str(tmp_path / "answers")
        return run_analyst_sql(
            spark, warehouse.location, script, output_dir, warehouse.database
        )

    results = run_script("""
        -- The second order came after publishing; it's there all the same.
        CREATE TEMPORARY VIEW mine AS SELECT * FROM city_orders;
        SELECT order_id, cost_bucket(order_cost), 'a;b', NULL, order_id FROM mine;;
        SELECT (SELECT count(*) FROM city_weekly_monitor), /* ; */ count(*) FROM notes; -- done
    """)
    assert list(results) == [2, 3] and not spark.catalog.tableExists("mine")
    assert_rows_equal(results[2], [(n, "Medium", "a;b", None, n) for n in (1, 2)])

    with pytest.raises(StatementFailed, match="no_such_table") as exc_info:
        run_script("SELECT 1; SELECT * FROM no_such_table; SELECT 3")
    assert exc_info.value.number == 2
    assert_rows_equal(
        publish.read_report(spark, str(tmp_path / "answers"), "statement_3"), [(1, 2)]
    )


@pytest.mark.parametrize(
    "stops_at", [RESTAURANTS, ORDERS], ids=lambda table: table.name
)
def test_interrupted_withdrawal_completes_on_rerun(
    spark, warehouse, monkeypatch, stops_at
):
    withdrawn = [
        record(3, week_number=2),
        record(4, week_number=2, customer_id=2, restaurant_id=20),
    ]
    retained = [record(1), record(2, week_number=None)]
    append_tables(warehouse, normalise_records(retained + withdrawn))
    original_replace = Warehouse.replace

    def replace_or_fail(self, table, *args):
        if table is stops_at:
            raise InterruptedError
        original_replace(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace", replace_or_fail)
        removals.withdraw_week(warehouse, 2)
    removals.withdraw_week(warehouse, 2)
    assert_tables_equal(warehouse, normalise_records(retained))
    archived = normalise_records(withdrawn) | {
        CUSTOMERS: withdrawn[1:],
        RESTAURANTS: withdrawn[1:],
    }
    assert_tables_equal(removals.WithdrawalArchive(warehouse, 2), archived)
    assert load_week(warehouse, create_feed_df(spark, *withdrawn), 2)[ORDERS.name] == 2


def test_erased_pii_remains_only_in_obsolete_folders(warehouse, tmp_path):
    lapsed = {
        "customer_id": 2,
        "customer_name": "Bea",
        "email_address": "bea@example.test",
    }
    lapsed_rows = [record(1, **lapsed), record(2, week_number=None, **lapsed)]
    active_rows = [record(3), record(4, week_number=3)]
    append_tables(warehouse, normalise_records(lapsed_rows + active_rows))

    removals.erase_lapsed_customer_details(warehouse, retention_weeks=2)
    erased_rows = [
        row | {"customer_name": None, "email_address": None} for row in lapsed_rows
    ]
    assert_tables_equal(warehouse, normalise_records(erased_rows + active_rows))
    files = set(tmp_path.rglob("*.parquet"))
    obsolete_dirs = tuple(
        f"{path.removeprefix('file:')}/" for path in warehouse.obsolete_folders()
    )
    live_files = [file for file in files if not str(file).startswith(obsolete_dirs)]
    assert (
        "bea"
        not in str(
            [pq.ParquetFile(file).read().to_pylist() for file in live_files]
        ).lower()
    )

    removals.erase_lapsed_customer_details(warehouse, retention_weeks=2)
    assert set(tmp_path.rglob("*.parquet")) == files
