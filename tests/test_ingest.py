"""Tests for the strict weekly load. All data errors and failures are synthetic."""

import pytest

from tests.support.brute_force import compute_expected_inserts
from tests.support.compare import assert_tables_equal, assert_rows_equal
from tests.support.rows import (
    to_csv_line,
    create_feed_df,
    normalise_records,
    read_rows,
    record,
    write_dump,
    write_tables,
)
from tiffin.jobs import drills
from tiffin.jobs.ingest import LoadRefused, ingest_week, ingest_weeks, load_week
from tiffin.jobs.queries import resume_interrupted_load
from tiffin.schema import (
    CUSTOMERS,
    DELIVERIES,
    FACTS,
    FEED,
    HISTORY,
    ORDERS,
    STORED_TABLES,
)
from tiffin.sources.tables import TableFolder
from tiffin.sources.trial import TrialWarehouse


def test_ingest_populates_all_five_tables(warehouse, tmp_path):
    first_delivery = record(1)
    second_delivery = record(1, delivery_id=900, customer_name="ADÁ")
    late_record = record(2, week_number=0, customer_id=2)
    duplicate = record(1, order_cost=999)
    path = write_dump(
        tmp_path / "dump.csv", [first_delivery, second_delivery, late_record, duplicate]
    )

    assert list(ingest_week(warehouse, path, week=1).values()) == [3, 2, 1, 1, 2]
    facts = {ORDERS: [first_delivery], DELIVERIES: [first_delivery, second_delivery]}
    assert_tables_equal(
        warehouse,
        normalise_records([first_delivery, second_delivery, late_record]) | facts,
    )
    assert warehouse.side_table("staging").count() == 3


def test_rejects_duplicate_load_unless_resuming(warehouse, tmp_path):
    path = write_dump(tmp_path / "dump.csv", [record(1, discount=None)])
    ingest_week(warehouse, path, week=1)
    with pytest.raises(LoadRefused, match="already_stored"):
        ingest_week(warehouse, path, week=1)
    assert not any(ingest_week(warehouse, path, week=1, resume=True).values())
    assert_tables_equal(warehouse, normalise_records([record(1, discount=None)]))


@pytest.mark.parametrize(
    ("line", "faults"),
    [
        (record(None), {("order_history", "null_key"), ("food_orders", "null_key")}),
        (record(2, delivery_id=900, order_cost=1), {("food_orders", "repeated")}),
        (record(3, delivery_id=501), {("deliveries", "already_stored")}),
        (
            record(3, customer_id=2, customer_name="Ada "),
            {("food_customers", "repeated")},
        ),
        (
            record(3, customer_id=3, country_cd="x" * 16),
            {("food_customers", "too_long")},
        ),
        (record(3, locality="x" * 61), {("order_history", "too_long")}),
        (record(1, customer_name="ADA"), {("order_history", "already_stored")}),
    ],
)
def test_rejects_week_with_one_invalid_record_even_when_resuming(
    spark, tmp_path, line, faults
):
    base_tables = TableFolder(
        spark, write_tables(tmp_path, normalise_records([record(1)]))
    )
    with TrialWarehouse(base_tables) as warehouse:
        with pytest.raises(LoadRefused) as exc_info:
            load_week(
                warehouse,
                create_feed_df(spark, record(2, customer_id=2), line),
                1,
                resume=True,
            )
        assert {
            (violation.place, violation.reason) for violation in exc_info.value.faults
        } == faults
        assert_tables_equal(warehouse, normalise_records([record(1)]))


def test_reports_malformed_week_and_loads_later_weeks(warehouse, tmp_path):
    renamed = record(3, week_number=2, customer_name="Bea")
    paths = {
        2: write_dump(tmp_path / "two.csv", [renamed]),
        1: write_dump(
            tmp_path / "one.csv", [record(1), to_csv_line(record(2), discount="ten")]
        ),
    }
    report = ingest_weeks(warehouse, paths).filter("table_name = 'food_orders'")
    rejected, loaded = report.orderBy("file_week").collect()
    assert rejected[2:6] == (False, 0, 0, 0) and loaded[2:] == (True, 1, 1, 3, None)
    assert 'bad_number, such as {"file_name":"one.csv","line_no":3}' in rejected.refusal
    assert_tables_equal(warehouse, normalise_records([renamed]))


@pytest.mark.parametrize(
    "last_written", [HISTORY, CUSTOMERS, ORDERS], ids=lambda table: table.name
)
def test_resume_completes_interrupted_load(spark, warehouse, last_written):
    def interrupt_load(table):
        if table is last_written:
            raise InterruptedError

    records = [record(1, star_rating=None), record(2, customer_id=2)]
    with pytest.raises(InterruptedError):
        load_week(
            warehouse, create_feed_df(spark, *records), 1, on_written=interrupt_load
        )
    assert warehouse.deliveries.isEmpty()
    load_week(warehouse, create_feed_df(spark, *records), 1, resume=True)
    assert_tables_equal(warehouse, normalise_records(records))


def test_resume_completes_partially_written_table(spark, warehouse):
    records = [record(1), record(2), record(3)]
    warehouse.append(HISTORY, create_feed_df(spark, records[1]))
    assert (
        load_week(warehouse, create_feed_df(spark, *records), 1, resume=True)[
            HISTORY.name
        ]
        == 2
    )
    assert_tables_equal(warehouse, normalise_records(records))


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_restart_drill_row_counts_match_reference_implementation(spark, data_dir):
    existing_rows = {table: read_rows(data_dir, table) for table in STORED_TABLES}
    feed = sorted(read_rows(data_dir, FEED), key=lambda row: row["line_id"])
    expected, outcomes = [], set()
    for week in sorted({row["file_week"] for row in feed}):
        inserts = compute_expected_inserts(
            existing_rows,
            [r for r in feed if r["file_week"] == week],
            week,
            resume=True,
        )
        outcomes.add(bool(inserts))
        for table in STORED_TABLES:
            count_before = len(existing_rows[table])
            existing_rows[table] += inserts[table] if inserts else []
            count_after = len(existing_rows[table])
            count_at_interrupt = count_before if table in FACTS else count_after
            expected.append(
                (
                    week,
                    table.name,
                    count_before,
                    count_at_interrupt,
                    count_after,
                    count_after,
                )
            )

    assert not feed or outcomes == {True, False}
    assert_rows_equal(resume_interrupted_load(spark, data_dir), expected)


def test_restart_drill_runs_all_three_attempts_for_rejected_week(
    spark, warehouse, monkeypatch
):
    def write_and_reject(warehouse, feed, week, **_):
        warehouse.append(ORDERS, feed)
        raise LoadRefused(week, [])

    monkeypatch.setattr(drills, "load_week", write_and_reject)
    report = drills.run_restart_drill(warehouse, create_feed_df(spark, record(1)))
    assert_rows_equal(
        report.filter("table_name = 'food_orders'"), [(1, ORDERS.name, 0, 1, 2, 3)]
    )
