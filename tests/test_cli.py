"""End-to-end CLI tests, from warehouse initialisation to published reports. Invalid lines are synthetic."""

import pytest

from tests.support.compare import assert_tables_equal, assert_rows_equal
from tests.support.rows import normalise_records, record, write_dump, write_tables
from tiffin import cli
from tiffin.jobs.publish import read_report
from tiffin.jobs.summary import RevenueSummary
from tiffin.schema import DELIVERIES, HISTORY, ORDERS
from tiffin.sources.warehouse import open_warehouse


@pytest.fixture
def run(spark, database, tmp_path):
    """Provide a helper that runs a CLI command on the test warehouse and returns its exit code."""
    warehouse_args = ["--database", database, "--location", tmp_path / "warehouse"]
    return lambda *args: cli.main([str(arg) for arg in (*args, *warehouse_args)])


@pytest.fixture
def stored(spark, database, tmp_path):
    return lambda: open_warehouse(spark, database, str(tmp_path / "warehouse"))


def test_dry_run_ingest_duplicate_rejection_and_report(
    spark, run, stored, tmp_path, caplog
):
    dump_path = write_dump(tmp_path / "dump.csv", [record(1, city_name="Lagos")])
    assert run("init") == 0
    assert run("ingest", dump_path, "--week", 1, "--dry-run") == 0
    assert stored().history.isEmpty()
    assert run("ingest", dump_path, "--week", 1) == 0
    assert run("ingest", dump_path, "--week", 1) == cli.REFUSED
    assert "already_stored" in caplog.text

    assert (
        run(
            "report", "city_orders", "--set", "city=lagos", "--output", tmp_path / "out"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_validates_loads_and_corrects_dirty_dumps(run, stored, tmp_path, capsys):
    dump_path = write_dump(
        tmp_path / "week-1.csv", [record(1), record(2, country_cd="x" * 16), "1,cut"]
    )
    corrected = record(1, star_rating=2)
    cli.main(["list-malformed", dump_path])
    assert "1,cut" in capsys.readouterr().out
    run("init")
    run("report", "schema_violations", "--dumps", dump_path)
    assert "food_customers" in capsys.readouterr().out

    run("load", dump_path)
    assert_rows_equal(
        stored().side_table("malformed_lines").select("line_text"), [("1,cut",)]
    )
    run(
        "merge-corrections",
        write_dump(tmp_path / "fixes.csv", [corrected]),
        "--week",
        2,
    )
    assert_tables_equal(stored(), {HISTORY: [record(1)], DELIVERIES: [corrected]})


def test_imports_backfills_compacts_and_summarises_tables(
    spark, run, stored, tmp_path, capsys
):
    run(
        "init",
        "--tables",
        write_tables(tmp_path / "old", normalise_records([record(1)]) | {ORDERS: []}),
    )
    run("backfill")
    run("compact", ORDERS.name)
    assert_tables_equal(stored(), {ORDERS: [record(1)]})
    capsys.readouterr()
    run("list-obsolete")
    assert f"/{ORDERS.name}/version=000000" in capsys.readouterr().out

    dump_path = write_dump(tmp_path / "week-2.csv", [record(2)])
    run("refresh-summary", dump_path, "--output", tmp_path / "summary")
    assert_rows_equal(
        RevenueSummary(spark, str(tmp_path / "summary")).read(), [(10, 1, 2, 170, 2)]
    )


def test_reports_usage_errors_without_raising(run, caplog):
    assert run("report", "total_revenue") == cli.MISUSED
    assert "No warehouse" in caplog.text
    run("init")
    assert run("report", "feed_drift") == cli.MISUSED
    assert run("report", "total_revenue", "--set", "limit=1") == cli.MISUSED


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        report.__doc__ and report.__doc__ in help_text
        for report in cli.REPORTS.values()
    )


def test_sql_script_reflects_withdrawn_weeks_and_erased_customers(spark, run, tmp_path):
    rows = [record(week, week_number=week, customer_id=week) for week in (1, 2, 3)]
    script = tmp_path / "script.sql"
    script.write_text("SELECT order_id, customer_name FROM customer_orders")
    run("init", "--tables", write_tables(tmp_path / "old", normalise_records(rows)))
    run("publish-sql")
    run("withdraw", "--week", 3)
    run("erase-lapsed", "--retention-weeks", 1)
    assert run("sql", script, "--output", tmp_path / "out") == 0
    assert_rows_equal(
        read_report(spark, str(tmp_path / "out"), "statement_1"),
        [(1, None), (2, "Ada")],
    )
