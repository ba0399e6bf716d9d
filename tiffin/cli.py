"""Command-line interface. Each subcommand runs one job, manually or from a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs import (
    analyst_sql,
    dump_report,
    ingest,
    loads,
    publish,
    quarantine,
    removals,
    repair,
)
from tiffin.jobs import queries as job_queries
from tiffin.jobs.summary import RevenueSummary
from tiffin.models import queries as model_queries
from tiffin.plans import queries as plan_queries
from tiffin.plans.views import DEFAULT_CITY
from tiffin.schema import (
    CUSTOMERS,
    DELIVERIES,
    HISTORY,
    ORDERS,
    RESTAURANTS,
    STORED_TABLES,
)
from tiffin.session import build_session
from tiffin.sources.dumps import read_weekly_csv
from tiffin.sources.tables import TableFolder, TablesWithFeed
from tiffin.sources.trial import TrialWarehouse
from tiffin.sources.warehouse import Warehouse, create_warehouse, open_warehouse
from tiffin.streaming import queries as stream_queries
from tiffin.streaming.dumps import DumpLanding

log = logging.getLogger("tiffin")

# Exit codes for a usage error and for a rejected load that made no changes.
MISUSED, REFUSED = 2, 3


def _discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = {
    **_discover_queries(plan_queries),
    **_discover_queries(model_queries),
    "key_violations": job_queries.key_violations,
    "schema_violations": job_queries.schema_violations,
}

STREAMS = _discover_queries(stream_queries)

_TABLES = {table.name: table for table in STORED_TABLES}

_TABLE_LOADERS = {
    HISTORY.name: loads.load_master,
    CUSTOMERS.name: loads.load_customers,
    RESTAURANTS.name: loads.load_restaurants,
    ORDERS.name: loads.load_orders,
    DELIVERIES.name: loads.load_deliveries,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(), args)
    except ingest.LoadRefused as error:
        log.error("%s", error)
        return REFUSED
    except (FileNotFoundError, ValueError, analyst_sql.StatementFailed) as error:
        log.error("%s", error)
        return MISUSED
    if result_df is not None:
        result_df.show(args.rows, truncate=False)
    return 0


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the database and its five tables. Existing rows are kept."""
    warehouse = create_warehouse(
        spark, args.database, args.location, args.reset, args.buckets
    )
    if args.tables:
        warehouse.move_in(TableFolder(spark, args.tables))


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load one week's dumps into all five tables, or refuse the week and change nothing."""
    ingest.ingest_week(warehouse, args.dumps, args.week, args.resume)


def _load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load what is sound in some dumps, and set the rest aside with its reason."""
    feed_df = _read_parseable_lines(warehouse, args)
    if args.table:
        return _TABLE_LOADERS[args.table](warehouse, feed_df).groupBy("reason").count()
    return (
        quarantine.ingest_with_quarantine(warehouse, feed_df).groupBy("outcome").count()
    )


def _merge_corrections(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Let resent deliveries replace the stored ones."""
    actions_df = repair.merge_delivery_corrections(
        warehouse, _read_parseable_lines(warehouse, args)
    )
    return actions_df.groupBy("action").count()


def _read_parseable_lines(warehouse: Warehouse, args: Namespace) -> DataFrame:
    dump = read_weekly_csv(warehouse.spark, args.dumps, args.week)
    if malformed_count := warehouse.set_aside(
        "malformed_lines", dump.malformed
    ).count():
        log.warning(
            "%s lines could not be parsed; see the table malformed_lines.",
            malformed_count,
        )
    return dump.dated_records()


def _backfill(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Add the orders and deliveries that reached only the history."""
    return (
        repair.backfill_missing_facts(warehouse)
        .groupBy("table_name", "appended")
        .count()
    )


def _rebuild(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Rebuild the dimensions and facts from the history."""
    return repair.rebuild_model_from_history(warehouse)


def _withdraw(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Take a wrongly loaded week out of all five tables, and archive its rows."""
    return removals.withdraw_week(warehouse, args.week)


def _erase_lapsed(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Erase the names and e-mail addresses of customers who have stopped ordering."""
    customers_df = removals.erase_lapsed_customer_details(
        warehouse, args.retention_weeks
    )
    log.warning(
        "The old values remain on disk until the folders of list-obsolete are deleted."
    )
    return customers_df.groupBy("table_name", "lapsed").count()


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a table, or some of its weeks, into files of even size."""
    repair.compact_table(warehouse, _TABLES[args.table], args.weeks)


def _publish_monitor(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Replace the dashboard table city_weekly_monitor."""
    return publish.publish_city_monitor(warehouse)


def _list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that no table uses any more."""
    for folder in _open_warehouse_from_args(spark, args).obsolete_folders():
        print(folder)


def _publish_sql(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the business views and rule functions in the database."""
    publish.publish_sql_layer(_open_warehouse_from_args(spark, args), args.city)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL script on the tables, views and rules, and write the result of each query."""
    script = Path(args.script).read_text(encoding="utf-8")
    results = analyst_sql.run_analyst_sql(
        spark, args.location, script, args.output, args.database
    )
    log.info("Wrote the results of statements %s to %s.", list(results), args.output)


def _publish_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the 27 business reports and their manifest."""
    return publish.publish_report_pack(
        _open_warehouse_from_args(spark, args), args.output
    )


def _refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Add dumps to the restaurant-by-week summary; without dumps, build it from the history."""
    summary = RevenueSummary(spark, args.output)
    if not args.dumps or not summary.exists():
        summary.build(_open_warehouse_from_args(spark, args).history)
    if args.dumps:
        summary.apply_batches(read_weekly_csv(spark, args.dumps).dated_records())


def _dump_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take a folder of dumps through a new warehouse to the week-over-week revenue report."""
    return dump_report.dumps_to_revenue_report(spark, args.dumps, args.output)


def _report(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run one view, report, audit or model."""
    report_fn = REPORTS[args.name]
    if args.set and "settings" not in inspect.signature(report_fn).parameters:
        raise ValueError(f"{args.name} has no settings.")
    tables = (
        TableFolder(spark, args.tables)
        if args.tables
        else _open_warehouse_from_args(spark, args)
    )
    if args.dumps:
        tables = TablesWithFeed(
            tables, read_weekly_csv(spark, args.dumps).dated_records()
        )
    return _write_or_show(report_fn(spark, tables, **dict(args.set)), args.output)


def _list_malformed(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """List the lines of some dumps that cannot be parsed, so that the sender can mend them."""
    malformed_df = read_weekly_csv(spark, args.dumps).malformed
    return _write_or_show(malformed_df.orderBy("file_name", "line_no"), args.output)


def _write_or_show(result_df: DataFrame, output_path: str | None) -> DataFrame | None:
    return result_df.write.parquet(output_path) if output_path else result_df


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a stored result current from Parquet files that arrive in a folder of tables."""
    return STREAMS[args.name](spark, args.tables, args.output, args.interval)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land or quarantine the lines of CSV dumps as they arrive in a folder."""
    landing = DumpLanding(spark, args.output)
    landing.watch(args.dumps, args.interval).awaitTermination()
    return landing.read()


def _open_warehouse_from_args(spark: SparkSession, args: Namespace) -> Warehouse:
    return open_warehouse(spark, args.database, args.location)


def _setting(text: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _format_query_help(queries: dict[str, Callable]) -> str:
    return "\n".join(
        f"  {name:35}{query.__doc__}" for name, query in sorted(queries.items())
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiffin", description="A food-delivery order warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, choices: dict | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=choices and f"names:\n{_format_query_help(choices)}",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many result rows to print"
        )
        if choices:
            subparser.add_argument("name", choices=sorted(choices), metavar="NAME")
        return subparser

    def add_warehouse_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--location", required=True, help="the warehouse's folder"
        )
        subparser.add_argument(
            "--database", default="tiffin", help="its name in the catalog"
        )
        return subparser

    def add_mutating_command(name: str, job: Callable) -> argparse.ArgumentParser:
        def run_job(spark: SparkSession, args: Namespace) -> DataFrame | None:
            warehouse = _open_warehouse_from_args(spark, args)
            if not args.dry_run:
                return job(warehouse, args)
            with TrialWarehouse(warehouse, keep_files=True) as dry_run_warehouse:
                return job(dry_run_warehouse, args)

        subparser = add_warehouse_command(name, job)
        subparser.set_defaults(run=run_job)
        subparser.add_argument(
            "--dry-run", action="store_true", help="try it on a private clone"
        )
        return subparser

    dumps_kwargs = {"help": "a CSV dump, or a folder of them"}
    week_kwargs = {"type": int, "help": "the dumps' week, unless their names give it"}
    output_kwargs = {"required": True, "help": "the folder for the result"}
    optional_output_kwargs = {
        "help": "write the whole result to this new Parquet folder"
    }
    interval_kwargs = {
        "help": "keep running and look for files this often, such as '5 minutes'"
    }

    subparser = add_warehouse_command("init", _init)
    subparser.add_argument(
        "--reset", action="store_true", help="start all tables afresh"
    )
    subparser.add_argument(
        "--buckets", type=int, default=0, help="co-locate orders and deliveries"
    )
    subparser.add_argument(
        "--tables", help="fill the empty tables from this folder of Parquet tables"
    )

    subparser = add_mutating_command("ingest", _ingest)
    subparser.add_argument("dumps", **dumps_kwargs)
    subparser.add_argument("--week", type=int, required=True)
    subparser.add_argument(
        "--resume", action="store_true", help="finish a load that stopped"
    )

    subparser = add_mutating_command("load", _load)
    subparser.add_argument("dumps", **dumps_kwargs)
    subparser.add_argument("--week", **week_kwargs)
    subparser.add_argument(
        "--table", choices=_TABLE_LOADERS, help="load this table only"
    )

    subparser = add_mutating_command("merge-corrections", _merge_corrections)
    subparser.add_argument("dumps", **dumps_kwargs)
    subparser.add_argument("--week", **week_kwargs)

    add_mutating_command("backfill", _backfill)
    add_mutating_command("rebuild", _rebuild)
    add_mutating_command("withdraw", _withdraw).add_argument(
        "--week", type=int, required=True
    )

    subparser = add_mutating_command("erase-lapsed", _erase_lapsed)
    subparser.add_argument(
        "--retention-weeks", type=int, default=removals.RETENTION_WEEKS
    )

    subparser = add_mutating_command("compact", _compact)
    subparser.add_argument("table", choices=_TABLES)
    subparser.add_argument("--weeks", type=int, nargs="+", default=[])

    add_warehouse_command("list-obsolete", _list_obsolete)
    add_mutating_command("publish-monitor", _publish_monitor)
    add_warehouse_command("publish-sql", _publish_sql).add_argument(
        "--city", default=DEFAULT_CITY
    )
    add_warehouse_command("publish-reports", _publish_reports).add_argument(
        "--output", **output_kwargs
    )

    subparser = add_warehouse_command("sql", _sql)
    subparser.add_argument(
        "script", help="a file of SQL statements, separated by semicolons"
    )
    subparser.add_argument("--output", **output_kwargs)

    subparser = add_warehouse_command("refresh-summary", _refresh_summary)
    subparser.add_argument("dumps", nargs="?", **dumps_kwargs)
    subparser.add_argument("--output", **output_kwargs)

    subparser = add_command("dump-report", _dump_report)
    subparser.add_argument("dumps", **dumps_kwargs)
    subparser.add_argument("--output", **output_kwargs)

    subparser = add_command("report", _report, REPORTS)
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--location", help="the warehouse's folder")
    source_group.add_argument("--tables", help="a folder of Parquet tables")
    subparser.add_argument(
        "--database", default="tiffin", help="the warehouse's name in the catalog"
    )
    subparser.add_argument(
        "--dumps", help="the CSV dumps that a report on the feed looks at"
    )
    subparser.add_argument("--output", **optional_output_kwargs)
    subparser.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    subparser = add_command("list-malformed", _list_malformed)
    subparser.add_argument("dumps", **dumps_kwargs)
    subparser.add_argument("--output", **optional_output_kwargs)

    subparser = add_command("stream", _stream, STREAMS)
    subparser.add_argument("--tables", required=True, help="a folder of Parquet tables")
    subparser.add_argument("--output", **output_kwargs)
    subparser.add_argument("--interval", **interval_kwargs)

    subparser = add_command("watch", _watch)
    subparser.add_argument("dumps", help="the folder in which CSV dumps arrive")
    subparser.add_argument("--output", **output_kwargs)
    subparser.add_argument("--interval", **interval_kwargs)
    return parser
