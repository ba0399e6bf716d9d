"""Strict weekly ingestion: a batch is either loaded into all five tables or rejected entirely.

Appends to five Parquet tables cannot share a transaction, so every table is validated before any
is written. To complete an interrupted load, rerun it with `resume=True`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.constraints import has_null_key, exceeds_max_length
from tiffin.jobs.checks import control_totals, prune_by_id_range
from tiffin.jobs.staging import (
    select_candidate_lines,
    stage_batch,
    has_multiple_versions,
)
from tiffin.operators.joins import disable_broadcast, prefilter_by_keys
from tiffin.operators.rows import first_per_key, create_small_dataframe, union_all
from tiffin.schema import DIMENSIONS, FACTS, HISTORY, STORED_TABLES, Table
from tiffin.session import run_concurrently
from tiffin.sources.dumps import read_weekly_csv
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The `verdict` values for candidate keys that pass validation.
_NEW, _SKIPPED = "new", "skipped"

_REPORT_SCHEMA = (
    "file_week int, table_name string, loaded boolean, rows_added bigint, row_count bigint, "
    "id_sum decimal(38,0), refusal string"
)


class BatchViolation(NamedTuple):
    """One type of violation in a batch, with its location, line or key count, and an example."""

    place: str
    reason: str
    cases: int
    example: str


class LoadRefused(Exception):
    """Raised when a batch fails validation. None of the five tables has been modified."""

    def __init__(self, week: int, violations: list[BatchViolation]):
        self.week = week
        self.faults = sorted(violations)
        details = (
            f"{v.place}: {v.cases} x {v.reason}, such as {v.example}"
            for v in self.faults
        )
        super().__init__(f"Week {week} was refused. {'; '.join(details)}")


class _ParsedWeek:
    """One week's dump, parsed and checked for malformed lines without reading the warehouse."""

    def __init__(self, spark: SparkSession, path: str, week: int, scratch: Scratch):
        self.week = week
        self._dump = read_weekly_csv(spark, path, week, scratch)
        first_line = F.to_json(F.min(F.struct("file_name", "line_no")))
        violations_df = self._dump.malformed.groupBy("reason").agg(
            F.count("*"), first_line
        )
        self._faults = [BatchViolation("dump", *row) for row in violations_df.collect()]

    def load(self, warehouse: Warehouse, resume: bool) -> dict[str, int]:
        if self._faults:
            raise LoadRefused(self.week, self._faults)
        return load_week(warehouse, self._dump.records, self.week, resume)


def ingest_week(
    warehouse: Warehouse, path: str, week: int, resume: bool = False
) -> dict[str, int]:
    """Load one week's dump from a file or a folder of files. See `load_week`.

    The whole batch is rejected if any line is malformed.
    """
    with Scratch(warehouse.spark) as scratch:
        return _ParsedWeek(warehouse.spark, path, week, scratch).load(warehouse, resume)


def ingest_weeks(
    warehouse: Warehouse, paths: Mapping[int, str], resume: bool = False
) -> DataFrame:
    """Load several weeks' dumps in ascending order; a rejected week does not block later ones.

    The dumps are parsed concurrently. Returns one row per week and table with the `loaded` flag,
    any `refusal` message, and the `rows_added`, `row_count` and `id_sum` read back after the load.
    """
    report_rows = []
    with Scratch(warehouse.spark) as scratch:

        def parse(week: int) -> _ParsedWeek:
            return _ParsedWeek(warehouse.spark, paths[week], week, scratch)

        totals_before = control_totals(warehouse)
        for parsed in run_concurrently(warehouse.spark, parse, sorted(paths)):
            error_message = None
            try:
                parsed.load(warehouse, resume)
            except LoadRefused as error:
                log.warning("%s", error)
                error_message = str(error)
            totals_after = control_totals(warehouse)
            for name, (row_count, id_sum) in totals_after.items():
                rows_added = row_count - totals_before[name].rows
                report_rows.append(
                    (
                        parsed.week,
                        name,
                        not error_message,
                        rows_added,
                        row_count,
                        id_sum,
                        error_message,
                    )
                )
            totals_before = totals_after
    return create_small_dataframe(warehouse.spark, report_rows, _REPORT_SCHEMA)


def load_week(
    warehouse: Warehouse,
    feed: DataFrame,
    week: int,
    resume: bool = False,
    on_written: Callable[[Table], None] | None = None,
) -> dict[str, int]:
    """Stage, validate and append the batch for `week`; return the number of rows added per table.

    Raises `LoadRefused` if a candidate row has a null key, a duplicate key, or a string that
    exceeds its maximum length. The batch stays in the `staging` table for inspection. A rerun is
    also rejected unless `resume` is set, which skips rows identical to those already stored.

    Fact tables are appended last. If `on_written` is given, tables are appended sequentially and
    the callback is invoked with each table once its write completes.
    """
    staged_df = warehouse.publish(
        "staging", stage_batch(feed.filter(F.col("file_week") == week))
    )
    existing_dfs = prune_by_id_range(staged_df, warehouse)
    with Scratch(warehouse.spark) as scratch:

        def validate(table: Table) -> DataFrame:
            candidates_df = _deduplicate_candidates(
                table, staged_df, existing_dfs[table]
            )
            return scratch.materialize(
                _validate_candidates(
                    table, candidates_df, staged_df, existing_dfs[table], resume
                )
            )

        validated_dfs = dict(
            zip(
                STORED_TABLES,
                run_concurrently(warehouse.spark, validate, STORED_TABLES),
            )
        )
        new_row_counts = _count_new_rows(week, validated_dfs)

        def append(table: Table) -> None:
            if new_row_counts[table.name]:
                warehouse.append(
                    table, validated_dfs[table].filter(F.col("verdict") == _NEW)
                )
            log.info(
                "Week %s added %s rows to %s.",
                week,
                new_row_counts[table.name],
                table.name,
            )

        if on_written:
            for table in STORED_TABLES:
                append(table)
                on_written(table)
        else:
            for tables in ((HISTORY, *DIMENSIONS), FACTS):
                run_concurrently(warehouse.spark, append, tables)
    return new_row_counts


def _count_new_rows(
    week: int, validated_dfs: Mapping[Table, DataFrame]
) -> dict[str, int]:
    """Count the rows to append to each table. Raises `LoadRefused` on any violation."""
    grouped = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "verdict", "example")
        for table, df in validated_dfs.items()
    ).groupBy("table_name", "verdict")
    summary_rows = grouped.agg(F.count("*"), F.min("example")).collect()
    if violations := [
        BatchViolation(*row)
        for row in summary_rows
        if row.verdict not in (_NEW, _SKIPPED)
    ]:
        raise LoadRefused(week, violations)
    new_row_counts = {
        name: key_count for name, status, key_count, _ in summary_rows if status == _NEW
    }
    return {table.name: new_row_counts.get(table.name, 0) for table in validated_dfs}


def _deduplicate_candidates(
    table: Table, staged_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the first candidate row per key, flagged as `disputed` if other rows conflict."""
    candidates_df = select_candidate_lines(table, staged_df, existing_df)
    if table is HISTORY:
        return candidates_df.selectExpr("*", "false AS disputed")
    return first_per_key(
        candidates_df, table.key, ["line_id"], disputed=has_multiple_versions(table)
    )


def _validate_candidates(
    table: Table,
    candidates_df: DataFrame,
    staged_df: DataFrame,
    existing_df: DataFrame,
    resume: bool,
) -> DataFrame:
    """Add the validation status as `verdict` and, for violations, the JSON key as `example`."""
    status = F.when(has_null_key(table), "null_key")
    if table not in DIMENSIONS:
        # Read only the key columns unless resuming, which compares full rows to skip identical ones.
        row_expr = f"struct({', '.join(table.columns if resume else table.key)})"
        lookup_df = prefilter_by_keys(existing_df, staged_df, table.key).selectExpr(
            *table.key, f"{row_expr} AS stored"
        )
        candidates_df = candidates_df.join(
            disable_broadcast(lookup_df), list(table.key), "left"
        )
        if resume:
            status = status.when(
                F.expr(f"stored <=> {row_expr} AND NOT disputed"), _SKIPPED
            )
        status = status.when(F.isnotnull("stored"), "already_stored")
    status = status.when(F.col("disputed"), "repeated").when(
        exceeds_max_length(table), "too_long"
    )

    key_json = (
        f"to_json(struct({', '.join(table.key)}), map('ignoreNullFields', 'false'))"
    )
    return candidates_df.withColumn("verdict", status.otherwise(_NEW)).selectExpr(
        *table.columns,
        "verdict",
        f"if(verdict IN ('{_NEW}', '{_SKIPPED}'), NULL, {key_json}) AS example",
    )
