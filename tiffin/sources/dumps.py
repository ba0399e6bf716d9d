r"""Read and parse weekly CSV dumps.

A dump has a header line followed by one record per line: 22 comma-separated fields, mapped by
position. A field may be enclosed in double quotes, inside which commas are literal and a doubled
quote is an escaped quote. An unquoted `\N` or empty field is null. Values are not trimmed and types
are not inferred. Empty lines are skipped, and lines may end in a carriage return.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions import csv_fields
from tiffin.operators.rows import first_per_key
from tiffin.schema import HISTORY, RECORD_TYPES
from tiffin.sources.files import (
    STREAM_OPTIONS,
    FileSystem,
    base_name,
    escape_glob,
    parent,
)
from tiffin.sources.scratch import Scratch

RECORD_COLUMNS = ("file_name", "line_id", "file_week", *RECORD_TYPES)
MALFORMED_COLUMNS = ("file_name", "line_no", "reason", "column_name", "line_text")

# Matches the week number in a path such as `orders_week-18_000.csv` or `week=18/orders.csv`.
_FILE_WEEK_PATTERN = r"(?i)week[-_=]?(-?[0-9]+)"

# CSV files, up to three folders deep, that Spark skips as metadata files like `_SUCCESS`.
_HIDDEN_DUMPS_GLOB = "{_*,*/_*,*/*/_*,*/*/*/_*}.[cC][sS][vV]"


@dataclass(frozen=True)
class ParsedDump:
    """Parsed and numbered lines from one or more dump files."""

    parsed: DataFrame

    @property
    def lines(self) -> DataFrame:
        """All lines with a `kind` column: `record`, `malformed` or `skipped` (header or empty)."""
        kind_expr = """CASE
            WHEN line_no = 1 OR is_empty THEN 'skipped'
            WHEN reason IS NULL THEN 'record'
            ELSE 'malformed'
        END"""
        return self.parsed.withColumn("kind", F.expr(kind_expr))

    @property
    def records(self) -> DataFrame:
        """Well-formed, typed records. May include duplicates, null ids and overlong strings."""
        return self.lines.filter("kind = 'record'").selectExpr(*RECORD_COLUMNS)

    @property
    def malformed(self) -> DataFrame:
        """Malformed lines as raw text, with their file name, line number and `reason`.

        `reason` is the first failed check among `quoting`, `field_count` and `bad_number`. For
        `bad_number`, `column_name` is the leftmost numeric column that failed to cast.
        """
        return self.lines.filter("kind = 'malformed'").selectExpr(*MALFORMED_COLUMNS)

    def dated_records(self) -> DataFrame:
        """Return the records, raising `ValueError` if any has a null `file_week`."""
        if (
            undated_row := self.records.filter("file_week IS NULL")
            .select("file_name")
            .first()
        ):
            raise ValueError(
                f"The name of {undated_row.file_name} does not give its week."
            )
        return self.records


def read_weekly_csv(
    spark: SparkSession,
    path: str,
    week: int | None = None,
    scratch: Scratch | None = None,
) -> ParsedDump:
    """Read a dump file, or all files in a folder recursively.

    `file_name` is the path relative to that folder, and `line_id` numbers all lines by file name
    and position. `file_week` is `week` if given. Otherwise it is the first number after "week" in
    the file name, falling back to the folder name if the whole name has a form like `week=18`.
    """
    return parse_file_text(
        *_read_file_text(spark, path), scratch or Scratch(spark), week
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `read_weekly_csv` records in one pass, with `file_name` but no line numbers.

    A typical header fails parsing and is filtered out. Line numbering is needed only when a file's
    first line parses as a valid record, to distinguish that header from the data.
    """
    text_df, folder = _read_file_text(spark, path)
    first_splits = text_df.filter("split = 0").withColumn(
        "position", F.monotonically_increasing_id()
    )
    headers = first_per_key(first_splits, ["file_url"], ["position"])
    if _parse_lines(headers).filter("reason IS NULL").isEmpty():
        records = _parse_lines(text_df).filter("reason IS NULL")
        records = records.withColumn("file_name", _extract_relative_path(spark, folder))
    else:
        records = parse_file_text(text_df, folder, Scratch(spark)).records
    return records.selectExpr("file_name", *RECORD_TYPES)


def _read_file_text(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the raw lines with file metadata, and the base folder for relative file names."""
    fs = FileSystem(spark, path)
    path = fs.qualify(path)
    text_df = spark.read.text(escape_glob(path), lineSep="\n", recursiveFileLookup=True)
    if fs.is_file(path):
        folder = parent(path)
        hidden = [path] if base_name(path).startswith(("_", ".")) else []
    else:
        folder = path
        hidden = fs.find(path, _HIDDEN_DUMPS_GLOB)
    if hidden:
        raise ValueError(
            f"Spark would skip {hidden[0]} because of its first character; rename it."
        )
    return _with_file_metadata(text_df), folder


def _extract_relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the decoded path of `file_url` relative to `folder`."""
    prefix = FileSystem(spark, folder).qualify(folder).partition(":")[2].rstrip("/")
    file_path = F.expr("url_decode(replace(file_url, '+', '%2B'))")
    return F.substr(file_path, F.instr(file_path, f"{prefix}/") + len(prefix) + 1)


def stream_file_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw lines from dump files under `folder`, as input for `parse_file_text`."""
    reader = spark.readStream.options(**STREAM_OPTIONS)
    return _with_file_metadata(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_url",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )


def parse_file_text(
    text_df: DataFrame, folder: str, scratch: Scratch, week: int | None = None
) -> ParsedDump:
    """Parse and number raw lines, which must still be in read order.

    Large files are read in multiple splits, and a line's number depends on the preceding splits.
    The parsed lines are therefore materialized once in scratch space before they are numbered.
    """
    lines = _parse_lines(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    parsed_df = scratch.materialize(lines)
    offsets_df = scratch.materialize(_compute_split_offsets(parsed_df, folder, week))
    line_numbers = {
        name: F.expr(f"position + {name}_shift") for name in ("line_no", "line_id")
    }
    return ParsedDump(
        parsed_df.join(offsets_df, ["file_url", "split"]).withColumns(line_numbers)
    )


def parse_dump(dump_lines: DataFrame) -> ParsedDump:
    """Parse raw lines that already have file name, week and line number columns."""
    return ParsedDump(_parse_lines(dump_lines))


def _compute_split_offsets(
    lines: DataFrame, folder: str, week: int | None
) -> DataFrame:
    """Return one row per file split, with the offsets that convert positions to line numbers."""
    splits = lines.groupBy("file_url", "split").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    file_name = _extract_relative_path(lines.sparkSession, folder)
    folder_match = re.fullmatch(_FILE_WEEK_PATTERN, base_name(folder.rstrip("/")))
    search_text = (
        F.concat(file_name, F.lit(f"/{folder_match[0]}")) if folder_match else file_name
    )
    inferred_week = F.regexp_extract(search_text, _FILE_WEEK_PATTERN, 1).try_cast("int")

    def compute_offset(window: Window) -> Column:
        return F.sum("lines").over(window) - F.col("last_position")

    return splits.withColumn("file_name", file_name).select(
        "file_url",
        "split",
        "file_name",
        (inferred_week if week is None else F.lit(week)).alias("file_week"),
        compute_offset(Window.partitionBy("file_name").orderBy("split")).alias(
            "line_no_shift"
        ),
        compute_offset(Window.orderBy("file_name", "split")).alias("line_id_shift"),
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into 22 typed columns, plus `is_empty`, `reason` and `column_name`.

    Only malformed lines keep their raw text.
    """
    columns = list(enumerate(RECORD_TYPES.items()))

    # `_fields` and its derived columns are null for plain lines.
    is_plain = csv_fields.is_plain_line("_line", RECORD_TYPES.values())
    fields_expr = f"if({is_plain}, NULL, {csv_fields.split_fields('_line')})"
    format_error_expr = f"""CASE
        WHEN _fields IS NULL THEN NULL
        WHEN {csv_fields.has_broken_quoting("_fields", "_line")} THEN 'quoting'
        WHEN size(_fields) != {len(columns)} THEN 'field_count'
    END"""
    cast_exprs = ", ".join(
        f"{csv_fields.try_cast_field(f'get(texts, {position})', data_type)} AS {name}"
        for position, (name, data_type) in columns
    )
    record_expr = f"""if(
        _texts IS NULL,
        array({csv_fields.parse_plain_line("_line", HISTORY.schema)}),
        transform(array(_texts), texts -> struct({cast_exprs}))
    )"""
    failed_cast_cases = " ".join(
        f"WHEN {name} IS NULL AND get(_texts, {position}) IS NOT NULL THEN '{name}'"
        for position, (name, data_type) in columns
        if data_type != "string"
    )

    # Generators stop downstream filters from re-evaluating the expensive expressions. The lambda
    # keeps the casts out of the whole-stage codegen method, which would otherwise be too large for
    # the JIT compiler.
    return (
        lines.selectExpr(
            "*", f"{csv_fields.strip_carriage_return('line_text')} AS _line"
        )
        .selectExpr("*", f"explode(array({fields_expr})) AS _fields")
        .selectExpr(
            "*",
            f"{format_error_expr} AS _shape",
            f"{csv_fields.unquote_fields('_fields')} AS _texts",
        )
        .selectExpr("*", f"inline({record_expr})")
        .selectExpr(
            *(column for column in lines.columns if column != "line_text"),
            *RECORD_TYPES,
            "_line = '' AS is_empty",
            f"if(_shape IS NULL, CASE {failed_cast_cases} END, NULL) AS column_name",
            "if(column_name IS NULL, _shape, 'bad_number') AS reason",
            "if(reason IS NULL, NULL, line_text) AS line_text",
        )
    )
