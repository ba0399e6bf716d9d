"""Helpers for building small test inputs. All people, addresses and data errors are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.rows import create_small_dataframe
from tiffin.schema import (
    COLUMN_TYPES,
    DISCOUNT_TRIAL,
    DUMP_LINES,
    FEED,
    RECORD_TYPES,
    STORED_TABLES,
    Table,
)

ALL_TABLES = (*STORED_TABLES, FEED, DUMP_LINES, DISCOUNT_TRIAL)

HEADER = ",".join(RECORD_TYPES)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(14,8)": pa.decimal128(14, 8),
    "decimal(2,1)": pa.decimal128(2, 1),
}


def record(order_id: int | None, **values) -> dict:
    """Build a valid week 1 delivery record, overriding the defaults with `values`."""
    return {
        "week_number": 1,
        "customer_id": 1,
        "customer_name": "Ada",
        "country_cd": "AE",
        "email_address": "ada@example.test",
        "order_id": order_id,
        "order_cost": 100,
        "order_items": 2,
        "discount": 15,
        "delivery_emp_id": 7,
        "delivery_id": 500 + (order_id or 0),
        "star_rating": 5,
        "delivery_status": 1,
        "restaurant_id": 10,
        "restaurant_name": "Alpha",
        "city_name": "Dubai",
        "address": "1 Quay St, Unit 2",
        "locality": "Marina",
        "longitude": Decimal("55.14"),
        "latitude": Decimal("25.08"),
        "cuisines": "Indian, Grill",
        "restaurant_rating": Decimal("3.0"),
    } | values


def to_feed_rows(records: Iterable[dict]) -> list[dict]:
    """Convert records to feed rows with a sequential `line_id`. `file_week` defaults to `week_number`."""
    return [
        {"line_id": n, "file_week": r["week_number"]} | r
        for n, r in enumerate(records, 1)
    ]


def deduplicate_by_key(table: Table, records: Iterable[dict]) -> list[dict]:
    """Deduplicate records on the table's key, keeping the first occurrence."""
    first_by_key = {}
    for row in records:
        first_by_key.setdefault(tuple(row[column] for column in table.key), row)
    return list(first_by_key.values())


def normalise_records(records: list[dict]) -> dict[Table, list[dict]]:
    """The five stored tables that hold these records."""
    return {table: deduplicate_by_key(table, records) for table in STORED_TABLES}


def values(table: Table, rows: Iterable[dict]) -> list[tuple]:
    return [tuple(row.get(column) for column in table.columns) for row in rows]


def create_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing values with null."""
    return create_small_dataframe(spark, values(table, rows), table.schema)


def create_feed_df(spark: SparkSession, *records: dict) -> DataFrame:
    return create_df(spark, FEED, to_feed_rows(records))


def write_rows(path: Path, table: Table, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(column, _ARROW_TYPES[COLUMN_TYPES[column]]) for column in table.columns]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, tables: Mapping[Table, list[dict]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for table in ALL_TABLES:
        write_rows(data_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def to_csv_line(row: Mapping, **raw_fields: str) -> str:
    """Serialise a record as a CSV dump line. `raw_fields` override its values and are written verbatim."""

    def format_field(value) -> str:
        if value is None:
            return r"\N"
        if isinstance(value, str) and (
            value in ("", r"\N") or "," in value or '"' in value
        ):
            return '"' + value.replace('"', '""') + '"'
        return f"{value:f}" if isinstance(value, Decimal) else str(value)

    return ",".join(
        raw_fields.get(column, format_field(row[column])) for column in RECORD_TYPES
    )


def write_dump(path: Path, lines: Iterable[dict | str], line_end: str = "\n") -> str:
    """Write a CSV dump with a header followed by the given records or raw lines."""
    csv_lines = [
        HEADER,
        *(line if isinstance(line, str) else to_csv_line(line) for line in lines),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in csv_lines).encode())
    return str(path)
