"""Brute-force Python reference implementations of logic that is hard to express in SQL."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support.rows import deduplicate_by_key, values
from tiffin.schema import DIMENSIONS, FACTS, HISTORY, RECORD_TYPES, STORED_TABLES, Table


class MalformedLineError(Exception):
    """Raised with `(reason, column)` when a line cannot be parsed."""


def parse_line(line: str) -> dict:
    """Parse a CSV dump line into a typed record."""
    fields = _split(line.removesuffix("\r"))
    if len(fields) != len(RECORD_TYPES):
        raise MalformedLineError("field_count", None)
    return {
        column: _cast_field(column, text)
        for column, text in zip(RECORD_TYPES, fields, strict=True)
    }


def _split(line: str) -> list[str | None]:
    fields, field, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == ",":
            fields.append(None if state != "closed" and field in ("", r"\N") else field)
            field, state = "", "start"
        elif char == '"' and state != "bare":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif state == "closed":
            raise MalformedLineError("quoting", None)
        else:
            state, field = "bare", field + char
    if state == "quoted":
        raise MalformedLineError("quoting", None)
    return fields


def _cast_field(column: str, text: str | None):
    data_type = RECORD_TYPES[column]
    if text is None or data_type == "string":
        return text
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            value = Decimal(text).quantize(
                Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=999)
            )
            if abs(value) < 10 ** (precision - scale):
                return value
    elif re.fullmatch(r"[+-]?[0-9]+", text):
        limit = 2 ** (31 if data_type == "int" else 63)
        if -limit <= int(text) < limit:
            return int(text)
    raise MalformedLineError("bad_number", column)


def _fold_case_and_accents(value):
    if not isinstance(value, str):
        return value
    decomposed = unicodedata.normalize("NFD", value.lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def compute_expected_inserts(
    existing_rows: Mapping[Table, list[dict]],
    records: list[dict],
    week: int,
    resume: bool = False,
) -> dict[Table, list[dict]] | None:
    """Return the rows a strict load would insert into each table, or None if it would be rejected."""
    staged = deduplicate_by_key(HISTORY, records)
    inserts = {}
    for table in STORED_TABLES:
        seen_keys = {
            tuple(row[column] for column in table.key) for row in existing_rows[table]
        }
        already_loaded = set(values(table, existing_rows[table])) if resume else set()
        distinct_rows = {}
        for row, row_values in zip(staged, values(table, staged), strict=True):
            if table in DIMENSIONS:
                if (row[table.id_column],) not in seen_keys:
                    distinct_rows.setdefault(
                        tuple(map(_fold_case_and_accents, row_values)), row
                    )
            elif row_values not in already_loaded and (
                table not in FACTS or row["week_number"] == week
            ):
                distinct_rows.setdefault(row_values, row)

        inserts[table] = list(distinct_rows.values())
        for row in inserts[table]:
            key = tuple(row[column] for column in table.key)
            too_long = any(
                len(row[column] or "") > n for column, n in table.widths.items()
            )
            if None in key or key in seen_keys or too_long:
                return None
            seen_keys.add(key)
    return inserts


def find_connected_components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    """Return the connected components of an undirected graph as sets of vertices."""
    components: dict[int, frozenset[int]] = {}
    for edge in edges:
        left, right = (components.get(vertex, frozenset([vertex])) for vertex in edge)
        if left is not right:
            merged = left | right
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())
