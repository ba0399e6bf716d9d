r"""SQL expressions for parsing the fields of a CSV dump line.

Spark's CSV parser repairs broken quoting, accepts numbers such as `1e3` and cannot distinguish the
null marker `\N` from the quoted string `"\N"`. It is therefore used only for lines that pass
`is_plain_line`, which nearly all do. The rest fall back to the strict but slower parser here.

The helpers take and return SQL strings, so a 22-column projection needs only one JVM call.
"""

from __future__ import annotations

from collections.abc import Iterable

# Unambiguous field patterns by data type: unquoted numbers too short to overflow or need
# rounding, and unquoted or properly quoted strings.
_PLAIN_FIELD_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "decimal(14,8)": r"-?[0-9]{1,6}+(?:\.[0-9]{1,8}+)?+",
    "decimal(2,1)": r"-?[0-9](?:\.[0-9])?+",
    "string": r'"(?:[^"]++|"")++"|[^",][^,]*+',
}

# SQL literals for the strings that Spark's parser misreads as null and as end of line.
_PARSER_UNSAFE_LITERALS = (r"""r'"\N"'""", r"'\uffff'")

# Matches a quoted field (inner quotes doubled) or an unquoted field, plus its trailing comma.
# \G stops matching at the first malformed field. Possessive quantifiers keep matching linear and
# avoid stack overflows on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",][^,]*+|),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"


def strip_carriage_return(line: str) -> str:
    """Remove a single trailing carriage return, if present."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def is_plain_line(line: str, data_types: Iterable[str]) -> str:
    """Check that the line has one unambiguous or null field per type, and so is well formed."""
    line_pattern = ",".join(
        rf"(?>{_PLAIN_FIELD_PATTERNS[data_type]}|\\N|)" for data_type in data_types
    )
    has_unsafe_literal = " OR ".join(
        f"contains({line}, {literal})" for literal in _PARSER_UNSAFE_LITERALS
    )
    return rf"{line} RLIKE r'\A{line_pattern}\z' AND NOT ({has_unsafe_literal})"


def parse_plain_line(line: str, schema: str) -> str:
    """Parse a line that passes `is_plain_line` into a struct."""
    return rf"""from_csv({line}, '{schema}', map('nullValue', r'\N', 'escape', '"'))"""


def split_fields(line: str) -> str:
    """Split a line into raw fields, quotes included, stopping at the first with broken quoting."""
    return f"regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}', 1)"


def has_broken_quoting(fields: str, line: str) -> str:
    """Check whether splitting stopped early by comparing the rejoined fields with the line."""
    return f"concat_ws(',', {fields}) != {line}"


def unquote_fields(fields: str) -> str:
    r"""Unquote and unescape each field. Unquoted fields that are empty or `\N` become null."""
    unquote_expr = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return rf"""transform({fields}, field -> CASE
        WHEN startswith(field, '"') THEN {unquote_expr}
        WHEN field NOT IN ('', r'\N') THEN field
    END)"""


def try_cast_field(field: str, data_type: str) -> str:
    """Cast a field to `data_type`. Numbers not in plain notation or out of range become null."""
    if data_type == "string":
        return field
    pattern = _DECIMAL_PATTERN if data_type.startswith("decimal") else _INTEGER_PATTERN
    return f"CASE WHEN {field} RLIKE r'{pattern}' THEN try_cast({field} AS {data_type}) END"
