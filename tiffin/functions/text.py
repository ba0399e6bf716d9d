"""Expressions for normalising and comparing names and other free text."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.schema import COLUMN_TYPES

# Ignores case and accents, whether precomposed or combining. Whitespace is significant.
NAME_COLLATION = "UNICODE_CI_AI"


def collate_text(column: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation to a string column.

    Collated comparison is many times slower than binary comparison, so reduce rows on the raw
    strings first and collate only the result.
    """
    return F.collate(column, NAME_COLLATION)


def comparison_key(columns: Iterable[str]) -> Column:
    """Build a struct key from model columns whose strings compare ignoring case and accents."""
    return F.struct(
        *(collate_text(c) if COLUMN_TYPES[c] == "string" else c for c in columns)
    )


def normalised_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it has no '@'."""
    trimmed = F.trim(email)
    lowercased = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(trimmed.contains("@"), lowercased)


def split_comma_list(column: Column | str) -> Column:
    """Split a comma-separated string into an array of trimmed, non-empty entries."""
    return F.array_remove(
        F.transform(F.split(column, ","), lambda entry: F.trim(entry)), ""
    )
