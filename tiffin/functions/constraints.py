"""Row-level predicates for primary keys, length limits and weeks. They never evaluate to null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.schema import Table


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this pushes down to the Parquet scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def has_null_key(table: Table) -> Column:
    """Check whether any of the table's primary key columns is null."""
    return F.expr(_any_of(f"{column} IS NULL" for column in table.key))


def exceeds_max_length(*tables: Table) -> Column:
    """Check whether any string exceeds its column's maximum length in any of the tables."""
    limits = sorted(
        {limit for table in tables for limit in table.widths.items()}, reverse=True
    )
    strictest_limits = dict(limits)
    conditions = (
        f"length({column}) > {max_length}"
        for column, max_length in strictest_limits.items()
    )
    return F.expr(f"({_any_of(conditions)}) IS TRUE")


def is_in_batch_week() -> Column:
    """Check whether a feed row belongs to its batch's week, as opposed to arriving late."""
    return F.expr("week_number <=> file_week")


def is_in_weeks(weeks: Iterable[int | None]) -> Column:
    """Check whether the row's week is in `weeks`. None matches rows with a null week."""
    return F.expr(
        _any_of(f"week_number <=> {'NULL' if w is None else int(w)}" for w in weeks)
    )
