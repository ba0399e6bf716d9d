"""Exact arithmetic on integer totals.

Reports round half away from zero, which is unreliable with doubles: 23 / 160 * 100 is slightly
below 14.375 and would round down. Quotients are therefore computed and rounded as decimals, then
cast to double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fits any bigint and keeps a scale of 18 when two such values are divided.
_INTEGRAL_DECIMAL_TYPE = "decimal(20,0)"


def _to_integral_decimal(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast(
        _INTEGRAL_DECIMAL_TYPE
    )


def _rounded_quotient(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    return F.round(
        F.try_divide(
            _to_integral_decimal(numerator), _to_integral_decimal(denominator)
        ),
        places,
    )


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 4
) -> Column:
    """Return the rounded ratio of two integers, or null if the denominator is 0."""
    return _rounded_quotient(numerator, denominator, places).cast("double")


def percentage(part: Column | str, total: Column | str, places: int = 4) -> Column:
    """Return `part` as a rounded percentage of `total`, or null if `total` is 0."""
    return (_rounded_quotient(part, total, places + 2) * 100).cast("double")


def rounded_mean(column: str, places: int = 4) -> Column:
    """Aggregate an integer column to its rounded mean, or null if it has no non-null values."""
    return ratio(F.sum(column), F.count(column), places)


def multiply_exact(value: Column | str, factor: float | Decimal) -> Column:
    """Multiply an integer by a decimal factor exactly, for threshold checks without division."""
    return _to_integral_decimal(value) * F.lit(Decimal(str(factor)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def id_checksum(column: str) -> Column:
    """Sum an ID column as decimal(38,0) to avoid overflow."""
    return sum_or_zero(F.col(column).cast("decimal(38,0)"))
