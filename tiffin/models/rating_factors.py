"""Linear regression of star rating on order attributes and delivery outcome."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from tiffin.functions import rules
from tiffin.functions.constraints import all_not_null
from tiffin.operators.rows import create_small_dataframe
from tiffin.plans.views import with_outcomes

# SQL expression for each regression term.
_TERMS = {
    "intercept": "1",
    "discount": "discount",
    "order_cost": "order_cost",
    "order_items": "order_items",
    "late": f"delivery_status = {rules.LATE}",
    "early": f"delivery_status = {rules.EARLY}",
    "cancelled": f"delivery_status = {rules.CANCELLED}",
}


def rating_drivers(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Regress the rating on discount, price, basket size and outcome by ordinary least squares.

    On-time delivery is the baseline outcome. Spark sums the 36 cross products exactly in one pass,
    and the seven normal equations are solved with rational arithmetic, so outliers cause no
    precision loss and a singular system is always detected. In that case the coefficients are null.
    """
    basket_cols = ["discount", "order_cost", "order_items"]
    rated_deliveries = deliveries.filter(
        rules.has_valid_star_rating() & rules.has_known_status()
    )
    rated_orders = with_outcomes(
        orders.filter(all_not_null(*basket_cols)), rated_deliveries
    )
    frequencies = rated_orders.groupBy(
        *basket_cols, "delivery_status", "star_rating"
    ).count()
    variables = [f"bigint({expr})" for expr in (*_TERMS.values(), "star_rating")]
    indices = list(combinations_with_replacement(range(len(variables)), 2))
    sums = frequencies.selectExpr(
        *(
            f"sum({variables[i]} * {variables[j]} * cast(count AS decimal(17)))"
            for i, j in indices
        )
    ).first()
    gram = [[Fraction(0)] * len(variables) for _ in variables]
    for (i, j), total in zip(indices, sums, strict=True):
        gram[i][j] = gram[j][i] = Fraction(total or 0)

    coefficients, r_squared = _solve_least_squares(gram)
    row_count = int(gram[0][0])
    return create_small_dataframe(
        orders.sparkSession,
        [
            (term, value, row_count, r_squared)
            for term, value in zip(_TERMS, coefficients)
        ],
        "term string, coefficient double, row_count bigint, r_squared double",
    )


def _solve_least_squares(
    gram: list[list[Fraction]],
) -> tuple[list[float | None], float | None]:
    """Return coefficients and R squared from the Gram matrix of (1, predictors..., response).

    Each Gauss-Jordan elimination step leaves the residual sum of squares in the bottom-right entry.
    The matrix is positive semidefinite, so a zero pivot means the terms are linearly dependent.
    """
    num_terms = len(gram) - 1
    residual_ss = []
    for pivot in range(num_terms):
        if gram[pivot][pivot] == 0:
            return [None] * num_terms, None
        pivot_row = [value / gram[pivot][pivot] for value in gram[pivot]]
        gram = [
            [v - row[pivot] * p for v, p in zip(row, pivot_row, strict=True)]
            for row in gram
        ]
        gram[pivot] = pivot_row
        residual_ss.append(gram[-1][-1])
    r_squared = float(1 - residual_ss[-1] / residual_ss[0]) if residual_ss[0] else None
    return [float(row[-1]) for row in gram[:num_terms]], r_squared
