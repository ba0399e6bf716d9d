"""Employee ratings adjusted for restaurant effects.

A rating is modelled as the global mean plus an employee effect and a restaurant effect, fitted by
ridge regression. The numbers of employees and restaurants both grow with the business, so the
effects stay in DataFrames and are never collected to one machine. Eliminating the restaurant
effects from the normal equations leaves this system for the employee effects e:

    (rating_count + penalty) e - C C' e = residual,

where C holds a `coupling` for each observed employee-restaurant pair. It is solved by conjugate
gradients with a diagonal (Jacobi) preconditioner; each iteration takes two joins against C.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.constraints import all_not_null
from tiffin.operators.joins import find_hot_keys, skew_safe_join
from tiffin.sources.scratch import Scratch, materialize

_MAX_STEPS = 1000

_EMPLOYEE_KEY = "delivery_emp_id"
_REPORT_COLUMNS = (_EMPLOYEE_KEY, "rating_count", "star_sum")


def adjusted_employee_rating(
    deliveries: DataFrame, penalty: float = 25, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each employee's `adjusted_rating` (the mean plus their effect) to within `tolerance`.

    The L2 penalty shrinks each effect towards 0, equivalent to adding `penalty` average ratings.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique.")
    rated = deliveries.filter(rules.has_valid_star_rating()).filter(
        all_not_null(_EMPLOYEE_KEY, "restaurant_id")
    )
    with Scratch(deliveries.sparkSession) as scratch:
        pair_totals = scratch.materialize(
            rated.groupBy(_EMPLOYEE_KEY, "restaurant_id").agg(
                F.count("*").alias("ratings"), F.sum("star_rating").alias("stars")
            )
        )
        mean = pair_totals.agg(F.sum("stars") / F.sum("ratings")).first()[0] or 0.0
        couplings = scratch.materialize(
            _eliminate_restaurant_effects(pair_totals, mean, penalty)
        )
        employees = couplings.groupBy(_EMPLOYEE_KEY).agg(
            F.sum("ratings").alias("rating_count"),
            F.sum("stars").alias("star_sum"),
            F.sum("unexplained").alias("residual"),
            (F.expr("sum(ratings - coupling * coupling)") + penalty).alias("diagonal"),
        )
        effects = _solve_effects(employees, couplings, penalty, tolerance, scratch)
        rating = (F.col("effect") + mean).alias("adjusted_rating")
        return materialize(effects.select(*_REPORT_COLUMNS, rating))


def _eliminate_restaurant_effects(
    pair_totals: DataFrame, mean: float, penalty: float
) -> DataFrame:
    """Add each pair's `coupling` and its residual under a restaurant-only model (`unexplained`)."""
    centred_stars = F.col("stars") - F.col("ratings") * mean
    restaurants = pair_totals.groupBy("restaurant_id").agg(
        (F.sum("ratings") + penalty).alias("weight"),
        F.sum(centred_stars).alias("surplus"),
    )
    return skew_safe_join(pair_totals, restaurants, ["restaurant_id"]).select(
        *pair_totals.columns,
        F.expr("ratings / sqrt(weight) AS coupling"),
        (centred_stars - F.expr("ratings * surplus / weight")).alias("unexplained"),
    )


def _with_residual_change(
    state: DataFrame,
    couplings: DataFrame,
    hot_keys: dict[str, list[int]],
    penalty: float,
) -> DataFrame:
    """Add `change`, the product of the system matrix and the search `direction`."""

    def multiply_by_couplings(
        vector: DataFrame, key: str, group_key: str, agg_expr: str
    ) -> DataFrame:
        joined = skew_safe_join(
            couplings, vector, [key], spread_by=group_key, hot_keys=hot_keys[key]
        )
        return joined.groupBy(group_key).agg(F.expr(agg_expr))

    directions = state.select(_EMPLOYEE_KEY, "direction")
    by_restaurant = multiply_by_couplings(
        directions, _EMPLOYEE_KEY, "restaurant_id", "sum(coupling * direction) pull"
    )
    by_employee = multiply_by_couplings(
        by_restaurant, "restaurant_id", _EMPLOYEE_KEY, "sum(coupling * pull) absorbed"
    )
    change_expr = (
        f"(rating_count + {float(penalty)!r}D) * direction - absorbed AS change"
    )
    return state.join(by_employee, _EMPLOYEE_KEY).selectExpr(
        *state.columns, change_expr
    )


def _solve_effects(
    employees: DataFrame,
    couplings: DataFrame,
    penalty: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Solve for each employee's `effect` using preconditioned conjugate gradients."""
    state = employees.selectExpr(
        "*", "0D AS effect", "residual / diagonal AS direction"
    )
    hot_keys = {
        key: find_hot_keys(couplings, [key]) for key in (_EMPLOYEE_KEY, "restaurant_id")
    }
    for _ in range(_MAX_STEPS):
        state = scratch.materialize(
            _with_residual_change(state, couplings, hot_keys, penalty)
        )
        max_residual, residual_norm_sq, curvature, cross_term, change_norm_sq = (
            state.selectExpr(
                "coalesce(max(abs(residual)), 0)",
                "sum(residual * residual / diagonal)",
                "sum(direction * change)",
                "sum(residual * change / diagonal)",
                "sum(change * change / diagonal)",
            ).first()
        )

        # The system is diagonally dominant by `penalty`, so error <= max_residual / penalty.
        if max_residual <= tolerance * penalty:
            return state
        alpha = residual_norm_sq / curvature
        beta = (
            max(
                residual_norm_sq - 2 * alpha * cross_term + alpha**2 * change_norm_sq, 0
            )
            / residual_norm_sq
        )
        residual = f"(residual - {alpha!r}D * change)"
        state = state.selectExpr(
            *_REPORT_COLUMNS,
            "diagonal",
            f"effect + {alpha!r}D * direction AS effect",
            f"{residual} AS residual",
            f"{residual} / diagonal + {beta!r}D * direction AS direction",
        )
    raise RuntimeError(f"The employee effects did not converge in {_MAX_STEPS} steps.")
