"""Boundary tests for business rules, exact arithmetic and string comparison."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tiffin.functions import arithmetic, constraints, rules, text
from tiffin.operators.rows import create_small_dataframe
from tiffin.schema import CUSTOMERS, HISTORY, ddl


@pytest.fixture
def check(spark):
    """Provide a helper that asserts an expression evaluates to the expected value for each input."""

    def assert_evaluates_to(expression, schema: str, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = (
            create_small_dataframe(spark, inputs, schema).select(expression).collect()
        )
        assert dict(zip(cases, (value for (value,) in results), strict=True)) == cases

    return assert_evaluates_to


def test_revenue(check):
    cases = {
        (100, 15, 1): 85,
        (100, 15, 2): 85,
        (10, 25, 3): -15,
        (None, None, 4): 0,
        (100, None, 1): None,
        (100, 15, 0): None,
        (100, 15, 5): None,
        (100, 15, None): None,
        (2**31 - 1, -1, 1): 2**31,
    }
    check(rules.revenue(), ddl(rules.REVENUE_RULE.parameters), cases)


def test_status_description(check):
    labels = [
        "On-time Delivery",
        "Late Delivery",
        "Early Delivery",
        "Order Cancelled",
        None,
    ]
    cases = dict(enumerate(labels, 1)) | {None: None}
    check(rules.status_description(), "delivery_status int", cases)


def test_cost_bucket(check):
    cases = {-5: "Low", 70: "Low", 71: "Medium", 120: "Medium", 121: "High", None: None}
    check(rules.cost_bucket(), "order_cost int", cases)


def test_discount_bucket(check):
    cases = {
        14: None,
        15: "LOW",
        18: "LOW",
        19: "Medium",
        21: "Medium",
        22: "HIGH",
        None: None,
    }
    check(rules.discount_bucket(), "discount int", cases)


def test_star_bucket(check):
    cases = dict(enumerate([None, "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", None]))
    check(rules.star_bucket(), "star_rating int", cases)


def test_restaurant_tier(check):
    tiers = {
        "3.0": "low",
        "3.1": "medium",
        "3.9": "medium",
        "4": "high",
        "5": "high",
        "5.1": None,
    }
    cases = {Decimal(rating): tier for rating, tier in tiers.items()} | {None: None}
    check(rules.restaurant_tier(), ddl(["restaurant_rating"]), cases)


def test_ratio_rounds_half_away_from_zero(check):
    cases = {
        (23, 40): 0.58,
        (-23, 40): -0.58,
        (1, 0): None,
        (None, 1): None,
        (2**62, 2**61): 2.0,
    }
    check(arithmetic.ratio("a", "b", places=2), "a bigint, b bigint", cases)


def test_percentage_avoids_floating_point_rounding_errors(check):
    schema = "a bigint, b bigint"
    check(
        arithmetic.percentage("a", "b", places=0),
        schema,
        {(1, 8): 13, (2, 7): 29, (23, 40): 58},
    )
    check(
        arithmetic.percentage("a", "b", places=2),
        schema,
        {(1, 8): 12.5, (23, 160): 14.38},
    )


def test_id_checksum_does_not_overflow(spark):
    ids = create_small_dataframe(spark, [(2**63 - 1,)] * 3, "id bigint")
    assert ids.agg(arithmetic.id_checksum("id")).first()[0] == 3 * (2**63 - 1)


def test_collation_ignores_case_and_accents_but_not_whitespace(check):
    cases = {"DUBAI": True, "Dubaï": True, "Dubaï": True, "Dubai ": False, None: None}
    check(text.collate_text("name") == F.lit("Dubai"), "name string", cases)


def test_normalised_email(check):
    cases = {
        " Ada@X.test ": "ada@x.test",
        "É@x": "É@x",
        "\ta@x": "\ta@x",
        "n/a": None,
        None: None,
    }
    check(text.normalised_email("address"), "address string", cases)


def test_split_comma_list(check):
    cases = {"Grill , Curry,,Grill": ["Grill", "Curry", "Grill"], " , ": [], None: None}
    check(text.split_comma_list("cuisines"), "cuisines string", cases)


def test_exceeds_max_length_counts_code_points_against_strictest_limit(check):
    def make_row(name: str | None, country: str | None) -> tuple:
        return (name, country, *[None] * 6)

    schema = ddl(HISTORY.widths)
    cases = {make_row("🍜" * 20, None): False, make_row("é" * 11, None): True}
    check(
        constraints.exceeds_max_length(HISTORY),
        schema,
        cases | {make_row(None, "x" * 16): False},
    )
    check(
        constraints.exceeds_max_length(HISTORY, CUSTOMERS),
        schema,
        cases | {make_row(None, "x" * 16): True},
    )


def test_is_in_weeks_is_never_null(check):
    check(
        constraints.is_in_weeks([-1, None]),
        "week_number int",
        {-1: True, 2: False, None: True},
    )
    check(constraints.is_in_weeks([2]), "week_number int", {2: True, None: False})


def test_collation_ignores_space_width_but_not_space_count(spark):
    names = ["a b", "a\u00a0b", "a\u3000b", "a \u200bb", "a  b", "a b ", "a\tb", "ab"]
    df = create_small_dataframe(spark, zip(names), "name string")
    assert [
        row.name for row in df.filter(text.collate_text("name") == "A B").collect()
    ] == names[:4]
