"""Test reports against hand-calculated results on small datasets."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.rows import (
    to_feed_rows,
    create_feed_df,
    create_df,
    normalise_records,
    record,
    write_tables,
)
from tiffin.jobs.publish import publish_report_pack, read_report
from tiffin.jobs.queries import key_violations
from tiffin.plans import audits, feeds, markets, places, queries, restaurants, retention
from tiffin.plans.views import with_city
from tiffin.schema import DELIVERIES, DISCOUNT_TRIAL, FEED, HISTORY, ORDERS, RESTAURANTS
from tiffin.sources.tables import TableFolder

_RESTAURANTS = {
    10: ("Alpha", "Dubai", "AE", "Marina", Decimal("3.0")),
    20: ("Beta", "dubai", "AE", "Centre", Decimal("3.9")),
    30: ("Gamma", "Lagos", "NG", "Centre", Decimal("4.0")),
}

_COLUMNS = (
    "week_number customer_id order_id order_cost order_items discount delivery_emp_id delivery_id "
    "star_rating delivery_status restaurant_id "
    "restaurant_name city_name country_cd locality restaurant_rating"
).split()

# Edge cases: a week without revenue, a missing week, negative revenue, an order with two
# deliveries, a null rating and an unknown status.
_DELIVERIES = [
    (1, 1, 101, 70, 1, 15, 7, 501, 5, 1, 10),
    (1, 1, 102, 71, 2, 18, 7, 502, 4, 2, 20),
    (1, 2, 103, 120, 3, 19, 8, 503, 3, 3, 10),
    (1, 3, 104, 121, 4, 22, 9, 504, 2, 4, 30),
    (2, 1, 105, 100, 2, 21, 7, 505, 1, 4, 10),
    (4, 2, 106, 10, 1, 25, 8, 506, 3, 1, 20),
    (4, 3, 107, 200, 5, 22, 9, 507, 5, 1, 30),
    (4, 3, 107, 200, 5, 22, 9, 508, None, 2, 30),
    (4, 3, 108, 90, 2, 14, 9, 509, 4, 9, 30),
]

EXPECTED_REPORTS = {
    "weekly_order_volume": [(1, 4), (2, 1), (4, 3)],
    "weekly_avg_delivery_rating": [(1, 3.5), (2, 1.0), (4, 4.0)],
    "weekly_avg_order_cost": [(1, 95.5), (2, 100.0), (4, 100.0)],
    "weekly_avg_order_quantity": [(1, 2.5), (2, 2.0), (4, 2.6667)],
    "weekly_revenue": [(1, 209), (2, 0), (4, 341)],
    "weekly_revenue_share": [(1, 209, 38.0), (2, 0, 0.0), (4, 341, 62.0)],
    "week_over_week_revenue": [
        (1, 209, None, None),
        (2, 0, 209, -100.0),
        (4, 341, 0, None),
    ],
    "customer_cancellation_rate": [(1, 3, 1, 33.0), (3, 4, 1, 25.0), (2, 2, 0, 0.0)],
    "customer_avg_rating": [(3, 3.6667), (1, 3.3333), (2, 3.0)],
    "dissatisfied_customers": [(2, 3.0)],
    "discount_vs_rating": [
        *(("HIGH", stars, 1, 0.25) for stars in ("LOW", "MEDIUM", "HIGH")),
        ("HIGH", None, 0, 0.0),
    ],
    "customers_by_country": [("AE", 5), ("NG", 3)],
    "weekly_employee_deliveries": [
        (1, 7, 2),
        (2, 7, 1),
        (1, 8, 1),
        (4, 8, 1),
        (1, 9, 1),
        (4, 9, 3),
    ],
    "weekly_employee_rating": [
        (1, 7, 4.5),
        (1, 8, 3.0),
        (1, 9, 2.0),
        (2, 7, 1.0),
        (4, 9, 4.5),
        (4, 8, 3.0),
    ],
    "overworked_employees": [(0,)],
    "employees_by_locality": [("Centre", 6), ("Marina", 3)],
    "restaurant_revenue": [
        (30, "Gamma Two", 356),
        (10, "Alpha", 156),
        (20, "Beta", 38),
        (30, "Gamma", 0),
    ],
    "cancellation_by_restaurant_rating": [
        ("low", 3, 1, 0.3333),
        ("medium", 2, 0, 0.0),
        ("high", 4, 1, 0.25),
    ],
    "restaurants_by_city": [("Dubai", 2), ("Lagos", 1)],
    "country_revenue": [("NG", 356), ("AE", 194)],
    "city_revenue": [("Lagos", 356), ("Dubai", 194)],
    "high_cancellation_cities": [("Dubai", 5, 1, 0.2), ("Lagos", 4, 1, 0.25)],
    "total_revenue": [(550,)],
    "total_active_customers": [(3,)],
    "overall_cancellation_rate": [(22.22,)],
    "avg_delivery_rating": [(3.38,)],
    "highest_revenue_week": [(4, 341)],
}


@pytest.fixture(scope="module")
def nine_deliveries(tmp_path_factory) -> str:
    rows = [
        dict(zip(_COLUMNS, row + _RESTAURANTS[row[-1]], strict=True))
        for row in _DELIVERIES
    ]
    for row in rows[-3:]:
        row["restaurant_name"] = "Gamma Two"
    return write_tables(
        tmp_path_factory.mktemp("nine"), normalise_records([record(**r) for r in rows])
    )


@pytest.fixture
def tables_of(tmp_path):
    return lambda records: write_tables(tmp_path, normalise_records(list(records)))


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_returns_expected_rows(spark, nine_deliveries, name):
    assert_rows_equal(
        getattr(queries, name)(spark, nine_deliveries), EXPECTED_REPORTS[name]
    )


def test_report_pack_contains_expected_rows_and_overwrites_previous_pack(
    spark, nine_deliveries, empty_dir, tmp_path
):
    output_dir = str(tmp_path)
    publish_report_pack(TableFolder(spark, empty_dir), output_dir)
    empty_df = read_report(spark, output_dir, "weekly_revenue")
    assert (empty_df.columns, empty_df.count()) == (["week_number", "revenue"], 0)

    manifest_df = publish_report_pack(TableFolder(spark, nine_deliveries), output_dir)
    expected_manifest = [
        (number, name, len(rows))
        for number, (name, rows) in enumerate(EXPECTED_REPORTS.items(), 1)
    ]
    assert_rows_equal(manifest_df.drop("column_count"), expected_manifest)
    for name, expected in EXPECTED_REPORTS.items():
        assert_rows_equal(read_report(spark, output_dir, name), expected)


@pytest.mark.parametrize(
    ("name", "settings", "answer"),
    [
        ("overworked_employees", {"limit": 2}, [(1,)]),
        ("dissatisfied_customers", {"max_rating": 3.5}, [(1, 3.3333), (2, 3.0)]),
        ("high_cancellation_cities", {"min_rate": 0.25}, [("Lagos", 4, 1, 0.25)]),
        (
            "discount_vs_rating",
            {"bucket": "LOW"},
            [("LOW", s, 1, 0.5) for s in ("HIGH", "MEDIUM")],
        ),
        (
            "rolling_active_customers",
            {"weeks": 2},
            [(1, 3, 3, 1), (2, 1, 3, 1 / 3), (4, 2, 2, 1)],
        ),
    ],
)
def test_report_applies_custom_settings(spark, nine_deliveries, name, settings, answer):
    assert_rows_equal(
        getattr(queries, name)(spark, nine_deliveries, **settings), answer
    )


def test_city_orders_filter_ignores_case_and_accents(spark, nine_deliveries):
    orders_df = queries.city_orders(spark, nine_deliveries, city="LÁGOS")
    assert_rows_equal(
        orders_df.select("order_id", "city_name"),
        [(n, "Lagos") for n in (104, 107, 108)],
    )


def test_overwork_counts_employee_weeks_above_limit(spark, tables_of):
    workloads = {1: 150, 2: 151, 3: 151}
    tables_dir = tables_of(
        record(1000 * w + n, week_number=w)
        for w in workloads
        for n in range(workloads[w])
    )
    assert_rows_equal(queries.overworked_employees(spark, tables_dir), [(2,)])


def test_city_cancellation_threshold_includes_exactly_ten_percent(spark, tables_of):
    tables_dir = tables_of(
        record(
            100 * size + n,
            restaurant_id=size,
            city_name=city,
            delivery_status=1 if n else 4,
        )
        for city, size in (("Ten", 10), ("Eleven", 11))
        for n in range(size)
    )
    assert_rows_equal(
        queries.high_cancellation_cities(spark, tables_dir), [("Ten", 10, 1, 0.1)]
    )


def test_highest_revenue_week_breaks_ties_by_earliest_week(spark, tables_of):
    tables_dir = tables_of([record(1, week_number=5), record(2, week_number=3)])
    assert_rows_equal(queries.highest_revenue_week(spark, tables_dir), [(3, 85)])


def test_revenue_bridge_effects_sum_to_total_change(spark, sample_dir):
    weekly_rows = queries.revenue_change_bridge(spark, sample_dir).dropna().collect()
    assert weekly_rows
    for *_, change, volume, price, cancellation, discount in weekly_rows:
        assert volume + price + cancellation + discount == pytest.approx(change)


def test_excess_workload_transfers_to_employees_with_most_spare_capacity(
    spark, tables_of
):
    workloads = {1: 9, 2: 6, 3: 1, 4: 3, 5: 4}
    rows = (
        record(10 * e + n, delivery_emp_id=e)
        for e in workloads
        for n in range(workloads[e])
    )
    transfers_df = queries.workload_transfers(spark, tables_of(rows), limit=4)
    assert_rows_equal(transfers_df, [("Dubai", 1, 1, 3, 3), ("Dubai", 1, 1, 4, 1)])


def test_weekly_limit_applies_to_total_workload_across_cities(spark, tmp_path):
    """Employee 1 exceeds the limit (by 4) only when summed across cities.

    Employee 2 has spare capacity for 2 deliveries, one in each city.
    """
    cities = {10: "Dubai", 20: "Lagos", 30: "not stored"}
    workloads = {
        (1, 10): 4,
        (1, 20): 4,
        (1, 30): 2,
        (2, 10): 1,
        (2, 20): 1,
        (2, 30): 2,
        (3, 20): 5,
    }
    assignments = [
        assignment for assignment, count in workloads.items() for _ in range(count)
    ]
    rows = [
        record(
            n,
            delivery_emp_id=employee_id,
            restaurant_id=restaurant_id,
            city_name=cities[restaurant_id],
        )
        for n, (employee_id, restaurant_id) in enumerate(assignments)
    ]
    tables = normalise_records(rows)
    del tables[RESTAURANTS][2]
    assert_rows_equal(
        queries.workload_transfers(spark, write_tables(tmp_path, tables), limit=6),
        [("Dubai", 1, 1, 2, 1), ("Lagos", 1, 1, 2, 1), ("Lagos", 1, 1, 3, 1)],
    )


def test_workload_transfers_keep_recipients_within_limit(spark, large_dir):
    tables = TableFolder(spark, large_dir)
    key_columns = ["week_number", "delivery_emp_id"]
    workloads = Counter(collect_rows(tables.deliveries.select(*key_columns)))
    city_deliveries_df = with_city(tables.deliveries, tables.restaurants, "delivery_id")
    city_workloads = Counter(
        collect_rows(city_deliveries_df.select("city_name", *key_columns))
    )
    transfers = collect_rows(queries.workload_transfers(spark, tables))
    assert transfers
    for city, week, from_emp_id, to_emp_id, count in transfers:
        workloads.update({(week, from_emp_id): -count, (week, to_emp_id): count})
        city_workloads[city, week, from_emp_id] -= count
        assert workloads[week, to_emp_id] <= 150 <= workloads[week, from_emp_id]
        assert (
            city_workloads[city, week, from_emp_id] >= 0
            and city_workloads[city, week, to_emp_id] > 0
        )


def test_reorder_survival_censors_customers_at_end_of_observation_window(spark):
    orders = [(1, 1), (1, 3), (2, 1), (3, 2)]
    rows = [record(n, customer_id=c, week_number=w) for n, (c, w) in enumerate(orders)]
    survival_df = retention.reorder_survival(create_df(spark, HISTORY, rows))
    assert_rows_equal(survival_df, [("smooth", 1, 3, 0, 1.0), ("smooth", 2, 2, 1, 0.5)])


def test_switching_uses_most_ordered_restaurant_per_week(spark):
    orders = [(1, 10), (2, 10), (4, 20), (4, 20), (4, 10)]
    rows = [
        record(n, week_number=w, restaurant_id=r) for n, (w, r) in enumerate(orders)
    ]
    switching_df = restaurants.restaurant_switching(create_df(spark, ORDERS, rows))
    assert_rows_equal(switching_df, [(10, 1, 1, 0, 20, 1), (20, 0, 0, 1, None, 0)])


def test_market_portfolio_classifies_cities_into_four_categories(spark):
    sales = {
        "Up": (400, 600),
        "Down": (700, 300),
        "New": (None, 50),
        "Gone": (50, None),
    }
    rows = [
        record(1, city_name=city, week_number=week, order_cost=cost, discount=0)
        for city, costs in sales.items()
        for week, cost in enumerate(costs)
        if cost
    ]
    portfolio_df = markets.market_portfolio(create_df(spark, HISTORY, rows))
    assert_rows_equal(
        portfolio_df.select("city_name", "weekly_growth", "advice"),
        [
            ("Up", 0.4, "invest"),
            ("Down", -0.8, "fix"),
            ("New", 2.0, "nurture"),
            ("Gone", -2.0, "rethink"),
        ],
    )


def test_city_cancellation_losses_adjust_for_price_mix(spark):
    orders = {
        "Dear": [(200, 4), (200, 1)] * 3,
        "Cheap": [(200, 4), (200, 1), *[(50, 1)] * 4],
    }
    rows = [
        record(1, city_name=city, order_cost=cost, delivery_status=status)
        for city, outcomes in orders.items()
        for cost, status in outcomes
    ]
    losses_df = markets.city_cancellation_losses(create_df(spark, HISTORY, rows))
    assert_rows_equal(
        losses_df,
        [("Dear", 6, 3, 3.0, 0.0, 555, 0.0), ("Cheap", 6, 1, 1.0, 0.0, 185, 0.0)],
    )


def test_feed_drift_detects_swapped_status_codes(spark):
    def create_batch(week: int, common_status: int, rare_status: int) -> list[dict]:
        statuses = [common_status] * 45 + [rare_status] * 5
        return [
            record(n, week_number=week, delivery_status=s)
            for n, s in enumerate(statuses)
        ]

    feed_df = create_feed_df(
        spark,
        *create_batch(2, common_status=1, rare_status=4),
        *create_batch(3, common_status=4, rare_status=1)
    )
    drift_df = feeds.feed_drift(
        feed_df,
        create_df(spark, HISTORY, create_batch(1, common_status=1, rare_status=4)),
    )
    assert_rows_equal(
        drift_df.filter("has_drifted").select("file_week", "measure"),
        [(3, "delivery_status")],
    )


def test_cost_outliers_flag_mistyped_costs_but_not_large_orders(spark):
    unusual_baskets = [(1000, 2), (10, 2), (-5, 2), (2000, 40)]
    baskets = enumerate([*unusual_baskets, *[(100, 2)] * 20])
    rows = [
        record(n, order_cost=cost, order_items=items) for n, (cost, items) in baskets
    ]
    outliers_df = audits.order_cost_outliers(create_df(spark, ORDERS, rows))
    expected = enumerate(["too_high", "too_low", "not_positive"])
    assert_rows_equal(outliers_df.select("order_id", "finding"), expected)


EXPECTED_ANALYSES = {
    "cohort_retention": [(1, 1, 3, 3, 1.0), (1, 2, 3, 1, 1 / 3), (1, 4, 3, 2, 2 / 3)],
    "weekly_customer_flows": [
        (1, 3, 3, 0, 0, 0),
        (2, 1, 0, 1, 0, 2),
        (4, 2, 0, 0, 2, 1),
    ],
    "customer_rfm_scores": [
        (1, 2, 3, 108, 1, 2, 2),
        (2, 0, 2, 86, 2, 1, 1),
        (3, 0, 3, 356, 2, 2, 4),
    ],
    "geography_rollup": [
        ("locality", "AE", "Dubai", "Marina", 3, 2, 2, 1, 156),
        ("locality", "AE", "Dubai", "Centre", 2, 2, 2, 1, 38),
        ("locality", "NG", "Lagos", "Centre", 4, 1, 1, 1, 356),
        ("city", "AE", "Dubai", None, 5, 2, 2, 2, 194),
        ("city", "NG", "Lagos", None, 4, 1, 1, 1, 356),
        ("country", "AE", None, None, 5, 2, 2, 2, 194),
        ("country", "NG", None, None, 4, 1, 1, 1, 356),
        ("total", None, None, None, 9, 3, 3, 3, 550),
    ],
    "discount_effectiveness": [
        ("LOW", "Low", 1, 55, 5.0, 0.0, 1.0),
        ("LOW", "Medium", 1, 53, 4.0, 0.0, 1.0),
        ("Medium", "Medium", 2, 101, 2.0, 0.5, 0.0),
        ("HIGH", "Low", 1, -15, 3.0, 0.0, None),
        ("HIGH", "High", 3, 356, 3.5, 1 / 3, 0.0),
        (None, "Medium", 1, 0, 4.0, 0.0, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ANALYSES)
def test_analysis_returns_expected_rows(spark, nine_deliveries, name):
    assert_rows_equal(
        getattr(queries, name)(spark, nine_deliveries), EXPECTED_ANALYSES[name]
    )


def test_reconciliation_reports_rows_missing_from_history_or_facts(spark, tmp_path):
    rows = [record(1), record(2, order_cost=40), record(3, week_number=2)]
    tables = normalise_records(rows) | {
        HISTORY: rows[:2],
        DELIVERIES: [rows[0], rows[2]],
    }
    assert_rows_equal(
        queries.reconcile_history_with_facts(spark, write_tables(tmp_path, tables)),
        [(1, 2, 1, 110, 85, 25, 1, 0), (2, 0, 1, 0, 85, -85, 0, 1)],
    )


def test_key_violations_report_first_reason_per_key(spark, tmp_path):
    conflicting_row = record(2, delivery_id=9, order_cost=1)
    null_customer_row = record(3, customer_id=None)
    feed_rows = to_feed_rows(
        [
            record(1),
            record(2),
            record(2, discount=0),
            conflicting_row,
            null_customer_row,
        ]
    )
    assert_rows_equal(
        key_violations(
            spark,
            write_tables(tmp_path, normalise_records([record(1)]) | {FEED: feed_rows}),
        ),
        [
            (1, "order_history", 1, 10, 501, 1, "already_stored", 1),
            (1, "order_history", 3, 10, 503, None, "null_key", 1),
            (1, "food_customers", None, None, None, None, "null_key", 1),
            (1, "food_orders", 1, None, None, None, "already_stored", 1),
            (1, "food_orders", 2, None, None, None, "repeated", 2),
            (1, "deliveries", None, None, 501, None, "already_stored", 1),
        ],
    )


def test_only_new_late_arriving_records_restate_weekly_revenue(spark):
    late_rows = [
        record(n, file_week=week) for n, week in ((1, 2), (2, 2), (2, 3), (3, 3))
    ]
    feed_df = create_feed_df(spark, *late_rows, record(4, week_number=3))
    restatements_df = feeds.revenue_restatements(
        feed_df, create_df(spark, HISTORY, [record(1)])
    )
    assert_rows_equal(
        restatements_df, [(2, 1, 1, 85, 85, 100.0), (3, 1, 1, 85, 170, 50.0)]
    )


def test_customer_name_change_creates_version_and_flags_stale_dimension(
    spark, tables_of
):
    names_by_week = {1: "Ada", 2: "ADÀ", 3: "Bea", 5: "Bea", None: "Cleo"}
    rows = (
        record(n, week_number=w, customer_name=names_by_week[w])
        for n, w in enumerate(names_by_week)
    )
    tables_dir = tables_of(rows)
    assert_rows_equal(
        queries.customer_version_history(spark, tables_dir).drop(
            "email_address", "country_cd"
        ),
        [(1, 1, 1, 3, "Ada"), (1, 2, 3, None, "Bea")],
    )
    stale_df = queries.stale_dimension_values(spark, tables_dir)
    assert_rows_equal(
        stale_df, [("food_customers", 1, "customer_name", "Ada", "Bea", 5)]
    )


def test_discount_trial_weights_customers_equally_and_requires_both_offers(
    spark, tmp_path
):
    observations = [
        (1, 0, 1, 100),
        (1, 0, 0, 0),
        (1, 15, 2, 200),
        (2, 0, 1, 50),
        (2, 15, 1, 65),
    ]
    observations += [(2, 19, 0, 0), (3, 15, 9, 900), (1, 22, None, 10)]
    rows = [
        dict(zip(DISCOUNT_TRIAL.columns, (n, customer_id, 22, *values), strict=True))
        for n, (customer_id, *values) in enumerate(observations)
    ]
    assert_rows_equal(
        queries.discount_trial_effects(
            spark, write_tables(tmp_path, {DISCOUNT_TRIAL: rows})
        ),
        [
            (15, "orders", 2, 0.75, 0.75, 0.75),
            (15, "revenue", 2, 50.0, 60.0, 60.0),
            (19, "orders", 1, 1.0, -1.0, None),
            (19, "revenue", 1, 50.0, -50.0, None),
            (22, "orders", 0, None, None, None),
            (22, "revenue", 0, None, None, None),
        ],
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_geography_rollup_handles_nulls_and_duplicate_rows(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), 2))
    null_ids = dict.fromkeys(
        ["customer_id", "delivery_emp_id", "restaurant_id", "delivery_id"]
    )
    rows = [
        record(1),
        record(1),
        record(2, city_name="dubaï", locality="marina", delivery_emp_id=1),
        record(3, city_name="Ajman", locality=None, order_cost=None),
        record(4, city_name=None, locality="Ajman", customer_id=2),
        record(5, country_cd=None, city_name=None, locality=None, **null_ids),
    ]
    assert_rows_equal(
        places.geography_rollup(create_df(spark, HISTORY, rows)),
        [
            ("locality", "AE", "Dubai", "Marina", 3, 1, 2, 1, 255),
            ("locality", "AE", "Ajman", None, 1, 1, 1, 1, 0),
            ("locality", "AE", None, "Ajman", 1, 1, 1, 1, 85),
            ("locality", None, None, None, 1, 0, 0, 0, 85),
            ("city", "AE", "Dubai", None, 3, 1, 2, 1, 255),
            ("city", "AE", "Ajman", None, 1, 1, 1, 1, 0),
            ("city", "AE", None, None, 1, 1, 1, 1, 85),
            ("city", None, None, None, 1, 0, 0, 0, 85),
            ("country", "AE", None, None, 5, 2, 2, 1, 340),
            ("country", None, None, None, 1, 0, 0, 0, 85),
            ("total", None, None, None, 6, 2, 2, 1, 425),
        ],
    )
