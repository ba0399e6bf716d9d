"""Validate the models against dense reference solutions, holdout weeks and known ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.rows import create_df, normalise_records, record, write_tables
from tiffin.models import (
    cancellations,
    forecast,
    loyalty,
    offers,
    queries,
    rating_factors,
    segments,
)
from tiffin.operators.rows import last_week
from tiffin.plans.views import get_restaurant_cities
from tiffin.schema import DELIVERIES, HISTORY, ORDERS, RESTAURANTS
from tiffin.sources.tables import TableFolder

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward"], indirect=True
)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def read(data_dir: str, table) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table.name}.parquet")


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> TableFolder:
    return TableFolder(spark, sample_dir)


@parametrize_datasets
def test_employee_ratings_match_dense_ridge_solution(spark, data_dir):
    id_cols = ["delivery_emp_id", "restaurant_id"]
    ratings = read(data_dir, DELIVERIES).dropna(subset=id_cols)
    ratings = ratings[ratings.star_rating.between(1, 5)]
    design = np.hstack([pd.get_dummies(ratings[c], dtype=float) for c in id_cols])
    mean = ratings.star_rating.mean()
    ridge = design.T @ design + 25 * np.eye(design.shape[1])
    effects = np.linalg.solve(ridge, design.T @ (ratings.star_rating - mean))

    expected = ratings.groupby("delivery_emp_id").star_rating.agg(["count", "sum"])
    expected["rating"] = mean + effects[: len(expected)]
    result_df = queries.adjusted_employee_rating(spark, data_dir).orderBy(
        "delivery_emp_id"
    )
    np.testing.assert_allclose(
        collect_rows(result_df), expected.reset_index(), rtol=0, atol=1e-7
    )


@parametrize_datasets
def test_rating_coefficients_match_dense_least_squares(spark, data_dir):
    feature_cols = ["discount", "order_cost", "order_items"]
    orders = read(data_dir, ORDERS).dropna(subset=feature_cols)
    ratings = read(data_dir, DELIVERIES).merge(orders, on="order_id")
    ratings = ratings[
        ratings.star_rating.between(1, 5) & ratings.delivery_status.between(1, 4)
    ]
    status_dummies = [ratings.delivery_status == status for status in (2, 3, 4)]
    design = np.column_stack(
        [np.ones(len(ratings)), ratings[feature_cols], *status_dummies]
    )
    scale = np.abs(design).max(axis=0)
    coefficients, (ss_residual,), *_ = np.linalg.lstsq(
        design / scale, ratings.star_rating
    )

    result = queries.rating_drivers(spark, data_dir).toPandas()
    np.testing.assert_allclose(result.coefficient, coefficients / scale, rtol=1e-7)
    assert set(result.row_count) == {len(ratings)}
    expected_r_squared = 1 - ss_residual / len(ratings) / ratings.star_rating.var(
        ddof=0
    )
    np.testing.assert_allclose(result.r_squared, expected_r_squared)


def test_rating_coefficients_are_null_for_collinear_features(spark):
    rows = [
        record(
            n,
            order_cost=3 * n,
            order_items=n,
            discount=n * n,
            delivery_status=1 + n % 4,
        )
        for n in range(20)
    ]
    fit_df = rating_factors.rating_drivers(
        create_df(spark, ORDERS, rows), create_df(spark, DELIVERIES, rows)
    )
    assert_rows_equal(fit_df.drop("term"), [(None, 20, None)] * 7)


def assert_valid_segments(result: pd.DataFrame) -> None:
    """Assert four compact clusters, with at least 95% of customers nearest their own centroid."""
    points = np.column_stack(
        [np.log(result.order_count), result.avg_items, result.avg_discount]
    )
    points = (points - points.mean(axis=0)) / np.maximum(points.std(axis=0), 1e-12)
    assert set(result.segment) == {0, 1, 2, 3}

    centroids = pd.DataFrame(points).groupby(result.segment).mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        squared_distances[result.index, result.segment].sum() <= 0.7 * (points**2).sum()
    )


@parametrize_datasets
def test_segments_are_valid(spark, data_dir):
    assert_valid_segments(queries.customer_segments(spark, data_dir).toPandas())


def test_segments_are_valid_with_extreme_outlier(spark):
    baskets = enumerate(
        [2**31 - 1, *np.random.default_rng(0).geometric(0.02, 400).tolist()]
    )
    rows = [record(n, customer_id=n, order_items=items) for n, items in baskets]
    assert_valid_segments(
        segments.customer_segments(create_df(spark, ORDERS, rows)).toPandas()
    )


@pytest.mark.parametrize("rare_baskets", [[], [3], [3, 4, 90]])
def test_rare_customer_types_get_separate_segments(spark, rare_baskets):
    baskets = enumerate([2] * 500 + rare_baskets)
    rows = [record(n, customer_id=n, order_items=items) for n, items in baskets]
    result_df = segments.customer_segments(create_df(spark, ORDERS, rows))
    assert_rows_equal(
        result_df.select("segment", "avg_items").distinct(),
        enumerate([2, *rare_baskets]),
    )


def test_forecast_beats_city_mean_baseline_without_holdout_leakage(sample):
    max_week = last_week(sample.orders)
    result_df = forecast.city_demand_forecast(sample.orders, sample.restaurants)
    forecasts = result_df.toPandas()
    assert set(forecasts.week_number) == set(range(max_week - 1, max_week + 3))
    assert (forecasts.actual_orders.isna() == (forecasts.week_number > max_week)).all()

    train_df = sample.orders.where(F.col("week_number") <= max_week - 2)
    city_orders_df = train_df.join(
        get_restaurant_cities(sample.restaurants), "restaurant_id"
    )
    num_weeks = city_orders_df.select("week_number").distinct().count()
    means = {
        city: n / num_weeks
        for city, n in city_orders_df.groupBy("city_name").count().collect()
    }
    holdout = forecasts.dropna(subset="actual_orders")
    baseline = [means.get(city, 0) for city in holdout.city_name]
    error = (holdout.actual_orders - holdout.forecast_orders).abs().sum()
    assert error < (holdout.actual_orders - baseline).abs().sum()

    doubled_df = sample.orders.unionByName(
        sample.orders.where(F.col("week_number") > max_week - 2)
    )
    backtests = [
        df.where(F.col("week_number") <= max_week).drop("actual_orders")
        for df in (
            result_df,
            forecast.city_demand_forecast(doubled_df, sample.restaurants),
        )
    ]
    assert_rows_equal(backtests[0], collect_rows(backtests[1]))


def test_cancellation_risk_is_accurate_without_target_leakage(sample):
    result_df = cancellations.cancellation_risk_model(sample.history)
    scored = result_df.toPandas()
    assert compute_roc_auc(scored.risk, scored.cancelled) >= 0.7
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.03)

    is_scored = f"week_number >= {scored.week_number.min()}"
    flipped_df = sample.history.withColumns(
        {
            c: F.expr(f"if({is_scored}, 5 - {c}, {c})")
            for c in ("delivery_status", "star_rating")
        }
    )
    rescored_df = cancellations.cancellation_risk_model(flipped_df)
    assert_rows_equal(
        rescored_df.drop("cancelled"), collect_rows(result_df.drop("cancelled"))
    )


def test_churn_risk_is_accurate_without_holdout_leakage(sample):
    result_df = loyalty.customer_churn_model(sample.history)
    scored = result_df.toPandas()
    assert compute_roc_auc(scored.churn_risk, scored.churned) >= 0.75
    assert scored.churn_risk.mean() == pytest.approx(scored.churned.mean(), abs=0.15)

    masked_id = F.expr(f"if(week_number > {scored.last_week.max()}, -1, customer_id)")
    rescored_df = loyalty.customer_churn_model(
        sample.history.withColumn("customer_id", masked_id)
    )
    assert_rows_equal(
        rescored_df.drop("churned"), collect_rows(result_df.drop("churned"))
    )


def test_value_forecast_beats_customer_mean_baseline_on_holdout(sample, sample_dir):
    history = read(sample_dir, HISTORY)
    cutoff = history.week_number.max() - 3
    train_df = sample.history.where(F.col("week_number") <= float(cutoff))
    result = (
        loyalty.customer_value_forecast(train_df).toPandas().set_index("customer_id")
    )

    holdout_counts = (
        history[history.week_number > cutoff].groupby("customer_id").order_id.nunique()
    )
    actual = holdout_counts.reindex(result.index, fill_value=0)
    baseline = result.order_count * 3 / (cutoff - history.week_number.min() + 1)
    assert (actual - result.expected_orders).abs().sum() < (
        actual - baseline
    ).abs().sum()
    assert result.expected_orders.sum() == pytest.approx(actual.sum(), rel=0.15)

    paid = history[
        (history.week_number > cutoff) & history.delivery_status.between(1, 3)
    ]
    revenue = (paid.order_cost - paid.discount).groupby(paid.customer_id).sum()
    revenue = revenue.reindex(result.index, fill_value=0)
    baseline *= result.revenue / result.order_count
    assert (revenue - result.expected_revenue).abs().sum() < (
        revenue - baseline
    ).abs().sum()


def run_forecast(spark, weekly_orders: list[int]) -> list[float]:
    """Forecast the next two weeks for a single city from its weekly order counts."""
    weeks = (week for week, count in enumerate(weekly_orders) for _ in range(count))
    orders_df = create_df(
        spark, ORDERS, [record(n, week_number=week) for n, week in enumerate(weeks)]
    )
    result_df = forecast.city_demand_forecast(
        orders_df, create_df(spark, RESTAURANTS, [record(1)])
    )
    return result_df.toPandas().sort_values("week_number").forecast_orders.tolist()[2:]


def test_forecast_extrapolates_exponential_decay(spark):
    assert run_forecast(spark, [256, 128, 64, 32, 16]) == pytest.approx([8, 4])


def test_forecast_trend_includes_oldest_of_thirty_weeks(spark):
    assert run_forecast(spark, [100] * 30) == pytest.approx([100, 100])
    first, second = run_forecast(spark, [1] * 8 + [100] * 22)
    assert second > 1.01 * first


@pytest.mark.parametrize("discounts", [(0, 22), (3, 25)])
def test_offers_target_only_discount_responsive_customers(spark, discounts):
    """Simulated customers with even IDs order more in the week after a discount."""
    rng = np.random.default_rng(0)
    rows = []
    for customer_id in range(100):
        discount = 0
        for week in range(30):
            count = rng.poisson(3 * np.exp(0.04 * discount * (customer_id % 2 == 0)))
            discount = int(rng.choice(discounts))
            order = {
                "customer_id": customer_id,
                "week_number": week,
                "discount": discount,
            }
            rows += [record(len(rows) + n, **order) for n in range(count)]

    result = offers.targeted_discount_offers(create_df(spark, HISTORY, rows)).toPandas()
    is_responsive = result.customer_id % 2 == 0
    assert ((result.offer > 0) == is_responsive).mean() >= 0.9
    assert set(result.offer) <= set(offers.OFFERS)
    assert (result.extrapolated == (result.offer < min(discounts))).all()
    assert result.response[is_responsive].mean() == pytest.approx(0.04, abs=0.01)
    assert result.response[~is_responsive].mean() == pytest.approx(0, abs=0.01)


def test_random_discounts_show_no_uplift(spark, large_dir):
    history_df = TableFolder(spark, large_dir).history
    randomised_df = history_df.withColumn(
        "discount", F.expr("pmod(hash(order_id), 30)")
    )
    result = offers.targeted_discount_offers(randomised_df).toPandas()
    assert (result.response_chance > 0.5).mean() < 0.001 and (
        result.offer > 0
    ).mean() < 0.001


@pytest.mark.parametrize(
    ("name", "score", "highest"),
    [
        ("cancellation_risk_model", "risk", 1),
        ("customer_churn_model", "churn_risk", 1),
        ("city_demand_forecast", "forecast_orders", 1e6),
        ("customer_value_forecast", "expected_orders", 1e6),
        ("targeted_discount_offers", "response_chance", 1),
    ],
)
def test_scores_stay_in_range_on_edge_case_data(
    spark, awkward_dir, name, score, highest
):
    scores = getattr(queries, name)(spark, awkward_dir).toPandas()[score]
    assert len(scores) and scores.between(0, highest).all()


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_employee_rating",
        "cancellation_risk_model",
        "city_demand_forecast",
        "customer_churn_model",
        "customer_segments",
        "customer_value_forecast",
        "targeted_discount_offers",
    ],
)
def test_model_handles_empty_and_constant_input(spark, empty_dir, tmp_path, name):
    assert getattr(queries, name)(spark, empty_dir).isEmpty()

    constant_tables = normalise_records(
        [record(week, week_number=week) for week in range(9)]
    )
    result = getattr(queries, name)(
        spark, write_tables(tmp_path, constant_tables)
    ).toPandas()
    assert len(result) and np.isfinite(result.iloc[:, -1]).all()
