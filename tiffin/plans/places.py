"""Reports by country, city and locality.

Location names are grouped case- and accent-insensitively. The revenue reports read the history,
so they use each location as of the time of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import ratio, sum_or_zero, multiply_exact
from tiffin.operators.joins import skew_safe_join, build_compact_key
from tiffin.operators.rows import create_small_dataframe, union_all
from tiffin.operators.spellings import standardise_spelling, aggregate_by_name
from tiffin.plans.restaurants import count_cancellations_by_restaurant
from tiffin.plans.views import with_city, with_outcomes
from tiffin.sources.scratch import materialize

_GEO_COLUMNS = ["country_cd", "city_name", "locality"]

# Rollup levels, indexed by the number of geographic columns they group by.
_GEO_LEVELS = ["total", "country", "city", "locality"]

# An area is a group at any rollup level.
_AREA_KEY = ["geo_level", *_GEO_COLUMNS]

# An area member is a (role, id) pair, where role is the position in _DISTINCT_COUNT_COLUMNS.
_MEMBER_KEY = ["role", "id"]
_DISTINCT_COUNT_COLUMNS = {
    "customer_count": "customer_id",
    "employee_count": "delivery_emp_id",
    "restaurant_count": "restaurant_id",
}


def customers_by_country(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count orders per restaurant country.

    Despite its name, `no_of_customers` counts orders with a non-null customer id. Use
    `geography_rollup` for distinct customer counts.
    """
    order_counts = orders.groupBy("restaurant_id").agg(
        F.count("customer_id").alias("orders")
    )
    countries = aggregate_by_name(
        order_counts.join(restaurants, "restaurant_id"),
        "country_cd",
        no_of_customers=F.sum("orders"),
    )
    return countries.orderBy(F.desc("no_of_customers"), "country_cd")


def restaurants_by_city(restaurants: DataFrame) -> DataFrame:
    """Count restaurants per city name, across countries."""
    cities = aggregate_by_name(restaurants, "city_name", no_of_restaurants=F.count("*"))
    return cities.orderBy(F.desc("no_of_restaurants"), "city_name")


def _revenue_by(history: DataFrame, geo_column: str) -> DataFrame:
    totals = aggregate_by_name(history, geo_column, revenue=F.sum(rules.revenue()))
    return totals.orderBy(F.desc("revenue"), geo_column)


def country_revenue(history: DataFrame) -> DataFrame:
    """Return revenue per country, highest first."""
    return _revenue_by(history, "country_cd")


def city_revenue(history: DataFrame) -> DataFrame:
    """Return revenue per city name, across countries, highest first."""
    return _revenue_by(history, "city_name")


def high_cancellation_cities(
    deliveries: DataFrame,
    restaurants: DataFrame,
    min_rate: float = rules.CANCELLATION_ALERT_RATE,
) -> DataFrame:
    """Return cities whose unrounded cancellation rate is at least `min_rate`."""
    cities = aggregate_by_name(
        count_cancellations_by_restaurant(deliveries, restaurants),
        "city_name",
        all_orders=F.sum("deliveries"),
        cancelled_orders=F.sum("cancelled"),
    )
    return cities.filter(
        F.col("cancelled_orders") >= multiply_exact("all_orders", min_rate)
    ).withColumn("rate_of_cancellations", ratio("cancelled_orders", "all_orders"))


def city_weekly_monitor(
    orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return KPIs per city and week, with the revenue change since the city's previous week."""
    city_orders = with_city(
        orders.filter("week_number IS NOT NULL"), restaurants, "order_id"
    )
    delivery_count = F.count("*")
    weekly_metrics = (
        with_outcomes(city_orders, deliveries)
        .groupBy("city_name", "week_number")
        .agg(
            delivery_count.alias("delivery_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_or_zero(rules.revenue()).alias("revenue"),
            (F.count_if(rules.is_cancelled()) / delivery_count).alias(
                "cancellation_rate"
            ),
            (F.count_if(rules.has_status(rules.LATE)) / delivery_count).alias(
                "late_rate"
            ),
            F.avg("star_rating").alias("avg_rating"),
        )
    )
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy("city_name").orderBy("week_number")
    )
    return weekly_metrics.withColumn(
        "revenue_change", F.col("revenue") - previous_revenue
    )


def geography_rollup(history: DataFrame) -> DataFrame:
    """Return deliveries, revenue and exact distinct counts per locality, city, country and overall.

    Deliveries and revenue are additive, so they are rolled up from one row per location. Only the
    distinct counts need a large shuffle, which carries ids and compact keys instead of names and
    totals.
    """
    location_totals = materialize(
        history.groupBy(*_GEO_COLUMNS).agg(
            F.count("*").alias("deliveries"), F.sum(rules.revenue()).alias("revenue")
        )
    )
    raw_key = build_compact_key(location_totals, _GEO_COLUMNS).alias("as_sent")
    levels = materialize(
        _expand_geo_levels(
            standardise_spelling(location_totals.select("*", raw_key), *_GEO_COLUMNS)
        )
    )

    # Ensure a grand total row exists even if the history is empty.
    total = create_small_dataframe(
        history.sparkSession, [(_GEO_LEVELS[0],)], "geo_level string"
    )
    areas = materialize(
        union_all([levels, total])
        .groupBy(*_AREA_KEY)
        .agg(
            sum_or_zero("deliveries").alias("delivery_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    area_key = build_compact_key(areas, _AREA_KEY)
    area_column = area_key.alias("area")

    area_lookup = levels.filter("geo_level IN ('locality', 'city')").select(
        "as_sent", area_column
    )
    members = _get_area_members(history.select("*", raw_key), area_lookup)
    return (
        areas.select("*", area_column)
        .join(
            _count_distinct_members(members, _get_parent_areas(areas, area_key)),
            "area",
            "left",
        )
        .fillna(0, list(_DISTINCT_COUNT_COLUMNS))
        .select(*_AREA_KEY, "delivery_count", *_DISTINCT_COUNT_COLUMNS, "revenue")
    )


def _expand_geo_levels(locations: DataFrame) -> DataFrame:
    """Explode each location into one row per `geo_level`, nulling the columns below that level."""
    levels = F.posexplode(F.lit(_GEO_LEVELS)).alias("depth", "geo_level")
    masked = {
        name: F.when(F.col("depth") > i, F.col(name))
        for i, name in enumerate(_GEO_COLUMNS)
    }
    return locations.select("*", levels).withColumns(masked).drop("depth")


def _get_area_members(history: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Return one row per `area` and distinct customer, employee or restaurant.

    `area_lookup` maps each raw location key (`as_sent`) to the areas that contain it.
    """
    member_ids = F.posexplode(F.array(*_DISTINCT_COUNT_COLUMNS.values())).alias(
        *_MEMBER_KEY
    )
    deliveries = history.select(
        "as_sent", "delivery_id", *_DISTINCT_COUNT_COLUMNS.values()
    )
    area_deliveries = skew_safe_join(
        deliveries, area_lookup, ["as_sent"], spread_by="delivery_id"
    )
    return (
        area_deliveries.select("area", member_ids).filter("id IS NOT NULL").distinct()
    )


def _get_parent_areas(areas: DataFrame, area_key: Column) -> DataFrame:
    """Return three rows per city `area`: `wider` is its country, the total, or null for itself."""
    cities = areas.filter("geo_level = 'city'").select(
        *_GEO_COLUMNS, area_key.alias("area")
    )
    return (
        _expand_geo_levels(cities)
        .filter("geo_level != 'locality'")
        .select("area", F.when(F.col("geo_level") != "city", area_key).alias("wider"))
    )


def _count_distinct_members(members: DataFrame, parent_areas: DataFrame) -> DataFrame:
    """Count distinct customers, employees and restaurants per `area`.

    `members` is already deduplicated per locality and city, so those levels need only a row count.
    Only city members are shuffled again, since an id may appear in several cities of a parent area.
    """
    dedup_id = F.when(F.isnotnull("wider"), F.col("id")).alias("id")
    partial_counts = (
        members.join(F.broadcast(parent_areas), "area", "left")
        .groupBy(F.coalesce("wider", "area").alias("area"), "role", dedup_id)
        .count()
    )
    distinct_count = F.when(F.isnull("id"), F.col("count")).otherwise(1)
    role_counts = (
        sum_or_zero(F.when(F.col("role") == role, distinct_count)).alias(name)
        for role, name in enumerate(_DISTINCT_COUNT_COLUMNS)
    )
    return partial_counts.groupBy("area").agg(*role_counts)
