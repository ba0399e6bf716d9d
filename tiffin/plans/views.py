"""The five business views and the three columns derived from business rules.

Every view is an inner join, so unmatched rows are dropped; `audits.orphan_references` lists
them. No broadcast is forced, because all tables grow with the business; see
`joins.skew_safe_join` for how skewed restaurant or customer keys are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiffin.functions import rules
from tiffin.functions.text import collate_text
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.spellings import standardise_spelling
from tiffin.schema import CUSTOMERS, DELIVERIES, ORDERS, RESTAURANTS, Table

# Default city for the `city_orders` view.
DEFAULT_CITY = "Dubai"


@dataclass(frozen=True)
class View:
    """A join between a fact table and its parent table, available as a DataFrame or as SQL."""

    name: str
    facts: Table
    parent: Table
    columns: tuple[str, ...]
    from_parent: tuple[str, ...]

    def join(self, facts: DataFrame, parent: DataFrame) -> DataFrame:
        join_key = self.parent.id_column
        fact_cols = [
            column for column in self.columns if column not in self.from_parent
        ]
        lookup = parent.select(join_key, *self.from_parent)
        joined = skew_safe_join(
            facts.select(*fact_cols), lookup, [join_key], spread_by=self.facts.id_column
        )
        return joined.select(*self.columns)

    def sql(
        self, database: str, hot_keys: Sequence[int] = (), num_salts: int = 1
    ) -> str:
        """Build the join SQL, salting `hot_keys` (see `joins.find_hot_keys`) `num_salts` ways."""
        join_key = self.parent.id_column
        columns = (f"{'p' if c in self.from_parent else 'f'}.{c}" for c in self.columns)
        parent = f"{database}.{self.parent.name}"
        condition = f"f.{join_key} = p.{join_key}"
        if hot_keys:
            hash_literals = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
            salt_count_sql = f"if(xxhash64({{}}.{join_key}) IN ({hash_literals}), {num_salts}, 1)".format
            parent = f"(SELECT *, explode(sequence(0, {salt_count_sql('t')} - 1)) AS salt FROM {parent} t)"
            condition += f" AND pmod(hash(f.{self.facts.id_column}), {salt_count_sql('f')}) = p.salt"
        return (
            f"SELECT {', '.join(columns)} FROM {database}.{self.facts.name} f "
            f"JOIN {parent} p ON {condition}"
        )


_CUSTOMER_COLUMNS = ("customer_name", "country_cd")
_RESTAURANT_CUISINE_COLUMNS = (
    "restaurant_name",
    "city_name",
    "country_cd",
    "cuisines",
    "restaurant_rating",
)
_RESTAURANT_COLUMNS = (
    "restaurant_name",
    "city_name",
    "country_cd",
    "restaurant_rating",
)
_BASKET_COLUMNS = ("order_cost", "order_items", "discount", "week_number")
_OUTCOME_COLUMNS = ("delivery_status", "star_rating")
_ORDER_COLUMNS = (
    "customer_id",
    "restaurant_id",
    "delivery_emp_id",
    "order_cost",
    "discount",
    "week_number",
)

CUSTOMER_ORDERS = View(
    name="customer_orders",
    facts=ORDERS,
    parent=CUSTOMERS,
    columns=(
        "customer_id",
        *_CUSTOMER_COLUMNS,
        "order_id",
        "restaurant_id",
        *_BASKET_COLUMNS,
    ),
    from_parent=_CUSTOMER_COLUMNS,
)

ORDER_RESTAURANTS = View(
    name="order_restaurants",
    facts=ORDERS,
    parent=RESTAURANTS,
    columns=(
        *_RESTAURANT_CUISINE_COLUMNS,
        "order_id",
        "customer_id",
        "restaurant_id",
        *_BASKET_COLUMNS,
    ),
    from_parent=_RESTAURANT_CUISINE_COLUMNS,
)

DELIVERY_ORDERS = View(
    name="delivery_orders",
    facts=DELIVERIES,
    parent=ORDERS,
    columns=("order_id", *_ORDER_COLUMNS, "delivery_id", *_OUTCOME_COLUMNS),
    from_parent=_ORDER_COLUMNS,
)

DELIVERY_RESTAURANTS = View(
    name="delivery_restaurants",
    facts=DELIVERIES,
    parent=RESTAURANTS,
    columns=(
        "restaurant_id",
        *_RESTAURANT_COLUMNS,
        "delivery_id",
        "delivery_emp_id",
        "order_id",
        *_OUTCOME_COLUMNS,
        "week_number",
    ),
    from_parent=_RESTAURANT_COLUMNS,
)

CITY_ORDERS = View(
    name="city_orders",
    facts=ORDERS,
    parent=RESTAURANTS,
    columns=(*ORDERS.columns, "city_name"),
    from_parent=("city_name",),
)

BUSINESS_VIEWS = (
    CUSTOMER_ORDERS,
    ORDER_RESTAURANTS,
    DELIVERY_ORDERS,
    DELIVERY_RESTAURANTS,
    CITY_ORDERS,
)


def customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders, including cancelled and undelivered ones, to customer name and country."""
    return CUSTOMER_ORDERS.join(orders, customers)


def order_restaurants(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Join orders to restaurant name, location, cuisines and rating."""
    return ORDER_RESTAURANTS.join(orders, restaurants)


def delivery_orders(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Join deliveries to orders to form the base view for the revenue and rating reports.

    An order appears once per delivery. Week, employee and restaurant come from the order, even if
    the delivery has different values.
    """
    return DELIVERY_ORDERS.join(deliveries, orders)


def delivery_restaurants(deliveries: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Join deliveries to restaurants. Week and employee come from the delivery."""
    return DELIVERY_RESTAURANTS.join(deliveries, restaurants)


def city_orders(
    orders: DataFrame, restaurants: DataFrame, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return orders from restaurants in `city`, using a case- and accent-insensitive match."""
    return CITY_ORDERS.join(
        orders, restaurants.filter(collate_text("city_name") == city)
    )


def get_restaurant_cities(restaurants: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each restaurant's id, standardised city name and any extra columns."""
    return standardise_spelling(
        restaurants.select("restaurant_id", "city_name", *extra_cols), "city_name"
    )


def with_city(facts: DataFrame, restaurants: DataFrame, id_column: str) -> DataFrame:
    """Add the standardised `city_name` to orders or deliveries, dropping unmatched rows."""
    return skew_safe_join(
        facts,
        get_restaurant_cities(restaurants),
        ["restaurant_id"],
        spread_by=id_column,
    )


def with_outcomes(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add outcomes to orders, one row per delivery. Like `delivery_orders`, for any columns."""
    outcomes = deliveries.select("order_id", "delivery_id", *_OUTCOME_COLUMNS)
    return skew_safe_join(outcomes, orders, ["order_id"], spread_by="delivery_id")


def with_revenue(df: DataFrame) -> DataFrame:
    """Add `revenue`, derived from the order cost, discount and delivery status columns."""
    return df.withColumn("revenue", rules.revenue())


def with_status_desc(df: DataFrame) -> DataFrame:
    """Add `delivery_desc`, the readable label of the delivery status."""
    return df.withColumn("delivery_desc", rules.status_description())


def with_cost_bucket(df: DataFrame) -> DataFrame:
    """Add `cost_bucket`, the price category of the order."""
    return df.withColumn("cost_bucket", rules.cost_bucket())
