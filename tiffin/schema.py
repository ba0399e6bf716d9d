"""Table schemas: columns, types, primary keys and maximum string lengths."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# Delivery record fields, in the column order of the weekly dump.
RECORD_TYPES = {
    "week_number": "int",
    "customer_id": "bigint",
    "customer_name": "string",
    "country_cd": "string",
    "email_address": "string",
    "order_id": "bigint",
    "order_cost": "int",
    "order_items": "int",
    "discount": "int",
    "delivery_emp_id": "bigint",
    "delivery_id": "bigint",
    "star_rating": "int",
    "delivery_status": "int",
    "restaurant_id": "bigint",
    "restaurant_name": "string",
    "city_name": "string",
    "address": "string",
    "locality": "string",
    "longitude": "decimal(14,8)",
    "latitude": "decimal(14,8)",
    "cuisines": "string",
    "restaurant_rating": "decimal(2,1)",
}

# Lineage columns identifying a record's source file and line.
LINEAGE_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    "file_week": "int",
    "line_no": "bigint",
    "line_text": "string",
}

# Columns describing why a line failed validation.
VALIDATION_ERROR_TYPES = {"reason": "string", "column_name": "string"}

# Discount trial columns: the weekly offer and the customer's order totals under that offer.
TRIAL_TYPES = {
    "trial_id": "bigint",
    "offer": "int",
    "order_count": "int",
    "order_value": "int",
}

COLUMN_TYPES = RECORD_TYPES | LINEAGE_TYPES | VALIDATION_ERROR_TYPES | TRIAL_TYPES

# Sort key that restores the source order of feed lines.
FEED_ORDER_COLUMNS = ("file_week", "line_id")


def ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given data model columns."""
    return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Parquet does not enforce keys or lengths, so they are checked on load.

    `widths` holds maximum string lengths in Unicode code points.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    widths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ddl(self.columns)

    @property
    def id_column(self) -> str:
        """The first primary key column."""
        return self.key[0]

    @property
    def is_weekly(self) -> bool:
        """Whether the table has a `week_number` column."""
        return "week_number" in self.columns

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return ("week_number",) if self.is_weekly else ()


HISTORY = Table(
    name="order_history",
    columns=tuple(RECORD_TYPES),
    key=("order_id", "restaurant_id", "delivery_id", "customer_id"),
    widths={
        "customer_name": 20,
        "country_cd": 25,
        "email_address": 50,
        "restaurant_name": 50,
        "city_name": 60,
        "address": 100,
        "locality": 60,
        "cuisines": 100,
    },
)

CUSTOMERS = Table(
    name="food_customers",
    columns=("customer_id", "customer_name", "email_address", "country_cd"),
    key=("customer_id",),
    widths={"customer_name": 20, "email_address": 50, "country_cd": 15},
)

RESTAURANTS = Table(
    name="restaurants",
    columns=(
        "restaurant_id",
        "restaurant_name",
        "city_name",
        "country_cd",
        "address",
        "locality",
        "latitude",
        "longitude",
        "cuisines",
        "restaurant_rating",
    ),
    key=("restaurant_id",),
    widths={
        "restaurant_name": 60,
        "city_name": 60,
        "country_cd": 60,
        "address": 100,
        "locality": 100,
        "cuisines": 100,
    },
)

ORDERS = Table(
    name="food_orders",
    columns=(
        "order_id",
        "delivery_emp_id",
        "customer_id",
        "restaurant_id",
        "order_cost",
        "order_items",
        "discount",
        "week_number",
    ),
    key=("order_id",),
)

DELIVERIES = Table(
    name="deliveries",
    columns=(
        "delivery_id",
        "delivery_emp_id",
        "order_id",
        "delivery_status",
        "restaurant_id",
        "star_rating",
        "week_number",
    ),
    key=("delivery_id",),
)

# Parsed but unvalidated records; `line_id` increases with the line's position in its batch.
FEED = Table(
    name="weekly_feed",
    columns=("line_id", "file_week", *RECORD_TYPES),
    key=("line_id",),
)

# The raw text of CSV dumps, one row per line.
DUMP_LINES = Table(name="dump_lines", columns=tuple(LINEAGE_TYPES), key=("line_id",))

# A randomised trial: one row per enrolled customer and week, including weeks with no orders.
DISCOUNT_TRIAL = Table(
    name="discount_trial",
    columns=(
        "trial_id",
        "customer_id",
        "week_number",
        "offer",
        "order_count",
        "order_value",
    ),
    key=("trial_id",),
)

DIMENSIONS = (CUSTOMERS, RESTAURANTS)
FACTS = (ORDERS, DELIVERIES)

# The warehouse tables, in the order in which a weekly load writes them.
STORED_TABLES = (HISTORY, *DIMENSIONS, *FACTS)
