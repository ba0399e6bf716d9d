"""Small edge-case tables with far more data quality issues than real ones. All data is synthetic."""

from __future__ import annotations

import random
from decimal import Decimal

from tests.support.rows import (
    HEADER,
    to_feed_rows,
    to_csv_line,
    deduplicate_by_key,
    normalise_records,
)
from tiffin.schema import DISCOUNT_TRIAL, DUMP_LINES, FEED, HISTORY, RECORD_TYPES, Table

_INT32_MAX = 2**31 - 1

_COUNTRIES = ["Emirates", "EMIRATES", "Perú", "Perú", "peru", "Peru ", "", None]
_CITIES = ["Dubai", "dubai", "DUBAÏ", "Dubai ", "Líma", "Líma", "東京", "", None]
_LOCALITIES = ["Centre", "centré", "Old Town", "Old  Town", None]
_NAMES = ["Café", "café", 'The "Hut", Ltd', "🍜" * 20, r"\N", "back\\", "", None]
_EMAIL_TEMPLATES = [
    "user{}@example.test",
    " USER{}@Example.test ",
    "Ü{}@x",
    "ü{}@x",
    "n/a",
    "",
]
_CUISINES = [
    "Grill, Curry",
    "grill,,GRÍLL ",
    " curry ,\tPizza",
    ",",
    " ",
    "Pizza",
    None,
]
_RATINGS = [
    *map(Decimal, ["0.0", "3.0", "3.1", "3.9", "4.0", "5.0", "5.1", "9.9"]),
    None,
]

# A chain of nearby points, both sides of the antimeridian, a pole, and missing or invalid coordinates.
_COORDINATES = [
    *((f"25.00{step}", "55.1") for step in (0, 4, 8)),
    ("25.0135", "55.1"),
    ("-16.5", "179.999"),
    ("-16.5", "-179.999"),
    ("89.999", "10"),
    ("89.999", "-170"),
    ("0", "0"),
    ("0", "0.001"),
    ("91", "10"),
    (None, "10"),
]

_CORRUPTIONS = [
    lambda row: to_csv_line(row)[:40],
    lambda row: to_csv_line(row) + ",",
    lambda row: to_csv_line(row, address='"open'),
    lambda row: to_csv_line(row, locality='"closed"early'),
    lambda row: to_csv_line(row, order_cost="12.5"),
    lambda row: to_csv_line(row, discount=str(_INT32_MAX + 1)),
    lambda row: to_csv_line(row, restaurant_rating="9.95"),
    lambda row: to_csv_line(row, star_rating='""', latitude="1e1"),
    lambda row: HEADER,
    lambda row: " ",
    lambda row: "",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self._orders = 0
        self._customers = [
            self._customer(customer_id) for customer_id in (-5, 0, 2**62, *range(1, 90))
        ]
        self._restaurants = [
            self._restaurant(restaurant_id) for restaurant_id in (-1, 0, *range(1, 40))
        ]

    def records(
        self, week: int | None, count: int, fraction: float = 1.0
    ) -> list[dict]:
        """Generate valid records using the first `fraction` of customers and restaurants."""
        rows = []
        while len(rows) < count:
            order = self._order(week, fraction)
            for delivery_index in range(self.random.choice([1] * 9 + [3])):
                rows.append(
                    order | self._delivery(order["order_id"] * 10 + delivery_index)
                )
        return rows

    def soiled(self, records: list[dict], prior_records: list[dict]) -> list[dict]:
        """Mix the records with conflicting versions, duplicates, null IDs and over-length strings."""
        choice, result = self.random.choice, list(records)
        for _ in range(len(records) // 2):
            column = choice(list(RECORD_TYPES))
            string_column = choice(list(HISTORY.widths))
            overrides = choice(
                [
                    {},
                    {column: None},
                    {column: choice(records + prior_records)[column]},
                    {column: choice(records)[column]},
                    {
                        string_column: "é"
                        * (choice([15, 20, 25, 50, 60, 100]) + choice([0, 1]))
                    },
                ]
            )
            result.append(
                choice(choice([records, records, prior_records or records])) | overrides
            )
        self.random.shuffle(result)
        return result

    def _popular(self, choices: list, fraction: float = 1.0):
        choices = choices[: int(len(choices) * fraction)]
        return choices[1] if self.random.random() < 0.4 else self.random.choice(choices)

    def _customer(self, customer_id: int) -> dict:
        choice = self.random.choice
        return {
            "customer_id": customer_id,
            "customer_name": choice(_NAMES),
            "email_address": choice(_EMAIL_TEMPLATES).format(customer_id % 30),
            "country_cd": _COUNTRIES[customer_id % len(_COUNTRIES)],
        }

    def _restaurant(self, restaurant_id: int) -> dict:
        choice = self.random.choice
        latitude, longitude = (
            text and Decimal(text)
            for text in _COORDINATES[restaurant_id % len(_COORDINATES)]
        )
        return {
            "restaurant_id": restaurant_id,
            "restaurant_name": choice(_NAMES),
            "city_name": (
                choice(_CITIES)
                if restaurant_id % len(_COUNTRIES)
                else choice(_CITIES[:3])
            ),
            "country_cd": _COUNTRIES[restaurant_id % len(_COUNTRIES)],
            "address": f"{restaurant_id} Quay St, Unit 2",
            "locality": choice(_LOCALITIES),
            "latitude": latitude,
            "longitude": longitude,
            "cuisines": choice(_CUISINES),
            "restaurant_rating": choice(_RATINGS),
        }

    def _order(self, week: int | None, fraction: float) -> dict:
        choice = self.random.choice
        customer = self._popular(self._customers, fraction)
        country_restaurants = [
            r for r in self._restaurants if r["country_cd"] == customer["country_cd"]
        ]
        self._orders += 1
        return (customer | self._popular(country_restaurants, fraction)) | {
            "order_id": self._orders,
            "week_number": week,
            "order_cost": choice(
                [70, 71, 120, 121, 95, 300] * 9 + [0, -5, _INT32_MAX, None]
            ),
            "order_items": choice([1, 2, 3, 4, 0, 80, None]),
            "discount": choice(
                [0, 14, 15, 18, 19, 21, 22, 90] * 6 + [-_INT32_MAX, None]
            ),
            "delivery_emp_id": choice([7] * 20 + [0, 8, 9, 10, None]),
        }

    def _delivery(self, id_offset: int) -> dict:
        return {
            "delivery_id": 2**40 + id_offset,
            "star_rating": self.random.choice([1, 2, 3, 3, 4, 4, 5, 5, 0, 6, None]),
            "delivery_status": self.random.choice([1, 1, 1, 1, 2, 2, 3, 4, 0, 5, None]),
        }


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    """Generate rows for every table. The only guarantee is that keys are non-null and unique."""
    generator = _EdgeCaseGenerator(seed)
    rng = generator.random

    rows_per_week = {None: 20, -1: 30, 0: 40, 2: 600, 3: 600, 4: 40, 7: 600, 8: 30}
    base_rows = [
        row
        for week, count in rows_per_week.items()
        for row in generator.records(week, count, 0.7)
    ]
    keyed_rows = [
        r
        for r in generator.soiled(base_rows, [])
        if all(r[c] is not None for c in HISTORY.key)
    ]
    history = deduplicate_by_key(HISTORY, keyed_rows)
    tables = {
        table: rows if table is HISTORY else [row for row in rows if rng.random() < 0.9]
        for table, rows in normalise_records(history).items()
    }

    # One valid batch, two dirty batches, and one with late-arriving and already loaded rows.
    valid_rows = generator.records(9, 60, 0.8)
    batches = {
        9: valid_rows + valid_rows[:5],
        10: generator.soiled(generator.records(10, 80), history + valid_rows),
        12: generator.soiled(
            generator.records(12, 80) + generator.records(None, 5), valid_rows
        ),
        13: generator.records(13, 50) + generator.records(8, 5) + history[:5],
    }
    tables[FEED] = to_feed_rows(
        r | {"file_week": week} for week, rows in batches.items() for r in rows
    )

    def to_csv_lines(records: list[dict], suffix: str = "") -> list[str]:
        return [to_csv_line(row) + suffix for row in records]

    week_20_rows = generator.records(20, 40)
    week_21_rows = generator.records(21, 44)
    files = {
        ("b week-20.csv", 20): to_csv_lines(
            [row | {"order_cost": 1} for row in week_20_rows[:9]]
        ),
        ("a/week-20+é.csv", 20): [
            *to_csv_lines(week_20_rows + generator.records(19, 3), "\r"),
            "\r",
        ],
        ("week-21.csv", 21): to_csv_lines(week_21_rows[:9])
        + [
            _CORRUPTIONS[n % len(_CORRUPTIONS)](row)
            for n, row in enumerate(week_21_rows)
        ],
        ("week-23.csv", 23): to_csv_lines(
            generator.soiled(generator.records(23, 60), week_20_rows)
        ),
        ("header-only.csv", 24): [],
    }
    numbered_lines = (
        {"file_name": name, "file_week": week, "line_no": line_no, "line_text": text}
        for (name, week), lines in files.items()
        for line_no, text in enumerate([HEADER, *lines], 1)
    )
    tables[DUMP_LINES] = [
        line | {"line_id": -n} for n, line in enumerate(numbered_lines)
    ]

    for rows in tables.values():
        rng.shuffle(rows)

    # Offer 22 is only assigned to customer 0.
    tables[DISCOUNT_TRIAL] = [
        {
            "trial_id": trial_id,
            "customer_id": trial_id % 30 if trial_id % 3 else 0,
            "week_number": rng.randrange(22, 26),
            "offer": rng.choice([0, 0, 15, 19, 7, None] if trial_id % 3 else [0, 22]),
            "order_count": rng.choice([0, 0, 1, 3, _INT32_MAX, None]),
            "order_value": rng.choice([0, 120, -5, _INT32_MAX, None]),
        }
        for trial_id in range(240)
    ]
    return tables
