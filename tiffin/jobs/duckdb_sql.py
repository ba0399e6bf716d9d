"""DuckDB SQL equivalents of the batch jobs, used to compute expected results in tests."""

from tiffin.plans import duckdb_sql as reports
from tiffin.plans.duckdb_sql import MERGED_HISTORY, HAS_KEY, KEY, REVENUE_SUM, fold
from tiffin.schema import (
    COLUMN_TYPES,
    CUSTOMERS,
    DELIVERIES,
    DIMENSIONS,
    FACTS,
    HISTORY,
    ORDERS,
    RECORD_TYPES,
    RESTAURANTS,
    STORED_TABLES,
    Table,
)


def columns(table: Table) -> str:
    return ", ".join(table.columns)


def _folded_columns_sql(table: Table) -> str:
    return ", ".join(
        f"{fold(c)} AS {c}" if c in table.widths else c for c in table.columns
    )


def _union_by_name(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def _cast_field_sql(position: int, name: str) -> str:
    field_expr = f"texts[{position}]"
    data_type = RECORD_TYPES[name]
    if data_type == "string":
        return field_expr
    pattern = r"[-+]?[0-9]+(\.[0-9]+)?" if "decimal" in data_type else "[-+]?[0-9]+"
    return f"if(regexp_full_match({field_expr}, '{pattern}'), try_cast({field_expr} AS {data_type}), NULL)"


_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
_FIELD_POSITIONS = list(enumerate(RECORD_TYPES, 1))

# Every data line in the dumps, with its typed fields and a rejection reason if it is malformed.
PARSED_LINES = f"""(
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\\r$', '') AS body FROM dump_lines
    WHERE line_no != 1 AND body != ''
), split AS (
    SELECT *, list_transform(regexp_extract_all(body || ',', '{_FIELD_PATTERN},', 1), lambda f:
        CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') WHEN f NOT IN ('', '\\N') THEN f END
    ) AS texts FROM lines
), typed AS (
    SELECT *, {", ".join(f"{_cast_field_sql(i, name)} AS {name}" for i, name in _FIELD_POSITIONS)} FROM split
)
SELECT *, CASE {" ".join(
           f"WHEN texts[{i}] IS NOT NULL AND {name} IS NULL THEN '{name}'" for i, name in _FIELD_POSITIONS
       )} END AS unfit,
       CASE WHEN NOT regexp_full_match(body || ',', '(?:{_FIELD_PATTERN},)*') THEN 'quoting'
            WHEN len(texts) != 22 THEN 'field_count'
            WHEN unfit IS NOT NULL THEN 'bad_number' END AS reason
FROM typed)"""

MALFORMED_CSV_LINES = f"""
SELECT file_name, line_no, reason, if(reason = 'bad_number', unfit, NULL) AS column_name, line_text
FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""

STAGE_BATCH = f"""
SELECT file_week, line_id, {columns(HISTORY)}, count(*) OVER w - 1 AS skipped_lines
FROM weekly_feed WINDOW w AS (PARTITION BY file_week, {KEY}) QUALIFY line_id = min(line_id) OVER w
"""


def _key_violations_sql(table: Table) -> str:
    key = ", ".join(table.key)
    join_condition = " AND ".join(f"t.{column} = s.{column}" for column in table.key)
    key_exists = f"EXISTS (FROM {table.name} t WHERE {join_condition})"
    candidate_filters = dict.fromkeys(DIMENSIONS, f"NOT {key_exists}")
    candidate_filters |= dict.fromkeys(FACTS, "week_number = file_week")
    return f"""
SELECT file_week, '{table.name}' AS table_name, {key},
       CASE WHEN {" OR ".join(f"{column} IS NULL" for column in table.key)} THEN 'null_key'
            WHEN {key_exists} THEN 'already_stored' WHEN offered_rows > 1 THEN 'repeated' END AS reason,
       offered_rows
FROM (SELECT file_week, {key}, count(*) AS offered_rows
      FROM (SELECT DISTINCT file_week, {_folded_columns_sql(table)} FROM staged s
            WHERE {candidate_filters.get(table, "true")})
      GROUP BY ALL) s
"""


KEY_VIOLATIONS = f"""
WITH staged AS ({STAGE_BATCH})
SELECT * FROM ({_union_by_name(map(_key_violations_sql, STORED_TABLES))}) WHERE reason IS NOT NULL
"""

SCHEMA_VIOLATIONS = _union_by_name(
    f"""SELECT line_id, '{table.name}' AS table_name, '{column}' AS column_name,
               {width} AS max_length, length({column})::INT AS actual_length
        FROM weekly_feed WHERE actual_length > max_length"""
    for table in STORED_TABLES
    for column, width in table.widths.items()
)

CREATE_WAREHOUSE = _union_by_name(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name,
               '{COLUMN_TYPES[column]}' AS data_type, {column in table.key} AS is_key,
               count({column}) AS values_kept, 0::BIGINT AS rows_after_reset
        FROM {table.name}""" for table in STORED_TABLES for column in table.columns
)

LOAD_MASTER = (
    f"SELECT {columns(HISTORY)}, file_week IS NOT NULL AS is_new FROM {MERGED_HISTORY}"
)


def _appended_rows_sql(table: Table) -> str:
    key = table.id_column
    return f"""
WITH lines AS (
    FROM ({STAGE_BATCH}) ANTI JOIN {table.name} USING ({key})
    WHERE {HAS_KEY} AND {"week_number = file_week" if table in FACTS else "true"}
), agreed AS (
    SELECT file_week, {key} FROM (SELECT DISTINCT file_week, {_folded_columns_sql(table)} FROM lines)
    GROUP BY ALL HAVING count(*) = 1
)
SELECT {columns(table)} FROM lines SEMI JOIN agreed USING (file_week, {key})
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_week, line_id) = 1
"""


def _loaded_dimension_sql(table: Table) -> str:
    return f"""
SELECT *, false AS is_new FROM {table.name} UNION ALL SELECT *, true FROM ({_appended_rows_sql(table)})
"""


LOAD_CUSTOMERS = _loaded_dimension_sql(CUSTOMERS)

LOAD_RESTAURANTS = _loaded_dimension_sql(RESTAURANTS)

LOAD_ORDERS = _appended_rows_sql(ORDERS)

LOAD_DELIVERIES = _appended_rows_sql(DELIVERIES)


def _conflicting_ids_sql(table: Table) -> str:
    return f"""
SELECT {table.id_column}
FROM (SELECT {columns(table)} FROM remaining UNION SELECT {columns(table)} FROM {table.name})
GROUP BY ALL HAVING count(*) > 1
"""


def too_long(*tables: Table) -> str:
    conditions = (
        f"length({c}) > {width}"
        for table in tables
        for c, width in table.widths.items()
    )
    return f"coalesce({' OR '.join(conditions)}, false)"


INGEST_WITH_QUARANTINE = f"""
WITH screened AS (
    SELECT f.*, CASE WHEN NOT ({HAS_KEY}) THEN 'null_key'
                     WHEN {too_long(*STORED_TABLES)} THEN 'too_long'
                     WHEN is_stored THEN 'already_stored' END AS fault
    FROM weekly_feed f LEFT JOIN (SELECT {KEY}, true AS is_stored FROM order_history) USING ({KEY})
), remaining AS (
    FROM screened WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY file_week, line_id) = 1
)
SELECT line_id, file_week, coalesce(fault, CASE
    WHEN line_id NOT IN (SELECT line_id FROM remaining) THEN 'repeat'
    WHEN order_id IN ({_conflicting_ids_sql(ORDERS)}) OR delivery_id IN ({_conflicting_ids_sql(DELIVERIES)})
    THEN 'conflict' ELSE 'loaded' END) AS outcome
FROM screened
"""


def _rebuild_totals_sql(table: Table, value_expr: str) -> str:
    key = table.id_column
    return f"""
WITH source AS (FROM order_history WHERE {"week_number IS NOT NULL" if table in FACTS else "true"})
SELECT '{table.name}' AS table_name, count(*) AS row_count,
       coalesce(sum({key}), 0)::DECIMAL(38, 0) AS id_sum,
       (SELECT count(*) FROM (
            SELECT {key} FROM (SELECT DISTINCT {_folded_columns_sql(table)} FROM source)
            GROUP BY ALL HAVING count(*) > 1)) AS changed_ids,
       coalesce(sum({value_expr}), 0)::BIGINT AS value_sum
FROM (FROM source QUALIFY 1 = row_number() OVER (PARTITION BY {key}
      ORDER BY week_number NULLS LAST, order_id, delivery_id, restaurant_id, customer_id))
"""


REBUILD_MODEL_FROM_HISTORY = _union_by_name(
    [
        _rebuild_totals_sql(CUSTOMERS, "length(email_address)"),
        _rebuild_totals_sql(RESTAURANTS, "length(restaurant_name)"),
        _rebuild_totals_sql(ORDERS, "order_cost"),
        _rebuild_totals_sql(DELIVERIES, "star_rating"),
    ]
)

BACKFILL_MISSING_FACTS = _union_by_name(
    f"""SELECT '{table.name}' AS table_name, {table.id_column} AS record_id,
               min(week_number) AS week_number, count(*) AS version_count, count(*) = 1 AS appended
        FROM (SELECT DISTINCT {columns(table)} FROM order_history WHERE week_number IS NOT NULL)
        ANTI JOIN {table.name} USING ({table.id_column}) GROUP BY record_id"""
    for table in FACTS
)

MERGE_DELIVERY_CORRECTIONS = f"""
WITH winners AS (
    SELECT {columns(DELIVERIES)} FROM weekly_feed WHERE delivery_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY file_week DESC, line_id) = 1
), changes AS (FROM winners EXCEPT FROM deliveries)
SELECT *, if(delivery_id IN (SELECT delivery_id FROM deliveries), 'updated', 'inserted') AS action
FROM changes
UNION ALL SELECT *, 'unchanged' FROM deliveries ANTI JOIN changes USING (delivery_id)
"""

REFRESH_REVENUE_SUMMARY = f"""
SELECT restaurant_id, week_number, count(*) AS delivery_count, {REVENUE_SUM} AS revenue,
       max(file_week) AS last_file_week
FROM {MERGED_HISTORY} GROUP BY ALL
"""


def _view_summary_sql(name: str, view_sql: str, extra_aggregates: str = "") -> str:
    return f"""
SELECT '{name}' AS view_name, week_number, count(*) AS row_count {extra_aggregates}
FROM ({view_sql}) GROUP BY week_number
"""


PUBLISH_SQL_LAYER = _union_by_name(
    [
        _view_summary_sql("customer_orders", reports.CUSTOMER_ORDERS),
        _view_summary_sql("order_restaurants", reports.ORDER_RESTAURANTS),
        _view_summary_sql(
            "delivery_orders",
            reports.DELIVERY_ORDERS,
            f""", {REVENUE_SUM} AS revenue, count(*) FILTER (delivery_status = 2) AS late_rows,
                count(*) FILTER (order_cost > 120) AS high_cost_rows""",
        ),
        _view_summary_sql("delivery_restaurants", reports.DELIVERY_RESTAURANTS),
        _view_summary_sql("city_orders", reports.CITY_ORDERS),
    ]
)

CITY_WEEKLY_MONITOR = reports.CITY_WEEKLY_MONITOR

# Queries by report name, in report pack order.
REPORT_PACK_QUERIES = {
    "weekly_order_volume": reports.WEEKLY_ORDER_VOLUME,
    "weekly_avg_delivery_rating": reports.WEEKLY_AVG_DELIVERY_RATING,
    "weekly_avg_order_cost": reports.WEEKLY_AVG_ORDER_COST,
    "weekly_avg_order_quantity": reports.WEEKLY_AVG_ORDER_QUANTITY,
    "weekly_revenue": reports.WEEKLY_REVENUE,
    "weekly_revenue_share": reports.WEEKLY_REVENUE_SHARE,
    "week_over_week_revenue": reports.WEEK_OVER_WEEK_REVENUE,
    "customer_cancellation_rate": reports.CUSTOMER_CANCELLATION_RATE,
    "customer_avg_rating": reports.CUSTOMER_AVG_RATING,
    "dissatisfied_customers": reports.DISSATISFIED_CUSTOMERS,
    "discount_vs_rating": reports.DISCOUNT_VS_RATING,
    "customers_by_country": reports.CUSTOMERS_BY_COUNTRY,
    "weekly_employee_deliveries": reports.WEEKLY_EMPLOYEE_DELIVERIES,
    "weekly_employee_rating": reports.WEEKLY_EMPLOYEE_RATING,
    "overworked_employees": reports.OVERWORKED_EMPLOYEES,
    "employees_by_locality": reports.EMPLOYEES_BY_LOCALITY,
    "restaurant_revenue": reports.RESTAURANT_REVENUE,
    "cancellation_by_restaurant_rating": reports.CANCELLATION_BY_RESTAURANT_RATING,
    "restaurants_by_city": reports.RESTAURANTS_BY_CITY,
    "country_revenue": reports.COUNTRY_REVENUE,
    "city_revenue": reports.CITY_REVENUE,
    "high_cancellation_cities": reports.HIGH_CANCELLATION_CITIES,
    "total_revenue": reports.TOTAL_REVENUE,
    "total_active_customers": reports.TOTAL_ACTIVE_CUSTOMERS,
    "overall_cancellation_rate": reports.OVERALL_CANCELLATION_RATE,
    "avg_delivery_rating": reports.AVG_DELIVERY_RATING,
    "highest_revenue_week": reports.HIGHEST_REVENUE_WEEK,
}

PUBLISH_REPORT_PACK = _union_by_name(
    f"""SELECT {number} AS report_number, '{name}' AS report_name,
               (SELECT count(*) FROM ({query})) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {query}))::INT AS column_count"""
    for number, (name, query) in enumerate(REPORT_PACK_QUERIES.items(), 1)
)

_STATUS_BREAKDOWN_SOURCES = {
    HISTORY.name: f"FROM {HISTORY.name}",
    "delivery_orders": reports.DELIVERY_ORDERS,
}
_ROW_COUNT_SOURCES = {
    **{table.name: f"FROM {table.name}" for table in (*DIMENSIONS, *FACTS)},
    "customer_orders": reports.CUSTOMER_ORDERS,
    "order_restaurants": reports.ORDER_RESTAURANTS,
    "delivery_restaurants": reports.DELIVERY_RESTAURANTS,
    "city_orders": reports.CITY_ORDERS,
    "city_weekly_monitor": reports.CITY_WEEKLY_MONITOR,
}

RUN_ANALYST_SQL = _union_by_name(
    [
        f"""SELECT '{name}' AS source_name, {reports.STATUS_LABEL} AS delivery_desc,
                   {reports.COST_BUCKET} AS cost_bucket, count(*) AS row_count,
                   {REVENUE_SUM} AS revenue
            FROM ({query}) GROUP BY ALL"""
        for name, query in _STATUS_BREAKDOWN_SOURCES.items()
    ]
    + [
        f"SELECT '{name}' AS source_name, count(*) AS row_count FROM ({query})"
        for name, query in _ROW_COUNT_SOURCES.items()
    ]
)


def _is_withdrawn_sql(table: Table) -> str:
    if table.is_weekly:
        return "week_number IS NOT DISTINCT FROM 4"
    key = table.id_column
    references_sql = _union_by_name(
        f"SELECT {key}, week_number FROM {source.name} WHERE {key} IS NOT NULL"
        for source in (HISTORY, *FACTS)
        if key in source.columns
    )
    return f"""{key} IN (
        SELECT {key} FROM ({references_sql}) GROUP BY ALL HAVING bool_and({_is_withdrawn_sql(HISTORY)}))"""


WITHDRAW_WEEK = _union_by_name(
    f"""SELECT '{table.name}' AS table_name, count(*) FILTER (goes) AS rows_removed,
               count(*) FILTER (NOT goes) AS row_count,
               coalesce(sum(id) FILTER (goes), 0)::DECIMAL(38, 0) AS removed_id_sum,
               coalesce(sum(id) FILTER (NOT goes), 0)::DECIMAL(38, 0) AS id_sum
        FROM (SELECT {table.id_column} AS id, {_is_withdrawn_sql(table)} AS goes FROM {table.name})"""
    for table in STORED_TABLES
)

ERASE_LAPSED_CUSTOMER_DETAILS = _union_by_name(
    f"""SELECT '{table.name}' AS table_name, customer_id, lapsed, count(*) AS row_count,
               if(lapsed, 0, count(customer_name)) AS names_left,
               if(lapsed, 0, count(email_address)) AS emails_left
        FROM (SELECT *, customer_id NOT IN (
                  SELECT customer_id FROM order_history
                  WHERE week_number > (SELECT max(week_number)::BIGINT - 8 FROM order_history)
              ) AS lapsed FROM {table.name})
        GROUP BY customer_id, lapsed""" for table in (HISTORY, CUSTOMERS)
)
