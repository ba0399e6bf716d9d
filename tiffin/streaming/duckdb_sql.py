"""DuckDB reference queries that tests use to verify the streaming jobs' final results."""

from tiffin.jobs.duckdb_sql import PARSED_LINES
from tiffin.plans.duckdb_sql import (
    CANCELLED_COUNT,
    CITIES,
    DELIVERY_ORDERS,
    DEDUPLICATED_FEED,
    REVENUE,
    REVENUE_SUM,
    round_quotient,
)

STREAM_CSV_DUMPS = f"""
SELECT d.file_name, count(p.line_id) - count(reason) AS landed_lines,
       count(reason) AS quarantined_lines, count(*) - count(p.line_id) AS skipped_lines,
       coalesce(sum(order_cost) FILTER (reason IS NULL), 0)::BIGINT AS cost_sum
FROM dump_lines d LEFT JOIN {PARSED_LINES} p ON p.line_id = d.line_id GROUP BY ALL
"""

STREAM_WEEKLY_REVENUE = f"""
SELECT week_number, count(*) AS delivery_count, {CANCELLED_COUNT} AS cancellations,
       {REVENUE_SUM} AS revenue
FROM {DEDUPLICATED_FEED} GROUP BY ALL
"""

STREAM_ORDER_DELIVERY_MATCH = f"""
SELECT delivery_id, order_id, customer_id, week_number, delivery_status, {REVENUE} AS revenue
FROM ({DELIVERY_ORDERS})
"""

STREAM_CITY_CANCELLATION_ALERTS = f"""
SELECT city_name, week_number, count(*) AS all_orders, {CANCELLED_COUNT} AS cancelled_orders,
       {round_quotient("cancelled_orders", "all_orders")} AS rate_of_cancellations,
       10 * cancelled_orders >= all_orders AS is_alert
FROM deliveries JOIN {CITIES} USING (restaurant_id) GROUP BY city_name, week_number
"""

STREAM_EMPLOYEE_OVERWORK = """
WITH loads AS (
    SELECT delivery_emp_id, week_number, count(*) AS n FROM deliveries
    WHERE delivery_emp_id IS NOT NULL AND week_number IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT delivery_emp_id, run, count(*) AS weeks
    FROM (SELECT *, week_number
                    - row_number() OVER (PARTITION BY delivery_emp_id ORDER BY week_number) AS run
          FROM loads WHERE n > 150)
    GROUP BY ALL
)
SELECT delivery_emp_id, count(*) AS weeks_worked, max(n) AS peak_load,
       count(*) FILTER (n > 150) AS overworked_weeks,
       (SELECT coalesce(max(weeks), 0) FROM runs r WHERE r.delivery_emp_id = l.delivery_emp_id)
       AS longest_run
FROM loads l GROUP BY delivery_emp_id
"""

STREAM_CUSTOMER_UPSERT = """
SELECT customer_id, customer_name, email_address, country_cd, file_week AS source_week
FROM weekly_feed WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_week DESC, line_id) = 1
UNION ALL SELECT *, NULL FROM food_customers ANTI JOIN weekly_feed USING (customer_id)
"""
