"""Reference implementations of the views and reports in DuckDB SQL, used as test oracles."""

from tiffin.schema import DIMENSIONS, HISTORY

REVENUE = """(CASE WHEN delivery_status = 4 THEN 0
    WHEN delivery_status BETWEEN 1 AND 3 THEN order_cost::BIGINT - discount END)"""
REVENUE_SUM = f"sum({REVENUE})::BIGINT"
CANCELLED_COUNT = "count(*) FILTER (delivery_status = 4)"

_REVENUE_OR_ZERO = f"coalesce({REVENUE_SUM}, 0)"

# Status labels and bucket thresholds defined by the business rules.
STATUS_LABEL = """(CASE delivery_status WHEN 1 THEN 'On-time Delivery' WHEN 2 THEN 'Late Delivery'
    WHEN 3 THEN 'Early Delivery' WHEN 4 THEN 'Order Cancelled' END)"""
COST_BUCKET = """(CASE WHEN order_cost <= 70 THEN 'Low' WHEN order_cost <= 120 THEN 'Medium'
    WHEN order_cost > 120 THEN 'High' END)"""
_DISCOUNT_BUCKET = """(CASE WHEN discount BETWEEN 15 AND 18 THEN 'LOW'
    WHEN discount BETWEEN 19 AND 21 THEN 'Medium' WHEN discount >= 22 THEN 'HIGH' END)"""
_STAR_BUCKET = """(CASE WHEN star_rating IN (1, 2) THEN 'LOW'
    WHEN star_rating IN (3, 4) THEN 'MEDIUM' WHEN star_rating = 5 THEN 'HIGH' END)"""
_RESTAURANT_RATING_BUCKET = """(CASE WHEN restaurant_rating <= 3 THEN 'low' WHEN restaurant_rating < 4 THEN 'medium'
    WHEN restaurant_rating <= 5 THEN 'high' END)"""

KEY = ", ".join(HISTORY.key)
HAS_KEY = " AND ".join(f"{column} IS NOT NULL" for column in HISTORY.key)

# Deduplicate the feed, keeping the first row for each key.
DEDUPLICATED_FEED = f"""(
FROM weekly_feed WHERE {HAS_KEY}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY file_week, line_id) = 1)"""

# The history plus the feed rows with new keys. Only the new rows have a non-null `file_week`.
MERGED_HISTORY = f"""(
FROM order_history UNION ALL BY NAME
SELECT * EXCLUDE (line_id) FROM {DEDUPLICATED_FEED} ANTI JOIN order_history USING ({KEY}))"""


def fold(expr: str) -> str:
    """Return SQL that lowercases `expr` and strips its accents."""
    return f"lower(strip_accents({expr}))"


def round_quotient(dividend: str, divisor: str, places: int = 4) -> str:
    """Return SQL that divides two integers, rounding half away from zero in integer arithmetic."""
    a = f"({dividend})::HUGEINT"
    b = f"nullif(({divisor})::HUGEINT, 0)"
    scale = 10**places
    scaled_quotient = f"(2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b}))"
    return f"((sign({a}) * sign({b}) * ({scaled_quotient}))::DOUBLE / {scale})"


def _mean(column: str, places: int = 4) -> str:
    return round_quotient(f"sum({column})", f"count({column})", places)


def _standard(column: str) -> str:
    return f"min({column}) OVER (PARTITION BY {fold(column)}) AS {column}"


CITIES = f"(SELECT restaurant_id, restaurant_name, {_standard('city_name')} FROM restaurants)"

CUSTOMER_ORDERS = """
SELECT customer_id, customer_name, country_cd, order_id, restaurant_id, order_cost, order_items,
       discount, week_number
FROM food_orders JOIN food_customers USING (customer_id)
"""

ORDER_RESTAURANTS = """
SELECT restaurant_name, city_name, country_cd, cuisines, restaurant_rating,
       o.* EXCLUDE (delivery_emp_id)
FROM food_orders o JOIN restaurants r ON r.restaurant_id = o.restaurant_id
"""

DELIVERY_ORDERS = """
SELECT order_id, customer_id, o.restaurant_id, o.delivery_emp_id, order_cost, discount,
       o.week_number, delivery_id, delivery_status, star_rating
FROM deliveries JOIN food_orders o USING (order_id)
"""

DELIVERY_RESTAURANTS = """
SELECT r.restaurant_id, restaurant_name, city_name, country_cd, restaurant_rating,
       d.* EXCLUDE (restaurant_id)
FROM deliveries d JOIN restaurants r ON r.restaurant_id = d.restaurant_id
"""

CITY_ORDERS = f"""
SELECT o.*, city_name FROM food_orders o JOIN restaurants r ON r.restaurant_id = o.restaurant_id
WHERE {fold("city_name")} = 'dubai'
"""

_DELIVERY_ORDERS_SUBQUERY = f"({DELIVERY_ORDERS})"

WITH_REVENUE = f"""
SELECT order_id, restaurant_id, delivery_id, customer_id, order_cost, discount, delivery_status,
       {REVENUE} AS revenue
FROM order_history
"""

WITH_STATUS_DESC = f"SELECT *, {STATUS_LABEL} AS delivery_desc FROM deliveries"

WITH_COST_BUCKET = f"SELECT *, {COST_BUCKET} AS cost_bucket FROM food_orders"

WEEKLY_ORDER_VOLUME = f"""
SELECT week_number, count(*) AS no_of_orders FROM ({CUSTOMER_ORDERS}) GROUP BY ALL
"""

WEEKLY_AVG_DELIVERY_RATING = f"""
SELECT week_number, {_mean("star_rating")} AS avg_delivery_rating FROM {_DELIVERY_ORDERS_SUBQUERY} GROUP BY ALL
"""

WEEKLY_AVG_ORDER_COST = f"""
SELECT week_number, {_mean("order_cost")} AS avg_order_cost FROM ({CUSTOMER_ORDERS}) GROUP BY ALL
"""

WEEKLY_AVG_ORDER_QUANTITY = f"""
SELECT week_number, {_mean("order_items")} AS avg_quantity FROM ({CUSTOMER_ORDERS}) GROUP BY ALL
"""

WEEKLY_REVENUE = f"SELECT week_number, {REVENUE_SUM} AS revenue FROM {_DELIVERY_ORDERS_SUBQUERY} GROUP BY ALL"

WEEKLY_REVENUE_SHARE = f"""
SELECT *, {round_quotient("100 * revenue", "sum(revenue) OVER ()")} AS pct_weekly_revenue
FROM ({WEEKLY_REVENUE})
"""


def with_growth(weekly_revenue_sql: str) -> str:
    """Return SQL that adds the previous week's revenue and the percentage change from it."""
    return f"""
SELECT *, {round_quotient("100 * (revenue - previous_revenue)", "previous_revenue")}
          AS week_over_week_revenue_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY week_number NULLS FIRST) AS previous_revenue
      FROM ({weekly_revenue_sql}))
"""


WEEK_OVER_WEEK_REVENUE = with_growth(WEEKLY_REVENUE)

WEEKLY_PERFORMANCE_REPORT = f"""
WITH a AS (
    SELECT week_number, count(*) AS n, {_mean("order_cost")} AS avg_order_cost,
           {_mean("order_items")} AS avg_quantity
    FROM ({CUSTOMER_ORDERS}) GROUP BY ALL
), b AS (
    SELECT week_number, {_mean("star_rating")} AS avg_delivery_rating, {REVENUE_SUM} AS revenue
    FROM {_DELIVERY_ORDERS_SUBQUERY} GROUP BY ALL
)
SELECT coalesce(a.week_number, b.week_number) AS week_number, coalesce(n, 0) AS no_of_orders,
       avg_order_cost, avg_quantity, avg_delivery_rating, revenue,
       {round_quotient("100 * revenue", "sum(revenue) OVER ()")} AS pct_weekly_revenue
FROM a FULL JOIN b ON a.week_number IS NOT DISTINCT FROM b.week_number
"""

WEEKLY_STATUS_MIX = f"""
SELECT *, delivery_count / sum(delivery_count) OVER (PARTITION BY week_number, cost_bucket)
          AS status_share
FROM (SELECT week_number, {COST_BUCKET} AS cost_bucket, {STATUS_LABEL} AS delivery_desc,
             count(*) AS delivery_count, coalesce(sum(order_cost), 0)::BIGINT AS order_value
      FROM {_DELIVERY_ORDERS_SUBQUERY} GROUP BY ALL)
"""

REVENUE_CHANGE_BRIDGE = f"""
WITH weeks AS (
    SELECT week_number, count(*) AS n, {REVENUE_SUM} AS revenue, avg(order_cost) AS p,
           avg(if(delivery_status = 4, order_cost, 0)) AS c,
           avg(if(delivery_status = 4, 0, discount)) AS d
    FROM {_DELIVERY_ORDERS_SUBQUERY}
    WHERE delivery_status BETWEEN 1 AND 4
      AND order_cost IS NOT NULL AND discount IS NOT NULL AND week_number IS NOT NULL
    GROUP BY ALL
)
SELECT week_number, n AS delivery_count, revenue, revenue - lag(revenue) OVER w AS revenue_change,
       (n - lag(n) OVER w) * lag(p - c - d) OVER w AS volume_effect,
       n * (p - lag(p) OVER w) AS price_effect,
       n * (lag(c) OVER w - c) AS cancellation_effect,
       n * (lag(d) OVER w - d) AS discount_effect
FROM weeks WINDOW w AS (ORDER BY week_number)
"""

REVENUE_DECLINE_CONTRIBUTORS = f"""
WITH ends AS (
    SELECT *, if(week_number = min(week_number) OVER (), {REVENUE}, 0) AS at_first,
           if(week_number = max(week_number) OVER (), {REVENUE}, 0) AS at_last
    FROM order_history
    QUALIFY week_number IN (min(week_number) OVER (), max(week_number) OVER ())
), named AS (
    SELECT 'country' AS dimension, country_cd AS label, at_first, at_last FROM ends
    UNION ALL SELECT 'city', city_name, at_first, at_last FROM ends
    UNION ALL SELECT 'restaurant', restaurant_id::VARCHAR, at_first, at_last FROM ends
), changes AS (
    SELECT dimension, min(label) AS member, coalesce(sum(at_first), 0)::BIGINT AS first_revenue,
           coalesce(sum(at_last), 0)::BIGINT AS last_revenue,
           last_revenue - first_revenue AS revenue_change
    FROM named GROUP BY dimension, {fold("label")}
)
SELECT *, revenue_change / nullif(sum(revenue_change) OVER (PARTITION BY dimension), 0)
          AS share_of_change,
       rank() OVER (PARTITION BY dimension ORDER BY revenue_change) AS loss_rank
FROM changes
"""

_RESTAURANT_TOTALS = f"""(
    SELECT restaurant_id, {_REVENUE_OR_ZERO} AS revenue FROM order_history GROUP BY ALL)"""

REVENUE_CONCENTRATION = f"""
SELECT *, row_number() OVER w AS revenue_rank, (sum(revenue) OVER w)::BIGINT AS cumulative_revenue,
       sum(revenue) OVER w / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM {_RESTAURANT_TOTALS} WINDOW w AS (ORDER BY revenue DESC, restaurant_id)
"""

TOTAL_REVENUE = (
    f"SELECT {REVENUE_SUM} AS total_revenue FROM {_DELIVERY_ORDERS_SUBQUERY}"
)

TOTAL_ACTIVE_CUSTOMERS = f"""
SELECT count(DISTINCT customer_id) AS total_customers FROM ({ORDER_RESTAURANTS})
"""

OVERALL_CANCELLATION_RATE = f"""
SELECT {round_quotient(f"100 * {CANCELLED_COUNT}", "count(*)", 2)} AS cancellation_rate_percent FROM {_DELIVERY_ORDERS_SUBQUERY}
"""

AVG_DELIVERY_RATING = f"SELECT {_mean('star_rating', 2)} AS avg_delivery_rating FROM {_DELIVERY_ORDERS_SUBQUERY}"

HIGHEST_REVENUE_WEEK = f"""
{WEEKLY_REVENUE} ORDER BY revenue DESC NULLS LAST, week_number NULLS FIRST LIMIT 1
"""

EXECUTIVE_SUMMARY = f"""
SELECT ({TOTAL_REVENUE}) AS total_revenue, ({TOTAL_ACTIVE_CUSTOMERS}) AS total_customers,
       ({OVERALL_CANCELLATION_RATE}) AS cancellation_rate_percent,
       ({AVG_DELIVERY_RATING}) AS avg_delivery_rating,
       (SELECT week_number FROM ({HIGHEST_REVENUE_WEEK})) AS best_week,
       (SELECT revenue FROM ({HIGHEST_REVENUE_WEEK})) AS best_week_revenue
"""

CUSTOMER_CANCELLATION_RATE = f"""
SELECT customer_id, count(*) AS total_orders, {CANCELLED_COUNT} AS cancellations,
       {round_quotient("100 * cancellations", "total_orders", 0)} AS cancellation_rate_percent
FROM {_DELIVERY_ORDERS_SUBQUERY} GROUP BY customer_id ORDER BY cancellation_rate_percent DESC, customer_id NULLS FIRST
"""

CUSTOMER_AVG_RATING = f"""
SELECT customer_id, {_mean("star_rating")} AS avg_rating
FROM {_DELIVERY_ORDERS_SUBQUERY} GROUP BY ALL ORDER BY avg_rating DESC NULLS LAST, customer_id NULLS FIRST
"""

DISSATISFIED_CUSTOMERS = f"""
SELECT customer_id, {_mean("star_rating")} AS avg_rating
FROM {_DELIVERY_ORDERS_SUBQUERY} GROUP BY customer_id HAVING sum(star_rating) <= 3 * count(star_rating)
"""

CUSTOMER_EXPERIENCE_SHARES = f"""
SELECT count(*) AS customer_count, count(*) FILTER (cancelled > 0) AS cancelling_customers,
       count(stars) AS rated_customers, count(*) FILTER (stars > 3.5) AS satisfied_customers,
       count(*) FILTER (stars <= 3) AS dissatisfied_customers,
       100 * cancelling_customers / nullif(customer_count, 0) AS cancelling_pct,
       100 * satisfied_customers / nullif(rated_customers, 0) AS satisfied_pct,
       100 * dissatisfied_customers / nullif(rated_customers, 0) AS dissatisfied_pct
FROM (SELECT {CANCELLED_COUNT} AS cancelled, avg(star_rating) AS stars
      FROM {_DELIVERY_ORDERS_SUBQUERY} WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

DISCOUNT_VS_RATING = f"""
SELECT 'HIGH' AS discount_bucket, rating_bucket, count(rating_bucket) AS cnt,
       {round_quotient("count(rating_bucket)", "sum(count(*)) OVER ()")} AS ratio
FROM (SELECT {_STAR_BUCKET} AS rating_bucket FROM {_DELIVERY_ORDERS_SUBQUERY} WHERE discount > 21)
GROUP BY rating_bucket
"""

DISCOUNT_EFFECTIVENESS = f"""
SELECT {_DISCOUNT_BUCKET} AS discount_bucket, {COST_BUCKET} AS cost_bucket,
       count(*) AS delivery_count, {_REVENUE_OR_ZERO} AS revenue, avg(star_rating) AS avg_rating,
       {CANCELLED_COUNT} / count(*) AS cancellation_rate, avg(reordered::INT) AS reorder_rate
FROM (
    SELECT *, CASE
        WHEN customer_id IS NOT NULL AND week_number < (SELECT max(week_number) FROM food_orders)
        THEN EXISTS (FROM food_orders n WHERE n.customer_id = p.customer_id
                                          AND n.week_number = p.week_number::BIGINT + 1)
    END AS reordered
    FROM {_DELIVERY_ORDERS_SUBQUERY} p
) GROUP BY ALL
"""

_ACTIVITY_CTES = """
active AS (
    SELECT DISTINCT customer_id, week_number FROM food_orders
    WHERE customer_id IS NOT NULL AND week_number IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(week_number) AS cohort_week FROM active GROUP BY ALL
), grid AS (
    SELECT c.*, w.week_number, a.customer_id IS NOT NULL AS is_active
    FROM cohorts c JOIN (SELECT DISTINCT week_number FROM active) w ON w.week_number >= cohort_week
    LEFT JOIN active a ON a.customer_id = c.customer_id AND a.week_number = w.week_number
)"""

COHORT_RETENTION = f"""
WITH {_ACTIVITY_CTES}
SELECT cohort_week, week_number, count(*) AS cohort_size,
       count(*) FILTER (is_active) AS active_customers, active_customers / cohort_size AS retention
FROM grid GROUP BY cohort_week, week_number
"""

WEEKLY_CUSTOMER_FLOWS = f"""
WITH {_ACTIVITY_CTES}
SELECT week_number, count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (week_number = cohort_week) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (is_active AND NOT was_active) AS returning_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM (SELECT *, lag(is_active) OVER (PARTITION BY customer_id ORDER BY week_number) AS was_active
      FROM grid)
GROUP BY week_number
"""

CUSTOMER_RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_weeks DESC) - 1) // count(*) OVER ())::INT
          AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_id, max(max(week_number)) OVER () - max(week_number)::BIGINT AS recency_weeks,
             count(DISTINCT order_id) AS order_count, {_REVENUE_OR_ZERO} AS revenue
      FROM order_history WHERE week_number IS NOT NULL GROUP BY customer_id)
"""

LINKED_CUSTOMER_ACCOUNTS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, translate(trim(email_address, ' '),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM order_history WHERE contains(email_address, '@')
), reach AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM order_history
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN uses a ON a.customer_id = r.other JOIN uses b ON b.address = a.address
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

WEEKLY_EMPLOYEE_DELIVERIES = f"""
SELECT week_number, delivery_emp_id, count(*) AS no_of_deliveries
FROM {_DELIVERY_ORDERS_SUBQUERY} GROUP BY ALL ORDER BY delivery_emp_id NULLS FIRST, week_number NULLS FIRST
"""

WEEKLY_EMPLOYEE_RATING = f"""
SELECT week_number, delivery_emp_id, {_mean("star_rating")} AS avg_delivery_rating
FROM {_DELIVERY_ORDERS_SUBQUERY} GROUP BY ALL
ORDER BY week_number NULLS FIRST, avg_delivery_rating DESC NULLS LAST, delivery_emp_id NULLS FIRST
"""

OVERWORKED_EMPLOYEES = f"""
SELECT count(*) AS count_of_overworked_employees FROM ({WEEKLY_EMPLOYEE_DELIVERIES})
WHERE delivery_emp_id IS NOT NULL AND no_of_deliveries > 150
"""


def _aggregate_by_name(column: str, agg_expr: str, alias: str, source: str) -> str:
    return f"""
SELECT * FROM (SELECT min({column}) AS {column}, {agg_expr} AS {alias} FROM {source} GROUP BY {fold(column)})
ORDER BY {alias} DESC NULLS LAST, {column} NULLS FIRST
"""


EMPLOYEES_BY_LOCALITY = _aggregate_by_name(
    "locality",
    "count(delivery_emp_id)",
    "no_of_employees",
    "deliveries JOIN restaurants USING (restaurant_id)",
)

EMPLOYEE_WORKLOAD_BALANCE = f"""
SELECT city_name, week_number, count(*) AS employee_count, sum(n)::BIGINT AS delivery_count,
       median(n) AS median_load, max(n) AS max_load, count(*) FILTER (n > 150) AS overworked_count,
       sum(greatest(n - 150, 0))::BIGINT AS excess_deliveries
FROM (SELECT city_name, week_number, delivery_emp_id, count(*) AS n
      FROM deliveries JOIN {CITIES} USING (restaurant_id)
      WHERE delivery_emp_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

DELIVERY_ZONES = """
WITH RECURSIVE places AS (
    SELECT restaurant_id, radians(latitude) AS lat, radians(longitude) AS lon FROM restaurants
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
), neighbours AS MATERIALIZED (
    SELECT a.restaurant_id AS here, b.restaurant_id AS there
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 2 * 6371000 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2
          + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 500
), reach AS (
    SELECT restaurant_id, restaurant_id AS other FROM places
    UNION SELECT restaurant_id, there FROM reach JOIN neighbours ON here = other
), zones AS (
    SELECT restaurant_id, min(other) AS zone_id, count(*) AS zone_restaurants
    FROM reach GROUP BY ALL
), staffing AS (
    SELECT zone_id, count(delivery_id) AS zone_deliveries,
           count(DISTINCT delivery_emp_id) AS zone_employees
    FROM zones LEFT JOIN deliveries USING (restaurant_id) GROUP BY ALL
)
SELECT * FROM zones JOIN staffing USING (zone_id)
"""

RESTAURANT_REVENUE = f"""
SELECT * FROM (
    SELECT restaurant_id, min(restaurant_name) AS restaurant_name, {REVENUE_SUM} AS revenue
    FROM order_history GROUP BY restaurant_id, {fold("restaurant_name")}
) ORDER BY revenue DESC NULLS LAST, restaurant_id, restaurant_name NULLS FIRST
"""

CANCELLATION_BY_RESTAURANT_RATING = f"""
SELECT {_RESTAURANT_RATING_BUCKET} AS rating_bucket,
       count(*) AS all_orders, {CANCELLED_COUNT} AS cancellations,
       {round_quotient("cancellations", "all_orders")} AS rate_of_cancellation
FROM ({DELIVERY_RESTAURANTS}) GROUP BY rating_bucket
"""

TOP_RESTAURANTS_PER_CITY = f"""
SELECT city_name,
       (row_number() OVER (PARTITION BY city_name ORDER BY revenue DESC, restaurant_id))::INT
       AS city_rank,
       restaurant_id, restaurant_name, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY city_name), 0) AS city_share
FROM {_RESTAURANT_TOTALS} JOIN {CITIES} USING (restaurant_id) QUALIFY city_rank <= 3
"""

CUISINE_WEEKLY_DEMAND = f"""
WITH entries AS (
    SELECT restaurant_id, trim(unnest(string_split(cuisines, ',')), ' ') AS cuisine FROM restaurants
), menus AS (
    SELECT DISTINCT restaurant_id, {_standard("cuisine")} FROM entries WHERE entries.cuisine != ''
)
SELECT cuisine, week_number, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(order_cost), 0)::BIGINT AS order_value
FROM ({ORDER_RESTAURANTS}) LEFT JOIN menus USING (restaurant_id) GROUP BY ALL
"""


def _version_history(key: str, *attributes: str) -> str:
    return f"""
WITH states AS (
    SELECT *, [{", ".join(fold(f"{column}::VARCHAR") for column in attributes)}] AS state
    FROM order_history WHERE week_number IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key}, week_number ORDER BY order_id, delivery_id, restaurant_id, customer_id)
), starts AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {key} ORDER BY week_number)
)
SELECT {key}, (row_number() OVER w)::INT AS version_no, week_number AS from_week,
       lead(week_number) OVER w AS to_week, {", ".join(attributes)}
FROM starts WINDOW w AS (PARTITION BY {key} ORDER BY week_number)
"""


RESTAURANT_VERSION_HISTORY = _version_history(
    "restaurant_id", "restaurant_name", "address", "cuisines", "restaurant_rating"
)

CUSTOMER_VERSION_HISTORY = _version_history(
    "customer_id", "customer_name", "email_address", "country_cd"
)

CUSTOMERS_BY_COUNTRY = _aggregate_by_name(
    "country_cd", "count(customer_id)", "no_of_customers", f"({ORDER_RESTAURANTS})"
)

RESTAURANTS_BY_CITY = _aggregate_by_name(
    "city_name", "count(*)", "no_of_restaurants", "restaurants"
)

COUNTRY_REVENUE = _aggregate_by_name(
    "country_cd", REVENUE_SUM, "revenue", "order_history"
)

CITY_REVENUE = _aggregate_by_name("city_name", REVENUE_SUM, "revenue", "order_history")

HIGH_CANCELLATION_CITIES = f"""
SELECT min(city_name) AS city_name, count(*) AS all_orders, {CANCELLED_COUNT} AS cancelled_orders,
       {round_quotient("cancelled_orders", "all_orders")} AS rate_of_cancellations
FROM ({DELIVERY_RESTAURANTS}) GROUP BY {fold("city_name")}
HAVING 10 * cancelled_orders >= all_orders
"""

CITY_WEEKLY_MONITOR = f"""
SELECT *, revenue - lag(revenue) OVER (PARTITION BY city_name ORDER BY week_number)
          AS revenue_change
FROM (SELECT city_name, week_number, count(*) AS delivery_count,
             count(DISTINCT customer_id) AS customer_count, {_REVENUE_OR_ZERO} AS revenue,
             {CANCELLED_COUNT} / count(*) AS cancellation_rate,
             count(*) FILTER (delivery_status = 2) / count(*) AS late_rate,
             avg(star_rating) AS avg_rating
      FROM {_DELIVERY_ORDERS_SUBQUERY} JOIN {CITIES} USING (restaurant_id)
      WHERE week_number IS NOT NULL GROUP BY ALL)
"""

GEOGRAPHY_ROLLUP = f"""
SELECT CASE grouping(country_cd, city_name, locality)
           WHEN 0 THEN 'locality' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'total'
       END AS geo_level,
       country_cd, city_name, locality, count(*) AS delivery_count,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT delivery_emp_id) AS employee_count,
       count(DISTINCT restaurant_id) AS restaurant_count, {_REVENUE_OR_ZERO} AS revenue
FROM (SELECT * REPLACE ({_standard("country_cd")}, {_standard("city_name")},
                        {_standard("locality")})
      FROM order_history)
GROUP BY ROLLUP (country_cd, city_name, locality)
"""

FEED_QUALITY_PROFILE = """
SELECT file_week, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count,
       count(*) FILTER (CASE column_name
           WHEN 'week_number' THEN try_cast(v AS INT) != file_week
           WHEN 'delivery_status' THEN v NOT IN ('1', '2', '3', '4')
           WHEN 'star_rating' THEN v NOT IN ('1', '2', '3', '4', '5')
           WHEN 'restaurant_rating' THEN try_cast(v AS DOUBLE) > 5
       END) AS unexpected_count
FROM (SELECT file_week, COLUMNS(* EXCLUDE (line_id, file_week))::VARCHAR FROM weekly_feed)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (file_week))))
GROUP BY file_week, column_name
"""

ORPHAN_REFERENCES = """
SELECT 'order_without_customer' AS finding, order_id AS record_id, customer_id AS missing_id,
       week_number
FROM food_orders ANTI JOIN food_customers USING (customer_id)
UNION ALL SELECT 'order_without_restaurant', order_id, restaurant_id, week_number
FROM food_orders ANTI JOIN restaurants USING (restaurant_id)
UNION ALL SELECT 'order_without_delivery', order_id, NULL, week_number
FROM food_orders ANTI JOIN deliveries USING (order_id)
UNION ALL SELECT 'delivery_without_order', delivery_id, order_id, week_number
FROM deliveries ANTI JOIN food_orders USING (order_id)
UNION ALL SELECT 'delivery_without_restaurant', delivery_id, restaurant_id, week_number
FROM deliveries ANTI JOIN restaurants USING (restaurant_id)
"""

RECONCILE_HISTORY_WITH_FACTS = f"""
WITH pairs AS {_DELIVERY_ORDERS_SUBQUERY}, sides AS (
    SELECT true AS in_history, week_number, {REVENUE} AS revenue,
           EXISTS (FROM pairs p WHERE p.order_id = h.order_id AND p.delivery_id = h.delivery_id)
           AS in_both
    FROM order_history h
    UNION ALL
    SELECT false, week_number, {REVENUE}, EXISTS (
        FROM order_history h WHERE p.order_id = h.order_id AND p.delivery_id = h.delivery_id)
    FROM pairs p
)
SELECT week_number, count(*) FILTER (in_history) AS history_rows,
       count(*) FILTER (NOT in_history) AS fact_rows,
       coalesce(sum(revenue) FILTER (in_history), 0)::BIGINT AS history_revenue,
       coalesce(sum(revenue) FILTER (NOT in_history), 0)::BIGINT AS fact_revenue,
       history_revenue - fact_revenue AS revenue_gap,
       count(*) FILTER (in_history AND NOT in_both) AS only_in_history,
       count(*) FILTER (NOT in_history AND NOT in_both) AS only_in_facts
FROM sides GROUP BY week_number
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
WITH {_ACTIVITY_CTES}
SELECT *, active_customers / rolling_customers AS stickiness
FROM (SELECT week_number, count(*) AS active_customers,
             (SELECT count(DISTINCT customer_id) FROM active b
              WHERE b.week_number BETWEEN a.week_number::BIGINT - 3 AND a.week_number)
             AS rolling_customers
      FROM active a GROUP BY week_number)
"""

REORDER_SURVIVAL = """
WITH visits AS (
    SELECT customer_id, week_number::BIGINT AS week,
           coalesce(min(CASE delivery_status WHEN 4 THEN 'cancelled' WHEN 2 THEN 'late' END),
                    'smooth') AS experience
    FROM order_history WHERE week_number IS NOT NULL GROUP BY customer_id, week_number
), absences AS (
    SELECT experience, lead(week) OVER w IS NOT NULL AS came_back,
           coalesce(lead(week) OVER w, max(week) OVER ()) - week AS weeks
    FROM visits WINDOW w AS (PARTITION BY customer_id ORDER BY week)
), steps AS (
    SELECT s.experience, s.weeks AS weeks_away, count(*) AS at_risk,
           count(*) FILTER (came_back AND a.weeks = s.weeks) AS returned
    FROM (SELECT DISTINCT experience, weeks FROM absences WHERE weeks > 0) s
    JOIN absences a ON a.experience = s.experience AND a.weeks >= s.weeks GROUP BY ALL
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY experience ORDER BY weeks_away)
          AS still_away
FROM steps
"""

RESTAURANT_SWITCHING = """
WITH favourites AS (
    SELECT customer_id, week_number, restaurant_id FROM food_orders
    WHERE customer_id IS NOT NULL AND week_number IS NOT NULL AND restaurant_id IS NOT NULL
    GROUP BY customer_id, week_number, restaurant_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, week_number ORDER BY count(*) DESC, restaurant_id)
), moves AS (
    SELECT restaurant_id AS was,
           lead(restaurant_id) OVER (PARTITION BY customer_id ORDER BY week_number) AS became
    FROM favourites QUALIFY became IS NOT NULL
), rivals AS (
    SELECT was AS restaurant_id, became AS main_rival_id, count(*) AS n
    FROM moves WHERE was != became GROUP BY was, became
    QUALIFY row_number() OVER (PARTITION BY was ORDER BY n DESC, became) = 1
), events AS (
    SELECT was AS restaurant_id, if(was = became, 'kept', 'lost') AS event FROM moves
    UNION ALL SELECT became, 'won' FROM moves WHERE was != became
)
SELECT restaurant_id, count(*) FILTER (event = 'kept') AS kept,
       count(*) FILTER (event = 'lost') AS lost, count(*) FILTER (event = 'won') AS won,
       main_rival_id, coalesce(n, 0) AS lost_to_main_rival
FROM events LEFT JOIN rivals USING (restaurant_id) GROUP BY ALL
"""

# Explode excess deliveries and spare capacity to one row per unit, then join on row number.
WORKLOAD_TRANSFERS = f"""
WITH city_loads AS (
    SELECT city_name, week_number, delivery_emp_id, weekly_load, count(*) AS n
    FROM (SELECT *, count(*) OVER (PARTITION BY delivery_emp_id, week_number) AS weekly_load
          FROM deliveries WHERE delivery_emp_id IS NOT NULL)
    JOIN {CITIES} USING (restaurant_id) GROUP BY ALL
), loads AS (
    SELECT *, least(weekly_load - 150, placed) AS shared,
           (shared * so_far // placed - shared * (so_far - n) // placed)::BIGINT AS excess
    FROM (SELECT *, sum(n) OVER own AS placed,
                 sum(n) OVER (own ORDER BY n, city_name NULLS FIRST) AS so_far
          FROM city_loads WINDOW own AS (PARTITION BY delivery_emp_id, week_number))
), units AS (
    SELECT *, row_number() OVER (PARTITION BY city_name, week_number, excess > 0
                                 ORDER BY abs(excess) DESC, delivery_emp_id) AS number
    FROM (SELECT *, unnest(range(abs(excess))) FROM loads)
)
SELECT a.city_name, a.week_number, a.delivery_emp_id AS from_emp_id, b.delivery_emp_id AS to_emp_id,
       count(*) AS delivery_count
FROM units a JOIN units b ON a.number = b.number AND a.city_name IS NOT DISTINCT FROM b.city_name
                         AND a.week_number IS NOT DISTINCT FROM b.week_number
WHERE a.excess > 0 AND b.excess < 0 GROUP BY ALL
"""

MARKET_PORTFOLIO = f"""
WITH sales AS (
    SELECT {_standard("city_name")}, week_number, coalesce({REVENUE}, 0) AS amount
    FROM order_history WHERE week_number IS NOT NULL
), series AS (
    SELECT city_name, week_number, sum(amount) AS amount
    FROM (FROM sales UNION ALL
          SELECT city_name, unnest((SELECT list(DISTINCT week_number) FROM sales)), 0
          FROM (SELECT DISTINCT city_name FROM sales))
    GROUP BY ALL
), business AS (
    SELECT if(sum(amount) > 0 AND count(*) > 1, regr_slope(amount, week_number) / avg(amount), NULL)
    FROM (SELECT week_number, sum(amount) AS amount FROM series GROUP BY ALL)
), cities AS (
    SELECT city_name, sum(amount)::BIGINT AS revenue,
           if(revenue > 0 AND count(*) > 1, regr_slope(amount, week_number) / avg(amount), NULL)
           AS weekly_growth
    FROM series GROUP BY city_name
)
SELECT city_name, revenue, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       weekly_growth,
       if(revenue >= avg(revenue) OVER (), if(keeps_pace, 'invest', 'fix'),
          if(keeps_pace, 'nurture', 'rethink')) AS advice
FROM (SELECT *, weekly_growth > (FROM business) - 5e-10 AS keeps_pace FROM cities)
"""

CITY_CANCELLATION_LOSSES = f"""
WITH sales AS (
    SELECT {_standard("city_name")}, {COST_BUCKET} AS price, (delivery_status = 4)::INT AS gone,
           coalesce(order_cost::BIGINT - discount, 0) AS amount
    FROM order_history WHERE delivery_status BETWEEN 1 AND 4
)
SELECT city_name, count(*) AS delivery_count, sum(gone)::BIGINT AS cancellations,
       sum(rate) AS expected_cancellations,
       sum(gone - rate) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score,
       sum(gone * amount)::BIGINT AS lost_revenue,
       sum(amount * (gone - coalesce(loss_rate, 0))) AS avoidable_revenue
FROM (SELECT *, avg(gone) OVER w AS rate,
             sum(gone * amount) OVER w / nullif(sum(amount) OVER w, 0) AS loss_rate
      FROM sales WINDOW w AS (PARTITION BY price))
GROUP BY city_name
"""

FEED_DRIFT = f"""
WITH counts AS (
    SELECT file_week, measure, category, count(*) AS n
    FROM (SELECT file_week, {STATUS_LABEL} AS delivery_status, {_STAR_BUCKET} AS star_rating,
                 {COST_BUCKET} AS order_cost, {_DISCOUNT_BUCKET} AS discount,
                 {_RESTAURANT_RATING_BUCKET} AS restaurant_rating
          FROM (FROM weekly_feed UNION ALL BY NAME FROM order_history))
    UNPIVOT INCLUDE NULLS (category FOR measure IN (COLUMNS(* EXCLUDE (file_week))))
    GROUP BY ALL
), sides AS (
    SELECT *, 0 AS m FROM counts WHERE file_week IS NOT NULL
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT file_week) FROM weekly_feed)), measure, category, 0, n
    FROM counts WHERE file_week IS NULL
), shares AS (
    SELECT *, (n + 0.5) / sum(n + 0.5) OVER w AS p, (m + 0.5) / sum(m + 0.5) OVER w AS q
    FROM (SELECT file_week, measure, category, sum(n)::DOUBLE AS n, sum(m)::DOUBLE AS m
          FROM sides GROUP BY ALL)
    WINDOW w AS (PARTITION BY file_week, measure)
)
SELECT file_week, measure, sum(n)::BIGINT AS batch_lines,
       sum((p - q) * ln(p / q)) AS stability_index, stability_index >= 0.1 AS has_drifted
FROM shares GROUP BY file_week, measure HAVING sum(m) > 0
"""

REVENUE_RESTATEMENTS = f"""
WITH sales AS (SELECT file_week, week_number, coalesce({REVENUE}, 0) AS amount FROM {MERGED_HISTORY})
SELECT *, {round_quotient("100 * late_revenue", "revenue_before")} AS restated_pct
FROM (SELECT file_week, week_number, count(*) AS late_deliveries,
             sum(amount)::BIGINT AS late_revenue,
             (SELECT coalesce(sum(amount), 0)::BIGINT FROM sales b
              WHERE b.week_number = a.week_number AND (b.file_week >= a.file_week) IS NOT TRUE)
             AS revenue_before
      FROM sales a WHERE week_number < file_week GROUP BY file_week, week_number)
"""

STALE_DIMENSION_VALUES = "UNION ALL".join(f"""
SELECT '{table.name}' AS table_name, {table.id_column} AS record_id, '{column}' AS column_name,
       s.{column}::VARCHAR AS stored_value, h.{column}::VARCHAR AS latest_value,
       week_number AS latest_week
FROM {table.name} s JOIN (
    FROM order_history WHERE week_number IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY {table.id_column}
        ORDER BY (week_number, order_id, delivery_id, restaurant_id, customer_id) DESC)
) h USING ({table.id_column})
WHERE {fold("stored_value")} IS DISTINCT FROM {fold("latest_value")}
""" for table in DIMENSIONS for column in table.columns[1:])

ORDER_COST_OUTLIERS = """
SELECT * EXCLUDE (price),
       CASE WHEN order_cost <= 0 THEN 'not_positive'
            WHEN price > 3.000000001 * usual_item_price THEN 'too_high'
            WHEN usual_item_price > 3.000000001 * price THEN 'too_low' END AS finding
FROM (
    SELECT order_id, restaurant_id, week_number, order_cost, order_items, price,
           if(restaurant_id IS NOT NULL AND count(price) OVER w >= 5, exp(avg(ln(price)) OVER w),
              NULL) AS usual_item_price
    FROM (SELECT *, if(order_cost > 0 AND order_items > 0, order_cost / order_items, NULL) AS price
          FROM food_orders)
    WINDOW w AS (PARTITION BY restaurant_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
) WHERE finding IS NOT NULL
"""

# Exact results used to validate the sketch estimates.
ACTIVE_CUSTOMERS = f"""
SELECT ['restaurant_week', 'restaurant', 'week', 'total'][grouping(restaurant_id, week_number) + 1]
       AS grain,
       restaurant_id, week_number, count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM ({ORDER_RESTAURANTS}) GROUP BY CUBE (restaurant_id, week_number)
"""

SORTED_ORDER_COSTS = f"""
SELECT city_name, week_number, list(order_cost ORDER BY order_cost) AS costs
FROM food_orders JOIN {CITIES} USING (restaurant_id) WHERE order_cost IS NOT NULL GROUP BY ALL
"""

DISCOUNT_TRIAL_EFFECTS = """
WITH means AS (
    SELECT customer_id, offer, measure, avg(value) AS value
    FROM (SELECT *, unnest(['orders', 'revenue']) AS measure,
                 unnest([order_count, order_value - offer::BIGINT * order_count]) AS value
          FROM discount_trial WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY ALL
), differences AS (
    SELECT a.offer, measure, b.value AS without, a.value - b.value AS difference
    FROM means a JOIN means b USING (customer_id, measure) WHERE b.offer = 0
)
SELECT offer, measure, count(difference) AS customer_count, avg(without) AS baseline,
       avg(difference) AS effect, stddev_samp(difference) / sqrt(count(difference)) AS std_error
FROM (SELECT unnest([15, 19, 22]) AS offer, measure FROM unnest(['orders', 'revenue']) t(measure))
LEFT JOIN differences USING (offer, measure) GROUP BY ALL
"""
