"""DuckDB reference SQL for the report and analytics queries."""

from tillhouse.queries.models_sql import (
    DATED_LINES,
    MART_CUSTOMER_CHURN_MONTHLY,
    MART_CUSTOMERS,
    MART_ORDER_LINES,
    MART_REVENUE_DAILY,
    PURCHASES,
    STG_ORDERS,
)

REPORT_REVENUE_LAST10 = f"""
SELECT (row_number() OVER (ORDER BY order_date DESC))::INT AS place, order_date, total_orders, gross_revenue_dollars,
       avg_order_value_dollars
FROM ({MART_REVENUE_DAILY}) QUALIFY place <= 10
"""

REPORT_TOP10_CUSTOMERS = f"""
SELECT (row_number() OVER (ORDER BY lifetime_total_dollars DESC, customer_id))::INT AS place, customer_id,
       total_orders, lifetime_total_dollars, avg_order_value_dollars, last_active_at
FROM ({MART_CUSTOMERS}) QUALIFY place <= 10
"""

REPORT_CATEGORY_PERFORMANCE = f"""
SELECT product_category_name, count(*) AS total_order_lines,
       sum(price_cents + freight_value_cents) / 100 AS total_revenue, avg(price_cents) / 100 AS avg_price
FROM ({MART_ORDER_LINES}) GROUP BY product_category_name
"""

REPORT_CHURN_PERCENT = f"""
SELECT *, (churn_rate * 100)::DECIMAL(5, 2) AS churn_percentage FROM ({MART_CUSTOMER_CHURN_MONTHLY})
"""

COHORT_RETENTION_VALUE = f"""
WITH lines AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM ({PURCHASES})
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS month_offset,
           count(DISTINCT customer_id) AS active_customers, coalesce(sum(price_cents), 0) AS cents
    FROM lines GROUP BY 1, 2
)
SELECT cohort_month, month_offset, cohort_size, active_customers, active_customers / cohort_size AS retention_rate,
       cents / 100 AS revenue_dollars,
       sum(cents) OVER (PARTITION BY cohort_month ORDER BY month_offset) / 100 / cohort_size
           AS value_per_customer_dollars
FROM cells JOIN cohorts USING (cohort_month)
"""

ORDER_FREQUENCY = f"""
WITH gaps AS (
    SELECT customer_id, min(order_date) - lag(min(order_date)) OVER (PARTITION BY customer_id ORDER BY min(order_date))
               AS gap
    FROM ({PURCHASES}) WHERE order_id IS NOT NULL GROUP BY customer_id, order_id
)
SELECT customer_id, count(*) AS order_count, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
       max(gap)::INT AS longest_gap_days
FROM gaps GROUP BY customer_id
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE claims AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers WHERE customer_id IS NOT NULL
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM claims
    UNION
    SELECT b.customer_id, reach.other
    FROM reach JOIN claims a USING (customer_id) JOIN claims b USING (customer_unique_id)
    WHERE reach.other < b.customer_id
), accounts AS (
    SELECT customer_id, min(other) AS group_id FROM reach GROUP BY customer_id
), people AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(DISTINCT order_id) AS group_orders,
           coalesce(sum(price_cents), 0) / 100 AS group_revenue_dollars
    FROM accounts LEFT JOIN ({STG_ORDERS}) USING (customer_id) GROUP BY group_id
)
SELECT * FROM accounts JOIN people USING (group_id)
"""

SELLER_DELIVERY_PERFORMANCE = f"""
SELECT seller_id, count(*) AS delivered_lines, count(*) FILTER (delivered_on_time) AS on_time_lines,
       on_time_lines / delivered_lines AS on_time_rate,
       avg(order_delivered_customer_date::DATE - order_date) AS avg_delivery_days
FROM ({DATED_LINES}) WHERE order_delivered_customer_date IS NOT NULL GROUP BY seller_id
"""
