"""DuckDB reference SQL for the expected results of the metric queries."""

from tillhouse.queries.models_sql import (
    DATED_LINES,
    EXPLODE_LINE_ITEMS,
    MART_CUSTOMER_CHURN_MONTHLY,
    MART_ORDER_LINES,
    MART_ORDERS,
    MART_REVENUE_DAILY,
    PURCHASES,
    REVENUE_LINES,
    SCD2_CUSTOMERS,
    STG_NESTED_ORDERS,
    with_raw_filter,
)

METRIC_GROSS_REVENUE = f"""
SELECT order_date, total_orders, gross_revenue_dollars, avg_order_value_dollars
FROM ({MART_REVENUE_DAILY}) WHERE order_date BETWEEN '2025-01-01' AND '2025-03-31'
"""

METRIC_AD_HOC_REQUEST = f"""
SELECT date_trunc('week', order_date)::DATE AS period_start, product_category_name, count(*) AS row_count,
       sum(price_cents) / 100 AS gross_revenue
FROM ({MART_ORDER_LINES}) WHERE order_status IN ('shipped', 'delivered') GROUP BY 1, 2
"""

METRIC_REVENUE_BY_CATEGORY = f"""
SELECT order_date, product_category_name, count(*) AS line_count, sum(price_cents) / 100 AS gross_revenue_dollars
FROM ({MART_ORDER_LINES}) WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'approved') GROUP BY 1, 2
"""

METRIC_REVENUE_GRAINS = f"""
SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(price_cents) / 100 AS gross_revenue_dollars
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({REVENUE_LINES}))
WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

AOV_DAILY_TRUE = f"""
SELECT order_date, total_orders, gross_revenue_dollars, avg_order_value_dollars AS avg_line_price_dollars,
       gross_revenue_dollars / nullif(total_orders, 0) AS aov_dollars
FROM ({MART_REVENUE_DAILY})
"""

REVENUE_DEFINITION_GAP = f"""
SELECT order_month,
       coalesce(sum(price_cents) FILTER (order_status IN ('completed', 'shipped')), 0) / 100 AS mart_dollars,
       coalesce(sum(price_cents) FILTER (order_status IN ('delivered', 'shipped', 'invoiced', 'approved')), 0) / 100
           AS registry_dollars,
       coalesce(sum(price_cents) FILTER (order_status != 'cancelled'), 0) / 100 AS not_cancelled_dollars,
       coalesce(sum(price_cents), 0) / 100 AS all_dollars
FROM ({DATED_LINES}) GROUP BY order_month
"""

CATEGORY_MIX_MONTHLY = f"""
WITH cells AS (
    SELECT order_month, customer_state, product_category_name,
           coalesce(sum(round(price_dollars * 100)::BIGINT), 0) AS cents
    FROM ({MART_ORDERS}) WHERE order_status IN ('completed', 'shipped') GROUP BY 1, 2, 3
)
SELECT order_month, customer_state, product_category_name, cents / 100 AS revenue_dollars,
       cents / nullif(sum(cents) OVER (PARTITION BY order_month, customer_state), 0) AS revenue_share,
       (rank() OVER (PARTITION BY order_month, customer_state ORDER BY cents DESC))::INT AS revenue_rank
FROM cells
"""

REVENUE_BY_STATE_AT_PURCHASE = f"""
SELECT order_month, customer_state, count(*) AS line_count, sum(price_cents) / 100 AS gross_revenue_dollars
FROM ({REVENUE_LINES}) l
LEFT JOIN ({SCD2_CUSTOMERS}) v ON l.customer_id = v.customer_id
 AND order_purchase_timestamp >= if(version_no = 1, TIMESTAMP '-infinity', valid_from)
 AND order_purchase_timestamp < coalesce(valid_to, TIMESTAMP 'infinity')
WHERE order_month IS NOT NULL GROUP BY 1, 2
"""

REVENUE_BY_CHANNEL = f"""
SELECT order_date, channel, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       count(*) - count(cents) AS unpriced_items, sum(cents) / 100 AS gross_revenue_dollars
FROM (
    SELECT order_date, 'flat' AS channel, order_id, price_cents AS cents FROM ({REVENUE_LINES})
    UNION ALL
    SELECT items.order_date, 'nested', items.order_id, (line_revenue * 100)::HUGEINT
    FROM ({EXPLODE_LINE_ITEMS}) items
    JOIN ({STG_NESTED_ORDERS}) headers ON items.order_id IS NOT DISTINCT FROM headers.order_id
    WHERE status IN ('completed', 'shipped')
) GROUP BY ALL
"""

REVENUE_RESTATEMENT = f"""
WITH old_lines AS ({with_raw_filter("ingestion_date <= '2025-03-31'", DATED_LINES)}), entries AS (
    SELECT order_date, order_status, price_cents AS reported, 0 AS present, 0 AS late FROM old_lines
    UNION ALL
    SELECT n.order_date, n.order_status, 0, n.price_cents, if(o.batch_id IS NULL, n.price_cents, 0)
    FROM ({DATED_LINES}) n LEFT JOIN old_lines o
      ON o.order_id IS NOT DISTINCT FROM n.order_id AND o.order_item_id IS NOT DISTINCT FROM n.order_item_id
)
SELECT order_date, coalesce(sum(reported), 0)::BIGINT AS reported_cents,
       coalesce(sum(present), 0)::BIGINT AS current_cents, coalesce(sum(late), 0)::BIGINT AS late_cents,
       current_cents - reported_cents - late_cents AS revised_cents
FROM entries WHERE order_status IN ('completed', 'shipped') AND order_date <= '2025-03-31' GROUP BY order_date
"""

METRIC_CHURN_RATE = f"""
WITH mart AS ({MART_CUSTOMER_CHURN_MONTHLY})
SELECT 'month' AS selection, * FROM mart WHERE cohort_month = '2025-03-01'
UNION ALL (SELECT 'latest', * FROM mart ORDER BY cohort_month DESC LIMIT 1)
UNION ALL SELECT 'average', NULL, NULL, NULL, avg(churn_rate) FROM mart
"""

METRIC_ACTIVE_CUSTOMERS = f"""
SELECT activity_date, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (order_date = activity_date) AS ordering_customers
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS activity_date)
LEFT JOIN (SELECT DISTINCT customer_id, order_date FROM ({PURCHASES}))
  ON order_date BETWEEN activity_date - 90 AND activity_date
GROUP BY activity_date
"""

CHURN_MONTHLY_HISTORY = f"""
WITH months AS (SELECT DISTINCT customer_id, order_month FROM ({PURCHASES}))
SELECT a.order_month + INTERVAL 1 MONTH AS cohort_month, count(*) AS active_customers_prior,
       count(*) - count(b.customer_id) AS churned_customers,
       ((20000 * churned_customers + active_customers_prior) // (2 * active_customers_prior)) / 10000 AS churn_rate
FROM months a LEFT JOIN months b ON a.customer_id = b.customer_id AND b.order_month = a.order_month + INTERVAL 1 MONTH
WHERE a.order_month < (SELECT max(order_month) FROM months) GROUP BY 1
"""

CHURN_SNAPSHOT = f"""
WITH states AS (
    SELECT snapshot_month, customer_id, bool_or(order_date >= last_day(snapshot_month) - 90) AS is_active,
           bool_or(order_date BETWEEN snapshot_month - 91 AND snapshot_month - 1) AS was_active
    FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
                 AS snapshot_month)
    LEFT JOIN ({PURCHASES}) ON order_date <= last_day(snapshot_month)
    GROUP BY 1, 2
)
SELECT snapshot_month, count(customer_id) AS cohort_size, count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (was_active AND NOT is_active) AS churned_customers,
       churned_customers / nullif(cohort_size, 0) AS churn_rate
FROM states GROUP BY snapshot_month
"""

CUSTOMERS_LAPSED = f"""
WITH months AS (
    SELECT customer_id, order_month, max(order_purchase_timestamp) AS last_order_at FROM ({PURCHASES}) GROUP BY 1, 2
)
SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS lapsed_month, last_order_at,
       lead(order_month) OVER (PARTITION BY customer_id ORDER BY order_month) AS returned_month
FROM months QUALIFY returned_month IS DISTINCT FROM lapsed_month AND order_month < max(order_month) OVER ()
"""

CHURN_BY_INACTIVITY_LIMIT = f"""
WITH days AS (SELECT DISTINCT customer_id, order_date FROM ({PURCHASES}) WHERE order_date <= '2025-07-01'),
pauses AS (
    SELECT this.order_date, later.order_date AS next_order
    FROM days this ASOF LEFT JOIN days later
      ON this.customer_id = later.customer_id AND this.order_date < later.order_date
),
limits AS (
    SELECT inactive_days,
           count(*) FILTER (next_order IS NULL AND order_date + inactive_days >= '2025-07-01') AS active,
           count(*) FILTER (next_order IS NULL AND order_date + inactive_days < '2025-07-01') AS inactive,
           count(*) FILTER (order_date + inactive_days < next_order) AS came_back
    FROM (SELECT *, unnest([30, 60, 90, 120, 180]) AS inactive_days FROM pauses) GROUP BY ALL
)
SELECT inactive_days, active AS active_customers, inactive AS inactive_customers, inactive + came_back AS lapses,
       came_back AS "returns", came_back / nullif(inactive + came_back, 0) AS return_rate
FROM limits
"""
