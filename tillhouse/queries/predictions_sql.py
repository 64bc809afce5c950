"""Expected rows and actual outcomes that the prediction queries return with their predictions, in DuckDB SQL."""

from tillhouse.queries.models_sql import (
    DATED_LINES,
    MART_CUSTOMERS,
    MART_ORDER_LINES,
    PURCHASES,
)

SEGMENTED_CUSTOMERS = f"""
SELECT customer_id, days_since_last_order, total_orders, lifetime_revenue_dollars
FROM ({MART_CUSTOMERS}) WHERE last_order_at IS NOT NULL
"""

CHURN_OUTCOMES = f"""
SELECT customer_id, DATE '2025-04-01' - max(order_date) FILTER (order_date < '2025-04-01') AS days_since_last_order,
       NOT bool_or(order_date BETWEEN '2025-04-01' AND '2025-06-29') AS churned
FROM ({PURCHASES}) GROUP BY customer_id HAVING days_since_last_order <= 90
"""

VALUE_OUTCOMES = f"""
SELECT customer_id, coalesce(sum(price_cents) FILTER (order_date < '2025-04-01'), 0) / 100 AS past_dollars,
       coalesce(sum(price_cents) FILTER (order_date BETWEEN '2025-04-01' AND '2025-06-29'), 0) / 100 AS actual_dollars
FROM ({PURCHASES}) WHERE order_status IN ('completed', 'shipped')
GROUP BY customer_id HAVING min(order_date) < '2025-04-01'
"""

DELIVERY_OUTCOMES = f"""
SELECT order_id, order_item_id, order_estimated_delivery_date::DATE - order_date AS promised_days,
       order_delivered_customer_date > order_estimated_delivery_date AS is_late
FROM ({DATED_LINES}) WHERE order_date >= '2025-04-01' AND is_late IS NOT NULL
"""

CATEGORY_DAYS = f"""
SELECT product_category_name AS category, order_date, coalesce(sum(price_cents), 0) / 100 AS amount
FROM ({MART_ORDER_LINES}) WHERE order_status IN ('completed', 'shipped') GROUP BY 1, 2
"""

CATEGORY_REVENUE_OUTCOMES = f"""
WITH days AS ({CATEGORY_DAYS}), grid AS (
    SELECT category AS product_category_name, DATE '2025-04-01' + unnest(range(28))::INT AS forecast_date
    FROM (SELECT DISTINCT category FROM days WHERE order_date < '2025-04-01')
)
SELECT product_category_name, forecast_date, coalesce(amount, 0) AS actual_dollars
FROM grid LEFT JOIN days ON category IS NOT DISTINCT FROM product_category_name AND order_date = forecast_date
"""
