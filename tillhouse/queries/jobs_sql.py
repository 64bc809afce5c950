"""DuckDB reference SQL for the expected results of the build and report jobs."""

from tillhouse.queries import models_sql as m

VIEWS = {
    "stg_orders": m.STG_ORDERS,
    "stg_products": m.STG_PRODUCTS,
    "stg_customers": m.STG_CUSTOMERS,
    "int_order_lines_enriched": m.INT_ORDER_LINES_ENRICHED,
    "int_customer_orders": m.INT_CUSTOMER_ORDERS,
    "int_customer_activity": m.INT_CUSTOMER_ACTIVITY,
}
MARTS_AND_AMOUNTS = {
    "mart_orders": (m.MART_ORDERS, "total_order_dollars"),
    "mart_order_lines": (m.MART_ORDER_LINES, "total_line_dollars"),
    "mart_customers": (m.MART_CUSTOMERS, "lifetime_total_dollars"),
    "mart_revenue_daily": (m.MART_REVENUE_DAILY, "gross_revenue_dollars"),
    "mart_customer_churn_monthly": (m.MART_CUSTOMER_CHURN_MONTHLY, "NULL"),
}

RAW_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, NULL::DOUBLE AS dollars FROM {name}"
    for name in ("raw_orders", "raw_customers", "raw_products")
)
VIEW_SIZES = " UNION ALL ".join(
    f"SELECT '{name}', count(*), NULL FROM ({sql})" for name, sql in VIEWS.items()
)
MART_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"sum({amount_expr}::DECIMAL(30, 2))::DOUBLE AS dollars FROM ({sql})"
    for name, (sql, amount_expr) in MARTS_AND_AMOUNTS.items()
)

BUILD_MARTS = f"""
SELECT table_name AS model, if(starts_with(model, 'mart_'), 'table', 'view') AS materialized, row_count, dollars,
       if(model = 'mart_revenue_daily',
          (SELECT count(*) FROM ({m.MART_REVENUE_DAILY}) WHERE gross_revenue_dollars < 0), 0) AS failed_test_rows
FROM ({MART_SIZES} UNION ALL {VIEW_SIZES})
"""

BUILD_SELECTED_MODELS = f"""
SELECT table_name AS model, rebuilt, row_count, dollars
FROM (SELECT *, true AS rebuilt FROM ({MART_SIZES})
      UNION ALL SELECT *, false FROM ({m.with_raw_filter("ingestion_date < '2025-06-01'", MART_SIZES)}))
WHERE rebuilt = (table_name IN ('mart_orders', 'mart_customers'))
"""

ANALYTICS_REPORT = f"""
WITH raw_sizes AS ({RAW_SIZES}), first_days AS (
    SELECT row_number() OVER (ORDER BY order_date) AS n, * FROM ({m.MART_REVENUE_DAILY}) QUALIFY n <= 5
), categories AS (
    SELECT coalesce(product_category_name, 'Unknown') AS label, count(*) AS lines,
           sum(price_cents + freight_value_cents) / 100 AS amount
    FROM ({m.MART_ORDER_LINES}) GROUP BY product_category_name
), report(section, place, label, quantity, amount) AS (
    SELECT 'raw_counts', row_number() OVER (ORDER BY table_name), table_name[5:], row_count, dollars FROM raw_sizes
    UNION ALL SELECT 'raw_total', 1, 'total', sum(row_count), NULL FROM raw_sizes
    UNION ALL SELECT 'mart_counts', row_number() OVER (ORDER BY table_name), table_name, row_count, NULL
              FROM ({MART_SIZES})
    UNION ALL SELECT 'first_days', n, order_date::VARCHAR, total_orders, gross_revenue_dollars FROM first_days
    UNION ALL SELECT 'first_days_total', 1, 'total', NULL,
                     coalesce(sum(gross_revenue_dollars::DECIMAL(30, 2)), 0)::DOUBLE FROM first_days
    UNION ALL SELECT 'top_customers', row_number() OVER (ORDER BY lifetime_total_dollars DESC, customer_id) AS n,
                     customer_id, total_orders, lifetime_total_dollars FROM ({m.MART_CUSTOMERS}) QUALIFY n <= 5
    UNION ALL SELECT 'top_categories', row_number() OVER (ORDER BY amount DESC, label) AS n, label, lines, amount
              FROM categories QUALIFY n <= 3
    UNION ALL SELECT 'recent_churn', row_number() OVER (ORDER BY cohort_month DESC) AS n, cohort_month::DATE::VARCHAR,
                     NULL, churn_rate * 100 FROM ({m.MART_CUSTOMER_CHURN_MONTHLY}) QUALIFY n <= 3
)
SELECT section, place::INT AS place, label, quantity::BIGINT AS quantity, amount FROM report
"""
