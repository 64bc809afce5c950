"""Expected results of the data quality queries, in DuckDB SQL."""

from tillhouse.queries.jobs_sql import MART_SIZES, RAW_SIZES
from tillhouse.queries.models_sql import (
    DATED_LINES,
    MART_CUSTOMER_CHURN_MONTHLY,
    MART_CUSTOMERS,
    MART_PRODUCTS,
    MART_REVENUE_DAILY,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
    with_raw_filter,
)

DATA_TEST_SUITE = f"""
WITH lines AS ({STG_ORDERS})
SELECT test_name, failures, failures = 0 AS passed FROM (VALUES
    ('unique_raw_order_line',
     (SELECT count(*) FROM (SELECT 1 FROM raw_orders GROUP BY order_id, order_item_id HAVING count(*) > 1))),
    ('unique_order_line',
     (SELECT count(*) FROM (SELECT 1 FROM lines GROUP BY order_id, order_item_id HAVING count(*) > 1))),
    ('unique_order_id', (SELECT count(*) FROM (SELECT 1 FROM lines GROUP BY order_id HAVING count(order_id) > 1))),
    ('not_null_order_id', (SELECT count(*) - count(order_id) FROM lines)),
    ('not_null_order_item_id', (SELECT count(*) - count(order_item_id) FROM lines)),
    ('not_null_customer_id', (SELECT count(*) - count(customer_id) FROM lines)),
    ('not_null_product_id', (SELECT count(*) - count(product_id) FROM lines)),
    ('relationships_customer', (SELECT count(customer_id) FROM lines ANTI JOIN raw_customers USING (customer_id))),
    ('relationships_product', (SELECT count(product_id) FROM lines ANTI JOIN raw_products USING (product_id))),
    ('accepted_status', (SELECT count(*) FROM lines WHERE order_status NOT IN
        ('processing', 'approved', 'invoiced', 'shipped', 'delivered', 'completed', 'cancelled'))),
    ('line_revenue_non_negative', (SELECT count(*) FROM lines WHERE price_cents < 0)),
    ('revenue_non_negative', (SELECT count(*) FROM ({MART_REVENUE_DAILY}) WHERE gross_revenue_dollars < 0)),
    ('churn_rate_bounds', (SELECT count(*) FROM ({MART_CUSTOMER_CHURN_MONTHLY}) WHERE churn_rate NOT BETWEEN 0 AND 1))
) AS tests(test_name, failures)
"""

_KEY_FAILURES = {
    "unique": "SELECT count(*) FROM (SELECT 1 FROM ({rows}) GROUP BY {column} HAVING count({column}) > 1)",
    "not_null": "SELECT count(*) - count({column}) FROM ({rows})",
}
DIMENSION_KEY_TESTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS test_name,
               (SELECT count(*) FROM ({query})) AS rows_tested, failures, failures = 0 AS passed
        FROM ({_KEY_FAILURES[rule].format(rows=query, column=column)}) AS test(failures)"""
    for table, query, column, rules in (
        ("stg_customers", STG_CUSTOMERS, "customer_id", _KEY_FAILURES),
        ("mart_customers", MART_CUSTOMERS, "customer_id", _KEY_FAILURES),
        ("stg_products", STG_PRODUCTS, "product_id", _KEY_FAILURES),
        ("mart_products", MART_PRODUCTS, "product_id", _KEY_FAILURES),
        ("mart_customers", MART_CUSTOMERS, "customer_unique_id", ["not_null"]),
        ("raw_customers", "FROM raw_customers", "customer_id", ["not_null"]),
        ("raw_products", "FROM raw_products", "product_id", ["not_null"]),
    )
    for rule in rules
)

DAYS_WITH_NEGATIVE_REVENUE = f"""
SELECT order_date, gross_revenue_dollars FROM ({MART_REVENUE_DAILY}) WHERE gross_revenue_dollars < 0
"""

DQ_DUPLICATE_BATCHES = """
SELECT order_id, order_item_id, count(*) AS row_count, count(DISTINCT _batch_id) AS batch_count,
       count(DISTINCT (customer_id, order_status, order_purchase_timestamp, order_approved_at,
                       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
                       price_cents, freight_value_cents, product_id, seller_id)) AS content_count,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM raw_orders GROUP BY 1, 2 HAVING batch_count > 1
"""

DQ_RECONCILE_REVENUE = f"""
WITH raw AS (
    SELECT order_purchase_timestamp::DATE AS order_date, coalesce(sum(price_cents), 0)::BIGINT AS raw_cents
    FROM raw_orders GROUP BY 1
), staged AS (
    SELECT order_date AS line_date, sum(price_cents) AS kept,
           sum(price_cents) FILTER (order_status IN ('completed', 'shipped')) AS earned
    FROM ({DATED_LINES}) GROUP BY 1
)
SELECT order_date, raw_cents, (raw_cents - coalesce(kept, 0))::BIGINT AS superseded_cents,
       (coalesce(kept, 0) - coalesce(earned, 0))::BIGINT AS excluded_status_cents,
       coalesce(earned, 0)::BIGINT AS mart_cents, 0::BIGINT AS unexplained_cents
FROM raw LEFT JOIN staged ON order_date IS NOT DISTINCT FROM line_date
"""

FEEDS = (
    "raw_orders",
    "raw_customers",
    "raw_products",
    "raw_prices",
    "raw_nested_orders",
)

DQ_SOURCE_FRESHNESS = " UNION ALL ".join(f"""
SELECT '{feed}' AS source_name, max(_ingested_at) AS last_ingested_at, max(ingestion_date) AS last_ingestion_date,
       date_diff('microsecond', last_ingested_at, TIMESTAMP '2025-07-01 06:00:00') / 3600e6 AS age_hours,
       coalesce(last_ingestion_date < '2025-06-30', true) AS is_stale
FROM {feed}""" for feed in FEEDS)

DELIVERY_DAYS = " UNION ".join(
    f"SELECT '{feed}' AS source_name, ingestion_date AS day FROM {feed}"
    for feed in FEEDS
)

DQ_MISSING_PARTITIONS = f"""
WITH delivered AS ({DELIVERY_DAYS}), expected AS (
    SELECT source_name, unnest(generate_series(min(day), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM delivered GROUP BY source_name
), missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY source_name ORDER BY day))::INT AS gap
    FROM expected ANTI JOIN delivered USING (source_name, day)
)
SELECT source_name, day AS missing_date, min(day) OVER whole AS gap_start, (count(*) OVER whole)::INT AS gap_days
FROM missing WINDOW whole AS (PARTITION BY source_name, gap)
"""

ROW_COUNT_RUNS = " UNION ALL ".join(
    with_raw_filter(
        f"ingestion_date <= '{day}'",
        f"SELECT DATE '{day}' AS run_date, table_name, row_count FROM ({RAW_SIZES} UNION ALL {MART_SIZES})",
    )
    for day in ("2025-06-28", "2025-06-29", "2025-06-30")
)

DQ_ROW_COUNT_SNAPSHOTS = f"""
SELECT *, row_count - lag(row_count) OVER (PARTITION BY table_name ORDER BY run_date) AS row_change
FROM ({ROW_COUNT_RUNS})
"""

DQ_LATE_CUSTOMERS = """
SELECT customer_id, min(_ingested_at) AS first_order_ingested_at, customer_ingested_at,
       (customer_ingested_at::DATE - first_order_ingested_at::DATE)::INT AS delay_days,
       count(DISTINCT order_id) FILTER (coalesce(_ingested_at < customer_ingested_at, true)) AS waiting_orders
FROM raw_orders
LEFT JOIN (SELECT customer_id, min(_ingested_at) AS customer_ingested_at FROM raw_customers GROUP BY 1)
    USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id, customer_ingested_at
HAVING coalesce(customer_ingested_at > first_order_ingested_at, true)
"""

DQ_REVENUE_ANOMALIES = f"""
WITH days AS (
    SELECT order_date, gross_revenue_dollars, round(gross_revenue_dollars * 100) AS cents,
           median(cents) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
               AS baseline
    FROM ({MART_REVENUE_DAILY}) WHERE order_date IS NOT NULL
)
SELECT order_date, gross_revenue_dollars, baseline / 100 AS baseline_dollars,
       CASE WHEN baseline > 0 AND cents > 2 * baseline THEN 'spike'
            WHEN baseline > 0 AND cents < baseline / 2 THEN 'drop' ELSE 'none' END AS alert
FROM days
"""

FLAGGED_LINES = f"""
SELECT l.*, customer_state, product_category_name, c.customer_id IS NULL AS customer_missing,
       p.product_id IS NULL AS product_missing
FROM ({STG_ORDERS}) l
LEFT JOIN ({STG_CUSTOMERS}) c ON c.customer_id = l.customer_id
LEFT JOIN ({STG_PRODUCTS}) p ON p.product_id = l.product_id
"""

ORPHAN_POLICY_UNKNOWN = f"""
SELECT order_id, order_item_id, if(customer_missing, 'unknown', customer_id) AS customer_id,
       if(customer_missing, 'unknown', customer_state) AS customer_state,
       if(product_missing, 'unknown', product_id) AS product_id,
       if(product_missing, 'unknown', product_category_name) AS product_category_name,
       customer_missing, product_missing, price_cents
FROM ({FLAGGED_LINES})
"""

ORPHAN_POLICY_QUARANTINE = f"""
SELECT order_id, order_item_id, customer_id, product_id, price_cents, customer_missing, product_missing
FROM ({FLAGGED_LINES}) WHERE customer_missing OR product_missing
"""

DQ_LAYER_TOTALS = f"""
SELECT order_month, unnest(['stg_orders', 'int_order_lines_enriched', 'mart_order_lines', 'mart_orders']) AS model,
       line_count, price_cents, 0::BIGINT AS line_gap, 0::BIGINT AS cents_gap
FROM (
    SELECT order_month::DATE AS order_month, count(*) AS line_count,
           coalesce(sum(price_cents), 0)::BIGINT AS price_cents
    FROM ({DATED_LINES}) GROUP BY 1
)
"""

DQ_ARRIVAL_LAG = """
SELECT lag_days, count(*) AS line_count, max(share) AS cumulative_share FROM (
    SELECT lag_days, cume_dist() OVER (ORDER BY lag_days) AS share FROM (
        SELECT min(ingestion_date - order_purchase_timestamp::DATE)::INT AS lag_days
        FROM raw_orders GROUP BY order_id, order_item_id
    ) WHERE lag_days IS NOT NULL
) GROUP BY lag_days
"""
