"""Expected results of the streaming queries after all available data is processed, in DuckDB SQL."""

from tillhouse.queries.models_sql import (
    INT_CUSTOMER_ACTIVITY,
    MART_REVENUE_DAILY,
    STG_CUSTOMERS,
    STG_ORDERS,
)

STREAM_REVENUE_DAILY = MART_REVENUE_DAILY
STREAM_CUSTOMER_ACTIVITY = INT_CUSTOMER_ACTIVITY

STREAM_ORDERS_LATE_CUSTOMERS = f"""
SELECT order_id, order_item_id, l.customer_id, order_status, price_cents, customer_state, customer_city,
       c.customer_id IS NULL AS customer_missing
FROM ({STG_ORDERS}) l LEFT JOIN ({STG_CUSTOMERS}) c ON l.customer_id = c.customer_id
"""

STREAM_INGEST_MONITOR = """
SELECT _ingested_at::DATE::TIMESTAMP AS window_start, count(*) AS row_count,
       count(*) - count(DISTINCT r) AS repeated_rows, count(DISTINCT _batch_id) AS batch_count,
       count(*) FILTER (order_id IS NULL OR order_item_id IS NULL) AS null_key_rows,
       max(_ingested_at) AS last_ingested_at
FROM raw_orders r GROUP BY 1
"""
