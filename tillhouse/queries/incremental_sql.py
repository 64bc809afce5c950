"""DuckDB reference SQL for the incremental queries, expressed as full recomputations."""

from tillhouse.queries import models_sql as m

BACKFILL = "ingestion_date < '2025-06-01'"

INCREMENTAL_APPEND = f"""
WITH initial AS ({m.with_raw_filter(BACKFILL, m.DATED_LINES)})
SELECT order_id, order_item_id, customer_id, order_status, order_date, price_cents, ingested_at, loaded_by
FROM (SELECT *, 'initial' AS loaded_by FROM initial
      UNION ALL
      SELECT *, 'increment' FROM ({m.DATED_LINES}) WHERE order_date > (SELECT max(order_date) FROM initial))
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY loaded_by = 'initial') = 1
"""

INCREMENTAL_MERGE = m.STG_ORDERS
INCREMENTAL_MART_ORDERS = m.KEYED_ORDERS
SCD2_CUSTOMERS = m.SCD2_CUSTOMERS

INCREMENTAL_REVENUE_DAILY = f"""
SELECT final.*, initial.gross_revenue_dollars AS initial_gross_dollars
FROM ({m.MART_REVENUE_DAILY}) final
LEFT JOIN ({m.with_raw_filter(BACKFILL, m.MART_REVENUE_DAILY)}) initial
    ON final.order_date IS NOT DISTINCT FROM initial.order_date
"""

INCREMENTAL_CUSTOMERS = f"""
WITH initial AS (
    SELECT customer_id, coalesce(DATE '2025-06-01' - last_order_at::DATE <= 90, false) AS was_active
    FROM ({m.with_raw_filter(BACKFILL, m.MART_CUSTOMERS)})
)
SELECT final.*, was_active
FROM ({m.MART_CUSTOMERS}) final LEFT JOIN initial ON final.customer_id IS NOT DISTINCT FROM initial.customer_id
"""
