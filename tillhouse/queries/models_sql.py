"""Expected results of the model queries, in DuckDB SQL."""

STAGE_ORDERS_FROM = """
SELECT order_id, customer_id, lower(trim(r.order_status, ' ')) AS order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       price_cents, freight_value_cents, product_id, order_item_id, seller_id,
       _ingested_at AS ingested_at, _batch_id AS batch_id
FROM {raw} r
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY _ingested_at DESC, _batch_id DESC, customer_id DESC, r.order_status DESC, order_purchase_timestamp DESC,
             order_approved_at DESC, order_delivered_carrier_date DESC, order_delivered_customer_date DESC,
             order_estimated_delivery_date DESC, price_cents DESC, freight_value_cents DESC, product_id DESC,
             seller_id DESC) = 1
"""
STG_ORDERS = STAGE_ORDERS_FROM.format(raw="raw_orders")

STG_PRODUCTS = """
SELECT product_id, lower(trim(r.product_category_name, ' ')) AS product_category_name, product_name_length,
       product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm, _ingested_at AS ingested_at, _batch_id AS batch_id
FROM raw_products r
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY _ingested_at DESC, _batch_id DESC, r.product_category_name DESC, product_name_length DESC,
             product_description_length DESC, product_photos_qty DESC, product_weight_g DESC, product_length_cm DESC,
             product_height_cm DESC, product_width_cm DESC) = 1
"""

STAGE_CUSTOMERS_PER = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, lower(trim(r.customer_city, ' ')) AS customer_city,
       upper(trim(r.customer_state, ' ')) AS customer_state, _ingested_at AS ingested_at, _batch_id AS batch_id
FROM raw_customers r
QUALIFY row_number() OVER (
    PARTITION BY {key}
    ORDER BY _ingested_at DESC, _batch_id DESC, customer_unique_id DESC, customer_zip_code_prefix DESC,
             r.customer_city DESC, r.customer_state DESC) = 1
"""
STG_CUSTOMERS = STAGE_CUSTOMERS_PER.format(key="customer_id")

DATED_LINES = f"""
SELECT *, order_purchase_timestamp::DATE AS order_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
       price_cents / 100 AS price_dollars, freight_value_cents / 100 AS freight_value_dollars,
       coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false) AS delivered_on_time
FROM ({STG_ORDERS})
"""
REVENUE_LINES = (
    f"SELECT * FROM ({DATED_LINES}) WHERE order_status IN ('completed', 'shipped')"
)
PURCHASES = f"SELECT * FROM ({DATED_LINES}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"

MART_ORDER_LINES = f"""
SELECT order_id, order_item_id, customer_id, p.product_id, product_category_name, seller_id, order_status,
       order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date, price_cents,
       freight_value_cents, price_dollars, freight_value_dollars,
       price_dollars + freight_value_dollars AS total_line_dollars, product_weight_g, delivered_on_time, order_date,
       order_month::TIMESTAMP AS order_month
FROM ({DATED_LINES}) l LEFT JOIN ({STG_PRODUCTS}) p ON l.product_id = p.product_id
"""

INT_ORDER_LINES_ENRICHED = f"""
SELECT order_id, order_item_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, seller_id, price_cents, freight_value_cents, price_dollars,
       freight_value_dollars, total_line_dollars, product_id, product_category_name, product_weight_g,
       delivered_on_time
FROM ({MART_ORDER_LINES})
"""

INT_CUSTOMER_ORDERS = f"""
SELECT customer_id, count(DISTINCT order_id) AS total_orders, count(order_item_id) AS total_items,
       sum(price_cents) / 100 AS lifetime_revenue_dollars, sum(freight_value_cents) / 100 AS lifetime_freight_dollars,
       sum(price_cents + freight_value_cents) / 100 AS lifetime_total_dollars,
       avg(price_cents) / 100 AS avg_order_value_dollars,
       min(order_purchase_timestamp) AS first_order_at, max(order_purchase_timestamp) AS last_order_at,
       (max(order_date) - min(order_date))::INT AS customer_tenure_days,
       count(*) FILTER (order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (delivered_on_time) AS on_time_deliveries
FROM ({DATED_LINES}) GROUP BY customer_id
"""

INT_CUSTOMER_ACTIVITY = f"""
SELECT customer_id, max(order_purchase_timestamp) AS last_order_at,
       (DATE '2025-07-01' - max(order_date))::INT AS days_since_last_order,
       coalesce(DATE '2025-07-01' - max(order_date) <= 90, false) AS is_active,
       max(order_month)::TIMESTAMP AS last_active_month
FROM ({DATED_LINES}) GROUP BY customer_id
"""

KEYED_ORDERS = f"""
SELECT order_id, order_item_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, customer_state,
       customer_city, product_category_name, price_dollars, freight_value_dollars,
       price_dollars + freight_value_dollars AS total_order_dollars, delivered_on_time, order_date,
       order_month::TIMESTAMP AS order_month
FROM ({DATED_LINES}) LEFT JOIN ({STG_CUSTOMERS}) USING (customer_id) LEFT JOIN ({STG_PRODUCTS}) USING (product_id)
"""
MART_ORDERS = f"SELECT * EXCLUDE (order_item_id) FROM ({KEYED_ORDERS})"

MART_CUSTOMERS = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       coalesce(total_orders, 0) AS total_orders, coalesce(total_items, 0) AS total_items,
       coalesce(lifetime_revenue_dollars, 0) AS lifetime_revenue_dollars,
       coalesce(lifetime_total_dollars, 0) AS lifetime_total_dollars,
       coalesce(avg_order_value_dollars, 0) AS avg_order_value_dollars, first_order_at, o.last_order_at,
       coalesce(customer_tenure_days, 0) AS customer_tenure_days, coalesce(delivered_orders, 0) AS delivered_orders,
       coalesce(cancelled_orders, 0) AS cancelled_orders, a.last_order_at AS last_active_at, days_since_last_order,
       coalesce(is_active, false) AS is_active
FROM ({STG_CUSTOMERS})
LEFT JOIN ({INT_CUSTOMER_ORDERS}) o USING (customer_id)
LEFT JOIN ({INT_CUSTOMER_ACTIVITY}) a USING (customer_id)
"""

MART_REVENUE_DAILY = f"""
SELECT order_date, count(DISTINCT order_id) AS total_orders, count(order_item_id) AS total_items,
       sum(price_cents) / 100 AS gross_revenue_dollars, sum(freight_value_cents) / 100 AS total_freight_dollars,
       sum(price_cents + freight_value_cents) / 100 AS total_revenue_with_freight_dollars,
       avg(price_cents) / 100 AS avg_order_value_dollars, count(DISTINCT customer_id) AS unique_customers
FROM ({REVENUE_LINES}) GROUP BY order_date
"""

MART_CUSTOMER_CHURN_MONTHLY = f"""
WITH activity AS ({INT_CUSTOMER_ACTIVITY})
SELECT a.last_active_month + INTERVAL 1 MONTH AS cohort_month, count(a.customer_id) AS active_customers_prior,
       count(a.customer_id) FILTER (a.last_active_month IS NOT NULL AND b.customer_id IS NULL) AS churned_customers,
       coalesce(churned_customers / nullif(active_customers_prior, 0), 0) AS churn_rate
FROM activity a
LEFT JOIN activity b ON a.customer_id = b.customer_id AND b.last_active_month = a.last_active_month + INTERVAL 1 MONTH
GROUP BY 1
"""

MART_PRODUCTS = f"SELECT * EXCLUDE (ingested_at, batch_id) FROM ({STG_PRODUCTS})"

MART_ORDER_HEADERS = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date, count(*) OVER whole AS line_count,
       (sum(price_cents) OVER whole * 0.01)::DECIMAL(18, 2) AS order_total,
       (sum(freight_value_cents) OVER whole * 0.01)::DECIMAL(18, 2) AS freight_total
FROM ({STG_ORDERS}) WHERE order_id IS NOT NULL
WINDOW whole AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_item_id NULLS LAST) = 1
"""

STG_NESTED_ORDERS = """
SELECT * REPLACE (lower(trim(status, ' ')) AS status) FROM (
    SELECT * FROM raw_nested_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingested_at DESC, _batch_id DESC, customer_id DESC, order_date DESC, status DESC,
                 [(item IS NOT NULL, item.product_id IS NOT NULL, item.product_id, item.quantity IS NOT NULL,
                   item.quantity) FOR item IN line_items] DESC) = 1
)
"""

EXPLODE_LINE_ITEMS = f"""
WITH latest_orders AS ({STG_NESTED_ORDERS}), prices AS (
    SELECT * FROM raw_prices
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at DESC, _batch_id DESC, unit_price DESC) = 1
), items AS (
    SELECT order_id, generate_subscripts(line_items, 1)::INT AS line_no, customer_id, order_date,
           unnest(line_items) AS item
    FROM latest_orders
)
SELECT order_id, line_no, customer_id, order_date, item.product_id, item.quantity, unit_price,
       (item.quantity * unit_price::DECIMAL(21, 2))::DECIMAL(21, 2) AS line_revenue
FROM items LEFT JOIN prices ON prices.product_id = item.product_id
"""

PUBLISH_STAR_SCHEMA = f"""
SELECT order_id, order_item_id, product_id, seller_id, (price_cents * 0.01)::DECIMAL(10, 2) AS price,
       (freight_value_cents * 0.01)::DECIMAL(10, 2) AS freight_value
FROM ({STG_ORDERS})
WHERE order_item_id IS NOT NULL
  AND product_id IN (SELECT product_id FROM raw_products)
  AND order_id IN (
      SELECT order_id FROM ({MART_ORDER_HEADERS}) JOIN ({STG_CUSTOMERS}) USING (customer_id)
      WHERE customer_unique_id IS NOT NULL)
  AND abs(coalesce(price_cents, 0)) < 10000000000 AND abs(coalesce(freight_value_cents, 0)) < 10000000000
"""

SCD2_CUSTOMERS = f"""
WITH changes AS (
    SELECT *, (customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) AS state
    FROM ({STAGE_CUSTOMERS_PER.format(key="customer_id, _ingested_at")}) WHERE customer_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY ingested_at)
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       (row_number() OVER history)::INT AS version_no, ingested_at AS valid_from,
       lead(ingested_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY customer_id ORDER BY ingested_at)
"""


def with_raw_filter(condition: str, query: str) -> str:
    """Wrap ``query`` in CTEs that filter the three raw tables by ``condition``."""
    tables = ("raw_orders", "raw_customers", "raw_products")
    ctes = ", ".join(
        f"{table} AS (SELECT * FROM main.{table} WHERE {condition})" for table in tables
    )
    return f"SELECT * FROM (WITH {ctes} SELECT * FROM ({query}))"
