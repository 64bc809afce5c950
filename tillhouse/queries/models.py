"""Queries for the staging, intermediate and mart models. Marts are materialized as tables and read back."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import intermediate, marts
from tillhouse.models.catalog import MODEL_BY_NAME, Models
from tillhouse.models.lines import PURCHASED_AT
from tillhouse.models.staging import NESTED_ORDER_STAGING, PRICE_STAGING
from tillhouse.plans.build import MART_SCHEMA
from tillhouse.plans.publish import publish_star
from tillhouse.queries.inputs import (
    SETTINGS,
    create_temp_warehouse,
    read_models,
    read_staged_order_lines,
)
from tillhouse.sources.tables import read_table


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order line, with a normalized status."""
    return read_models(spark, data_dir)["stg_orders"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product, with a normalized category."""
    return read_models(spark, data_dir)["stg_products"]


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer account, with normalized city and state."""
    return read_models(spark, data_dir)["stg_customers"]


def int_order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines enriched with product details, dollar amounts and an on-time flag."""
    return read_models(spark, data_dir)["int_order_lines_enriched"]


def int_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime order, revenue and delivery metrics per customer."""
    return intermediate.customer_orders(
        read_staged_order_lines(spark, data_dir, "freight_value_cents")
    )


def int_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last order and activity status."""
    return intermediate.customer_activity(
        read_staged_order_lines(spark, data_dir, PURCHASED_AT), SETTINGS
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily revenue mart without materializing it."""
    return marts.revenue_daily(
        read_staged_order_lines(spark, data_dir, "freight_value_cents")
    )


def customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer mart without materializing it."""
    return marts.customers(
        stg_customers(spark, data_dir), int_customer_orders(spark, data_dir), SETTINGS
    )


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly churn mart without materializing it."""
    return marts.churn_monthly(int_customer_activity(spark, data_dir))


def mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize order lines with customer location and product category."""
    return _materialize_model(spark, "mart_orders", read_models(spark, data_dir))


def mart_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize order lines with product, amounts, delivery flag, order date and order month."""
    return _materialize_model(spark, "mart_order_lines", read_models(spark, data_dir))


def mart_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each customer's profile, lifetime value and activity status."""
    return _materialize_table(spark, "mart_customers", customer_values(spark, data_dir))


def mart_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize revenue and order, item and customer counts per purchase date."""
    return _materialize_table(
        spark, "mart_revenue_daily", daily_revenue(spark, data_dir)
    )


def mart_customer_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly churn cohorts, grouping customers by the month after their last order."""
    return _materialize_table(
        spark, "mart_customer_churn_monthly", monthly_churn(spark, data_dir)
    )


def mart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the product dimension."""
    return _materialize_table(
        spark, "mart_products", marts.products(stg_products(spark, data_dir))
    )


def mart_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one row per order, with exact totals."""
    lines = read_staged_order_lines(spark, data_dir, "freight_value_cents")
    return _materialize_table(spark, "mart_order_headers", marts.order_headers(lines))


def explode_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode nested orders into line items valued at list prices."""
    orders = NESTED_ORDER_STAGING.stage(
        read_table(spark, data_dir, "raw_nested_orders")
    )
    return marts.priced_line_items(
        orders, PRICE_STAGING.stage(read_table(spark, data_dir, "raw_prices"))
    )


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return the order lines that satisfy all its constraints."""
    warehouse = create_temp_warehouse(spark)
    publish_star(read_models(spark, data_dir), warehouse)
    return warehouse.read("star.order_lines")


def _materialize_model(spark: SparkSession, name: str, models: Models) -> DataFrame:
    return create_temp_warehouse(spark).store(
        f"{MART_SCHEMA}.{name}", models[name], MODEL_BY_NAME[name].layout
    )


def _materialize_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    return create_temp_warehouse(spark).store(f"{MART_SCHEMA}.{name}", rows)
