"""Intermediate models: enriched order lines and per-customer aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_true
from tillhouse.functions.dates import days_between, start_of_day, month_start
from tillhouse.functions.money import cents_to_dollars, mean_dollars, sum_dollars
from tillhouse.models.lines import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    delivered_on_time,
    total_cents,
)
from tillhouse.operators.joins import Lookup, lookup
from tillhouse.settings import ModelSettings


def line_dollars(total_alias: str) -> list[Column]:
    """Return an order line's price, freight and total columns in dollars."""
    price = cents_to_dollars("price_cents")
    freight = cents_to_dollars("freight_value_cents")
    return [
        price.alias("price_dollars"),
        freight.alias("freight_value_dollars"),
        (price + freight).alias(total_alias),
    ]


def enriched_lines(
    lines: DataFrame, products: DataFrame, lookup: Lookup = lookup
) -> DataFrame:
    """Enrich each order line with product details, dollar amounts and an on-time delivery flag.

    ``product_id`` comes from the product dimension, so it is null for unmatched lines.
    """
    product_details = products.select(
        "product_id",
        F.col("product_id").alias("known_product_id"),
        "product_category_name",
        "product_weight_g",
    )
    return lookup(lines, product_details, "product_id").select(
        "order_id",
        "order_item_id",
        "customer_id",
        "order_status",
        PURCHASED_AT,
        DELIVERED_AT,
        PROMISED_AT,
        "seller_id",
        "price_cents",
        "freight_value_cents",
        *line_dollars("total_line_dollars"),
        F.col("known_product_id").alias("product_id"),
        "product_category_name",
        "product_weight_g",
        delivered_on_time(),
    )


def customer_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lifetime metrics per customer over order lines of all statuses.

    The average and the three status counts are computed over lines, not whole orders.
    """
    status = F.col("order_status")
    return lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("total_items"),
        sum_dollars("price_cents").alias("lifetime_revenue_dollars"),
        sum_dollars("freight_value_cents").alias("lifetime_freight_dollars"),
        sum_dollars(total_cents()).alias("lifetime_total_dollars"),
        mean_dollars("price_cents").alias("avg_order_value_dollars"),
        F.min(PURCHASED_AT).alias("first_order_at"),
        F.max(PURCHASED_AT).alias("last_order_at"),
        days_between(F.min(PURCHASED_AT), F.max(PURCHASED_AT)).alias(
            "customer_tenure_days"
        ),
        F.count_if(status == "delivered").alias("delivered_orders"),
        F.count_if(status == "cancelled").alias("cancelled_orders"),
        F.count_if(delivered_on_time()).alias("on_time_deliveries"),
    )


def customer_activity(lines: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return each customer's last order timestamp and whether it is within the inactivity threshold."""
    last_orders = lines.groupBy("customer_id").agg(
        F.max(PURCHASED_AT).alias("last_order_at")
    )
    return with_recency(last_orders, settings).withColumn(
        "last_active_month", start_of_day(month_start("last_order_at"))
    )


def with_recency(customers: DataFrame, settings: ModelSettings) -> DataFrame:
    """Derive ``days_since_last_order`` and ``is_active`` from ``last_order_at``, relative to ``settings.as_of``."""
    recency_days = days_between("last_order_at", F.lit(settings.as_of))
    return customers.withColumns(
        {
            "days_since_last_order": recency_days,
            "is_active": is_true(recency_days <= settings.inactive_days),
        }
    )
