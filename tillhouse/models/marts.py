"""Data marts that serve reports and metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import hash_prefixed_key
from tillhouse.functions.dates import start_of_day
from tillhouse.functions.money import (
    cents_to_decimal_dollars,
    mean_dollars,
    sum_dollars,
)
from tillhouse.models.intermediate import line_dollars, with_recency
from tillhouse.models.lines import (
    MILESTONE_COLUMNS,
    delivered_on_time,
    order_date,
    order_month,
    filter_revenue_lines,
    total_cents,
)
from tillhouse.operators.joins import Lookup, lookup
from tillhouse.settings import REVENUE_STATUSES, ModelSettings
from tillhouse.sources.schemas import CUSTOMERS, PRODUCTS
from tillhouse.sources.warehouse import TableLayout

# Partitioning by month enables partition pruning, and sorting by date lets date filters skip row groups.
BY_ORDER_MONTH = TableLayout(partition_by=("order_month",), sort_by=("order_date",))


def keyed_orders(
    lines: DataFrame, customers: DataFrame, products: DataFrame, lookup: Lookup = lookup
) -> DataFrame:
    """Build the orders mart including ``order_item_id``, which line-level updates require."""
    with_location = lookup(
        lines,
        customers.select("customer_id", "customer_state", "customer_city"),
        "customer_id",
    )
    return lookup(
        with_location,
        products.select("product_id", "product_category_name"),
        "product_id",
    ).select(
        "order_id",
        "order_item_id",
        "customer_id",
        "order_status",
        *MILESTONE_COLUMNS,
        "customer_state",
        "customer_city",
        "product_category_name",
        *line_dollars("total_order_dollars"),
        delivered_on_time(),
        order_date(),
        start_of_day(order_month()).alias("order_month"),
    )


def orders(
    lines: DataFrame, customers: DataFrame, products: DataFrame, lookup: Lookup = lookup
) -> DataFrame:
    """Return one row per order line, enriched with customer location and product category.

    See ``order_headers`` for one row per order.
    """
    return keyed_orders(lines, customers, products, lookup).drop("order_item_id")


def order_lines(enriched: DataFrame) -> DataFrame:
    """Add the order date and month to the enriched order lines, placing the identifier columns first."""
    id_columns = [
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "product_category_name",
        "seller_id",
    ]
    fact_columns = [name for name in enriched.columns if name not in id_columns]
    return enriched.select(
        *id_columns,
        *fact_columns,
        order_date(),
        start_of_day(order_month()).alias("order_month"),
    )


def customers(
    profiles: DataFrame, customer_orders: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Return each customer's profile, lifetime value and activity, with zeros for customers without orders.

    Activity is derived from the last order timestamp, so the order lines are aggregated and joined only once.
    """
    joined = profiles.join(customer_orders, "customer_id", "left").select(
        *CUSTOMERS.columns,
        "total_orders",
        "total_items",
        "lifetime_revenue_dollars",
        "lifetime_total_dollars",
        "avg_order_value_dollars",
        "first_order_at",
        "last_order_at",
        "customer_tenure_days",
        "delivered_orders",
        "cancelled_orders",
        F.col("last_order_at").alias("last_active_at"),
    )
    return with_recency(joined.fillna(0), settings)


def revenue_daily(
    lines: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES
) -> DataFrame:
    """Aggregate revenue by order date. ``avg_order_value_dollars`` is the mean price per order line."""
    return (
        filter_revenue_lines(lines, statuses)
        .groupBy(order_date())
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count("order_item_id").alias("total_items"),
            sum_dollars("price_cents").alias("gross_revenue_dollars"),
            sum_dollars("freight_value_cents").alias("total_freight_dollars"),
            sum_dollars(total_cents()).alias("total_revenue_with_freight_dollars"),
            mean_dollars("price_cents").alias("avg_order_value_dollars"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def churn_monthly(activity: DataFrame) -> DataFrame:
    """Count customers by churn cohort, defined as the month after their last order.

    By this definition every customer in a non-null cohort has churned, so the rate is always 1
    or 0. This mart shows when customers were last active; use ``metrics.churn.monthly_churn_history``
    for the month-over-month churn rate.
    """
    cohort_month = (F.col("last_active_month") + F.expr("interval 1 month")).alias(
        "cohort_month"
    )
    cohorts = activity.groupBy(cohort_month).agg(
        F.count("customer_id").alias("active_customers_prior"),
        F.count_if(F.isnotnull("customer_id") & F.isnotnull("last_active_month")).alias(
            "churned_customers"
        ),
    )
    churn_rate = F.coalesce(
        F.try_divide("churned_customers", "active_customers_prior"), F.lit(0.0)
    )
    return cohorts.withColumn("churn_rate", churn_rate)


def products(staged_products: DataFrame) -> DataFrame:
    """Return the product dimension without batch metadata."""
    return staged_products.select(*PRODUCTS.columns)


def order_headers(lines: DataFrame) -> DataFrame:
    """Return one row per order with exact decimal totals.

    Header fields can differ between an order's lines, so they are taken from the most recently
    ingested line, with ties broken by the lowest ``order_item_id``.
    """
    precedence = F.struct("ingested_at", -F.col("order_item_id").cast("int"))
    totals = (
        lines.where(F.isnotnull("order_id"))
        .groupBy(*hash_prefixed_key("order_id"))
        .agg(
            F.max_by(
                F.struct("customer_id", "order_status", *MILESTONE_COLUMNS), precedence
            ).alias("header"),
            F.count("*").alias("line_count"),
            cents_to_decimal_dollars(F.sum("price_cents")).alias("order_total"),
            cents_to_decimal_dollars(F.sum("freight_value_cents")).alias(
                "freight_total"
            ),
        )
    )
    return totals.select(
        "order_id", "header.*", "line_count", "order_total", "freight_total"
    )


def priced_line_items(nested_orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Explode each staged order's ``line_items`` and compute line revenue at the product's list price."""
    items = nested_orders.select(
        "order_id", "customer_id", "order_date", F.posexplode("line_items")
    ).select(
        "order_id",
        (F.col("pos") + 1).alias("line_no"),
        "customer_id",
        "order_date",
        "col.product_id",
        "col.quantity",
    )
    revenue = (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)")
    priced_items = lookup(
        items, prices.select("product_id", "unit_price"), "product_id"
    )
    return priced_items.select(
        *items.columns, "unit_price", revenue.alias("line_revenue")
    )
