"""Reports and customer, seller and category analyses."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, delivery, reports
from tillhouse.models.lines import PURCHASED_AT
from tillhouse.queries.inputs import read_models, read_staged_order_lines
from tillhouse.queries.models import (
    customer_values,
    daily_revenue,
    monthly_churn,
    stg_orders,
)
from tillhouse.sources.tables import read_table


def report_recent_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent days of revenue."""
    return reports.get_latest_revenue_days(daily_revenue(spark, data_dir), 10)


def report_top10_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest lifetime value."""
    return reports.get_top_customers(customer_values(spark, data_dir), 10)


def report_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, revenue and mean price of each product category."""
    return reports.compute_category_performance(
        read_models(spark, data_dir)["mart_order_lines"]
    )


def report_churn_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn mart with the churn rate as a percentage."""
    return reports.compute_churn_percentages(monthly_churn(spark, data_dir))


def cohort_retention_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative customer value for cohorts defined by first order month."""
    return customers.compute_cohort_value(
        read_staged_order_lines(spark, data_dir, "price_cents")
    )


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count and statistics on the days between orders."""
    return customers.compute_order_intervals(
        read_staged_order_lines(spark, data_dir, PURCHASED_AT)
    )


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer accounts into identity groups, with each group's order count and revenue."""
    groups = customers.resolve_identities(read_table(spark, data_dir, "raw_customers"))
    return customers.with_identity_group_totals(
        groups, read_staged_order_lines(spark, data_dir, "price_cents")
    )


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's on-time rate and average delivery time."""
    return delivery.compute_seller_performance(stg_orders(spark, data_dir))
