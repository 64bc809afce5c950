"""Standard reports over the marts. Nulls sort last and ties are broken by name or ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import mean_dollars, sum_dollars
from tillhouse.metrics.revenue import filter_daily_revenue
from tillhouse.models.lines import total_cents
from tillhouse.operators.ranking import top_k


def get_earliest_revenue_days(revenue_mart: DataFrame, limit: int) -> DataFrame:
    """Return the earliest ``limit`` days of the revenue mart."""
    return top_k(
        filter_daily_revenue(revenue_mart), limit, F.asc_nulls_last("order_date")
    )


def get_latest_revenue_days(revenue_mart: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` days of the revenue mart, newest first."""
    return top_k(
        filter_daily_revenue(revenue_mart), limit, F.desc_nulls_last("order_date")
    )


def get_top_customers(customer_mart: DataFrame, limit: int) -> DataFrame:
    """Return the top customers by lifetime spend, including freight."""
    customer_metrics = customer_mart.select(
        "customer_id",
        "total_orders",
        "lifetime_total_dollars",
        "avg_order_value_dollars",
        "last_active_at",
    )
    return top_k(
        customer_metrics,
        limit,
        F.desc_nulls_last("lifetime_total_dollars"),
        F.asc_nulls_last("customer_id"),
    )


def compute_category_performance(line_mart: DataFrame) -> DataFrame:
    """Compute line count, revenue including freight and mean price per category, across all order statuses."""
    return line_mart.groupBy("product_category_name").agg(
        F.count("*").alias("total_order_lines"),
        sum_dollars(total_cents()).alias("total_revenue"),
        mean_dollars("price_cents").alias("avg_price"),
    )


def get_top_categories(line_mart: DataFrame, limit: int) -> DataFrame:
    """Return the top categories by revenue. A null category is reported as 'Unknown'."""
    label = F.coalesce("product_category_name", F.lit("Unknown"))
    category_metrics = compute_category_performance(line_mart).withColumn(
        "product_category_name", label
    )
    return top_k(
        category_metrics,
        limit,
        F.desc_nulls_last("total_revenue"),
        F.asc("product_category_name"),
    )


def get_recent_churn(churn_mart: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` months of the churn mart, newest first."""
    return top_k(churn_mart, limit, F.desc_nulls_last("cohort_month"))


def compute_churn_percentages(churn_mart: DataFrame) -> DataFrame:
    """Add the churn rate as a percentage rounded to two decimal places."""
    return churn_mart.withColumn(
        "churn_percentage", (F.col("churn_rate") * 100).cast("decimal(5,2)")
    )
