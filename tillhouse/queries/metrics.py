"""Revenue and churn metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.metrics import churn, revenue, sketches
from tillhouse.metrics.registry import GROSS_REVENUE, METRICS, MetricRequest, evaluate
from tillhouse.models.history import customer_observations
from tillhouse.models.lines import PURCHASED_AT
from tillhouse.models.staging import NESTED_ORDER_STAGING, PRICE_STAGING
from tillhouse.queries.inputs import (
    FIRST_DAY,
    LAST_DAY,
    SETTINGS,
    create_temp_warehouse,
    read_models,
    read_staged_order_lines,
)
from tillhouse.queries.models import daily_revenue, monthly_churn
from tillhouse.sources.tables import read_table

QUARTER_START = date(2025, 1, 1)
QUARTER_END = date(2025, 3, 31)
WEEKLY_FULFILLED_BY_CATEGORY = MetricRequest(
    grain="week",
    dimensions=("product_category_name",),
    filters={"order_status": ("shipped", "delivered")},
)


def metric_gross_revenue(
    spark: SparkSession,
    data_dir: str,
    start: date | None = QUARTER_START,
    end: date | None = QUARTER_END,
) -> DataFrame:
    """Return daily gross revenue for a date range."""
    return revenue.filter_daily_revenue(daily_revenue(spark, data_dir), start, end)


def metric_ad_hoc_request(
    spark: SparkSession,
    data_dir: str,
    metric: str = GROSS_REVENUE.name,
    request: MetricRequest = WEEKLY_FULFILLED_BY_CATEGORY,
) -> DataFrame:
    """Evaluate a registered metric with the requested grain, dimensions and filters."""
    return evaluate(
        METRICS[metric], read_models(spark, data_dir)[METRICS[metric].model], request
    )


def metric_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the registered gross revenue metric by day and product category."""
    df = metric_ad_hoc_request(
        spark, data_dir, request=MetricRequest(dimensions=("product_category_name",))
    )
    return df.toDF(
        "order_date", "product_category_name", "line_count", "gross_revenue_dollars"
    )


def metric_revenue_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, order counts and customer counts by day, week and month."""
    return revenue.revenue_by_grain(
        read_staged_order_lines(spark, data_dir, "price_cents")
    )


def aov_daily_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily average order value (AOV) alongside the average line price."""
    return revenue.average_order_value(
        read_staged_order_lines(spark, data_dir, "price_cents")
    )


def revenue_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue across definitions that include different order statuses."""
    return revenue.revenue_by_definition(
        read_staged_order_lines(spark, data_dir, "price_cents")
    )


def category_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue share and rank by month and customer state."""
    return revenue.category_mix(read_models(spark, data_dir)["mart_orders"])


def revenue_by_state_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by the customer's state of residence at the time of purchase."""
    observations = customer_observations(read_table(spark, data_dir, "raw_customers"))
    return revenue.by_state_at_purchase(
        read_staged_order_lines(spark, data_dir, "price_cents"), observations
    )


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for the flat and nested order feeds. The marts exclude the nested feed."""
    nested_orders = NESTED_ORDER_STAGING.stage(
        read_table(spark, data_dir, "raw_nested_orders")
    )
    prices = PRICE_STAGING.stage(read_table(spark, data_dir, "raw_prices"))
    return revenue.by_channel(
        read_staged_order_lines(spark, data_dir, "price_cents"), nested_orders, prices
    )


def revenue_restatement(
    spark: SparkSession, data_dir: str, closing: date = QUARTER_END
) -> DataFrame:
    """Compute how late-arriving and updated rows changed the daily revenue reported as of ``closing``."""
    return revenue.restatement(read_table(spark, data_dir, "raw_orders"), closing)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate distinct customers and orders over longer periods."""
    daily_sketches = sketches.daily_sketches(
        read_staged_order_lines(spark, data_dir, PURCHASED_AT)
    )
    return sketches.estimate_distinct_by_period(
        create_temp_warehouse(spark).store("metrics.daily_sketches", daily_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return sketches.order_value_quantiles(
        read_staged_order_lines(spark, data_dir, "price_cents")
    )


def metric_churn_rate(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 15)
) -> DataFrame:
    """Return the churn mart's rate for the month containing ``day``, its latest rate and its average rate."""
    return churn.rate_summary(monthly_churn(spark, data_dir), day)


def metric_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of active customers and of customers who placed an order."""
    return churn.daily_active_customers(
        read_staged_order_lines(spark, data_dir, PURCHASED_AT), FIRST_DAY, LAST_DAY
    )


def churn_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month churn: the share of each month's buyers with no order in the following month."""
    return churn.monthly_churn_history(
        read_staged_order_lines(spark, data_dir, PURCHASED_AT)
    )


def churn_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of inactivity-based churn."""
    return churn.month_end_snapshots(
        read_staged_order_lines(spark, data_dir, PURCHASED_AT), FIRST_DAY, LAST_DAY
    )


def customers_lapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapsed customers with the month of each lapse and the reactivation month, if any."""
    return churn.lapsed_customers(
        read_staged_order_lines(spark, data_dir, PURCHASED_AT)
    )


def churn_by_inactivity_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers, lapses and reactivations for several inactivity thresholds."""
    return churn.by_inactivity_limit(
        read_staged_order_lines(spark, data_dir, PURCHASED_AT), SETTINGS.as_of
    )
