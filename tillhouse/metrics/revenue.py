"""Revenue by period, location and category, and under alternative revenue definitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import explode_periods, in_date_range
from tillhouse.functions.money import (
    cents_to_dollars,
    mean_dollars,
    sum_dollars,
    sum_or_zero,
    dollars_to_cents,
)
from tillhouse.models.lines import (
    PURCHASED_AT,
    has_status,
    order_date,
    order_month,
    filter_revenue_lines,
)
from tillhouse.models.marts import priced_line_items
from tillhouse.models.staging import ORDER_STAGING
from tillhouse.operators.timeline import join_as_of
from tillhouse.settings import BOOKED_STATUSES, REVENUE_STATUSES


def filter_daily_revenue(
    daily_mart: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter the daily revenue mart to an inclusive date range. Both bounds are optional."""
    return daily_mart.where(in_date_range("order_date", start, end)).select(
        "order_date", "total_orders", "gross_revenue_dollars", "avg_order_value_dollars"
    )


def revenue_by_grain(
    lines: DataFrame,
    statuses: Sequence[str] = REVENUE_STATUSES,
    grains: tuple[str, ...] = ("day", "week", "month"),
) -> DataFrame:
    """Aggregate revenue, orders and customers per period.

    Distinct counts are not additive, so each grain is computed from the order lines.
    """
    return (
        filter_revenue_lines(lines, statuses)
        .where(F.isnotnull(PURCHASED_AT))
        .select("*", explode_periods(PURCHASED_AT, grains))
        .groupBy("grain", "period_start")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            sum_dollars("price_cents").alias("gross_revenue_dollars"),
        )
    )


def average_order_value(
    lines: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES
) -> DataFrame:
    """Compute daily average order value, alongside the mean line price reported by the daily mart."""
    daily_totals = (
        filter_revenue_lines(lines, statuses)
        .groupBy(order_date())
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            sum_dollars("price_cents").alias("gross_revenue_dollars"),
            mean_dollars("price_cents").alias("avg_line_price_dollars"),
        )
    )
    return daily_totals.withColumn(
        "aov_dollars", F.try_divide("gross_revenue_dollars", "total_orders")
    )


def revenue_by_definition(
    lines: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES
) -> DataFrame:
    """Compute monthly revenue under each status filter, to quantify how much the definitions differ."""
    definitions = {
        "mart_dollars": has_status(statuses),
        "registry_dollars": has_status(BOOKED_STATUSES),
        "not_cancelled_dollars": F.col("order_status") != "cancelled",
        "all_dollars": F.lit(True),
    }
    amounts = [
        cents_to_dollars(sum_or_zero("price_cents", cond)).alias(name)
        for name, cond in definitions.items()
    ]
    return lines.groupBy(order_month()).agg(*amounts)


def category_mix(
    order_mart: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES
) -> DataFrame:
    """Compute each category's revenue share and rank within each month and customer state."""
    category_totals = (
        filter_revenue_lines(order_mart, statuses)
        .groupBy("order_month", "customer_state", "product_category_name")
        .agg(sum_or_zero(dollars_to_cents("price_dollars")).alias("cents"))
    )
    month_state_window = Window.partitionBy("order_month", "customer_state")
    return category_totals.withColumns(
        {
            "revenue_dollars": cents_to_dollars("cents"),
            "revenue_share": F.try_divide(
                "cents", F.sum("cents").over(month_state_window)
            ),
            "revenue_rank": F.rank().over(month_state_window.orderBy(F.desc("cents"))),
        }
    ).drop("cents")


def by_state_at_purchase(
    lines: DataFrame,
    observations: DataFrame,
    statuses: Sequence[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Aggregate monthly revenue by customer state at purchase time, so address changes don't alter history.

    An as-of join to ``customer_observations`` gives the same state as the SCD Type 2 version valid
    at purchase time, so there is no need to build the version history.
    """
    states = observations.withColumnRenamed("ingested_at", "valid_from")
    purchases = (
        filter_revenue_lines(lines, statuses)
        .where(F.isnotnull(PURCHASED_AT))
        .groupBy("customer_id", PURCHASED_AT)
        .agg(F.count("*").alias("lines"), F.sum("price_cents").alias("cents"))
    )
    return (
        join_as_of(purchases, states, "customer_id", PURCHASED_AT, ["customer_state"])
        .groupBy(order_month(), "customer_state")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_dollars("cents").alias("gross_revenue_dollars"),
        )
    )


def by_channel(
    lines: DataFrame,
    nested_orders: DataFrame,
    prices: DataFrame,
    statuses: Sequence[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Aggregate daily revenue for both order feeds. The marts contain only the 'flat' feed.

    Orders in the 'nested' feed have no prices and are valued at list price. ``unpriced_items``
    counts the items that contribute no revenue because their price or quantity is missing.
    """
    sales = filter_revenue_lines(lines, statuses)
    flat = sales.select(
        order_date(), F.lit("flat").alias("channel"), "order_id", "price_cents"
    )
    items = priced_line_items(
        nested_orders.where(F.col("status").isin(*statuses)), prices
    )
    nested = items.select(
        "order_date", F.lit("nested"), "order_id", F.col("line_revenue") * 100
    )
    return (
        flat.union(nested)
        .groupBy("order_date", "channel")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count("*").alias("total_items"),
            F.count_if(F.isnull("price_cents")).alias("unpriced_items"),
            sum_dollars("price_cents").alias("gross_revenue_dollars"),
        )
    )


def restatement(
    raw_orders: DataFrame, close_date: date, statuses: Sequence[str] = REVENUE_STATUSES
) -> DataFrame:
    """Compare daily revenue as known on ``close_date`` with its current value.

    The difference is split into late-arriving lines and revised lines.
    """
    versions = ORDER_STAGING.through("price_cents").then_and_now(
        raw_orders, F.col("ingestion_date") <= close_date
    )
    daily_totals = (
        filter_revenue_lines(versions, statuses)
        .where(in_date_range(PURCHASED_AT, None, close_date))
        .groupBy(order_date())
        .agg(
            sum_or_zero("price_cents", ~F.col("current")).alias("reported_cents"),
            sum_or_zero("price_cents", F.col("current")).alias("current_cents"),
            sum_or_zero("price_cents", F.col("late")).alias("late_cents"),
        )
    )
    revised = F.col("current_cents") - F.col("reported_cents") - F.col("late_cents")
    return daily_totals.withColumn("revised_cents", revised)
