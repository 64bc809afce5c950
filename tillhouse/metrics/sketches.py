"""Approximate distinct counts and quantiles from bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import explode_periods
from tillhouse.models.lines import (
    PURCHASED_AT,
    order_date,
    order_month,
    filter_revenue_lines,
)
from tillhouse.settings import REVENUE_STATUSES

# 2^14 HyperLogLog buckets take at most 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def daily_sketches(
    lines: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES
) -> DataFrame:
    """Aggregate revenue lines by purchase date into a line count and customer and order sketches."""
    return (
        filter_revenue_lines(lines, statuses)
        .where(F.isnotnull(PURCHASED_AT))
        .groupBy(order_date())
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch("customer_id").alias("customers"),
            distinct_sketch("order_id").alias("orders"),
        )
    )


def estimate_distinct_by_period(
    sketches: DataFrame, grains: tuple[str, ...] = ("day", "week", "month", "year")
) -> DataFrame:
    """Estimate distinct customers and orders per period by merging the daily sketches."""
    return (
        sketches.select("*", explode_periods("order_date", grains))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def order_value_quantiles(
    lines: DataFrame,
    statuses: Sequence[str] = REVENUE_STATUSES,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Compute the monthly count of revenue orders and approximate percentiles of their value in cents."""
    orders = (
        filter_revenue_lines(lines, statuses)
        .dropna(subset=["order_id", PURCHASED_AT, "price_cents"])
        .groupBy(order_month(), "order_id")
        .agg(F.sum("price_cents").alias("cents"))
    )
    quantiles = F.percentile_approx(
        "cents", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return orders.groupBy("order_month").agg(
        F.count("*").alias("order_count"),
        *(
            quantiles[index].alias(f"p{percentile}_cents")
            for index, percentile in enumerate(percentiles)
        ),
    )
