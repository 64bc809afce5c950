"""Forecast daily revenue per product category."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_to_dollars, sum_or_zero
from tillhouse.models.lines import filter_revenue_lines
from tillhouse.settings import REVENUE_STATUSES
from tillhouse.sources.scratch import materialize

CATEGORY_COLUMN = "product_category_name"


def forecast_category_revenue(
    line_mart: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    lookback_days: int = 84,
    statuses: Sequence[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Return forecast and actual daily revenue from ``cutoff`` on, for every category with earlier sales.

    Each forecast is the category's level times a day-of-week weight. The weights use line counts
    across all categories, since most are too sparse to estimate their own seasonality. The level is
    the median deseasonalised revenue over the last ``lookback_days``: the median minimises absolute
    error and is robust to outliers.
    """
    daily_sales = materialize(
        filter_revenue_lines(line_mart, statuses)
        .where(F.col("order_date") < cutoff + timedelta(horizon_days))
        .groupBy(CATEGORY_COLUMN, F.col("order_date").alias("day"))
        .agg(F.count("*").alias("lines"), sum_or_zero("price_cents").alias("cents"))
    )
    in_history = F.col("day") < cutoff
    weekday = F.weekday("day").alias("weekday")
    # Safe to broadcast: at most seven rows, regardless of data volume.
    weights = (
        daily_sales.where(in_history)
        .groupBy(weekday)
        .agg(F.sum("lines").alias("weight"))
    )

    dates = F.sequence(
        F.lit(cutoff - timedelta(lookback_days)),
        F.lit(cutoff + timedelta(horizon_days - 1)),
    )
    categories = (
        daily_sales.where(in_history)
        .groupBy(CATEGORY_COLUMN)
        .agg(F.min("day").alias("first_sale"))
    )
    spine = categories.select(
        CATEGORY_COLUMN, F.explode(dates).alias("day"), "first_sale"
    ).where("day >= first_sale")
    series = (
        spine.unionByName(daily_sales, allowMissingColumns=True)
        .groupBy(CATEGORY_COLUMN, "day", weekday)
        .agg(
            sum_or_zero("cents").alias("cents"), F.count("first_sale").alias("on_grid")
        )
        .where(F.col("on_grid") > 0)
        .join(F.broadcast(weights), "weekday", "left")
    )
    deseasonalised = F.when(in_history, F.col("cents") / F.col("weight"))
    level = F.percentile(deseasonalised, 0.5).over(Window.partitionBy(CATEGORY_COLUMN))
    forecasts = series.withColumn(
        "forecast", F.coalesce(level * F.col("weight"), F.lit(0.0))
    )
    return forecasts.where(~in_history).select(
        CATEGORY_COLUMN,
        F.col("day").alias("forecast_date"),
        cents_to_dollars("cents").alias("actual_dollars"),
        cents_to_dollars("forecast").alias("forecast_dollars"),
    )
