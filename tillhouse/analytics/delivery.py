"""Seller delivery performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between
from tillhouse.models.lines import DELIVERED_AT, PURCHASED_AT, delivered_on_time


def compute_seller_performance(lines: DataFrame) -> DataFrame:
    """Compute each seller's on-time rate and mean days from purchase to delivery for delivered order lines."""
    delivered_count = F.count("*")
    on_time_count = F.count_if(delivered_on_time())
    return (
        lines.where(F.isnotnull(DELIVERED_AT))
        .groupBy("seller_id")
        .agg(
            delivered_count.alias("delivered_lines"),
            on_time_count.alias("on_time_lines"),
            (on_time_count / delivered_count).alias("on_time_rate"),
            F.avg(days_between(PURCHASED_AT, DELIVERED_AT)).alias("avg_delivery_days"),
        )
    )
