"""Prediction queries, backtested from a past cutoff so they can be compared with actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.lines import DELIVERED_AT
from tillhouse.predict.customers import predict_churn, predict_value
from tillhouse.predict.delivery import predict_late_delivery
from tillhouse.predict.forecast import forecast_category_revenue
from tillhouse.predict.segments import segment_customers
from tillhouse.queries.inputs import read_models, read_staged_order_lines
from tillhouse.queries.models import customer_values

CUTOFF = date(2025, 4, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and revenue (RFM)."""
    return segment_customers(customer_values(spark, data_dir))


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each active customer places no order in the next 90 days."""
    return predict_churn(
        read_staged_order_lines(spark, data_dir, "price_cents"), cutoff
    )


def customer_value_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's revenue over the next 90 days."""
    return predict_value(
        read_staged_order_lines(spark, data_dir, "price_cents"), cutoff
    )


def late_delivery_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for order lines that have since been delivered."""
    models = read_models(spark, data_dir)
    delivered_lines = models["stg_orders"].dropna(subset=DELIVERED_AT)
    return predict_late_delivery(
        delivered_lines, models["stg_customers"], models["stg_products"], cutoff
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily revenue per product category."""
    return forecast_category_revenue(
        read_models(spark, data_dir)["mart_order_lines"], cutoff
    )
