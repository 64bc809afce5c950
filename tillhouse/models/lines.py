"""Column expressions and filters for staged order lines, shared across models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_true
from tillhouse.functions.dates import to_calendar_date, month_start

PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"
MILESTONE_COLUMNS = (
    PURCHASED_AT,
    "order_approved_at",
    "order_delivered_carrier_date",
    DELIVERED_AT,
    PROMISED_AT,
)


def order_date() -> Column:
    """Return the purchase date."""
    return to_calendar_date(PURCHASED_AT).alias("order_date")


def order_month() -> Column:
    """Return the first day of the purchase month."""
    return month_start(PURCHASED_AT).alias("order_month")


def total_cents() -> Column:
    """Return price plus freight, or null if either is null."""
    return F.col("price_cents") + F.col("freight_value_cents")


def delivered_on_time() -> Column:
    """Flag on-time deliveries. Returns false, not null, if the actual or estimated delivery date is missing."""
    return is_true(F.col(DELIVERED_AT) <= F.col(PROMISED_AT)).alias("delivered_on_time")


def has_status(statuses: Sequence[str]) -> Column:
    """Check whether the cleaned status is in ``statuses``. Returns null if the status is null."""
    return F.col("order_status").isin(*statuses)


def filter_revenue_lines(lines: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Keep staged lines that count as revenue.

    Filtering before staging would retain superseded versions of cancelled lines.
    """
    return lines.where(has_status(statuses))


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null customer ID and purchase timestamp, regardless of status."""
    return lines.where(F.isnotnull("customer_id") & F.isnotnull(PURCHASED_AT))
