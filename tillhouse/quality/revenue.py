"""Revenue reconciliation and anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_true
from tillhouse.functions.money import cents_to_dollars, sum_or_zero, dollars_to_cents
from tillhouse.models.catalog import Models
from tillhouse.models.lines import has_status, order_date, order_month
from tillhouse.operators.joins import union_all
from tillhouse.settings import REVENUE_STATUSES

# Models that must contain every order line exactly once. The first is the baseline for comparison.
LINE_MODELS = (
    "stg_orders",
    "int_order_lines_enriched",
    "mart_order_lines",
    "mart_orders",
)


def reconcile_daily_revenue(
    raw_orders: DataFrame,
    lines: DataFrame,
    daily_mart: DataFrame,
    statuses: Sequence[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Reconcile each day's raw total with the mart. Any unexplained difference indicates an error in the mart."""
    price = F.col("price_cents")
    excluded = F.when(~is_true(has_status(statuses)), price)
    amounts = union_all(
        [
            raw_orders.select(order_date(), price.alias("raw")),
            lines.select(
                order_date(), price.alias("staged"), excluded.alias("excluded")
            ),
            daily_mart.select(
                "order_date", dollars_to_cents("gross_revenue_dollars").alias("mart")
            ),
        ]
    )
    raw, staged, excluded, mart = map(
        sum_or_zero, ("raw", "staged", "excluded", "mart")
    )
    return amounts.groupBy("order_date").agg(
        raw.alias("raw_cents"),
        (raw - staged).alias("superseded_cents"),
        excluded.alias("excluded_status_cents"),
        mart.alias("mart_cents"),
        (staged - excluded - mart).alias("unexplained_cents"),
    )


def layer_totals(models: Models) -> DataFrame:
    """Return monthly line counts and price totals for every line-level model, with their differences from staging.

    The first model that differs shows where a join duplicated or dropped lines, or a stored mart is stale.
    """

    def aggregate_by_month(name: str) -> DataFrame:
        df = models[name]
        cents = (
            F.col("price_cents")
            if "price_cents" in df.columns
            else dollars_to_cents("price_dollars")
        )
        measures = F.struct(
            F.count("*").alias("lines"), sum_or_zero(cents).alias("cents")
        )
        return df.groupBy(order_month()).agg(measures.alias(name))

    def compare_to_staging(name: str) -> Column:
        line_count = sum_or_zero(f"{name}.lines")
        cents = sum_or_zero(f"{name}.cents")
        return F.struct(
            F.lit(name).alias("model"),
            line_count.alias("line_count"),
            cents.alias("price_cents"),
            (line_count - sum_or_zero(f"{LINE_MODELS[0]}.lines")).alias("line_gap"),
            (cents - sum_or_zero(f"{LINE_MODELS[0]}.cents")).alias("cents_gap"),
        )

    by_month = union_all(map(aggregate_by_month, LINE_MODELS)).groupBy("order_month")
    return by_month.agg(
        F.array(*map(compare_to_staging, LINE_MODELS)).alias("models")
    ).select("order_month", F.inline("models"))


def flag_anomalies(
    daily_mart: DataFrame, window_days: int = 28, factor: int = 2
) -> DataFrame:
    """Flag days whose revenue is more than ``factor`` times above or below the trailing ``window_days`` median."""
    cents = dollars_to_cents("gross_revenue_dollars")
    # An unpartitioned window is safe here: the mart has only one row per date.
    window = Window.orderBy(F.unix_date("order_date")).rangeBetween(-window_days, -1)
    df = daily_mart.where(F.isnotnull("order_date")).withColumn(
        "past", F.sort_array(F.collect_list(cents).over(window))
    )

    # Twice the median is a whole number of cents, which keeps the comparisons exact.
    count = F.size("past")
    twice_median = F.get("past", F.shiftright(count - 1, 1)) + F.get(
        "past", F.shiftright(count, 1)
    )
    alert = (
        F.when((twice_median > 0) & (2 * cents > factor * twice_median), "spike")
        .when((twice_median > 0) & (2 * cents * factor < twice_median), "drop")
        .otherwise("none")
    )
    baseline = cents_to_dollars(twice_median) / 2
    return df.select(
        "order_date",
        "gross_revenue_dollars",
        baseline.alias("baseline_dollars"),
        alert.alias("alert"),
    )
