"""Predict customer churn and revenue over a horizon after a cutoff date.

The baseline assumes that each customer keeps ordering at their historical rate. Both models learn a correction
from a backdated snapshot: features are computed as of an earlier date and labels from activity up to the cutoff.
The lookback is one horizon, capped at the median purchase age so that short histories still yield training data.
Purchases on or after the cutoff are used only for the ground-truth columns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_to_dollars, sum_or_zero
from tillhouse.models.lines import order_date, filter_purchases, filter_revenue_lines
from tillhouse.predict.learning import predict_count, predict_probability
from tillhouse.settings import INACTIVE_DAYS, REVENUE_STATUSES
from tillhouse.sources.scratch import Workspace, materialize

HORIZON_DAYS = 90
# Half-lives in days for the exponentially decayed order-day counts, which separate regular from lapsed customers.
HALF_LIVES = (30, 120)
# Shape of the gamma distribution of true order rates around an observed rate. Below 1, many rates are near zero.
RATE_SHAPE = 0.5
# Prior weight, in order days, used to shrink a customer's spend per order day toward the global mean.
PRIOR_ORDER_DAYS = 20


def predict_churn(
    lines: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Predict the probability that each customer active at the cutoff places no order within the horizon."""
    snapshots = _build_customer_snapshots(lines, cutoff, horizon_days).where(
        F.col("idle_days") <= inactive_days
    )
    # Use negative binomial odds of an order, since a rate estimated from a few orders is highly uncertain.
    odds = F.pow(1 + F.col("days_at_own_rate") / RATE_SHAPE, RATE_SHAPE) - 1
    snapshots = snapshots.withColumns(
        {"label": F.col("coming_days") == 0, "offset": -F.log(odds)}
    )
    train_df = snapshots.where("is_example")
    scoring_df = snapshots.where("not is_example")
    return predict_probability(
        train_df, scoring_df, _purchase_features(), "churn_probability"
    ).selectExpr(
        "customer_id",
        "idle_days AS days_since_last_order",
        "label AS churned",
        "churn_probability",
    )


def predict_value(
    lines: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    statuses: Sequence[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Predict each past buyer's revenue within the horizon as expected order days times spend per order day.

    Order days are bounded by the horizon, so an outlier account doesn't skew the fit. Spend is
    averaged on a log scale, which limits the effect of mistyped prices.
    """
    snapshots = _build_customer_snapshots(
        filter_revenue_lines(lines, statuses), cutoff, horizon_days
    )
    snapshots = snapshots.withColumns(
        {"label": F.col("coming_days"), "offset": F.log("days_at_own_rate")}
    )
    train_df = snapshots.where("is_example")
    scoring_df = snapshots.where("not is_example")

    moments = (
        F.try_divide(F.sum(name), F.sum("paid_days"))
        for name in ("log_spend", "squared_log_spend")
    )
    mean, mean_square = (
        F.lit(value).cast("double") for value in scoring_df.agg(*moments).first()
    )
    smoothed_mean = (F.col("log_spend") + PRIOR_ORDER_DAYS * mean) / (
        F.col("paid_days") + PRIOR_ORDER_DAYS
    )
    # Correct retransformation bias: the arithmetic mean is about the geometric mean times (1 + log-scale variance / 2).
    spend = F.coalesce(
        F.exp(smoothed_mean) * (1 + (mean_square - mean * mean) / 2), F.lit(0.0)
    )
    order_days = -horizon_days * F.expm1(-F.col("expected") / horizon_days)
    return predict_count(train_df, scoring_df, _purchase_features(), "expected").select(
        "customer_id",
        cents_to_dollars("past_cents").alias("past_dollars"),
        cents_to_dollars("coming_cents").alias("actual_dollars"),
        cents_to_dollars(order_days * spend).alias("predicted_dollars"),
    )


def _purchase_features() -> list[Column]:
    feature_cols = [
        "idle_days",
        "known_days",
        "order_days",
        *(f"pace_{half_life}" for half_life in HALF_LIVES),
    ]
    return [F.log1p(name) for name in feature_cols]


def _build_customer_snapshots(
    lines: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Aggregate past and future purchases per customer, as of the cutoff (scoring) and an earlier date (training)."""
    age = F.col("age")
    log_spend = F.log(F.when(F.col("cents") > 0, F.col("cents")))
    by_day = filter_purchases(lines).groupBy(
        "customer_id", F.datediff(F.lit(cutoff), order_date()).alias("age")
    )
    with Workspace(lines.sparkSession) as workspace:
        daily_spend = workspace.keep(
            by_day.agg(sum_or_zero("price_cents").alias("cents"))
        )
        lookback_days = min(
            int(daily_spend.where(age > 0).agg(F.median(age)).first()[0] or 1),
            horizon_days,
        )
        as_of_df = daily_spend.withColumn("is_example", F.explode(F.lit([True, False])))
        as_of_df = as_of_df.withColumn(
            "age", F.when(F.col("is_example"), age - lookback_days).otherwise(age)
        )
        label_days = F.when(F.col("is_example"), lookback_days).otherwise(horizon_days)
        is_past = age > 0
        in_label_window = age.between(1 - label_days, 0)
        snapshots = as_of_df.groupBy("customer_id", "is_example").agg(
            F.min(F.when(is_past, age)).alias("idle_days"),
            F.max(F.when(is_past, age)).alias("known_days"),
            F.count_if(is_past).alias("order_days"),
            *(
                sum_or_zero(F.pow(0.5, age / half_life), is_past).alias(
                    f"pace_{half_life}"
                )
                for half_life in HALF_LIVES
            ),
            sum_or_zero("cents", is_past).alias("past_cents"),
            F.count(F.when(is_past, log_spend)).alias("paid_days"),
            sum_or_zero(log_spend, is_past).alias("log_spend"),
            sum_or_zero(log_spend * log_spend, is_past).alias("squared_log_spend"),
            F.count_if(in_label_window).alias("coming_days"),
            sum_or_zero("cents", in_label_window).alias("coming_cents"),
        )
        # Smooth the rate by adding one horizon to the tenure; otherwise one order yesterday would imply one per day.
        order_rate = F.col("order_days") / (F.col("known_days") + horizon_days)
        return materialize(
            snapshots.where(F.col("order_days") > 0).withColumn(
                "days_at_own_rate", order_rate * label_days
            )
        )
