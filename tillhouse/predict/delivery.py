"""Predict at purchase time whether an order line will arrive after its promised date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_calendar_date, days_between, hours_between
from tillhouse.functions.money import sum_or_zero
from tillhouse.models.lines import DELIVERED_AT, PROMISED_AT, PURCHASED_AT
from tillhouse.operators.joins import lookup
from tillhouse.predict.learning import predict_probability
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.scratch import materialize

# Categorical columns, target-encoded by the deviation of historical delivery times from the global mean.
TARGET_ENCODED_COLUMNS = ("seller_id", "customer_state", "product_category_name")
# Smooth each encoding towards a prior of zero delay, weighted as this many deliveries.
PRIOR_DELIVERIES = 20
NUM_FOLDS = 5


def predict_late_delivery(
    lines: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Train on lines delivered before ``cutoff`` and score those purchased on or after it.

    ``is_late`` is the actual outcome, and is null for undelivered lines.
    """
    df = materialize(_build_delivery_features(lines, customers, products, cutoff))
    history_df = df.where("is_example")
    global_mean = history_df.agg(F.avg("time_taken")).first()[0] or 0.0
    for column in TARGET_ENCODED_COLUMNS:
        df = _with_target_encoding(df, history_df, column, global_mean)
    df = materialize(df).withColumn("offset", F.lit(0.0))

    size_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("freight_value_cents", "product_weight_g")
    ]
    features = [
        F.col("time_allowed"),
        *(F.col(f"{column}_delay") for column in TARGET_ENCODED_COLUMNS),
        *size_features,
    ]
    train_df = df.where("is_example").withColumnRenamed("is_late", "label")
    predictions = predict_probability(
        train_df, df.where("not is_example"), features, "late_probability"
    )
    return predictions.select(
        *ORDERS.key, "promised_days", "is_late", "late_probability"
    )


def _build_delivery_features(
    lines: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    purchased_before_cutoff = to_calendar_date(PURCHASED_AT) < cutoff
    dated_lines = lines.dropna(subset=[PURCHASED_AT, PROMISED_AT])
    df = dated_lines.where(
        ~purchased_before_cutoff | (to_calendar_date(DELIVERED_AT) < cutoff)
    )
    df = lookup(df, customers.select("customer_id", "customer_state"), "customer_id")
    df = lookup(
        df,
        products.select("product_id", "product_category_name", "product_weight_g"),
        "product_id",
    )
    # asinh is roughly logarithmic except near zero, so an outlier from a mistyped date can't dominate the mean.
    durations = {"time_allowed": PROMISED_AT, "time_taken": DELIVERED_AT}
    return df.select(
        *ORDERS.key,
        *TARGET_ENCODED_COLUMNS,
        "freight_value_cents",
        "product_weight_g",
        days_between(PURCHASED_AT, PROMISED_AT).alias("promised_days"),
        *(
            F.asinh(hours_between(PURCHASED_AT, end) / 24).alias(name)
            for name, end in durations.items()
        ),
        (F.col(DELIVERED_AT) > F.col(PROMISED_AT)).alias("is_late"),
        purchased_before_cutoff.alias("is_example"),
        F.when(
            purchased_before_cutoff,
            F.pmod(F.xxhash64("order_id"), NUM_FOLDS).cast("int"),
        ).alias("fold"),
    )


def _with_target_encoding(
    df: DataFrame, history_df: DataFrame, column: str, global_mean: float
) -> DataFrame:
    """Add the target encoding ``<column>_delay``. Training rows use out-of-fold values to avoid target leakage."""
    delay = F.col("time_taken") - global_mean
    out_of_fold_masks = [F.col("fold") != fold for fold in range(NUM_FOLDS + 1)]
    delays = F.array(
        *(
            sum_or_zero(delay, mask) / (F.count_if(mask) + PRIOR_DELIVERIES)
            for mask in out_of_fold_masks
        )
    )
    encodings = history_df.groupBy(column).agg(delays.alias("delays"))
    encoded_value = F.coalesce(
        F.get("delays", F.coalesce("fold", F.lit(NUM_FOLDS))), F.lit(0.0)
    )
    return (
        lookup(df, encodings, column)
        .withColumn(f"{column}_delay", encoded_value)
        .drop("delays")
    )
