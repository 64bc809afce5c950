"""Evaluate predictions against held-out outcomes and simple baselines."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    make_order_row,
    make_raw_row,
    run_sql,
    write_tables,
)
from tillhouse.models.lines import DELIVERED_AT, PROMISED_AT, PURCHASED_AT, order_date
from tillhouse.models.staging import ORDER_STAGING
from tillhouse.predict.customers import predict_churn, predict_value
from tillhouse.predict.delivery import predict_late_delivery
from tillhouse.predict.forecast import forecast_category_revenue
from tillhouse.queries import predictions, predictions_sql
from tillhouse.queries.inputs import read_models
from tillhouse.queries.predictions import CUTOFF

# Query name -> (reference SQL for the non-predicted columns, min and max of the prediction in the last column).
PREDICTIONS = {
    "customer_segments": (predictions_sql.SEGMENTED_CUSTOMERS, 0, 4),
    "churn_prediction": (predictions_sql.CHURN_OUTCOMES, 0, 1),
    "customer_value_prediction": (predictions_sql.VALUE_OUTCOMES, 0, 1e15),
    "late_delivery_prediction": (predictions_sql.DELIVERY_OUTCOMES, 0, 1),
    "revenue_forecast": (predictions_sql.CATEGORY_REVENUE_OUTCOMES, -1e15, 1e15),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop_dir(request, data_root) -> str:
    return str(data_root / request.param)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", PREDICTIONS)
def test_expected_rows_are_scored_within_bounds(request, spark, name, tables):
    data_dir, (reference_sql, lower_bound, upper_bound) = (
        request.getfixturevalue(tables),
        PREDICTIONS[name],
    )
    rows = getattr(predictions, name)(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], run_sql(reference_sql, data_dir))
    assert all(lower_bound <= row[-1] <= upper_bound for row in rows)


def test_churn_model_beats_recency_baseline_and_is_calibrated(spark, shop_dir):
    pdf = predictions.churn_prediction(spark, shop_dir).toPandas()
    baseline_auc = compute_roc_auc(pdf.days_since_last_order, pdf.churned)
    assert compute_roc_auc(pdf.churn_probability, pdf.churned) > baseline_auc
    assert pdf.churn_probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.1)


def test_value_model_ranks_better_than_past_revenue(spark, shop_dir):
    pdf = predictions.customer_value_prediction(spark, shop_dir).toPandas()
    rank_corr = (
        pdf[["past_dollars", "predicted_dollars"]]
        .rank()
        .corrwith(pdf.actual_dollars.rank())
    )
    assert rank_corr.predicted_dollars > rank_corr.past_dollars
    assert 0.5 < pdf.predicted_dollars.sum() / pdf.actual_dollars.sum() < 2


@pytest.mark.parametrize("days", [30, 60, 90])
def test_customer_models_beat_baselines_with_short_history(spark, data_root, days):
    lines = read_models(spark, str(data_root / "sf0.1"))["stg_orders"].where(
        order_date() >= CUTOFF - timedelta(days)
    )
    churn_pdf = predict_churn(lines, CUTOFF).toPandas()
    value_pdf = predict_value(lines, CUTOFF).toPandas()
    baseline_auc = compute_roc_auc(churn_pdf.days_since_last_order, churn_pdf.churned)
    assert (
        compute_roc_auc(churn_pdf.churn_probability, churn_pdf.churned) > baseline_auc
    )
    assert churn_pdf.churn_probability.mean() == pytest.approx(
        churn_pdf.churned.mean(), abs=0.1
    )
    rank_corr = (
        value_pdf[["past_dollars", "predicted_dollars"]]
        .rank()
        .corrwith(value_pdf.actual_dollars.rank())
    )
    assert rank_corr.predicted_dollars > rank_corr.past_dollars
    assert 0.5 < value_pdf.predicted_dollars.sum() / value_pdf.actual_dollars.sum() < 2


def test_delivery_model_beats_baseline_with_long_lead_times(spark, data_root):
    models = read_models(spark, str(data_root / "sf0.01"))
    shifted_columns = {
        name: F.col(name) + F.expr("interval 60 days")
        for name in (PROMISED_AT, DELIVERED_AT)
    }
    lines = (
        models["stg_orders"].dropna(subset=DELIVERED_AT).withColumns(shifted_columns)
    )
    pdf = predict_late_delivery(
        lines, models["stg_customers"], models["stg_products"], CUTOFF
    ).toPandas()
    assert compute_roc_auc(pdf.late_probability, pdf.is_late) > compute_roc_auc(
        -pdf.promised_days, pdf.is_late
    )


def test_price_outlier_does_not_inflate_predicted_total(spark, data_root):
    lines = read_models(spark, str(data_root / "sf0.01"))["stg_orders"]
    outlier_df = ORDER_STAGING.stage(
        make_df(spark, "raw_orders", make_order_row(price_cents=2 * 10**10))
    )
    pdf = predict_value(lines.union(outlier_df), CUTOFF).toPandas()
    assert pdf.past_dollars.max() == 2 * 10**8
    assert 0.5 < pdf.predicted_dollars.sum() / pdf.actual_dollars.sum() < 2


def test_undelivered_lines_are_scored_without_labels(spark, sample_dir):
    models = read_models(spark, sample_dir)
    scored_df = predict_late_delivery(
        models["stg_orders"], models["stg_customers"], models["stg_products"], CUTOFF
    )
    undelivered_rows = scored_df.where(F.isnull("is_late")).collect()
    assert undelivered_rows and all(
        0 <= row.late_probability <= 1 for row in undelivered_rows
    )


def test_delivery_model_beats_promised_days_baseline_and_is_calibrated(spark, shop_dir):
    pdf = predictions.late_delivery_prediction(spark, shop_dir).toPandas()
    assert compute_roc_auc(pdf.late_probability, pdf.is_late) > compute_roc_auc(
        -pdf.promised_days, pdf.is_late
    )
    assert pdf.late_probability.mean() == pytest.approx(pdf.is_late.mean(), abs=0.1)


def test_forecast_beats_seasonal_naive_baseline(spark, shop_dir):
    revenue = {
        (category, day): amount
        for category, day, amount in run_sql(predictions_sql.CATEGORY_DAYS, shop_dir)
    }
    model_error = naive_error = 0.0
    for category, day, actual, forecast in predictions.revenue_forecast(
        spark, shop_dir
    ).collect():
        same_weekday = CUTOFF + timedelta((day - CUTOFF).days % 7 - 7)
        model_error += abs(forecast - actual)
        naive_error += abs(revenue.get((category, same_weekday), 0) - actual)
    assert model_error < naive_error


def test_segment_clusters_are_compact_and_converged(spark, shop_dir):
    pdf = predictions.customer_segments(spark, shop_dir).toPandas()
    log_features = np.log1p(pdf.iloc[:, 1:4].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 5
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= (scaled_features**2).sum().sum() / 2
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    orders = [
        make_order_row(f"o{n}", customer_id=f"c{n}", price_cents=100 + 900 * (n % 2))
        for n in range(8)
    ]
    customers = [make_raw_row("customers", customer_id=f"c{n}") for n in range(8)]
    df = predictions.customer_segments(
        spark, write_tables(tmp_path, raw_orders=orders, raw_customers=customers)
    )
    assert (
        df.select("segment").distinct().count()
        == df.drop("customer_id").distinct().count()
        == 2
    )


@pytest.mark.parametrize("model", ["churn", "value", "delivery", "forecast"])
def test_post_cutoff_data_does_not_leak_into_predictions(spark, data_root, model):
    models = read_models(spark, str(data_root / "sf0.01"))
    lines = models["stg_orders"]
    is_holdout = order_date() >= CUTOFF
    delayed_at = F.when(
        is_holdout, F.col(DELIVERED_AT) + F.expr("interval 20 days")
    ).otherwise(F.col(DELIVERED_AT))
    perturbed_df = (
        lines.withColumn(DELIVERED_AT, delayed_at)
        if model == "delivery"
        else lines.where(~is_holdout)
    )

    def predict(orders) -> list[float]:
        scored_df = {
            "churn": lambda: predict_churn(orders, CUTOFF),
            "value": lambda: predict_value(orders, CUTOFF),
            "delivery": lambda: predict_late_delivery(
                orders, models["stg_customers"], models["stg_products"], CUTOFF
            ),
            "forecast": lambda: forecast_category_revenue(
                models.using(stg_orders=orders)["mart_order_lines"], CUTOFF
            ),
        }[model]()
        return [row[-1] for row in scored_df.orderBy(scored_df.columns[:2]).collect()]

    assert predict(perturbed_df.where(F.isnotnull(PURCHASED_AT))) == pytest.approx(
        predict(lines), rel=1e-6
    )
