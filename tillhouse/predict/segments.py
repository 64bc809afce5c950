"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.predict.learning import with_features
from tillhouse.sources.scratch import materialize

RFM_COLUMNS = ("days_since_last_order", "total_orders", "lifetime_revenue_dollars")


def segment_customers(
    customer_mart: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign every customer who has ordered to one of ``num_segments`` k-means clusters.

    The features are heavy-tailed and in different units, so they are log-transformed and standardised first.
    """
    customers = materialize(
        customer_mart.where(F.isnotnull("last_order_at")).select(
            "customer_id", *RFM_COLUMNS
        )
    )
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    stats = customers.agg(
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in log_features
        )
    ).first()
    features = [
        (x - mean) / stddev
        for x, (mean, stddev, varies) in zip(log_features, stats, strict=True)
        if varies
    ]
    if not features:
        return customers.withColumn("segment", F.lit(0))
    features_df = with_features(customers, features)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
