"""Fit and apply MLlib generalised linear models (GLMs) on training sets of any size.

Each model learns a correction to a baseline prediction, its ``offset``. A few pseudo-observations regularise it
towards that baseline. With no training data it predicts the baseline, and their influence shrinks as data grows.

Models are fitted by iteratively reweighted least squares (IRLS). With few features, this takes about
six passes over the training data, compared with dozens for a gradient-based solver.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The expected label for each GLM family when the offset and all coefficients are zero.
_NEUTRAL_LABELS = {"binomial": 0.5, "poisson": 1.0}


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the vector column ``features`` that MLlib expects."""
    return df.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )


def predict_probability(
    train_df: DataFrame, df: DataFrame, features: Sequence[Column], output_col: str
) -> DataFrame:
    """Score ``df`` with the probability of a true ``label`` by logistic regression. ``offset`` is baseline log odds."""
    return _fit_predict_glm("binomial", train_df, df, features, output_col)


def predict_count(
    train_df: DataFrame, df: DataFrame, features: Sequence[Column], output_col: str
) -> DataFrame:
    """Score ``df`` with the expected count ``label`` by Poisson regression. ``offset`` is the baseline log count."""
    return _fit_predict_glm("poisson", train_df, df, features, output_col)


def _fit_predict_glm(
    family: str,
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[Column],
    output_col: str,
) -> DataFrame:
    observed_df = with_features(train_df, features).select(
        "features", F.col("label").cast("double"), "offset"
    )
    pseudo_df = _build_pseudo_observations(train_df, features).select(
        "features", F.lit(_NEUTRAL_LABELS[family]), F.lit(0.0)
    )
    regression = GeneralizedLinearRegression(
        family=family, offsetCol="offset", tol=1e-4, predictionCol=output_col
    )
    return (
        regression.fit(observed_df.union(pseudo_df))
        .transform(with_features(df, features))
        .drop("features")
    )


def _build_pseudo_observations(
    train_df: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Return two points per feature: the mean vector with that feature shifted up or down one standard deviation."""
    means, stddevs = train_df.agg(
        *(F.array(*map(agg_func, features)) for agg_func in (F.avg, F.stddev_pop))
    ).first()
    points = [
        [
            (mean or 0.0) + sign * (stddev or 1.0) * (index == shifted_index)
            for index, mean in enumerate(means)
        ]
        for shifted_index, stddev in enumerate(stddevs)
        for sign in (-1, 1)
    ]
    points_df = train_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(points)).alias("point")
    )
    return points_df.select(array_to_vector("point").alias("features"))
