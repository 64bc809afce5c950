"""Data quality tests. Each returns its failing rows, so an empty result means the test passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup


def find_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, treating nulls as equal."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def find_null_values(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.where(F.isnull(column))


def find_orphan_rows(df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return rows with an unmatched non-null foreign key. Unlike ``NOT IN``, null parent keys don't mask failures."""
    return lookup(
        df.where(F.isnotnull(column)), parent_df.select(column), column, "left_anti"
    )


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence[object]
) -> DataFrame:
    """Return rows where ``column`` is not in ``accepted_values``. Nulls are ignored."""
    return df.where(~F.col(column).isin(*accepted_values))


def find_negative_values(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is negative. Nulls are ignored."""
    return df.where(F.col(column) < 0)


def find_out_of_range_values(
    df: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return rows where ``column`` is outside the inclusive bounds. Nulls are ignored."""
    return df.where(~F.col(column).between(min_value, max_value))
