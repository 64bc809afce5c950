"""Top-k ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order_by: Column) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with their 1-based rank in a leading ``place`` column.

    Each task keeps only its local top ``k``, and only the final ``k`` rows are ranked.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")
