"""Deduplicate to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import hash_prefixed_key


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ranked by the ``order_by`` columns descending with nulls last.

    Null is treated as a regular key value. Spark also applies the rank filter before the shuffle,
    so each task emits one row per key regardless of the number of duplicates.
    """
    window = Window.partitionBy(*hash_prefixed_key(*key)).orderBy(
        *map(F.desc_nulls_last, order_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )
