"""Compute a lag over a global ordering with a single, evenly distributed shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.llm.arrays import count_below
from tillhouse.llm.corpus import get_shuffle_partitions, generate_temp_column_name

_RANGES_PER_TASK = 8
_MIN_ROWS_PER_RANGE = 8


def with_previous(
    df: DataFrame,
    key: str,
    columns: list[str],
    post_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding row in ``key`` order, or null for the first row.

    The key must be unique and non-null. A few keys per task are sampled as range partition boundaries. Each
    boundary row ends one range and is replicated into the next, so every row's predecessor is in its own range.
    Use ``post_shuffle`` to add columns that would be expensive to shuffle.
    """
    target_ranges = _RANGES_PER_TASK * get_shuffle_partitions(df)
    rows_per_range = max(df.count() // target_ranges, _MIN_ROWS_PER_RANGE)
    sampled_keys = (
        df.select(key)
        .where(F.xxhash64(key) % rows_per_range == 0)
        .limit(2 * target_ranges)
    )
    (boundaries_json,) = sampled_keys.agg(
        F.to_json(F.sort_array(F.collect_list(key)))
    ).first()
    boundaries = F.from_json(F.lit(boundaries_json), ArrayType(df.schema[key].dataType))

    range_col = generate_temp_column_name()
    replica_col = generate_temp_column_name()
    partition_col = generate_temp_column_name()
    is_boundary = F.get(boundaries, F.col(range_col)).eqNullSafe(F.col(key))
    partitioned = (
        df.withColumn(range_col, count_below(boundaries, 2 * target_ranges, F.col(key)))
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), is_boundary.cast("int")))
        )
        .withColumn(partition_col, F.col(range_col) + F.col(replica_col))
        .repartition(partition_col)
    )
    previous = F.lag(F.struct(*columns)).over(
        Window.partitionBy(partition_col).orderBy(key)
    )
    prepared = post_shuffle(partitioned.sortWithinPartitions(partition_col, key))
    return (
        prepared.withColumn("previous", previous)
        .where(F.col(replica_col) == 0)
        .drop(range_col, replica_col, partition_col)
    )
