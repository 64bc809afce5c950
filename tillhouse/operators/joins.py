"""Joins for skewed foreign keys and nullable join keys.

None of these joins forces a broadcast. Spark broadcasts a side whose measured size is below the
session's broadcast threshold, and shuffles both sides otherwise.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A function that left-joins facts to a dimension with one row per join key.
type Lookup = Callable[[DataFrame, DataFrame, str], DataFrame]


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension (many-to-one) so that Spark can apply skew join optimization.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from
    a shuffle. A dimension that was just grouped by the join key would skip its shuffle, sending all
    facts for a hot key to one task. Adding the key's hash to the join keys prevents this.
    """
    key_hash = {f"_hash_of_{key}": F.xxhash64(key)}
    return (
        facts.withColumns(key_hash)
        .join(dimension.withColumns(key_hash), [*key_hash, key], how)
        .drop(*key_hash)
    )


def lookup_with_missing_flag(
    facts: DataFrame, dimension: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Run a left ``lookup`` and add ``flag_column``, which is true for unmatched facts."""
    joined = lookup(facts, dimension.withColumn(flag_column, F.lit(False)), key)
    return joined.withColumn(flag_column, F.col(flag_column).isNull())


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, using null-safe equality."""
    right_keys = right.select(*(F.col(name).alias(f"_other_{name}") for name in key))
    return left.join(
        right_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key],
        "left_semi",
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    right_keys = right.select(*(F.col(name).alias(f"_other_{name}") for name in key))
    return left.join(
        right_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key],
        "left_anti",
    )


def collect_distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect a date column's distinct values to the driver. Dates have low cardinality, so the result is small."""
    return {day for (day,) in df.select(column).distinct().collect()}


def is_in_dates(column: str, dates: set[date | None]) -> Column:
    """Build a null-safe IN predicate for ``dates``. Unlike a join, it enables partition pruning and page skipping."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates - {None}))
    predicate = F.expr(f"{column} IN ({date_literals})" if date_literals else "false")
    return predicate | F.isnull(column) if None in dates else predicate


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
