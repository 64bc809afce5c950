"""Shuffle wide rows once and reuse the partitioning for dimension lookups and the write.

Rows are repartitioned into slices of roughly equal size, one per task. A large group, such as a month, spans
several slices while small groups share one, so a write partitioned by group produces few files. Lookups don't
reshuffle the wide rows: each slice receives the dimension rows it needs, one per join key regardless of skew.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedRows:
    """Rows tagged with a slice ID that assigns each to one of ``count`` shuffle partitions."""

    numbered: DataFrame
    count: int
    stored_keys: Mapping[tuple[str, ...], DataFrame] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[Column],
        salt_column: str,
        num_slices: int,
        rows_per_slice: int | None = None,
    ) -> Self:
        """Assign a slice ID to each row. ``df`` should be materialized, as some columns are scanned repeatedly.

        ``group_by`` must have low cardinality, like partition columns, and ``salt_column`` must not be heavily skewed.
        ``num_slices`` is increased if the average slice would otherwise exceed ``rows_per_slice``.
        """
        with_group = df.withColumn("_group", F.struct(*group_by))
        group_sizes = with_group.groupBy("_group").agg(F.count("*").alias("_size"))
        window = Window.orderBy("_group")
        total_rows = F.sum("_size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        start_offset = F.sum("_size").over(window) - F.col("_size")
        group_ranges = materialize(
            group_sizes.withColumns({"_start": start_offset, "_total": total_rows})
        )
        if rows_per_slice and (first_range := group_ranges.select("_total").first()):
            num_slices = max(
                num_slices, math.ceil(first_range["_total"] / rows_per_slice)
            )
        slice_id = F.expr(
            f"CAST((_start + pmod(xxhash64({salt_column}), _size)) * {num_slices} DIV _total AS int)"
        )
        with_ranges = with_group.join(F.broadcast(group_ranges), "_group")
        return cls(
            with_ranges.select(*df.columns, slice_id.alias(_SLICE_COLUMN)), num_slices
        )

    @property
    def rows(self) -> DataFrame:
        """The rows repartitioned by slice, including the slice ID column."""
        return self._deal(self.numbered)

    def storing(self, *key: str) -> Self:
        """Return a copy with each slice's distinct join keys materialized for reuse by later lookups on ``key``."""
        return replace(
            self, stored_keys={**self.stored_keys, key: materialize(self._keys(*key))}
        )

    def lookup(self, facts: DataFrame, dimension: DataFrame, *key: str) -> DataFrame:
        """Left-join ``facts`` to a dimension with one row per join key.

        ``facts`` must be ``self.rows`` or the result of an earlier lookup.
        """
        sliced_dimension = self._keys(*key).join(dimension, list(key))
        # A slice has no more distinct keys than rows, which bounds the size of the hash table.
        return facts.join(
            self._deal(sliced_dimension).hint("shuffle_hash"),
            [_SLICE_COLUMN, *key],
            "left",
        )

    def _keys(self, *key: str) -> DataFrame:
        return (
            self.stored_keys[key]
            if key in self.stored_keys
            else self.numbered.select(_SLICE_COLUMN, *key).distinct()
        )

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, F.col(_SLICE_COLUMN))
