"""Staging models: deduplicate to the latest record per key and normalize text columns.

The row with the latest ``_ingested_at`` is kept. All rows in a batch share that timestamp, so ties are
broken by the highest ``_batch_id`` and then by the highest raw values, in column order. This makes
deduplication deterministic regardless of row order or repeated loads.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, hash_prefixed_key
from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.schemas import (
    CUSTOMERS,
    NESTED_ORDERS,
    ORDERS,
    PRICES,
    PRODUCTS,
    Entity,
)

_METADATA_COLUMNS = {"_ingested_at": "ingested_at", "_batch_id": "batch_id"}


def lower_trimmed(column: str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(column))


def upper_trimmed(column: str) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return F.upper(F.trim(column))


@dataclass(frozen=True)
class Staging:
    """Staging definition for one entity. ``cleaners`` maps column names to their cleaning functions."""

    entity: Entity
    cleaners: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The output columns of the staging model."""
        return [*self.entity.columns, *_METADATA_COLUMNS.values()]

    @property
    def recency(self) -> list[str]:
        """The ordering columns in the output of ``states`` that determine the latest record per key."""
        return [
            f"{name}_as_sent" if name in self.cleaners else name
            for name in self._tie_order
        ]

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest record per key, with text columns cleaned."""
        return self.states(raw_df).select(*self.columns)

    def states(self, raw_df: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
        """Return staged rows along with their raw text values, which break ties against later loads.

        ``per`` lists additional columns to include in the deduplication key.
        """
        columns = list(dict.fromkeys([*self.columns, *per]))
        df = raw_df.withColumnsRenamed(_METADATA_COLUMNS).select(*columns)
        latest = latest_per_key(df, (*self.entity.key, *per), self._tie_order)
        raw_columns = (F.col(name).alias(f"{name}_as_sent") for name in self.cleaners)
        return latest.select(*self._cleaned(columns), *raw_columns)

    def then_and_now(self, raw_df: DataFrame, as_of_filter: Column) -> DataFrame:
        """Return each key's latest staged row matching ``as_of_filter`` and its latest staged row overall.

        ``current`` flags the latter, and ``late`` flags late-arriving keys, which have no row matching the
        filter. Both rows are computed in one shuffle, with partial aggregation emitting one row per key per task.
        """
        key = self.entity.key
        state = F.struct(*self._tie_order)
        df = raw_df.withColumn("_known", as_of_filter).withColumnsRenamed(
            _METADATA_COLUMNS
        )
        latest = df.groupBy(*hash_prefixed_key(*key)).agg(
            F.max(F.when(F.col("_known"), state)).alias("_then"),
            F.max(state).alias("_now"),
        )
        unpivoted = latest.selectExpr(
            "*", "stack(2, false, _then, true, _now) AS (`current`, _state)"
        )
        versions = unpivoted.where(F.isnotnull("_state")).select(
            *key, "_state.*", "current", F.isnull("_then").alias("late")
        )
        return versions.select(*self._cleaned(self.columns), "current", "late")

    def through(self, last_column: str) -> "Staging":
        """Return a copy pruned to the key and the columns up to and including ``last_column``.

        Later columns only break ties between rows that match on all earlier ones. Pruning them removes
        them from the scan and the shuffle without changing any remaining value, which Spark can't infer.
        """
        retained_columns = {
            *self.entity.key,
            *self.entity.columns[: self.entity.columns.index(last_column) + 1],
        }
        entity = replace(
            self.entity,
            fields=tuple(f for f in self.entity.fields if f.name in retained_columns),
        )
        return Staging(
            entity,
            {
                name: cleaner
                for name, cleaner in self.cleaners.items()
                if name in retained_columns
            },
        )

    def _cleaned(self, columns: list[str]) -> list[ColumnOrName]:
        return [
            self.cleaners[name](name).alias(name) if name in self.cleaners else name
            for name in columns
        ]

    @property
    def _tie_order(self) -> list[str]:
        return [
            *_METADATA_COLUMNS.values(),
            *(name for name in self.entity.columns if name not in self.entity.key),
        ]


ORDER_STAGING = Staging(ORDERS, {"order_status": lower_trimmed})
CUSTOMER_STAGING = Staging(
    CUSTOMERS, {"customer_city": lower_trimmed, "customer_state": upper_trimmed}
)
PRODUCT_STAGING = Staging(PRODUCTS, {"product_category_name": lower_trimmed})
PRICE_STAGING = Staging(PRICES)
NESTED_ORDER_STAGING = Staging(NESTED_ORDERS, {"status": lower_trimmed})
