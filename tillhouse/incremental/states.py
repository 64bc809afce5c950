"""Stored staging tables with idempotent, order-independent batch merges."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import hash_prefixed_key
from tillhouse.incremental.keyed import KeyedTable
from tillhouse.models.lines import order_date
from tillhouse.models.staging import (
    CUSTOMER_STAGING,
    ORDER_STAGING,
    PRODUCT_STAGING,
    Staging,
)
from tillhouse.operators.joins import union_all
from tillhouse.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.tables import create_empty_df
from tillhouse.sources.warehouse import Transaction, Snapshot


@dataclass(frozen=True)
class StateTable:
    """The latest record per key for an entity, plus the ``derived`` columns used for partitioning and sorting."""

    table: KeyedTable
    staging: Staging
    derived: tuple[Callable[[], Column], ...] = ()

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the stored records, or return an empty DataFrame before the initial load."""
        return (
            self.table.read(snapshot)
            if self.table.exists(snapshot)
            else self._none(snapshot.spark)
        )

    def read_days(self, snapshot: Snapshot, dates_df: DataFrame) -> DataFrame:
        """Read the stored records whose date is in ``dates_df``."""
        return (
            self.table.read_days(snapshot, dates_df)
            if self.table.exists(snapshot)
            else self._none(snapshot.spark)
        )

    def find(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Look up the stored records whose key is in ``keys_df``."""
        return (
            self.table.find(snapshot, keys_df)
            if self.table.exists(snapshot)
            else self._none(snapshot.spark)
        )

    def staged(self, snapshot: Snapshot) -> DataFrame:
        """Read the stored records with exactly the columns of the staging model."""
        return self.read(snapshot).select(*self.staging.columns)

    def merge(self, txn: Transaction, raw_df: DataFrame) -> DataFrame | None:
        """Upsert a batch of raw rows. A row replaces the stored record for its key only if it is newer.

        Returns the changes: new records with ``is_new`` set to true, and the records they replaced with
        it set to false. Returns None and writes nothing if the batch contains no changes.
        """
        if not self.table.exists(txn):
            self.table.replace(
                txn, self._states(raw_df), self.table.estimate_keys(raw_df)
            )
            return self.read(txn).withColumn("is_new", F.lit(True))

        incoming = txn.workspace.keep(self._states(raw_df))
        stored = self.table.find(txn, incoming)
        candidates = union_all(
            [
                stored.withColumn("is_new", F.lit(False)),
                incoming.withColumn("is_new", F.lit(True)),
            ]
        )
        # Each key has at most two candidates. Ties go to the stored record, which makes replays idempotent.
        sort_order = [*map(F.desc_nulls_last, self.staging.recency), "is_new"]
        is_changed = F.first("is_new").over(
            Window.partitionBy(*hash_prefixed_key(*self.table.key)).orderBy(*sort_order)
        )
        changes = txn.workspace.keep(
            candidates.withColumn("changed", is_changed)
            .where("changed")
            .drop("changed")
        )
        if changes.isEmpty():
            return None
        self.table.upsert(txn, changes.where("is_new").drop("is_new"))
        return changes

    def _states(self, raw_df: DataFrame) -> DataFrame:
        return self.staging.states(raw_df).select(
            "*", *(column_fn() for column_fn in self.derived)
        )

    def _none(self, spark: SparkSession) -> DataFrame:
        return self._states(create_empty_df(spark, self.staging.entity.raw_schema))


ORDER_STATES = StateTable(
    KeyedTable("live.stg_orders", ORDERS.key, dated_by="order_date"),
    ORDER_STAGING,
    derived=(order_date,),
)
CUSTOMER_STATES = StateTable(
    KeyedTable("live.stg_customers", CUSTOMERS.key), CUSTOMER_STAGING
)
PRODUCT_STATES = StateTable(
    KeyedTable("live.stg_products", PRODUCTS.key), PRODUCT_STAGING
)
STATE_TABLES = {
    table.staging.entity.name: table
    for table in (ORDER_STATES, CUSTOMER_STATES, PRODUCT_STATES)
}
