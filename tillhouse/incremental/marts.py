"""Marts maintained incrementally from the stored staging tables.

A live mart uses the same model function as its full build. After each batch, it identifies the
mart rows affected by the changes and reruns that function on their source rows only.
Recomputing whole rows keeps distinct counts and maxima exact when a change retracts a value.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.keyed import MONTH, KeyedTable
from tillhouse.incremental.states import CUSTOMER_STATES, ORDER_STATES, PRODUCT_STATES
from tillhouse.models import intermediate, marts
from tillhouse.models.lines import filter_revenue_lines
from tillhouse.operators.joins import (
    lookup_with_missing_flag,
    union_all,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tillhouse.settings import ModelSettings
from tillhouse.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.warehouse import Transaction

# Maps each entity that a batch changed to the rows returned by ``StateTable.merge``.
type Changes = Mapping[str, DataFrame]


class LiveMart(ABC):
    """A mart that is stored in ``table`` and depends on the staging tables of the entities in ``sources``."""

    table: KeyedTable
    sources: tuple[str, ...] = (ORDERS.name,)

    @abstractmethod
    def compute(
        self, txn: Transaction, lines: DataFrame, settings: ModelSettings
    ) -> DataFrame:
        """Compute the mart rows for the given order lines."""

    @abstractmethod
    def update(
        self, txn: Transaction, changes: Changes, settings: ModelSettings
    ) -> None:
        """Recompute the rows affected by changes to the mart's sources."""

    def rebuild(self, txn: Transaction, settings: ModelSettings) -> None:
        """Rebuild the whole mart from the stored staging tables."""
        mart_df = self.compute(txn, ORDER_STATES.read(txn), settings)
        self.table.replace(txn, mart_df, self.expected_rows(txn))

    def expected_rows(self, txn: Transaction) -> int:
        """Estimate the mart's total row count without computing the mart."""
        return self.table.estimate_keys(ORDER_STATES.read(txn))

    def restate(
        self, txn: Transaction, old_settings: ModelSettings, new_settings: ModelSettings
    ) -> None:
        """Apply new settings to all rows. A no-op by default, since most marts don't depend on settings."""


class RevenueDailyMart(LiveMart):
    """The daily revenue mart. Recomputes the dates on which revenue lines were added, changed or removed."""

    table = KeyedTable("live.mart_revenue_daily", ("order_date",))

    def compute(
        self, txn: Transaction, lines: DataFrame, settings: ModelSettings
    ) -> DataFrame:
        return marts.revenue_daily(lines, settings.revenue_statuses)

    def update(
        self, txn: Transaction, changes: Changes, settings: ModelSettings
    ) -> None:
        changed_lines = filter_revenue_lines(
            changes[ORDERS.name], settings.revenue_statuses
        )
        affected_dates = changed_lines.select("order_date").distinct()
        lines = ORDER_STATES.read_days(txn, affected_dates)
        self.table.upsert(txn, self.compute(txn, lines, settings), stale=affected_dates)

    def restate(
        self, txn: Transaction, old_settings: ModelSettings, new_settings: ModelSettings
    ) -> None:
        if old_settings.revenue_statuses != new_settings.revenue_statuses:
            self.rebuild(txn, new_settings)


class CustomerGrainMart(LiveMart, ABC):
    """Recomputes customers whose record or order lines changed. For the rest, only recency is updated."""

    def update(
        self, txn: Transaction, changes: Changes, settings: ModelSettings
    ) -> None:
        affected_ids = txn.workspace.keep(
            union_all(df.select(*CUSTOMERS.key) for df in changes.values()).distinct()
        )
        # Scan only customer ids and dates first, then read the remaining columns for the matching dates.
        affected_dates = null_safe_semi_join(
            ORDER_STATES.read(txn), affected_ids, CUSTOMERS.key
        )
        lines = null_safe_semi_join(
            ORDER_STATES.read_days(txn, affected_dates), affected_ids, CUSTOMERS.key
        )
        self.table.upsert(
            txn,
            self.compute_for(affected_ids, txn, lines, settings),
            stale=affected_ids,
        )

    def compute_for(
        self,
        ids: DataFrame,
        txn: Transaction,
        lines: DataFrame,
        settings: ModelSettings,
    ) -> DataFrame:
        """Compute the mart rows for the customers in ``ids``, given all their order lines."""
        return self.compute(txn, lines, settings)

    def restate(
        self, txn: Transaction, old_settings: ModelSettings, new_settings: ModelSettings
    ) -> None:
        self.table.replace(
            txn, intermediate.with_recency(self.table.read(txn), new_settings)
        )


class CustomerActivityMart(CustomerGrainMart):
    """The last order and active flag for each customer with at least one order line."""

    table = KeyedTable("live.int_customer_activity", CUSTOMERS.key)

    def compute(
        self, txn: Transaction, lines: DataFrame, settings: ModelSettings
    ) -> DataFrame:
        return intermediate.customer_activity(lines, settings)


class CustomersMart(CustomerGrainMart):
    """The customer mart. Late-arriving customers are matched to their earlier orders."""

    table = KeyedTable("live.mart_customers", CUSTOMERS.key)
    sources = (ORDERS.name, CUSTOMERS.name)

    def compute(
        self, txn: Transaction, lines: DataFrame, settings: ModelSettings
    ) -> DataFrame:
        return marts.customers(
            CUSTOMER_STATES.read(txn), intermediate.customer_orders(lines), settings
        )

    def compute_for(
        self,
        ids: DataFrame,
        txn: Transaction,
        lines: DataFrame,
        settings: ModelSettings,
    ) -> DataFrame:
        return marts.customers(
            CUSTOMER_STATES.find(txn, ids),
            intermediate.customer_orders(lines),
            settings,
        )

    def expected_rows(self, txn: Transaction) -> int:
        return self.table.estimate_keys(CUSTOMER_STATES.read(txn))


class LineGrainMart(LiveMart, ABC):
    """Recomputes changed order lines, and lines whose customer or product is new or has changed attributes."""

    def update(
        self, txn: Transaction, changes: Changes, settings: ModelSettings
    ) -> None:
        incoming = (
            changes[ORDERS.name].where("is_new").drop("is_new")
            if ORDERS.name in changes
            else None
        )
        affected_dfs = [] if incoming is None else [incoming]
        if (stale_keys := _find_stale_lines(txn, changes)) is not None:
            # Search on keys only, then read full rows from their month partitions for lines that aren't in the batch.
            stale_keys = (
                stale_keys
                if incoming is None
                else null_safe_anti_join(stale_keys, incoming, ORDERS.key)
            )
            affected_dfs.append(
                ORDER_STATES.find(txn, txn.workspace.keep(stale_keys.distinct()))
            )
        if affected_dfs:
            self.table.upsert(txn, self.compute(txn, union_all(affected_dfs), settings))

    def expected_rows(self, txn: Transaction) -> int:
        return (
            ORDER_STATES.table.stored_rows(txn) if ORDER_STATES.table.exists(txn) else 0
        )


class OrdersMart(LineGrainMart):
    """The order mart, including ``order_item_id``."""

    table = KeyedTable("live.mart_orders", ORDERS.key, dated_by="order_date")
    sources = (ORDERS.name, CUSTOMERS.name, PRODUCTS.name)

    def compute(
        self, txn: Transaction, lines: DataFrame, settings: ModelSettings
    ) -> DataFrame:
        return marts.keyed_orders(
            lines, CUSTOMER_STATES.read(txn), PRODUCT_STATES.read(txn)
        )


class LineLocationMart(LineGrainMart):
    """Order lines enriched with the customer's location, flagged until a matching customer record exists."""

    table = KeyedTable("live.located_lines", ORDERS.key)
    sources = (ORDERS.name, CUSTOMERS.name)

    def compute(
        self, txn: Transaction, lines: DataFrame, settings: ModelSettings
    ) -> DataFrame:
        lines = lines.select(*ORDERS.key, "customer_id", "order_status", "price_cents")
        locations = CUSTOMER_STATES.read(txn).select(
            "customer_id", "customer_state", "customer_city"
        )
        enriched_lines = lookup_with_missing_flag(
            lines, locations, "customer_id", "customer_missing"
        )
        return enriched_lines.select(
            *lines.columns, "customer_state", "customer_city", "customer_missing"
        )


LIVE_MARTS: dict[str, LiveMart] = {
    "mart_revenue_daily": RevenueDailyMart(),
    "int_customer_activity": CustomerActivityMart(),
    "mart_customers": CustomersMart(),
    "mart_orders": OrdersMart(),
    "located_lines": LineLocationMart(),
}


def _find_stale_lines(txn: Transaction, changes: Changes) -> DataFrame | None:
    """Return the key and month of each stored line whose customer or product changed, or None if there can't be any."""
    if not ORDER_STATES.table.exists(txn) or not (
        changed_ids := _get_changed_dimension_ids(txn, changes)
    ):
        return None
    lines = ORDER_STATES.table.versions(txn)
    for key, ids in changed_ids.items():
        lines = lookup_with_missing_flag(lines, ids, key, f"unaltered_{key}")
    return lines.where(
        " OR ".join(f"NOT unaltered_{key}" for key in changed_ids)
    ).select(*ORDERS.key, MONTH)


def _get_changed_dimension_ids(
    txn: Transaction, changes: Changes
) -> dict[str, DataFrame]:
    """Return the ids of new or changed products and customers by key column, omitting unchanged dimensions."""
    tracked_columns = {
        PRODUCTS: ["product_category_name"],
        CUSTOMERS: ["customer_state", "customer_city"],
    }
    changed_ids = {}
    for dimension, columns in tracked_columns.items():
        if dimension.name in changes:
            (key,) = dimension.key
            # A re-extracted record with unchanged values groups with the one it replaced, so it doesn't count as new.
            grouped = (
                changes[dimension.name]
                .groupBy(key, *columns)
                .agg(F.bool_and("is_new").alias("is_new"))
            )
            changed_ids[key] = txn.workspace.keep(grouped.where("is_new").select(key))
    return {key: ids for key, ids in changed_ids.items() if not ids.isEmpty()}
