"""Merge a batch into the stored staging tables and refresh the live marts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.incremental.history import CUSTOMER_HISTORY
from tillhouse.incremental.marts import LIVE_MARTS, Changes, LiveMart
from tillhouse.incremental.states import STATE_TABLES
from tillhouse.incremental.watermark import DATED_LINES
from tillhouse.session import map_concurrently
from tillhouse.settings import ModelSettings
from tillhouse.sources.warehouse import Transaction, Warehouse

_SETTINGS_MARKER = "live settings"
# The live tables depend on each other. Incrementing a shared counter makes concurrent refreshes conflict,
# even if they write different tables.
_REFRESH_MARKER = "live refreshes"

KEYED_TABLES = {
    table.name: table
    for table in (
        *(state_table.table for state_table in STATE_TABLES.values()),
        *(mart.table for mart in LIVE_MARTS.values()),
        CUSTOMER_HISTORY,
        DATED_LINES,
    )
}


class LoadBatch(NamedTuple):
    """A batch of incoming raw rows. Entities absent from the batch are None."""

    orders: DataFrame | None = None
    customers: DataFrame | None = None
    products: DataFrame | None = None

    def by_entity(self) -> dict[str, DataFrame]:
        """Return the batch's DataFrames by entity name, omitting absent entities."""
        return {entity: df for entity, df in self._asdict().items() if df is not None}


def refresh(
    warehouse: Warehouse,
    batch: LoadBatch,
    settings: ModelSettings,
    marts: Sequence[str] = (),
) -> None:
    """Apply a batch and commit the result in a single transaction. See ``apply_load``."""
    with warehouse.release("refresh live tables") as txn:
        apply_load(txn, batch, settings, marts)


def apply_load(
    txn: Transaction,
    batch: LoadBatch,
    settings: ModelSettings,
    marts: Sequence[str] = (),
) -> None:
    """Merge a batch, update all existing live marts, and build any missing ones named in ``marts``.

    The operation is idempotent and independent of batch order: the result always equals a full
    build from all rows loaded so far.
    """
    if unknown := [name for name in marts if name not in LIVE_MARTS]:
        raise ValueError(
            f"Unknown live mart {', '.join(unknown)}; choose from {', '.join(LIVE_MARTS)}"
        )
    tables_before = dict(txn.tables)
    changes = _merge_states(txn, batch)
    previous_settings = ModelSettings.from_json(
        txn.marks.get(_SETTINGS_MARKER, settings.to_json())
    )

    def refresh_mart(mart: LiveMart) -> None:
        if not mart.table.exists(txn):
            mart.rebuild(txn, settings)
            return
        if source_changes := {
            entity: df for entity, df in changes.items() if entity in mart.sources
        }:
            mart.update(txn, source_changes, settings)
        if previous_settings != settings:
            mart.restate(txn, previous_settings, settings)

    marts_to_refresh = [
        mart
        for name, mart in LIVE_MARTS.items()
        if name in marts or mart.table.exists(txn)
    ]
    map_concurrently(txn.spark, refresh_mart, marts_to_refresh)
    txn.marks[_SETTINGS_MARKER] = settings.to_json()
    if txn.tables != tables_before:
        txn.marks[_REFRESH_MARKER] = txn.marks.get(_REFRESH_MARKER, 0) + 1


def read_live_mart(warehouse: Warehouse, mart_name: str) -> DataFrame:
    """Read a live mart from the latest snapshot. Later commits don't affect the returned DataFrame."""
    return LIVE_MARTS[mart_name].table.read(warehouse.current())


def _merge_states(txn: Transaction, batch: LoadBatch) -> Changes:
    incoming = batch.by_entity()
    changes = map_concurrently(
        txn.spark,
        lambda entity: STATE_TABLES[entity].merge(txn, incoming[entity]),
        incoming,
    )
    return {
        entity: df
        for entity, df in zip(incoming, changes, strict=True)
        if df is not None
    }
