"""Incremental refresh job: update the live tables from the warehouse's raw tables."""

from collections.abc import Sequence

from tillhouse.incremental.history import CUSTOMER_HISTORY, apply_to_history
from tillhouse.incremental.refresh import LoadBatch, apply_load
from tillhouse.settings import ModelSettings
from tillhouse.sources.warehouse import TableNotFoundError, Warehouse


def run_incremental_merge(
    warehouse: Warehouse,
    settings: ModelSettings,
    marts: Sequence[str] = (),
    history: bool = False,
) -> None:
    """Merge the raw rows loaded since the last run, regardless of their dates.

    ``marts`` and ``history`` initialize tables that aren't maintained yet; existing ones are always updated.
    A merge only advances state. It doesn't propagate deletes for rows that a reload has removed.
    """
    with warehouse.release("catch up with the raw tables") as txn:
        if not txn.names("raw."):
            raise TableNotFoundError(
                f"The warehouse at {warehouse.root} has no raw tables; load them first"
            )
        batch = LoadBatch(
            *(txn.take_unread(f"raw.{entity}", "live") for entity in LoadBatch._fields)
        )
        apply_load(txn, batch, settings, marts)
        if history or CUSTOMER_HISTORY.exists(txn):
            customers = txn.take_unread("raw.customers", "history")
            if customers is not None:
                apply_to_history(txn, customers)
