"""Maintain the SCD Type 2 customer history, even when batches arrive out of order."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_start
from tillhouse.incremental.keyed import KeyedTable
from tillhouse.models.history import customer_observations, customer_versions
from tillhouse.models.staging import CUSTOMER_STAGING
from tillhouse.operators.joins import is_in_dates, collect_distinct_dates, lookup
from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.warehouse import TableLayout, Transaction, Warehouse

CUSTOMER_HISTORY = KeyedTable("history.customers", ("customer_id", "version_no"))
OBSERVATIONS_TABLE = "history.customer_observations"


def update_customer_history(warehouse: Warehouse, raw_customers: DataFrame) -> None:
    """Apply a batch and commit the result in a single transaction. See ``apply_to_history``."""
    with warehouse.release("extend customer history") as txn:
        apply_to_history(txn, raw_customers)


def apply_to_history(txn: Transaction, raw_customers: DataFrame) -> None:
    """Append a batch's observations and recompute the versions of the affected customers.

    A late-arriving batch can split a version in two, which can't be derived from the versions alone,
    so the underlying observations are stored as well.
    """
    observations = customer_observations(raw_customers).withColumn(
        "month", month_start("ingested_at")
    )
    txn.append(OBSERVATIONS_TABLE, observations, TableLayout(partition_by=("month",)))
    incoming = txn.last_write(OBSERVATIONS_TABLE)
    if not CUSTOMER_HISTORY.exists(txn):
        CUSTOMER_HISTORY.replace(txn, customer_versions(incoming), incoming.count())
        return
    customer_ids = incoming.select("customer_id").distinct()
    affected_rows = lookup(
        txn.read(OBSERVATIONS_TABLE), customer_ids, "customer_id", "left_semi"
    )
    # Scan only the ids to find these customers' month partitions, then read full rows from just those.
    affected_rows = affected_rows.where(
        is_in_dates("month", collect_distinct_dates(affected_rows, "month"))
    )
    deduplicated = latest_per_key(
        affected_rows, ["customer_id", "ingested_at"], CUSTOMER_STAGING.recency
    )
    stale_versions = lookup(
        CUSTOMER_HISTORY.read(txn), customer_ids, "customer_id", "left_semi"
    )
    CUSTOMER_HISTORY.upsert(txn, customer_versions(deduplicated), stale_versions)
