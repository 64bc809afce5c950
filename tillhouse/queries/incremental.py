"""Replay the raw tables as a backfill followed by incremental loads, and return the resulting tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.history import CUSTOMER_HISTORY, update_customer_history
from tillhouse.incremental.refresh import LoadBatch, read_live_mart, refresh
from tillhouse.incremental.states import ORDER_STATES
from tillhouse.incremental.watermark import DATED_LINES, append_newer_lines
from tillhouse.queries.inputs import BACKFILL_END, SETTINGS, create_temp_warehouse
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.tables import RawTables, read_raw_tables, read_table

# Simulate late-arriving data: rows from the end of the backfill through this date are loaded after newer ones.
DELAYED_THROUGH = date(2025, 6, 15)


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfilled order lines, plus those dated after the backfill's high watermark."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    warehouse = create_temp_warehouse(spark)
    append_newer_lines(warehouse, raw_orders.where(_in_backfill()))
    append_newer_lines(warehouse, raw_orders)
    return DATED_LINES.read(warehouse.current()).select(
        *ORDERS.key,
        "customer_id",
        "order_status",
        "order_date",
        "price_cents",
        "ingested_at",
        "loaded_by"
    )


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged order lines after merging the backfill, recent and delayed loads, then replaying the recent one."""
    backfill, recent, delayed = _split_incremental_loads(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    for load in (backfill, recent, delayed, recent):
        refresh(warehouse, LoadBatch(load.orders), SETTINGS)
    return ORDER_STATES.staged(warehouse.current())


def incremental_mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order mart after three incremental loads of orders, customers and products."""
    warehouse = create_temp_warehouse(spark)
    for load in _split_incremental_loads(spark, data_dir):
        refresh(warehouse, LoadBatch(*load), SETTINGS, ["mart_orders"])
    return read_live_mart(warehouse, "mart_orders")


def incremental_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue after three incremental loads, with each day's gross revenue after the first load."""
    warehouse = create_temp_warehouse(spark)
    versions = []
    for load in _split_incremental_loads(spark, data_dir):
        refresh(warehouse, LoadBatch(load.orders), SETTINGS, ["mart_revenue_daily"])
        versions.append(read_live_mart(warehouse, "mart_revenue_daily"))
    initial_revenue = F.col("gross_revenue_dollars").alias("initial_gross_dollars")
    return _join_previous_value(
        versions[-1], versions[0], "order_date", initial_revenue
    )


def incremental_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer mart refreshed as of a month after the backfill, with each customer's prior active status."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    versions = []
    for predicate, settings in (
        (_in_backfill(), replace(SETTINGS, as_of=BACKFILL_END)),
        (~_in_backfill(), SETTINGS),
    ):
        refresh(
            warehouse,
            LoadBatch(raw.orders.where(predicate), raw.customers.where(predicate)),
            settings,
            ["mart_customers"],
        )
        versions.append(read_live_mart(warehouse, "mart_customers"))
    return _join_previous_value(
        versions[-1], versions[0], "customer_id", F.col("is_active").alias("was_active")
    )


def scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, built from the backfill and updated with later rows."""
    raw_customers = read_table(spark, data_dir, "raw_customers")
    warehouse = create_temp_warehouse(spark)
    update_customer_history(warehouse, raw_customers.where(_in_backfill()))
    update_customer_history(warehouse, raw_customers.where(~_in_backfill()))
    return CUSTOMER_HISTORY.read(warehouse.current())


def _in_backfill() -> Column:
    return F.col("ingestion_date") < BACKFILL_END


def _split_incremental_loads(spark: SparkSession, data_dir: str) -> list[RawTables]:
    raw = read_raw_tables(spark, data_dir)
    ingestion_date = F.col("ingestion_date")
    is_recent = ingestion_date > DELAYED_THROUGH
    is_delayed = ingestion_date.between(BACKFILL_END, DELAYED_THROUGH)
    return [
        raw.where(predicate) for predicate in (_in_backfill(), is_recent, is_delayed)
    ]


def _join_previous_value(
    current_df: DataFrame, previous_df: DataFrame, key: str, value: Column
) -> DataFrame:
    previous_values = previous_df.select(F.col(key).alias("earlier_key"), value)
    return current_df.join(
        previous_values, F.col(key).eqNullSafe(F.col("earlier_key")), "left"
    ).drop("earlier_key")
