"""Stream the input tables until all available data is processed, then return the output tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.refresh import LoadBatch, read_live_mart, refresh
from tillhouse.incremental.states import ORDER_STATES
from tillhouse.queries.inputs import (
    SETTINGS,
    create_temp_warehouse,
    restore_landing_zone,
)
from tillhouse.session import json_session, run_concurrently
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.tables import read_table, stream_table
from tillhouse.streaming import monitors
from tillhouse.streaming.orders import start_landed_orders_stream, start_raw_rows_stream


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the staged order lines from a stream of new landing zone files and return them."""
    warehouse = create_temp_warehouse(spark)
    landing_zone, _ = run_concurrently(
        spark,
        lambda: restore_landing_zone(spark, data_dir, ORDERS.name),
        lambda: refresh(
            warehouse, LoadBatch(read_table(spark, data_dir, "raw_orders")), SETTINGS
        ),
    )
    start_landed_orders_stream(landing_zone, warehouse, SETTINGS).awaitTermination()
    return ORDER_STATES.staged(warehouse.current())


def stream_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue from a stream of order updates, where later updates can retract revenue."""
    return _run_streaming_mart(spark, data_dir, "mart_revenue_daily", "orders")


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's last order time and active flag from the order stream."""
    return _run_streaming_mart(spark, data_dir, "int_customer_activity", "orders")


def stream_orders_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed order lines with streamed customer locations, regardless of which arrives first."""
    return _run_streaming_mart(spark, data_dir, "located_lines", "orders", "customers")


def stream_validate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of failed API responses and of valid and invalid records."""
    warehouse = create_temp_warehouse(spark)
    monitors.validate_pages(
        stream_table(json_session(spark), data_dir, "api_pages"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.PAGE_COUNTS)


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of rows, duplicate rows and null keys in the order feed."""
    warehouse = create_temp_warehouse(spark)
    monitors.monitor_order_feed(
        stream_table(spark, data_dir, "raw_orders"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.DAILY_WINDOWS)


def _run_streaming_mart(
    spark: SparkSession, data_dir: str, mart: str, *entities: str
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    streams = LoadBatch(
        **{
            entity: stream_table(spark, data_dir, f"raw_{entity}")
            for entity in entities
        }
    )
    start_raw_rows_stream(streams, warehouse, SETTINGS, [mart]).awaitTermination()
    return read_live_mart(warehouse, mart)
