"""Queries that load landed files into raw tables and profile those files.

The ``landed_lines`` table stores one row per line of each landed file, like the archive. Queries that run a
load job first restore those files to a landing zone.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest import evolution, inference, typed
from tillhouse.ingest.inventory import file_inventory
from tillhouse.operators.joins import union_all
from tillhouse.plans import load
from tillhouse.plans.archive import archive_before, storage_overview
from tillhouse.plans.extract import run_extract
from tillhouse.queries.inputs import (
    create_temp_warehouse,
    create_temp_landing_zone,
    read_landed_lines,
    read_pages,
    restore_landing_zone,
)
from tillhouse.session import field_session
from tillhouse.sources.lines import partition_path
from tillhouse.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, Entity
from tillhouse.sources.tables import RawTables, create_empty_df, read_table

# Block size of the ``bson_blocks`` table. It only affects how many blocks are batched into each task.
BSON_BLOCK_BYTES = 1024


def load_orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed order files with their declared schema and return the accepted rows."""
    return _load_typed(spark, data_dir, ORDERS)


def load_customers_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed customer files with their declared schema and return the accepted rows."""
    return _load_typed(spark, data_dir, CUSTOMERS)


def load_products_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed product files with their declared schema and return the accepted rows."""
    return _load_typed(spark, data_dir, PRODUCTS)


def load_errors_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three entities and return the 100 most recent rows from the load error tables."""
    warehouse = create_temp_warehouse(spark)
    load.reload_all_files(
        restore_landing_zone(spark, data_dir, *RawTables._fields), warehouse
    )
    return typed.get_recent_errors(load.load_errors(warehouse.current()))


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per declared column that are missing or would be rejected or truncated, without loading."""
    return typed.column_fit(read_landed_lines(spark, data_dir))


def load_raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed files to the existing raw tables and reconcile daily row counts."""
    warehouse = create_temp_warehouse(spark)
    load.create_raw_tables(warehouse, adopt_from=data_dir)
    pre_load_snapshot = warehouse.current()
    load.append_new_files(
        restore_landing_zone(spark, data_dir, *RawTables._fields), warehouse
    )
    return load.reconcile_row_counts(pre_load_snapshot, warehouse.current())


def load_parquet_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API responses as Parquet, load the files into new raw tables and reconcile row counts."""
    zone = create_temp_landing_zone(spark, "parquet")
    warehouse = create_temp_warehouse(spark)
    run_extract(read_pages(spark, data_dir), zone)
    pre_load_snapshot = warehouse.current()
    load.append_new_files(zone, warehouse)
    return load.reconcile_row_counts(pre_load_snapshot, warehouse.current())


def load_bson_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the BSON files in the ``bson_blocks`` table, load them into new raw tables and reconcile row counts."""
    file_path = F.concat(
        partition_path("raw"), F.col("file_id").cast("string"), F.lit(".bson")
    )
    blocks = read_table(spark, data_dir, "bson_blocks")
    blocks = blocks.withColumns(
        {"file_path": file_path, "file_size": F.lit(None).cast("bigint")}
    )
    warehouse = create_temp_warehouse(spark)
    pre_load_snapshot = warehouse.current()
    load.append_bson_blocks(blocks, warehouse, BSON_BLOCK_BYTES)
    return load.reconcile_row_counts(pre_load_snapshot, warehouse.current())


def load_raw_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload one table per entity with an inferred schema and return each column's type and completeness."""
    warehouse = create_temp_warehouse(spark)
    entities = load.reload_inferred(restore_landing_zone(spark, data_dir), warehouse)
    schema = "entity string, column_name string, data_type string, row_count long, filled_count long"
    tables = {
        entity: warehouse.current().read_fields(f"{load.INFERRED_SCHEMA}.{entity}")
        for entity in entities
    }
    profiles = (
        inference.profile_columns(df).withColumn("entity", F.lit(entity))
        for entity, df in tables.items()
    )
    return union_all([create_empty_df(field_session(spark), schema), *profiles])


def raw_partition_reload(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 7, 14)
) -> DataFrame:
    """Reload the orders partition for ``run_date`` from the landed files and return its rows."""
    warehouse = create_temp_warehouse(spark)
    date_filter = F.col("ingestion_date") == run_date
    load.reload_day(
        restore_landing_zone(spark, data_dir, ORDERS.name, days=date_filter),
        warehouse,
        ORDERS,
        run_date,
    )
    partition = warehouse.read("raw.orders").where(date_filter)
    return partition.select(
        *typed.LINE_COLUMNS,
        "ingestion_date",
        *(field.name for field in ORDERS.record_fields),
    )


def raw_archive_parquet(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Archive the files landed before ``cutoff`` and return the storage location of each day's lines."""
    zone = restore_landing_zone(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    archive_before(zone, warehouse, cutoff)
    return storage_overview(zone, warehouse.current())


def raw_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inventory of landed files and their sizes by entity and date."""
    return file_inventory(read_landed_lines(spark, data_dir))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect day-to-day schema drift: added fields, removed fields and type changes."""
    return evolution.field_changes(read_landed_lines(spark, data_dir))


def raw_nested_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path in each entity's records, with its inferred type."""
    return inference.nested_schema(read_landed_lines(spark, data_dir))


def stg_orders_evolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order lines from landed files, handling schema evolution (one renamed and one added source field)."""
    return evolution.stage_evolved_orders(read_landed_lines(spark, data_dir))


def _load_typed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    load.reload_all_files(
        restore_landing_zone(spark, data_dir, entity.name), warehouse, [entity]
    )
    return warehouse.read(f"raw.{entity.name}").drop("ingestion_date")
