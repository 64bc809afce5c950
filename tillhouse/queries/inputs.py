"""Shared helpers for the predefined queries: default dates, input readers and temporary storage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.catalog import Models
from tillhouse.models.staging import ORDER_STAGING
from tillhouse.session import json_session
from tillhouse.settings import ModelSettings
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import read_raw_tables, read_table
from tillhouse.sources.warehouse import Warehouse

# The reporting period is the 18 months ending mid-2025; the as-of date is the following day.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 6, 30)
SETTINGS = ModelSettings(as_of=date(2025, 7, 1))
# Queries that update a stored table first backfill it with the rows ingested before this date.
BACKFILL_END = date(2025, 6, 1)


def read_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = SETTINGS
) -> Models:
    """Return the model catalog backed by the raw tables in ``data_dir``."""
    return Models(read_raw_tables(spark, data_dir), settings)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API response pages from ``data_dir``."""
    return read_table(json_session(spark), data_dir, "api_pages")


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``landed_lines`` table, for queries that parse the lines without restoring the source files."""
    return read_table(json_session(spark), data_dir, "landed_lines")


def read_staged_order_lines(
    spark: SparkSession, data_dir: str, last_column: str
) -> DataFrame:
    """Return the staged order lines with the columns up to and including ``last_column``."""
    return ORDER_STAGING.through(last_column).stage(
        read_table(spark, data_dir, "raw_orders")
    )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that exists for the lifetime of the application."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def create_temp_landing_zone(
    spark: SparkSession, file_format: str = "json"
) -> LandingZone:
    """Create an empty temporary landing zone that exists for the lifetime of the application."""
    return LandingZone(spark, create_scratch_dir(spark, "landing"), file_format)


def restore_landing_zone(
    spark: SparkSession, data_dir: str, *entities: str, days: Column | None = None
) -> LandingZone:
    """Restore the files in ``landed_lines`` to a new landing zone, optionally filtered by entity and date."""
    lines = read_table(spark, data_dir, "landed_lines")
    lines = lines.where(F.col("entity").isin(*entities)) if entities else lines
    zone = create_temp_landing_zone(spark)
    zone.restore(lines if days is None else lines.where(days))
    return zone
