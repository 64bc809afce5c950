"""Queries that extract the API responses in ``api_pages`` to landing zone files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.json_numbers import to_lossless_json
from tillhouse.functions.json_values import string_or_null
from tillhouse.ingest import batches, pages
from tillhouse.ingest.inference import count_non_nulls
from tillhouse.ingest.validation import count_failures_by_field, judge_records
from tillhouse.operators.joins import union_all
from tillhouse.operators.json_text import with_json_fields
from tillhouse.plans.extract import run_extract, summarize_extract
from tillhouse.plans.publish import validate_source_records
from tillhouse.queries.inputs import (
    create_temp_warehouse,
    create_temp_landing_zone,
    read_pages,
)
from tillhouse.session import field_session
from tillhouse.sources.landing import MISFIT_FIELDS
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_empty_df


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record in each page's latest successful response."""
    return pages.extract_page_records(read_pages(spark, data_dir)).select(
        "response_id",
        "record_no",
        *pages.PAGE_KEY,
        pages.field_count(pages.record_fields()),
        to_lossless_json("record").alias("record_json"),
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate valid records from invalid ones, and return each record's validation result."""
    warehouse = create_temp_warehouse(spark)
    validate_source_records(read_pages(spark, data_dir), warehouse)
    return warehouse.read("screened.records").drop("record_json")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by entity and field."""
    return count_failures_by_field(
        judge_records(pages.extract_page_records(read_pages(spark, data_dir)))
    )


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and record counts of each batch, and log the totals and failed entities."""
    page_summaries = batches.summarize_pages(
        batches.validate_responses(read_pages(spark, data_dir))
    )
    return summarize_extract(
        materialize(batches.summarize_batches(page_summaries))
    ).batches


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each batch has all the pages and records reported by the API."""
    return pages.completeness(read_pages(spark, data_dir))


def api_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, rate limits, errors, and pages recovered or lost after retries, per entity and day."""
    return pages.request_health(read_pages(spark, data_dir))


def extract_land_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records to the landing zone as JSON, then read them back."""
    landing_zone = create_temp_landing_zone(spark)
    run_extract(read_pages(spark, data_dir), landing_zone)
    string_fields = {
        name: string_or_null(F.col("fields")[name])
        for name in (
            "_source",
            "_batch_id",
            "_ingested_at",
            "order_id",
            "customer_id",
            "product_id",
        )
    }
    return with_json_fields(landing_zone.scan_all(), F.col("json_text")).select(
        "entity",
        "ingestion_date",
        string_fields["_source"].alias("_source"),
        string_fields["_batch_id"].alias("_batch_id"),
        string_fields["_ingested_at"].cast("timestamp_ntz").alias("_ingested_at"),
        F.coalesce(
            string_fields["order_id"],
            string_fields["customer_id"],
            string_fields["product_id"],
        ).alias("record_key"),
        pages.field_count(F.col("fields")),
        F.col("json_text").alias("record_json"),
    )


def extract_land_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records to the landing zone as Parquet, and return non-null counts per field and partition."""
    landing_zone = create_temp_landing_zone(spark, "parquet")
    run_extract(read_pages(spark, data_dir), landing_zone)
    schema = "entity string, ingestion_date date, column_name string, row_count long, filled_count long"
    counts = (
        count_non_nulls(landing_zone.read_columns(entity), "ingestion_date").withColumn(
            "entity", F.lit(entity)
        )
        for entity in landing_zone.entities()
    )
    counts_df = union_all(
        [create_empty_df(field_session(spark), schema), *counts]
    ).where("column_name != 'ingestion_date'")
    return counts_df.withColumnRenamed("column_name", "field_name")


def land_typed_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records to the landing zone as Parquet with their declared types, then read back the orders."""
    landing_zone = create_temp_landing_zone(spark, "typed-parquet")
    run_extract(read_pages(spark, data_dir), landing_zone)
    if (orders := landing_zone.read_columns(ORDERS.name)) is None:
        orders = create_empty_df(spark, f"{ORDERS.raw_schema}, {MISFIT_FIELDS} string")
    return orders.select(
        "ingestion_date", *(field.name for field in ORDERS.record_fields), MISFIT_FIELDS
    )
