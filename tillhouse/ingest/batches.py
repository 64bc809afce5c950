"""Determine which extract batches succeeded and add metadata to their records. Landing a batch is all-or-nothing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_calendar_date, format_iso_utc
from tillhouse.functions.json_numbers import to_lossless_json
from tillhouse.ingest.pages import (
    BATCH_KEY,
    PAGE_KEY,
    explode_records,
    parse_responses,
    record_fields,
)
from tillhouse.ingest.validation import judge_records


def validate_responses(pages: DataFrame) -> DataFrame:
    """Return every record of every response with its validation result. A response without records keeps one row."""
    return judge_records(explode_records(parse_responses(pages), keep_empty=True))


def summarize_pages(validated_records: DataFrame) -> DataFrame:
    """Aggregate the output of ``validate_responses`` to one narrow row per page.

    ``response_id`` and the record counts come from the page's latest successful response.
    They are null if the page has no successful response.
    """
    responses = validated_records.groupBy(
        *PAGE_KEY, "response_id", "fetched_at", "is_good"
    ).agg(
        F.count_if("is_valid").alias("valid_records"),
        F.count_if(F.isnotnull("record_no") & ~F.col("is_valid")).alias(
            "invalid_records"
        ),
    )
    successful_response_id = F.when(F.col("is_good"), F.col("response_id"))
    return responses.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("requests"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(successful_response_id).alias("response_id"),
        F.max_by("valid_records", successful_response_id).alias("valid_records"),
        F.max_by("invalid_records", successful_response_id).alias("invalid_records"),
    )


def summarize_batches(page_summaries: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_pages`` per batch. A batch fails if any page has no successful response."""
    succeeded = F.bool_and(F.isnotnull("response_id"))
    return page_summaries.groupBy(*BATCH_KEY).agg(
        F.when(succeeded, "success").otherwise("failed").alias("status"),
        F.sum("requests").alias("requests"),
        F.when(succeeded, F.sum("valid_records")).otherwise(0).alias("rows_landed"),
        F.when(succeeded, F.sum("invalid_records")).otherwise(0).alias("rows_dropped"),
        to_calendar_date(F.min("first_fetched_at")).alias("ingestion_date"),
        F.max("last_fetched_at").alias("ingested_at"),
    )


def summarize_entities(batch_summaries: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_batches`` per entity, with a status of 'failed', 'empty' or 'success'."""
    failed_batches = F.count_if(F.col("status") == "failed")
    rows_landed = F.coalesce(F.sum("rows_landed"), F.lit(0))
    return batch_summaries.groupBy("entity").agg(
        F.when(failed_batches > 0, "failed")
        .when(rows_landed == 0, "empty")
        .otherwise("success")
        .alias("status"),
        F.count("batch_id").alias("batches"),
        failed_batches.alias("failed_batches"),
        rows_landed.alias("rows_landed"),
        F.coalesce(F.sum("rows_dropped"), F.lit(0)).alias("rows_dropped"),
    )


def batch_metadata() -> dict[str, Column]:
    """Return the metadata fields added to every landed record. They overwrite source fields with the same names."""
    return {
        "_source": F.col("entity"),
        "_batch_id": F.col("batch_id"),
        "_ingested_at": format_iso_utc("ingested_at"),
    }


def fields_with_metadata() -> Column:
    """Return the fields of ``record`` merged with ``batch_metadata``, as a map of variants."""
    metadata = batch_metadata()
    source_map = F.map_filter(record_fields(), lambda name, _: ~name.isin(*metadata))
    metadata_map = F.map_from_arrays(
        F.lit(list(metadata)),
        F.array(*(col.cast("variant") for col in metadata.values())),
    )
    return F.map_concat(source_map, metadata_map)


def json_with_metadata() -> Column:
    """Serialize ``record`` merged with ``batch_metadata`` as a JSON string."""
    return to_lossless_json(fields_with_metadata())
