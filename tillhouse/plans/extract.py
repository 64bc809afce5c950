"""Extract job: validate API response records and write them to the landing zone with batch metadata."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tillhouse.functions.dates import to_calendar_date, timestamp_literal
from tillhouse.functions.json_numbers import to_lossless_json
from tillhouse.ingest import batches
from tillhouse.ingest.inference import build_field_columns, collect_field_names
from tillhouse.ingest.pages import BATCH_KEY, explode_records, parse_responses
from tillhouse.ingest.typed import cast_lines
from tillhouse.ingest.validation import judge_records
from tillhouse.operators.joins import union_all
from tillhouse.operators.json_text import compute_once
from tillhouse.operators.slices import SlicedRows
from tillhouse.session import (
    map_concurrently,
    field_session,
    json_session,
    run_concurrently,
)
from tillhouse.sources.landing import (
    MISFIT_FIELDS,
    OTHER_FIELDS,
    TARGET_PATH_COLUMN,
    StagedWrite,
    LandingZone,
)
from tillhouse.sources.lines import partition_path
from tillhouse.sources.schemas import BATCH_FIELDS, LOADED_ENTITIES
from tillhouse.sources.scratch import Workspace, materialize
from tillhouse.sources.tables import bind_to_session

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """Result of an extract: status and row counts per batch in ``batches``, and per entity in ``entities``."""

    batches: DataFrame
    entities: DataFrame
    rows_landed: int
    failed_batches: int


def run_extract(
    pages: DataFrame, zone: LandingZone, entities: Sequence[str] | None = None
) -> ExtractResult:
    """Land the valid records of every successful batch that isn't in the landing zone yet.

    Invalid records are quarantined. A failed batch writes nothing, doesn't block other batches,
    and is landed by a later run once its missing pages have been fetched. A batch that has already
    landed isn't parsed again; its stored summary is reported instead.
    """
    pages = bind_to_session(pages, json_session(pages.sparkSession))
    if entities:
        pages = pages.where(F.col("entity").isin(*entities))
    zone.finish_deliveries()
    landed_batches = zone.landed_batches()
    if landed_batches is None:
        return summarize_extract(_land_batches(pages, zone), entities or ())

    summary = landed_batches.join(
        pages.select(*BATCH_KEY).distinct(), list(BATCH_KEY), "left_semi"
    )
    pending_pages = pages.join(landed_batches, list(BATCH_KEY), "left_anti")
    # Filter on the earliest pending timestamp as a literal so predicate pushdown can skip older response bodies.
    if since := pending_pages.agg(F.min("fetched_at")).first()[0]:
        summary = summary.unionByName(
            _land_batches(
                pending_pages.where(F.col("fetched_at") >= timestamp_literal(since)),
                zone,
            )
        )
    return summarize_extract(summary, entities or ())


def summarize_extract(
    summary: DataFrame, expected_entities: Sequence[str] = ()
) -> ExtractResult:
    """Aggregate a batch summary by entity and log the totals. Expected entities without batches count as empty."""
    expected_df = summary.sparkSession.range(1).select(
        F.explode(F.lit(list(expected_entities)).cast("array<string>"))
    )
    entity_summary = batches.summarize_entities(
        union_all([summary, expected_df.toDF("entity")])
    )
    entity_rows = entity_summary.collect()
    rows_landed = sum(row.rows_landed for row in entity_rows)
    log.info(
        "Extracted %d rows and dropped %d; failed: %s; sent nothing: %s",
        rows_landed,
        sum(row.rows_dropped for row in entity_rows),
        sorted(row.entity for row in entity_rows if row.status == "failed"),
        sorted(row.entity for row in entity_rows if row.status == "empty"),
    )
    return ExtractResult(
        summary,
        entity_summary,
        rows_landed,
        sum(row.failed_batches for row in entity_rows),
    )


def prepare_pages_for_landing(pages: DataFrame, accepted_pages: DataFrame) -> DataFrame:
    """Filter responses to ``accepted_pages``, add their batch's ingestion date and time, and repartition for writing.

    Response bodies are shuffled once, which serves the join, splits large days and coalesces small ones. Each task
    writes to few directories, so the file count is roughly the number of tasks plus the number of directories.
    """
    join_keys = ("entity", "response_id")
    ingestion_cols = ("ingestion_date", "ingested_at")
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = SlicedRows.of(
        pages,
        [F.col("entity"), to_calendar_date("fetched_at")],
        "response_id",
        num_partitions,
    )
    joined_df = slices.lookup(
        slices.rows,
        accepted_pages.select(*join_keys, F.struct(*ingestion_cols).alias("stamp")),
        *join_keys,
    )
    return joined_df.where(F.isnotnull("stamp")).select(*pages.columns, "stamp.*")


def _land_batches(pages: DataFrame, zone: LandingZone) -> DataFrame:
    """Commit successful batches together with their manifest entries, and return a summary of all batches."""
    with Workspace(zone.spark) as workspace, zone.delivery() as delivery:
        # The first pass over the bodies stores only per-page validation results. The second writes the accepted pages.
        page_results = workspace.keep(
            batches.summarize_pages(batches.validate_responses(pages))
        )
        summary = materialize(batches.summarize_batches(page_results))
        successful_batches = summary.where(F.col("status") == "success")
        if successful_batches.isEmpty():
            return summary
        accepted_pages = prepare_pages_for_landing(
            pages, page_results.join(successful_batches, list(BATCH_KEY))
        )
        run_concurrently(
            zone.spark,
            lambda: _land_records(
                accepted_pages, zone.file_format, delivery, workspace
            ),
            lambda: delivery.write(
                successful_batches.withColumn(TARGET_PATH_COLUMN, F.lit("batches/")),
                "parquet",
            ),
        )
    return summary


def _land_records(
    pages: DataFrame, file_format: str, delivery: StagedWrite, workspace: Workspace
) -> None:
    if file_format == "json":
        _land_as_json(_parse_and_validate_records(pages), delivery)
        return
    # Each entity has its own schema and needs a separate write. Materialize the pages so the writes share one shuffle.
    pages = bind_to_session(workspace.keep(pages), field_session(pages.sparkSession))
    records = _parse_and_validate_records(pages, keep_spelling=file_format != "parquet")
    write_records = _land_as_variants if file_format == "parquet" else _land_as_declared
    run_concurrently(
        pages.sparkSession,
        lambda: write_records(records.where("is_valid"), delivery),
        lambda: _land_as_json(records.where("NOT is_valid"), delivery),
    )


def _parse_and_validate_records(
    pages: DataFrame, keep_spelling: bool = True
) -> DataFrame:
    target_path = F.when(F.col("is_valid"), partition_path("raw")).otherwise(
        partition_path("quarantine")
    )
    return judge_records(
        explode_records(parse_responses(pages, keep_spelling))
    ).withColumn(TARGET_PATH_COLUMN, target_path)


def _land_as_json(records: DataFrame, delivery: StagedWrite) -> None:
    json_line = F.when(F.col("is_valid"), batches.json_with_metadata()).otherwise(
        _quarantine_payload()
    )
    delivery.write(records.select(TARGET_PATH_COLUMN, json_line), "text")


def _land_as_variants(records: DataFrame, delivery: StagedWrite) -> None:
    """Write each record field as a variant column, which holds any value and keeps schemas compatible across days."""
    metadata = batches.batch_metadata()
    field_names = collect_field_names(records, batches.fields_with_metadata())

    def write_entity(entity: str) -> None:
        fields = [
            StructField(name, StringType() if name in metadata else VariantType())
            for name in field_names[entity]
        ]
        columns = build_field_columns(
            batches.fields_with_metadata(), StructType(fields)
        )
        delivery.write(
            records.where(F.col("entity") == entity).select(
                TARGET_PATH_COLUMN, *columns
            ),
            "parquet",
        )

    map_concurrently(records.sparkSession, write_entity, field_names)


def _land_as_declared(records: DataFrame, delivery: StagedWrite) -> None:
    """Write declared fields as typed columns. Undeclared fields and values that fail to cast are preserved as JSON."""
    declared_fields = {entity.name: entity.record_fields for entity in LOADED_ENTITIES}

    def write_entity(entity: str | None) -> None:
        fields = declared_fields.get(entity, BATCH_FIELDS)
        field_names = [field.name for field in fields]
        entity_df = records.where(
            F.col("entity") == entity
            if entity
            else ~F.col("entity").isin(*declared_fields)
        )
        lines = compute_once(
            entity_df.select(
                TARGET_PATH_COLUMN, batches.fields_with_metadata().alias("sent")
            ),
            json_text=to_lossless_json("sent"),
        )
        rescued_fields = F.map_filter(
            "sent",
            lambda name, _: ~name.isin(field_names) | F.array_contains("misfits", name),
        )
        rescued_cols = F.array_join("misfits", ",").alias(
            MISFIT_FIELDS
        ), to_lossless_json(rescued_fields).alias(OTHER_FIELDS)
        delivery.write(
            cast_lines(lines, fields).select(
                TARGET_PATH_COLUMN, *field_names, *rescued_cols
            ),
            "parquet",
        )

    map_concurrently(records.sparkSession, write_entity, [*declared_fields, None])


def _quarantine_payload() -> Column:
    return to_lossless_json(
        F.struct("batch_id", "response_id", "record_no", "bad_fields", "record")
    )
