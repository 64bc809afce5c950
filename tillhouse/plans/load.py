"""Jobs that load landed files into the warehouse's raw tables.

A typed load atomically publishes three tables per entity: ``raw.<entity>`` with the accepted rows,
``load_errors.<entity>`` with the rejected lines and ``loaded_files.<entity>`` with the files read.
A file's rows and its manifest entry are committed together, so an interruption can't lose or duplicate a file.

A reload reads files that have expired from the landing zone from the archive. It uses the target
warehouse's archive unless another warehouse is passed as ``archive``.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.json_numbers import wrap_numbers, wrap_numbers_in_fields
from tillhouse.functions.money import sum_or_zero
from tillhouse.ingest.bson import bson_to_lines
from tillhouse.ingest.inference import build_field_columns, infer_table_schema
from tillhouse.ingest.typed import (
    get_accepted_rows,
    get_rejected_lines,
    type_lines,
    line_parse_error,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.json_text import compute_once, with_json_fields
from tillhouse.plans.archive import archived_entities, read_expired_lines
from tillhouse.session import (
    map_concurrently,
    field_session,
    json_session,
    run_concurrently,
)
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.lines import FILE_KEY, number_lines
from tillhouse.sources.paths import StoragePath
from tillhouse.sources.schemas import LOADED_ENTITIES, TEXT, Entity
from tillhouse.sources.scratch import Workspace
from tillhouse.sources.tables import RawTables, bind_to_session, create_empty_df
from tillhouse.sources.warehouse import (
    UNPARTITIONED,
    TableLayout,
    Transaction,
    Snapshot,
    Warehouse,
)

BY_INGESTION_DATE = TableLayout(partition_by=("ingestion_date",))
INFERRED_SCHEMA = "raw_inferred"
# Size of the BSON file chunk that a task processes at a time.
BSON_PIECE_BYTES = 4 * 1024**2


def raw_tables(tables: Snapshot) -> RawTables:
    """Read the three typed raw tables from a snapshot."""
    return RawTables(*(tables.read(f"raw.{entity}") for entity in RawTables._fields))


def load_errors(tables: Snapshot) -> DataFrame:
    """Return the rejected lines of all entities."""
    return union_all(
        tables.read(name)
        for name in tables.names("load_errors.") or ["load_errors.orders"]
    )


def create_raw_tables(warehouse: Warehouse, adopt_from: str | None = None) -> None:
    """Create any missing raw tables with their declared schemas.

    With ``adopt_from``, each new table references ``raw_<entity>.parquet`` in that directory without copying it.
    """
    source_dir = (
        StoragePath(warehouse.spark, adopt_from).absolute() if adopt_from else None
    )
    with warehouse.release("create raw tables") as txn:
        for entity in LOADED_ENTITIES:
            if f"raw.{entity.name}" not in txn:
                schema = StructType.fromDDL(
                    f"file_path string, line_number bigint, {entity.raw_schema}"
                )
                existing_path = (
                    f"{source_dir}/raw_{entity.name}.parquet" if source_dir else None
                )
                txn.create(
                    f"raw.{entity.name}", schema, BY_INGESTION_DATE, existing_path
                )


def append_new_files(
    zone: LandingZone,
    warehouse: Warehouse,
    entities: Sequence[Entity] = LOADED_ENTITIES,
) -> None:
    """Append the files that haven't been loaded yet. The append is atomic per table."""

    def append_entity(entity: Entity) -> None:
        with warehouse.release(f"append {entity.name}") as txn:
            if (
                lines := zone.scan_new(entity.name, _read_loaded_files(txn, entity))
            ) is not None:
                _append_typed_rows(
                    txn, entity, number_lines(type_lines(lines, entity), txn.workspace)
                )

    zone.finish_deliveries()
    create_raw_tables(warehouse)
    map_concurrently(zone.spark, append_entity, entities)


def append_lines(
    lines: DataFrame, warehouse: Warehouse, entities: Sequence[Entity] = LOADED_ENTITIES
) -> None:
    """Append numbered lines from outside the landing zone (e.g. converted or archived), skipping files already loaded."""
    lines = bind_to_session(lines, json_session(lines.sparkSession))
    create_raw_tables(warehouse)
    with warehouse.release("append lines") as txn:

        def append_entity(entity: Entity) -> None:
            new_lines = _exclude_files(
                lines.where(F.col("entity") == entity.name),
                _read_loaded_files(txn, entity),
            )
            _append_typed_rows(
                txn, entity, txn.workspace.keep(type_lines(new_lines, entity))
            )

        map_concurrently(warehouse.spark, append_entity, entities)


def append_bson_files(
    zone: LandingZone,
    warehouse: Warehouse,
    entities: Sequence[Entity] = LOADED_ENTITIES,
) -> None:
    """Convert landed BSON files that haven't been loaded yet to JSON lines and append them."""
    tables = warehouse.current()
    blocks = union_all(
        zone.new_blocks(entity.name, "bson", _read_loaded_files(tables, entity))
        for entity in entities
    )
    append_bson_blocks(blocks, warehouse, bytes_per_number=1, entities=entities)


def append_bson_blocks(
    blocks: DataFrame,
    warehouse: Warehouse,
    bytes_per_number: int,
    entities: Sequence[Entity] = LOADED_ENTITIES,
) -> None:
    """Append BSON files supplied as blocks. Block numbers increase by one every ``bytes_per_number`` bytes."""
    selected_blocks = blocks.where(
        F.col("entity").isin([entity.name for entity in entities])
    )
    with Workspace(warehouse.spark) as workspace:
        lines = bson_to_lines(
            selected_blocks, max(BSON_PIECE_BYTES // bytes_per_number, 1), workspace
        )
        append_lines(workspace.keep(lines), warehouse, entities)


def require_files(
    zone: LandingZone, archive: Warehouse, entities: Iterable[str]
) -> None:
    """Raise ``NoLandedFilesError`` unless every entity has files in the landing zone or the archive."""
    archived = archived_entities(archive.current())
    zone.require(entity for entity in entities if entity not in archived)


def reload_all_files(
    zone: LandingZone,
    warehouse: Warehouse,
    entities: Sequence[Entity] = LOADED_ENTITIES,
    archive: Warehouse | None = None,
) -> None:
    """Atomically replace the raw tables with the accepted lines of every landed or archived file."""
    zone.finish_deliveries()
    archived = (archive or warehouse).current()
    with warehouse.release("reload raw tables") as txn:

        def reload_entity(entity: Entity) -> None:
            for schema in ("raw", "load_errors", "loaded_files"):
                txn.drop(f"{schema}.{entity.name}")
            parse = partial(type_lines, entity=entity)
            _append_typed_rows(
                txn,
                entity,
                parse_all_files(zone, archived, entity.name, parse, txn.workspace),
            )

        map_concurrently(zone.spark, reload_entity, entities)


def reload_day(
    zone: LandingZone,
    warehouse: Warehouse,
    entity: Entity,
    day: date,
    archive: Warehouse | None = None,
) -> None:
    """Overwrite one ingestion date partition of a raw table. No other day's files are read or written."""
    zone.finish_deliveries()
    archived = (archive or warehouse).current()
    with warehouse.release(f"reload {entity.name} of {day}") as txn:
        typed_df = parse_all_files(
            zone,
            archived,
            entity.name,
            partial(type_lines, entity=entity),
            txn.workspace,
            day,
        )
        manifest = _summarize_file_loads(typed_df)
        if (loaded_files := _read_loaded_files(txn, entity)) is not None:
            manifest = manifest.unionByName(
                loaded_files.where(F.col("ingestion_date") != day)
            )
        run_concurrently(
            zone.spark,
            lambda: txn.replace_day(
                f"raw.{entity.name}", get_accepted_rows(typed_df), "ingestion_date", day
            ),
            lambda: txn.replace_day(
                f"load_errors.{entity.name}",
                get_rejected_lines(typed_df),
                "ingestion_date",
                day,
            ),
            lambda: txn.replace(f"loaded_files.{entity.name}", manifest),
        )


def reload_inferred(
    zone: LandingZone,
    warehouse: Warehouse,
    entities: Sequence[str] | None = None,
    archive: Warehouse | None = None,
) -> list[str]:
    """Rebuild one table per entity, inferring a column for every top-level field found in any of its files.

    Returns the entities that have a ``raw_inferred.<entity>`` table afterwards; read it with
    ``read_fields``. Lines that aren't JSON objects are quarantined in ``unreadable_lines.<entity>``. Each
    entity is committed in its own transaction, so one failure doesn't block the others.
    """
    zone.finish_deliveries()
    archived = (archive or warehouse).current()
    entities = sorted(set(entities or [*zone.entities(), *archived_entities(archived)]))
    require_files(zone, archive or warehouse, entities)

    def reload_entity(entity: str) -> bool:
        with warehouse.release(f"reload {entity} with an inferred schema") as txn:
            run_concurrently(
                zone.spark,
                lambda: _replace_inferred(txn, zone, archived, entity),
                lambda: _replace_unreadable_lines(txn, zone, archived, entity),
            )
        return f"{INFERRED_SCHEMA}.{entity}" in txn

    return list(
        compress(entities, map_concurrently(zone.spark, reload_entity, entities))
    )


def parse_all_files(
    zone: LandingZone,
    archived: Snapshot,
    entity: str,
    parse: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    day: date | None = None,
) -> DataFrame:
    """Parse, number and materialize an entity's landed and archived lines. A file in both locations is read once."""
    days = day and [day]
    parsed_df = number_lines(parse(zone.scan(entity, days)), workspace)
    expired_lines = read_expired_lines(zone, archived, entity, days)
    return (
        parsed_df
        if expired_lines is None
        else parsed_df.unionByName(workspace.keep(parse(expired_lines)))
    )


def reconcile_row_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return, per entity and day, the raw row counts in two snapshots and the count recorded as loaded in between."""
    entries = union_all(
        [
            create_empty_df(after.spark, "rows_before int, rows_appended bigint"),
            *_read_entity_tables(before, "raw", F.lit(1).alias("rows_before")),
            *_read_entity_tables(
                before, "loaded_files", (-F.col("rows_loaded")).alias("rows_appended")
            ),
            *_read_entity_tables(
                after, "loaded_files", F.col("rows_loaded").alias("rows_appended")
            ),
            *_read_entity_tables(
                after, "raw", F.lit(1).alias("rows_after"), F.col("_batch_id")
            ),
        ]
    )
    daily_counts = entries.groupBy("entity", "ingestion_date").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("rows_before", "rows_appended", "rows_after")
        ),
        F.count_distinct("_batch_id").alias("batches_after"),
    )
    return daily_counts.where(F.col("rows_after") > 0)


def _replace_inferred(
    txn: Transaction, zone: LandingZone, archived: Snapshot, entity: str
) -> None:
    lines = union_all(
        df
        for df in (zone.scan(entity), read_expired_lines(zone, archived, entity))
        if df is not None
    )
    # Staging reads numbers in text fields verbatim, so 3.50 must not be normalized to 3.5 in those fields.
    declared_fields = [
        field
        for spec in LOADED_ENTITIES
        if spec.name == entity
        for field in spec.record_fields
    ]
    text_fields = [field.name for field in declared_fields if field.data_type == TEXT]
    wrapped_df = compute_once(
        lines,
        text=wrap_numbers(
            wrap_numbers_in_fields("json_text", text_fields), keep_spelling=False
        ),
    )
    lines = bind_to_session(
        wrapped_df.selectExpr("entity", "ingestion_date", "text AS json_text"),
        field_session(zone.spark),
    )
    schema = infer_table_schema(lines)
    json_objects = with_json_fields(lines, F.col("json_text")).where(
        F.isnotnull("fields")
    )
    rows = json_objects.select(
        *build_field_columns(F.col("fields"), schema), "ingestion_date"
    )
    if schema.fields or not rows.isEmpty():
        txn.replace(
            f"{INFERRED_SCHEMA}.{entity}",
            rows,
            BY_INGESTION_DATE if schema.fields else UNPARTITIONED,
        )
    else:
        txn.drop(f"{INFERRED_SCHEMA}.{entity}")


def _replace_unreadable_lines(
    txn: Transaction, zone: LandingZone, archived: Snapshot, entity: str
) -> None:
    def flag_parse_errors(lines: DataFrame) -> DataFrame:
        parsed_df = with_json_fields(lines, F.col("json_text"), shape="struct<>")
        return parsed_df.withColumn("error", line_parse_error()).drop(
            "json_text", "fields"
        )

    flagged_lines = parse_all_files(
        zone, archived, entity, flag_parse_errors, txn.workspace
    )
    txn.replace(
        f"unreadable_lines.{entity}",
        get_rejected_lines(flagged_lines).hint("rebalance"),
    )


def _read_entity_tables(
    tables: Snapshot, schema: str, *columns: Column
) -> list[DataFrame]:
    return [
        tables.read(f"{schema}.{entity.name}").select(
            F.lit(entity.name).alias("entity"), "ingestion_date", *columns
        )
        for entity in LOADED_ENTITIES
        if f"{schema}.{entity.name}" in tables
    ]


def _read_loaded_files(tables: Snapshot, entity: Entity) -> DataFrame | None:
    table_name = f"loaded_files.{entity.name}"
    return tables.read(table_name) if table_name in tables else None


def _exclude_files(rows: DataFrame, files: DataFrame | None) -> DataFrame:
    return rows if files is None else rows.join(files, FILE_KEY, "left_anti")


def _summarize_file_loads(typed_df: DataFrame) -> DataFrame:
    return typed_df.groupBy(*FILE_KEY).agg(
        F.count_if(F.isnull("error")).alias("rows_loaded"),
        F.count("error.err_reason").alias("lines_rejected"),
    )


def _append_typed_rows(txn: Transaction, entity: Entity, typed_df: DataFrame) -> None:
    run_concurrently(
        txn.spark,
        lambda: txn.append(
            f"raw.{entity.name}", get_accepted_rows(typed_df), BY_INGESTION_DATE
        ),
        lambda: txn.append(
            f"load_errors.{entity.name}",
            get_rejected_lines(typed_df),
            BY_INGESTION_DATE,
        ),
        lambda: txn.append(
            f"loaded_files.{entity.name}", _summarize_file_loads(typed_df)
        ),
    )
