"""Pipeline that loads the raw tables with inferred schemas and defers casting to staging.

The casts follow the rules of the typed load, but are permissive: a value that fails to cast becomes null
without rejecting its row, and strings are never truncated.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.functions.json_numbers import to_lossless_json
from tillhouse.ingest.typed import cast_lines
from tillhouse.models.catalog import MODEL_BY_NAME, RAW_TABLES
from tillhouse.operators.joins import union_all
from tillhouse.operators.json_text import compute_once
from tillhouse.plans.build import MART_SCHEMA, BuildResult, register_views, run_build
from tillhouse.plans.load import INFERRED_SCHEMA, reload_inferred
from tillhouse.session import field_session
from tillhouse.settings import ModelSettings
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import LOADED_ENTITIES, Entity
from tillhouse.sources.tables import RawTables, bind_to_session, create_empty_df
from tillhouse.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

CAST_SCHEMA = "cast"


@dataclass(frozen=True)
class InferredRun:
    """Result of ``run_inferred``. ``refusals`` counts values nulled by failed casts per ``entity`` and ``column_name``."""

    build: BuildResult
    refusals: DataFrame


def run_inferred(
    zone: LandingZone,
    warehouse: Warehouse,
    settings: ModelSettings,
    schema: str = MART_SCHEMA,
) -> InferredRun:
    """Reload all landed files with inferred schemas, cast them, and build and test the marts.

    The cast tables and all models are then registered as SQL views under their own names.
    """
    reload_inferred(zone, warehouse)
    with warehouse.release("cast the inferred tables") as txn:
        txn.replace_all(
            {
                f"{CAST_SCHEMA}.{entity.name}": _cast_to_declared_schema(txn, entity)
                for entity in LOADED_ENTITIES
            }
        )
    cast_failures = union_all(
        _count_cast_failures(txn, entity) for entity in LOADED_ENTITIES
    )
    log.info(
        "Refused values: %s",
        {
            f"{entity}.{name}": count
            for entity, name, count in cast_failures.collect()
            if count
        },
    )
    build_result = run_build(read_cast_tables(txn), warehouse, settings, schema=schema)
    register_views(build_result.models, [*RAW_TABLES, *MODEL_BY_NAME])
    return InferredRun(build_result, cast_failures)


def read_cast_tables(tables: Snapshot) -> RawTables:
    """Read the cast tables from the last inferred run as drop-in replacements for the typed raw tables."""
    return RawTables(
        *(
            tables.read(f"{CAST_SCHEMA}.{entity}").drop("misfits")
            for entity in RawTables._fields
        )
    )


def register_inferred_views(tables: Snapshot) -> SparkSession:
    """Register each inferred table as the temp view ``raw_inferred_<entity>`` and return the session used.

    The session is case-sensitive if any table has column names that differ only in case.
    """
    views = {
        name.replace(".", "_", 1): tables.read_fields(name)
        for name in tables.names(f"{INFERRED_SCHEMA}.")
    }
    has_case_collision = any(
        len({name.lower() for name in df.columns}) < len(df.columns)
        for df in views.values()
    )
    session = field_session(tables.spark) if has_case_collision else tables.spark
    for name, df in views.items():
        bind_to_session(df, session).createOrReplaceTempView(quoted(name))
    return session


def _cast_to_declared_schema(tables: Snapshot, entity: Entity) -> DataFrame:
    """Cast an inferred table to its declared schema via JSON, so the result doesn't depend on the inferred types."""
    if (table_name := f"{INFERRED_SCHEMA}.{entity.name}") in tables:
        inferred_df = tables.read_fields(table_name)
    else:
        inferred_df = create_empty_df(tables.spark, "ingestion_date date")
    present_cols = [
        field.name
        for field in entity.record_fields
        if field.name in inferred_df.columns
    ]
    lines = compute_once(
        inferred_df.select("ingestion_date", *present_cols),
        json_text=to_lossless_json(F.struct(*present_cols)),
    )
    return cast_lines(lines.drop(*present_cols), entity.record_fields)


def _count_cast_failures(tables: Snapshot, entity: Entity) -> DataFrame:
    failures = {
        field.name: F.count_if(F.array_contains("misfits", field.name))
        for field in entity.record_fields
    }
    count_structs = [
        F.struct(
            F.lit(name).alias("column_name"), failures[name].alias("refused_values")
        )
        for name in failures
    ]
    counts_df = tables.read(f"{CAST_SCHEMA}.{entity.name}").agg(
        F.array(*count_structs).alias("counts")
    )
    return counts_df.select(F.lit(entity.name).alias("entity"), F.inline("counts"))
