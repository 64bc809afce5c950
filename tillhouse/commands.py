"""CLI command handlers. Each returns its exit code, or None for 0."""

import os
from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.directory import ANALYSES, AnalysisContext
from tillhouse.incremental.refresh import KEYED_TABLES
from tillhouse.ingest.api import (
    PaginatedApi,
    retry_failed_pages,
    fetch_pages,
    get_next_response_id,
)
from tillhouse.ingest.evolution import field_changes
from tillhouse.ingest.inference import nested_schema
from tillhouse.ingest.inventory import file_inventory
from tillhouse.ingest.pages import completeness, request_health
from tillhouse.ingest.typed import column_fit, get_recent_errors
from tillhouse.metrics.registry import METRICS, MetricRequest, evaluate
from tillhouse.models.catalog import (
    MODEL_BY_NAME,
    MODELS,
    RAW_TABLES,
    Models,
    select_models,
)
from tillhouse.plans import load as loads
from tillhouse.plans.archive import ARCHIVED_LINES, archive_before
from tillhouse.plans.audit import row_count_history, run_data_tests, snapshot_row_counts
from tillhouse.plans.build import (
    get_last_build_settings,
    register_functions,
    register_views,
    run_build,
    with_stored_marts,
)
from tillhouse.plans.carts import build_user_carts
from tillhouse.plans.catch_up import run_incremental_merge
from tillhouse.plans.elt import run_elt
from tillhouse.plans.extract import run_extract
from tillhouse.plans.inferred import (
    CAST_SCHEMA,
    read_cast_tables,
    register_inferred_views,
    run_inferred,
)
from tillhouse.plans.publish import default_orphans, publish_star, quarantine_orphans
from tillhouse.plans.report import render_report, build_report_lines
from tillhouse.quality.alerts import MONITORS
from tillhouse.quality.feeds import row_counts
from tillhouse.queries.directory import QUERIES
from tillhouse.session import json_session
from tillhouse.settings import ModelSettings
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.lines import with_file_path
from tillhouse.sources.paths import StoragePath
from tillhouse.sources.schemas import LOADED_ENTITIES, TABLE_SCHEMAS, Entity
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import RawTables, stream_table
from tillhouse.sources.warehouse import Snapshot, Warehouse
from tillhouse.streaming.monitors import monitor_order_feed, validate_pages
from tillhouse.streaming.orders import start_landed_orders_stream

PUBLISHERS = {
    "star": publish_star,
    "orphans-quarantined": quarantine_orphans,
    "orphans-defaulted": default_orphans,
}
PAGE_INSPECTIONS = {"completeness": completeness, "health": request_health}
ZONE_INSPECTIONS = {
    "files": file_inventory,
    "drift": field_changes,
    "schema": nested_schema,
    "fit": column_fit,
}
STREAM_MONITORS = {"api_pages": validate_pages, "raw_orders": monitor_order_feed}


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch a new batch of every entity from the API and append the responses to the pages table."""
    headers = {"X-API-Key": os.environ[args.api_key_env]} if args.api_key_env else {}
    api = PaginatedApi(args.url, headers, args.page_size, args.connections)
    if args.lost:
        responses = retry_failed_pages(api, _read_pages(spark, args))
    else:
        first_id = (
            get_next_response_id(_read_pages(spark, args))
            if StoragePath(spark, args.pages).exists()
            else 1
        )
        responses = fetch_pages(spark, api, args.entities, first_id)
    responses.write.mode("append").parquet(args.pages)


def extract(spark: SparkSession, args: Namespace) -> int:
    """Validate API records, write them to the landing zone and report on each batch; exit 1 if any batch fails."""
    result = run_extract(
        _read_pages(spark, args), _get_landing_zone(spark, args), args.entities
    )
    if args.output:
        result.batches.write.parquet(args.output)
    else:
        print(*result.batches.columns, sep="\t")
        for batch in result.batches.orderBy(
            "status", "entity", "ingested_at"
        ).toLocalIterator():
            print(*batch, sep="\t")
    result.entities.orderBy("entity").show(truncate=False)
    return int(result.failed_batches > 0)


def inspect_pages(spark: SparkSession, args: Namespace) -> None:
    """Show batch completeness or request health for the API responses."""
    _write_or_show(PAGE_INSPECTIONS[args.what](_read_pages(spark, args)), args)


def inspect_zone(spark: SparkSession, args: Namespace) -> None:
    """Show the landing zone's file inventory, schema drift, nested schema or conformance to the declared schemas."""
    lines = with_file_path(
        _get_landing_zone(spark, args).scan_all(args.entities or None)
    )
    _write_or_show(ZONE_INSPECTIONS[args.what](lines), args)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load landed files into the raw tables; by default, append new files using their declared schemas."""
    zone = _get_landing_zone(spark, args)
    warehouse = _get_warehouse(spark, args)
    archive = Warehouse(spark, args.archive) if args.archive else warehouse
    if args.infer:
        loads.reload_inferred(zone, warehouse, args.entities, archive)
    elif args.bson:
        loads.append_bson_files(zone, warehouse, _resolve_entities(args.entities))
    elif args.archived:
        loads.append_lines(
            archive.read(ARCHIVED_LINES), warehouse, _resolve_entities(args.entities)
        )
    elif args.day:
        for entity in _resolve_entities(args.entities):
            loads.reload_day(zone, warehouse, entity, args.day, archive)
    elif args.replace:
        loads.require_files(
            zone, archive, (entity.name for entity in _resolve_entities(args.entities))
        )
        loads.reload_all_files(
            zone, warehouse, _resolve_entities(args.entities), archive
        )
    else:
        loads.append_new_files(zone, warehouse, _resolve_entities(args.entities))
    snapshot = warehouse.current()
    if names := snapshot.names("raw"):
        row_counts({name: snapshot.read_fields(name) for name in names}).show(
            len(names), truncate=False
        )


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize the raw tables from existing Parquet tables, which are read in place."""
    loads.create_raw_tables(_get_warehouse(spark, args), adopt_from=args.data)


def load_errors(spark: SparkSession, args: Namespace) -> None:
    """Show the most recent lines rejected during loading."""
    _write_or_show(
        get_recent_errors(
            loads.load_errors(_get_warehouse(spark, args).current()), args.rows
        ),
        args,
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Copy files landed before the cutoff date into the Parquet archive."""
    archive_before(
        _get_landing_zone(spark, args), _get_warehouse(spark, args), args.before
    )


def build(spark: SparkSession, args: Namespace) -> int:
    """Build and publish the marts; exit 1 if any day's revenue is negative."""
    warehouse = _get_warehouse(spark, args)
    selected = select_models(args.select) if args.select else MODELS
    result = run_build(
        _read_raw_tables(warehouse.current()),
        warehouse,
        _resolve_settings(spark, args),
        selected,
        args.schema,
    )
    if args.expose:
        warehouse.current().expose(args.schema)
    _show_totals(result.summary())
    return int(not result.succeeded)


def run(spark: SparkSession, args: Namespace) -> int:
    """Run the extract, load, build and test stages; rerun to resume an interrupted pipeline."""
    options = {
        "full_refresh": args.full_refresh,
        "stop_after": args.stop_after,
        "schema": args.schema,
    }
    warehouse = _get_warehouse(spark, args)
    result = run_elt(
        _read_pages(spark, args),
        _get_landing_zone(spark, args),
        warehouse,
        _resolve_settings(spark, args),
        **options,
    )
    if args.expose:
        warehouse.current().expose(args.schema)
    if result.build:
        _show_totals(result.summary())
    return int(result.status != "success")


def run_landed(spark: SparkSession, args: Namespace) -> int:
    """Load all landed files with inferred schemas, then build and test the marts from those tables."""
    result = run_inferred(
        _get_landing_zone(spark, args),
        _get_warehouse(spark, args),
        _resolve_settings(spark, args),
        args.schema,
    )
    result.refusals.show(
        sum(len(entity.record_fields) for entity in LOADED_ENTITIES), truncate=False
    )
    _show_totals(result.build.summary())
    return int(not result.build.succeeded)


def build_carts(spark: SparkSession, args: Namespace) -> None:
    """Build and publish the user carts mart from the landed files."""
    build_user_carts(
        _get_landing_zone(spark, args), _get_warehouse(spark, args), args.schema
    )


def test(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests and store their failing rows; exit 1 if any test fails."""
    results = run_data_tests(
        _load_models(spark, args), _get_warehouse(spark, args), args.tests
    ).collect()
    for name, failures, passed in results:
        print(
            f"{'pass' if passed else 'FAIL'}  {name:<44}{'could not be run' if failures is None else failures}"
        )
    return int(not all(result.passed for result in results))


def monitor(spark: SparkSession, args: Namespace) -> int:
    """Run a feed or revenue monitor, listing alerts first; exit 1 if any row triggers an alert."""
    definition = MONITORS[args.name]
    df = materialize(
        definition.rows(_load_models(spark, args)).withColumn(
            "needs_attention", F.expr(definition.alert)
        )
    )
    _write_or_show(df.orderBy(F.desc("needs_attention"), df.columns[0]), args)
    return int(not df.where("needs_attention").isEmpty())


def count_rows(spark: SparkSession, args: Namespace) -> None:
    """Record the row counts of the raw tables and marts for the as-of date, and show their history."""
    warehouse = _get_warehouse(spark, args)
    snapshot_row_counts(_load_models(spark, args), warehouse, args.as_of)
    _write_or_show(
        row_count_history(warehouse).orderBy(F.desc("run_date"), "table_name"), args
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the star schema, or the order lines with orphan records quarantined or defaulted."""
    PUBLISHERS[args.what](_load_models(spark, args), _get_warehouse(spark, args))


def report(spark: SparkSession, args: Namespace) -> None:
    """Print an overview of a built warehouse."""
    print(
        render_report(
            build_report_lines(_get_warehouse(spark, args).current(), args.schema)
        )
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge the raw rows that were loaded since the last refresh into the live tables."""
    run_incremental_merge(
        _get_warehouse(spark, args),
        _resolve_settings(spark, args),
        args.marts,
        args.history,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Merge order files into the live tables as they land. Use refresh to backfill older raw rows."""
    zone = _get_landing_zone(spark, args)
    warehouse = _get_warehouse(spark, args)
    start_landed_orders_stream(
        zone, warehouse, _resolve_settings(spark, args), args.marts, args.every
    ).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts over a stream of API response or raw order files."""
    stream_df = stream_table(json_session(spark), args.data, args.table)
    STREAM_MONITORS[args.table](
        stream_df, _get_warehouse(spark, args), args.every
    ).awaitTermination()


def metric(spark: SparkSession, args: Namespace) -> None:
    """Compute a registered metric."""
    definition = METRICS[args.name]
    filters = {dimension: values for dimension, *values in args.where}
    request = MetricRequest(args.grain, args.by, filters, args.start, args.end)
    _write_or_show(
        evaluate(
            definition, _load_models(spark, args)[definition.model], request
        ).orderBy("period_start", *args.by),
        args,
    )


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Run an analysis or a prediction on the marts."""
    _write_or_show(
        ANALYSES[args.name](AnalysisContext.of_past_year(_load_models(spark, args))),
        args,
    )


def lineage(spark: SparkSession, args: Namespace) -> None:
    """List the models in build order with their upstream dependencies."""
    for model in select_models(args.select) if args.select else MODELS:
        print(
            f"{model.layer:<14}{model.name:<30}{', '.join([*model.inputs, *model.follows])}"
        )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a frequently appended or adopted external table into a few warehouse-managed files."""
    live_tables = {
        name: table
        for table in KEYED_TABLES.values()
        for name in (table.name, table.base, table.log)
    }
    with _get_warehouse(spark, args).release(f"compact {args.table}") as release:
        if args.table in live_tables:
            live_tables[args.table].fold(release)
        else:
            release.compact(args.table)


def expired(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse folders not referenced by recent releases or running jobs. Nothing is deleted."""
    for folder in _get_warehouse(spark, args).expired_folders(
        args.keep, timedelta(hours=args.longest_job)
    ):
        print(folder)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement with the raw tables, inferred tables and all models registered as views by name."""
    snapshot = _get_warehouse(spark, args).current()
    spark = register_inferred_views(snapshot)
    if snapshot.names("raw.") or snapshot.names(f"{CAST_SCHEMA}."):
        register_views(_load_models(spark, args), [*RAW_TABLES, *MODEL_BY_NAME])
    register_functions(spark)
    _write_or_show(spark.sql(args.statement), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show or export a warehouse table."""
    snapshot = _get_warehouse(spark, args).current()
    if args.table:
        keyed_table = KEYED_TABLES.get(args.table)
        _write_or_show(
            (
                keyed_table.read(snapshot)
                if keyed_table
                else snapshot.read_fields(args.table)
            ),
            args,
        )
    else:
        keyed_names = [
            name for name, table in KEYED_TABLES.items() if table.exists(snapshot)
        ]
        print("\n".join(sorted([*snapshot.names(), *keyed_names])))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    if args.name is None:
        print(
            "\n".join(
                f"{name:<30}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
            )
        )
    elif args.name in QUERIES:
        _write_or_show(QUERIES[args.name](spark, args.data), args)
    else:
        raise ValueError(
            f"There is no query {args.name!r}; leave out the name to list them"
        )


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        json_session(spark).read.schema(TABLE_SCHEMAS["api_pages"]).parquet(args.pages)
    )


def _get_landing_zone(spark: SparkSession, args: Namespace) -> LandingZone:
    return LandingZone(spark, args.zone, args.format)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _resolve_settings(spark: SparkSession, args: Namespace) -> ModelSettings:
    """Resolve model settings from the CLI options, falling back to the last build's values, then the defaults."""
    defaults = get_last_build_settings(
        _get_warehouse(spark, args).current(), args.schema
    ) or ModelSettings(args.as_of)
    return ModelSettings(
        args.as_of,
        defaults.inactive_days if args.inactive_days is None else args.inactive_days,
        tuple(args.revenue_statuses or defaults.revenue_statuses),
    )


def _read_raw_tables(snapshot: Snapshot) -> RawTables:
    """Read the typed raw tables, or the cast tables if the warehouse was only loaded with schema inference."""
    is_inferred = snapshot.names(f"{CAST_SCHEMA}.") and not snapshot.names("raw.")
    return read_cast_tables(snapshot) if is_inferred else loads.raw_tables(snapshot)


def _load_models(spark: SparkSession, args: Namespace) -> Models:
    snapshot = _get_warehouse(spark, args).current()
    return with_stored_marts(
        Models(_read_raw_tables(snapshot), _resolve_settings(spark, args)),
        snapshot,
        args.schema,
    )


def _resolve_entities(names: list[str]) -> list[Entity]:
    entities_by_name = {entity.name: entity for entity in LOADED_ENTITIES}
    if unknown := [name for name in names if name not in entities_by_name]:
        raise ValueError(
            f"No schema is declared for {', '.join(unknown)}; load it with --infer"
        )
    return [entities_by_name[name] for name in dict.fromkeys(names or entities_by_name)]


def _show_totals(summary: DataFrame) -> None:
    summary.withColumn("dollars", F.col("dollars").cast("decimal(38,2)")).show(
        truncate=False
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)
