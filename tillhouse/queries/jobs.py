"""Queries that run the warehouse jobs end to end."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.directory import ANALYSES, AnalysisContext
from tillhouse.metrics.registry import GROSS_REVENUE, MetricRequest, evaluate
from tillhouse.models.catalog import MARTS, RAW_TABLES, Models, select_models
from tillhouse.operators.joins import union_all
from tillhouse.plans.archive import archive_before
from tillhouse.plans.build import (
    MART_SCHEMA,
    get_last_build_settings,
    compute_table_stats,
    run_build,
    with_stored_marts,
)
from tillhouse.plans.carts import build_user_carts
from tillhouse.plans.elt import run_elt
from tillhouse.plans.inferred import run_inferred
from tillhouse.plans.load import (
    create_raw_tables,
    raw_tables,
    reload_all_files,
    reload_day,
)
from tillhouse.plans.report import build_report_lines
from tillhouse.quality.feeds import batch_sizes
from tillhouse.queries.inputs import (
    BACKFILL_END,
    FIRST_DAY,
    LAST_DAY,
    SETTINGS,
    create_temp_warehouse,
    create_temp_landing_zone,
    read_pages,
    restore_landing_zone,
)
from tillhouse.queries.metrics import QUARTER_END
from tillhouse.queries.predictions import CUTOFF
from tillhouse.session import map_concurrently
from tillhouse.settings import ModelSettings
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.tables import read_raw_tables

# Runs that ingest the API responses use the day after the last response as their as-of date.
RUN_SETTINGS = ModelSettings(as_of=date(2025, 7, 15))
STRICT_SETTINGS = replace(SETTINGS, inactive_days=60, revenue_statuses=("delivered",))
# Analyses that depend on the settings: query name -> (analysis name, column to sum).
SETTING_EFFECTS = {
    "metric_revenue_grains": ("revenue-grains", "gross_revenue_dollars"),
    "aov_daily_true": ("order-value", "gross_revenue_dollars"),
    "revenue_by_state_at_purchase": ("revenue-by-state", "gross_revenue_dollars"),
    "category_mix_monthly": ("category-mix", "revenue_dollars"),
    "revenue_restatement": ("restatement", "current_cents"),
    "approx_unique_customers": ("unique-buyers", "line_count"),
    "approx_order_value_quantiles": ("order-quantiles", "order_count"),
    "customer_value_prediction": ("future-value", "actual_dollars"),
    "revenue_forecast": ("forecast", "actual_dollars"),
    "metric_active_customers": ("active-customers", "active_customers"),
    "churn_snapshot": ("churn-snapshots", "active_customers"),
}


def build_marts(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = SETTINGS,
    schema: str = MART_SCHEMA,
) -> DataFrame:
    """Build all models and return each model's row count, dollar total and number of rows failing tests."""
    return run_build(
        read_raw_tables(spark, data_dir),
        create_temp_warehouse(spark),
        settings,
        schema=schema,
    ).summary()


def build_selected_models(
    spark: SparkSession, data_dir: str, selector: str = "stg_customers+"
) -> DataFrame:
    """Backfill the marts, rebuild the selected models from all rows and return stats for all five marts."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    run_build(raw.where(F.col("ingestion_date") < BACKFILL_END), warehouse, SETTINGS)
    rebuild = run_build(raw, warehouse, SETTINGS, select_models([selector]))
    model_col = F.col("table_name")
    return compute_table_stats(rebuild.models, [mart.name for mart in MARTS]).select(
        model_col.alias("model"),
        model_col.isin(*rebuild.built).alias("rebuilt"),
        "row_count",
        "dollars",
    )


def build_with_project_variables(
    spark: SparkSession, data_dir: str, settings: ModelSettings = STRICT_SETTINGS
) -> DataFrame:
    """Build the marts with custom settings and return row counts and totals for the dependent marts and analyses."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    run_build(raw, warehouse, settings)
    tables = warehouse.current()
    models = with_stored_marts(Models(raw, get_last_build_settings(tables)), tables)
    context = AnalysisContext(models, FIRST_DAY, LAST_DAY, CUTOFF, QUARTER_END)

    def summarize(query_name: str, df: DataFrame, column: str) -> DataFrame:
        total = F.coalesce(
            F.sum(F.col(column).cast("decimal(28,2)")).cast("double"), F.lit(0.0)
        )
        return df.agg(
            F.lit(query_name).alias("query_name"),
            F.count("*").alias("row_count"),
            total.alias("total"),
        )

    def summarize_analysis(query_name: str) -> DataFrame:
        analysis_name, column = SETTING_EFFECTS[query_name]
        return summarize(query_name, ANALYSES[analysis_name](context), column)

    # The registered metric defines its own status filter, which the settings do not override.
    by_category = evaluate(
        GROSS_REVENUE,
        context.lines,
        MetricRequest(dimensions=("product_category_name",)),
    )
    return union_all(
        [
            summarize(
                "mart_revenue_daily",
                models["mart_revenue_daily"],
                "gross_revenue_dollars",
            ),
            summarize("mart_customers", models["mart_customers"], "is_active"),
            summarize(
                "metric_revenue_by_category", by_category, by_category.columns[-1]
            ),
            *map_concurrently(spark, summarize_analysis, SETTING_EFFECTS),
        ]
    )


def mart_user_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the cart count and value per user."""
    warehouse = create_temp_warehouse(spark)
    build_user_carts(restore_landing_zone(spark, data_dir, "users", "carts"), warehouse)
    return warehouse.read(f"{MART_SCHEMA}.mart_user_carts")


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and return its analytics report lines."""
    warehouse = create_temp_warehouse(spark)
    create_raw_tables(warehouse, adopt_from=data_dir)
    run_build(raw_tables(warehouse.current()), warehouse, SETTINGS)
    return build_report_lines(warehouse.current())


def elt_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API responses alongside the existing files, run a full refresh and return the run summary."""
    pages = read_pages(spark, data_dir)
    zone = restore_landing_zone(spark, data_dir)
    return run_elt(
        pages, zone, create_temp_warehouse(spark), RUN_SETTINGS, full_refresh=True
    ).summary()


def elt_append_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the API responses to the existing raw tables, rebuild the marts and return daily revenue."""
    warehouse = create_temp_warehouse(spark)
    create_raw_tables(warehouse, adopt_from=data_dir)
    run_elt(
        read_pages(spark, data_dir),
        create_temp_landing_zone(spark),
        warehouse,
        RUN_SETTINGS,
    )
    return warehouse.read(f"{MART_SCHEMA}.mart_revenue_daily")


def elt_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_after: str = "load_orders"
) -> DataFrame:
    """Stop an append run after the given stage, rerun it and return the batch sizes in the raw tables."""
    pages = read_pages(spark, data_dir)
    zone = create_temp_landing_zone(spark)
    warehouse = create_temp_warehouse(spark)
    create_raw_tables(warehouse, adopt_from=data_dir)
    run_elt(pages, zone, warehouse, RUN_SETTINGS, stop_after=stop_after)
    run_elt(pages, zone, warehouse, RUN_SETTINGS)
    return batch_sizes(raw_tables(warehouse.current())._asdict())


def elt_inferred_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files with inferred schemas, build the marts from those tables and return the order mart."""
    return run_inferred(
        restore_landing_zone(spark, data_dir),
        create_temp_warehouse(spark),
        RUN_SETTINGS,
    ).build.models["mart_orders"]


def elt_rebuild_from_archive(
    spark: SparkSession,
    data_dir: str,
    archived_before: date = date(2025, 7, 1),
    expired_before: date = date(2025, 6, 24),
    day_to_redo: date = date(2025, 6, 17),
) -> DataFrame:
    """Rebuild from an archive and a partly expired landing zone, and return daily raw row counts and mart stats."""
    date_col = F.col("ingestion_date")
    archive = create_temp_warehouse(spark)
    warehouse = create_temp_warehouse(spark)
    archive_before(
        restore_landing_zone(spark, data_dir, days=date_col < archived_before),
        archive,
        archived_before,
    )
    zone = restore_landing_zone(spark, data_dir, days=date_col >= expired_before)
    reload_all_files(zone, warehouse, archive=archive)
    reload_day(zone, warehouse, ORDERS, day_to_redo, archive)
    models = run_build(raw_tables(warehouse.current()), warehouse, RUN_SETTINGS).models
    raw_by_date = (
        models[name].groupBy(F.lit(name).alias("table_name"), date_col)
        for name in RAW_TABLES
    )
    mart_stats = compute_table_stats(models, [mart.name for mart in MARTS])
    return union_all(
        [
            *(grouped.agg(F.count("*").alias("row_count")) for grouped in raw_by_date),
            mart_stats,
        ]
    )
