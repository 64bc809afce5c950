"""Data quality tests, source feed monitoring and policies for orphaned records."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import marts
from tillhouse.models.catalog import RAW_TABLES, select_models
from tillhouse.plans.audit import (
    backfill_row_counts,
    row_count_history,
    run_data_tests,
    run_key_tests,
)
from tillhouse.plans.build import MART_SCHEMA, run_build
from tillhouse.plans.publish import default_orphans, quarantine_orphans
from tillhouse.quality import feeds, revenue
from tillhouse.quality.suite import ORDER_TESTS, negative_revenue_days
from tillhouse.queries.inputs import (
    LAST_DAY,
    SETTINGS,
    create_temp_warehouse,
    read_models,
    read_staged_order_lines,
)
from tillhouse.queries.models import daily_revenue
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_raw_tables, read_table

FEEDS = (*RAW_TABLES, "raw_prices", "raw_nested_orders")
MORNING_CHECK = datetime(2025, 7, 1, 6)


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests for orders and their marts, store the failing rows and return failure counts."""
    return run_data_tests(
        read_models(spark, data_dir), create_temp_warehouse(spark), list(ORDER_TESTS)
    )


def dimension_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test customer and product keys for duplicates and nulls, store the failing rows and return failure counts."""
    return run_key_tests(read_models(spark, data_dir), create_temp_warehouse(spark))


def days_with_negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with negative gross revenue."""
    return negative_revenue_days(daily_revenue(spark, data_dir))


def dq_duplicate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines ingested in multiple batches and report whether their content changed."""
    return feeds.find_redelivered_keys(
        read_table(spark, data_dir, "raw_orders"), ORDERS
    )


def dq_reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw totals with the stored revenue mart and break down the difference."""
    lines = materialize(read_staged_order_lines(spark, data_dir, "freight_value_cents"))
    revenue_mart = create_temp_warehouse(spark).store(
        f"{MART_SCHEMA}.mart_revenue_daily", marts.revenue_daily(lines)
    )
    return revenue.reconcile_daily_revenue(
        read_table(spark, data_dir, "raw_orders"), lines, revenue_mart
    )


def dq_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the two line-level marts and reconcile their monthly line counts and price totals with staging."""
    raw_tables = read_raw_tables(spark, data_dir)
    selected_models = select_models(revenue.LINE_MODELS)
    return revenue.layer_totals(
        run_build(
            raw_tables, create_temp_warehouse(spark), SETTINGS, selected_models
        ).models
    )


def dq_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each raw source as of the morning after ``LAST_DAY``."""
    return feeds.check_freshness(
        _read_tables(spark, data_dir, FEEDS), MORNING_CHECK, LAST_DAY
    )


def dq_missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing daily partitions of each raw source."""
    return feeds.find_missing_days(_read_tables(spark, data_dir, FEEDS), LAST_DAY)


def dq_row_count_snapshots(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Backfill row count snapshots for the last ``days`` days, counting the rows ingested as of each day."""
    warehouse = create_temp_warehouse(spark)
    run_dates = [LAST_DAY - timedelta(days_back) for days_back in reversed(range(days))]
    backfill_row_counts(read_models(spark, data_dir), warehouse, run_dates)
    return row_count_history(warehouse)


def dq_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose record is missing or was ingested after their first order."""
    return feeds.find_late_arriving_customers(
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "raw_customers"),
    )


def dq_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by days from purchase to ingestion, showing how long a day's revenue can still change."""
    return feeds.arrival_lags(read_table(spark, data_dir, "raw_orders"))


def dq_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag revenue spikes and drops against the median of the preceding four weeks."""
    return revenue.flag_anomalies(daily_revenue(spark, data_dir))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls and approximate distinct counts."""
    return feeds.profile_columns(_read_tables(spark, data_dir, RAW_TABLES))


def orphan_policy_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines, mapping unknown customers and products to default dimension rows."""
    warehouse = create_temp_warehouse(spark)
    default_orphans(read_models(spark, data_dir), warehouse)
    return warehouse.read("defaulted.order_lines").select(
        *ORDERS.key,
        "customer_id",
        "customer_state",
        "product_id",
        "product_category_name",
        "customer_missing",
        "product_missing",
        "price_cents",
    )


def orphan_policy_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines quarantined because their customer or product is unknown."""
    warehouse = create_temp_warehouse(spark)
    quarantine_orphans(read_models(spark, data_dir), warehouse)
    return warehouse.read("quarantine.order_lines").select(
        *ORDERS.key,
        "customer_id",
        "product_id",
        "price_cents",
        "customer_missing",
        "product_missing",
    )


def _read_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
