"""Completeness, freshness and duplicate monitors for the raw feeds."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between, hours_between, timestamp_literal
from tillhouse.metrics.sketches import distinct_sketch
from tillhouse.models.lines import PURCHASED_AT
from tillhouse.operators.joins import lookup, union_all
from tillhouse.sources.schemas import ORDERS, Entity


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def batch_sizes(entities: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and latest ingestion timestamp of every batch in each entity's raw table."""
    return union_all(
        df.groupBy(F.lit(name).alias("entity"), "_batch_id").agg(
            F.count("*").alias("row_count"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        for name, df in entities.items()
    )


def check_freshness(
    sources: Mapping[str, DataFrame], checked_at: datetime, expected_date: date
) -> DataFrame:
    """Return the age of each source's latest data. A source is stale if it has none on or after ``expected_date``."""
    return union_all(
        df.agg(
            F.lit(name).alias("source_name"),
            F.max("_ingested_at").alias("last_ingested_at"),
            F.max("ingestion_date").alias("last_ingestion_date"),
        )
        for name, df in sources.items()
    ).withColumns(
        {
            "age_hours": hours_between(
                "last_ingested_at", timestamp_literal(checked_at)
            ),
            "is_stale": F.coalesce(
                F.col("last_ingestion_date") < expected_date, F.lit(True)
            ),
        }
    )


def find_missing_days(sources: Mapping[str, DataFrame], end_date: date) -> DataFrame:
    """Return each source's missing dates from its first ingestion through ``end_date``, with gap start and length."""
    dates = union_all(
        df.select(F.lit(name).alias("source_name"), "ingestion_date")
        for name, df in sources.items()
    )
    next_date = F.lead("ingestion_date").over(
        Window.partitionBy("source_name").orderBy("ingestion_date")
    )
    gaps = (
        dates.where(F.col("ingestion_date") <= end_date)
        .distinct()
        .select(
            "source_name",
            F.date_add("ingestion_date", 1).alias("gap_start"),
            F.coalesce(F.date_sub(next_date, 1), F.lit(end_date)).alias("gap_end"),
        )
    )
    return gaps.where(F.col("gap_start") <= F.col("gap_end")).select(
        "source_name",
        F.explode(F.sequence("gap_start", "gap_end")).alias("missing_date"),
        "gap_start",
        (F.datediff("gap_end", "gap_start") + 1).alias("gap_days"),
    )


def find_redelivered_keys(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return keys that appear in multiple batches. A ``content_count`` of 1 means a re-run with identical data."""
    # Two distinct counts in one aggregate would make Spark triple every wide row, so compute them separately.
    batch_stats = raw_df.groupBy(*entity.key, "_batch_id").agg(
        F.count("*").alias("rows"),
        F.min("_ingested_at").alias("first"),
        F.max("_ingested_at").alias("last"),
    )
    distinct_versions = (
        raw_df.select(*entity.columns)
        .distinct()
        .select(*entity.key, F.lit(True).alias("content"))
    )
    grouped = union_all([batch_stats, distinct_versions]).groupBy(*entity.key)
    return grouped.agg(
        F.sum("rows").alias("row_count"),
        F.count("rows").alias("batch_count"),
        F.count("content").alias("content_count"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
    ).where(F.col("batch_count") > 1)


def find_late_arriving_customers(
    raw_orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Return customers that are missing or were ingested after their first order, with the affected order count."""
    orders = (
        raw_orders.where(F.isnotnull("customer_id"))
        .groupBy("customer_id", "order_id")
        .agg(F.min("_ingested_at").alias("seen_at"))
    )
    customer_arrivals = raw_customers.groupBy("customer_id").agg(
        F.min("_ingested_at").alias("arrived_at")
    )
    return (
        lookup(orders, customer_arrivals, "customer_id")
        .where(F.isnull("arrived_at") | (F.col("seen_at") < F.col("arrived_at")))
        .groupBy("customer_id")
        .agg(
            F.min("seen_at").alias("first_order_ingested_at"),
            F.min("arrived_at").alias("customer_ingested_at"),
            days_between(F.min("seen_at"), F.min("arrived_at")).alias("delay_days"),
            F.count("order_id").alias("waiting_orders"),
        )
    )


def arrival_lags(raw_orders: DataFrame) -> DataFrame:
    """Count order lines by days from purchase to ingestion, using each line's minimum lag.

    ``cumulative_share`` is the fraction of lines that a lookback window of that many days would capture.
    """
    min_lag = F.min(days_between(PURCHASED_AT, "ingestion_date")).alias("lag_days")
    lines = (
        raw_orders.where(F.isnotnull(PURCHASED_AT)).groupBy(*ORDERS.key).agg(min_lag)
    )
    lags = lines.groupBy("lag_days").agg(F.count("*").alias("line_count"))
    # Unpartitioned windows are safe here: there is only one row per lag in days.
    running = Window.orderBy("lag_days")
    overall = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return lags.withColumn(
        "cumulative_share",
        F.sum("line_count").over(running) / F.sum("line_count").over(overall),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null and approximate distinct counts for every column, in one pass over each table."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
