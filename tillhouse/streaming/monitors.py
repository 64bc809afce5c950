"""Streaming data quality monitors for incoming feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_calendar_date, start_of_day
from tillhouse.functions.json_numbers import to_lossless_json
from tillhouse.functions.money import sum_or_zero
from tillhouse.ingest.batches import validate_responses
from tillhouse.operators.joins import (
    is_in_dates,
    collect_distinct_dates,
    lookup,
    lookup_with_missing_flag,
    union_all,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import TableLayout, Transaction, Snapshot, Warehouse
from tillhouse.streaming.sink import write_to_warehouse

VALID_RECORDS = "streamed.valid_records"
INVALID_RECORDS = "quarantine.streamed_records"
PAGE_COUNTS = "monitor.page_counts"
SEEN_ROW_HASHES = "monitor.seen_order_rows"
BATCH_COUNTS = "monitor.order_batches"
DAILY_WINDOWS = "monitor.order_windows"

_FETCH_DAY_KEY = ("entity", "fetch_date")


def validate_pages(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Split streamed response records into valid and invalid tables, and count them per entity and day.

    A stream can't know whether a page will be fetched again, so every successful response is included.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated_df = txn.workspace.keep(batch_df)
        records_df = validated_df.where(F.isnotnull("record_no")).drop("is_good")
        valid_df = records_df.where("is_valid").drop("is_valid", "bad_fields")
        invalid_df = records_df.where("not is_valid").drop("is_valid")
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                VALID_RECORDS, valid_df, TableLayout(partition_by=_FETCH_DAY_KEY)
            ),
            lambda: txn.append(
                INVALID_RECORDS, invalid_df, TableLayout(partition_by=("entity",))
            ),
            lambda: _update_page_counts(txn, validated_df),
        )

    stream_df = validate_responses(pages).select(
        "entity",
        to_calendar_date("fetched_at").alias("fetch_date"),
        "batch_id",
        "response_id",
        "record_no",
        "is_good",
        "is_valid",
        "bad_fields",
        to_lossless_json("record").alias("record_json"),
    )
    return write_to_warehouse(
        stream_df, warehouse, "validate_pages", process_batch, every
    )


def monitor_order_feed(
    raw_orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count rows, duplicates, batches and null keys per ``_ingested_at`` day, including arbitrarily late data."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _update_batch_counts(txn, _deduplicate_and_record_hashes(txn, batch_df))
        txn.replace(DAILY_WINDOWS, _aggregate_daily_windows(txn.read(BATCH_COUNTS)))

    return write_to_warehouse(
        raw_orders, warehouse, "monitor_order_feed", process_batch, every
    )


def get_dedup_candidates(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Return the stored row hashes for the days and batches in ``df``. A duplicate shares both with its original."""
    hashes_df = snapshot.read(SEEN_ROW_HASHES).where(
        is_in_dates("day", collect_distinct_dates(df, "day"))
    )
    join_key = F.struct("_batch_id").alias("batch")
    return lookup(
        hashes_df.select(join_key, "digest"),
        df.select(join_key).distinct(),
        "batch",
        "left_semi",
    ).drop("batch")


def _update_page_counts(txn: Transaction, validated_df: DataFrame) -> None:
    metrics = {
        "responses": F.coalesce("record_no", F.lit(1)) == 1,
        "failed_responses": ~F.col("is_good"),
        "valid_records": F.col("is_valid"),
        "invalid_records": F.isnotnull("record_no") & ~F.col("is_valid"),
    }
    counts_df = validated_df.groupBy(*_FETCH_DAY_KEY).agg(
        *(F.count_if(cond).alias(name) for name, cond in metrics.items())
    )
    grouped = _union_with_existing(txn, PAGE_COUNTS, counts_df).groupBy(*_FETCH_DAY_KEY)
    txn.replace(
        PAGE_COUNTS, grouped.agg(*(F.sum(name).alias(name) for name in metrics))
    )


def _deduplicate_and_record_hashes(txn: Transaction, batch_df: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch, adding a ``copies`` count and an ``is_new`` flag, and store the hashes of new rows."""
    row_json = F.to_json(
        F.struct(*batch_df.columns),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    hashed_df = batch_df.select(
        to_calendar_date("_ingested_at").alias("day"),
        "_batch_id",
        "_ingested_at",
        F.unhex(F.sha2(row_json, 256)).alias("digest"),
        (F.isnull("order_id") | F.isnull("order_item_id")).alias("lacks_key"),
    )
    distinct_df = txn.workspace.keep(
        hashed_df.groupBy(*hashed_df.columns).agg(F.count("*").alias("copies"))
    )
    if SEEN_ROW_HASHES in txn:
        candidates_df = get_dedup_candidates(txn, distinct_df)
        deduped_df = txn.workspace.keep(
            lookup_with_missing_flag(distinct_df, candidates_df, "digest", "is_new")
        )
    else:
        deduped_df = distinct_df.withColumn("is_new", F.lit(True))
    txn.append(
        SEEN_ROW_HASHES,
        deduped_df.where("is_new").select("day", "_batch_id", "digest"),
        TableLayout(partition_by=("day",)),
    )
    return deduped_df


def _update_batch_counts(txn: Transaction, deduped_df: DataFrame) -> None:
    counts_df = deduped_df.select(
        start_of_day("day").alias("window_start"),
        "_batch_id",
        "_ingested_at",
        F.col("copies").alias("rows"),
        F.col("is_new").cast("bigint").alias("distinct_rows"),
        F.when(F.col("lacks_key"), F.col("copies")).alias("null_keys"),
    )
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in ("rows", "distinct_rows", "null_keys")
    ]
    grouped = _union_with_existing(txn, BATCH_COUNTS, counts_df).groupBy(
        "window_start", "_batch_id"
    )
    txn.replace(
        BATCH_COUNTS,
        grouped.agg(*sum_exprs, F.max("_ingested_at").alias("_ingested_at")),
    )


def _aggregate_daily_windows(batch_counts_df: DataFrame) -> DataFrame:
    return batch_counts_df.groupBy("window_start").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count("_batch_id").alias("batch_count"),
        F.sum("null_keys").alias("null_key_rows"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def _union_with_existing(txn: Transaction, table_name: str, df: DataFrame) -> DataFrame:
    return union_all([txn.read(table_name), df]) if table_name in txn else df
