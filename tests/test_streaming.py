"""Test that streaming output matches batch output across multiple micro-batches, failures and restarts."""

import random
import re
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.brute_force import ExpectedResults
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_final_plan,
    make_df,
    land_file,
    make_order_row,
    make_page_row,
    read_rows,
    run_sql,
    inject_failure,
    write_tables,
)
from tillhouse.incremental.refresh import LoadBatch, read_live_mart
from tillhouse.incremental.states import ORDER_STATES
from tillhouse.plans.extract import run_extract
from tillhouse.queries import streams_sql
from tillhouse.queries.inputs import SETTINGS
from tillhouse.sources.tables import read_table, stream_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import monitors
from tillhouse.streaming.orders import (
    REJECTED_LINES,
    start_landed_orders_stream,
    start_raw_rows_stream,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


@pytest.fixture
def in_pieces(spark, awkward_dir, tmp_path: Path):
    """Return a factory that streams an edge-case table as three files of randomly ordered rows."""

    def make_stream(name: str):
        rows = read_rows(awkward_dir, name)
        random.Random(1).shuffle(rows)
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(name, rows[part::3]),
                tmp_path / f"{name}.parquet" / f"{part}.parquet",
            )
        return stream_table(spark, str(tmp_path), name, ONE_FILE_PER_TRIGGER)

    return make_stream


def run_with_injected_failures(
    monkeypatch, start_query: Callable[[], StreamingQuery]
) -> None:
    """Fail before publishing a micro-batch, then between publish and checkpoint commit, then run to completion."""
    for call_number, fail_after in ((2, False), (1, True)):
        inject_failure(monkeypatch, Warehouse, "_publish", call_number, fail_after)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_live_marts_handle_interleaved_orders_and_customers(
    in_pieces, awkward_dir, warehouse, monkeypatch
):
    expected = {
        "mart_revenue_daily": streams_sql.STREAM_REVENUE_DAILY,
        "int_customer_activity": streams_sql.STREAM_CUSTOMER_ACTIVITY,
        "located_lines": streams_sql.STREAM_ORDERS_LATE_CUSTOMERS,
    }
    streams = LoadBatch(in_pieces("raw_orders"), in_pieces("raw_customers"))
    run_with_injected_failures(
        monkeypatch,
        lambda: start_raw_rows_stream(streams, warehouse, SETTINGS, list(expected)),
    )
    for mart, sql in expected.items():
        assert_same_rows(read_live_mart(warehouse, mart), run_sql(sql, awkward_dir))


def test_monitor_detects_duplicates_across_micro_batches(
    in_pieces, awkward_dir, warehouse, monkeypatch
):
    orders = in_pieces("raw_orders")
    run_with_injected_failures(
        monkeypatch, lambda: monitors.monitor_order_feed(orders, warehouse)
    )
    assert_same_rows(
        warehouse.read(monitors.DAILY_WINDOWS),
        run_sql(streams_sql.STREAM_INGEST_MONITOR, awkward_dir),
    )


def test_monitor_prunes_dedup_candidates_to_incoming_days_and_batches(
    spark, warehouse, tmp_path
):
    rows = [
        make_order_row(seen=f"2025-01-0{day}", _batch_id=batch)
        for day in (1, 2)
        for batch in "ab"
    ]
    orders = stream_table(spark, write_tables(tmp_path, raw_orders=rows), "raw_orders")
    monitors.monitor_order_feed(orders, warehouse).awaitTermination()
    incoming_df = spark.createDataFrame(
        [(date(2025, 1, 2), "a")], "day date, _batch_id string"
    )
    candidates_df = monitors.get_dedup_candidates(warehouse.current(), incoming_df)
    assert candidates_df.count() == 1 and re.search(
        r"PartitionFilters: \[.*day#\d+ = 2025-01-02", get_final_plan(candidates_df)
    )


def test_streaming_partitioned_table_preserves_partition_column(
    spark, awkward_dir, tmp_path
):
    products_df = read_table(spark, awkward_dir, "raw_products")
    streamed_rows = []
    products_df.write.partitionBy("ingestion_date").parquet(
        str(tmp_path / "raw_products.parquet")
    )
    writer = stream_table(spark, str(tmp_path), "raw_products").writeStream.trigger(
        availableNow=True
    )
    batch_writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    )
    batch_writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert_same_rows(streamed_rows, products_df)


def test_streamed_records_are_stored_and_counted_exactly_once(
    in_pieces, awkward_dir, warehouse, monkeypatch
):
    pages = in_pieces("api_pages")
    expected = list(ExpectedResults(awkward_dir).stream_validate_pages())
    run_with_injected_failures(
        monkeypatch, lambda: monitors.validate_pages(pages, warehouse)
    )
    assert_same_rows(warehouse.read(monitors.PAGE_COUNTS), expected)
    assert warehouse.read(monitors.VALID_RECORDS).count() == sum(
        valid for *_, valid, _ in expected
    )
    assert warehouse.read(monitors.INVALID_RECORDS).count() == sum(
        invalid for *_, invalid in expected
    )


def test_restarted_stream_ingests_files_from_initially_empty_zone(
    zone, warehouse, monkeypatch
):
    def start_query() -> StreamingQuery:
        return start_landed_orders_stream(
            zone, warehouse, SETTINGS, options=ONE_FILE_PER_TRIGGER
        )

    start_query().awaitTermination()
    # The malformed lines are synthetic test data.
    land_file(
        zone.root,
        "orders",
        date(2025, 2, 1),
        "a.json",
        [make_order_row(seen="2025-02-01", price_cents=2), "{"],
    )
    land_file(
        zone.root,
        "orders",
        date(2025, 2, 2),
        "b.json",
        ["[]", make_order_row(seen="2025-01-01", price_cents=1)],
    )
    land_file(
        zone.root,
        "orders",
        date(2025, 2, 2),
        "c.json",
        [make_order_row("o2"), "", "null"],
    )
    run_with_injected_failures(monkeypatch, start_query)
    staged_df = ORDER_STATES.staged(warehouse.current())
    assert_same_rows(
        staged_df.select("order_id", "price_cents"), [("o1", 2), ("o2", 1000)]
    )
    assert_same_rows(
        warehouse.read(REJECTED_LINES).select("line_number"), [(1,), (2,), (3,)]
    )


def test_running_stream_ingests_files_from_initially_empty_zone(zone, warehouse):
    query = start_landed_orders_stream(
        zone, warehouse, SETTINGS, ["mart_revenue_daily"], every="1 second"
    )
    try:
        query.processAllAvailable()
        line = {"order_id": "o1", "order_status": "shipped", "price_cents": 250}
        run_extract(
            make_df(
                zone.spark,
                "api_pages",
                make_page_row(1, "orders", [line, line | {"price_cents": []}]),
            ),
            zone,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        read_live_mart(warehouse, "mart_revenue_daily").select("gross_revenue_dollars"),
        [(2.5,)],
    )
    assert_same_rows(
        warehouse.read(REJECTED_LINES).select("ingestion_date"), [(date(2025, 7, 1),)]
    )
