import re
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    get_final_plan,
    make_df,
    land_file,
    make_order_row,
    make_raw_row,
    recorded_scans,
    run_sql,
    inject_failure,
)
from tillhouse.incremental import keyed
from tillhouse.incremental.history import CUSTOMER_HISTORY, update_customer_history
from tillhouse.incremental.keyed import KeyedTable
from tillhouse.incremental.marts import LIVE_MARTS, RevenueDailyMart
from tillhouse.incremental.refresh import LoadBatch, apply_load, read_live_mart, refresh
from tillhouse.incremental.states import ORDER_STATES
from tillhouse.incremental.watermark import DATED_LINES, append_newer_lines
from tillhouse.plans.catch_up import run_incremental_merge
from tillhouse.plans.load import append_new_files
from tillhouse.queries import models_sql, streams_sql
from tillhouse.queries.inputs import SETTINGS
from tillhouse.sources.tables import read_raw_tables
from tillhouse.sources.warehouse import ConcurrentModificationError, Transaction

FULL_REFRESH_SQL = {
    "mart_revenue_daily": models_sql.MART_REVENUE_DAILY,
    "int_customer_activity": models_sql.INT_CUSTOMER_ACTIVITY,
    "mart_customers": models_sql.MART_CUSTOMERS,
    "mart_orders": models_sql.KEYED_ORDERS,
    "located_lines": streams_sql.STREAM_ORDERS_LATE_CUSTOMERS,
}
TEN_ROWS_PER_BUCKET = {"spark.tillhouse.live.rowsPerBucket": "10"}


def make_unrelated_lines(count):
    days = (datetime(2024, 1, 1) + timedelta(days=n) for n in range(count))
    return [
        make_order_row(f"o{n}", customer_id=f"c{n}", order_purchase_timestamp=day)
        for n, day in enumerate(days)
    ]


def get_bucket_count(warehouse, table):
    return warehouse.current().note(table.base).layout.buckets


def load_orders(warehouse, *rows, marts=(), settings=SETTINGS):
    refresh(
        warehouse,
        LoadBatch(make_df(warehouse.spark, "raw_orders", *rows)),
        settings,
        marts,
    )


def read_daily_revenue(warehouse):
    return read_live_mart(warehouse, "mart_revenue_daily").select(
        "order_date", "gross_revenue_dollars"
    )


def test_arbitrary_incremental_loads_match_full_refresh(spark, awkward_dir, warehouse):
    raw = read_raw_tables(spark, awkward_dir)
    splits = [raw.where(F.pmod(F.xxhash64("*"), 3) == i) for i in range(3)]
    initial_settings = replace(
        SETTINGS, as_of=date(2025, 1, 1), revenue_statuses=("delivered",)
    )
    refresh(
        warehouse, LoadBatch(splits[0].orders), initial_settings, list(FULL_REFRESH_SQL)
    )
    refresh(warehouse, LoadBatch(*splits[1]), SETTINGS)
    refresh(warehouse, LoadBatch(*splits[2]), SETTINGS)
    refresh(
        warehouse, LoadBatch(None, splits[0].customers, splits[0].products), SETTINGS
    )
    for mart, sql in FULL_REFRESH_SQL.items():
        assert_same_rows(read_live_mart(warehouse, mart), run_sql(sql, awkward_dir))


def test_changing_line_date_and_customer_updates_old_and_new_aggregates(warehouse):
    load_orders(
        warehouse,
        make_order_row(),
        marts=["mart_revenue_daily", "int_customer_activity"],
    )
    updated_row = make_order_row(
        seen="2025-02-01",
        customer_id="c2",
        order_purchase_timestamp=datetime(2024, 12, 31),
    )
    load_orders(warehouse, updated_row)
    assert_same_rows(read_daily_revenue(warehouse), [(date(2024, 12, 31), 10.0)])
    assert_same_rows(
        read_live_mart(warehouse, "int_customer_activity").select("customer_id"),
        [("c2",)],
    )


def test_stale_and_duplicate_records_write_no_files(warehouse):
    load_orders(warehouse, make_order_row(), marts=["mart_revenue_daily"])
    mtimes_before = get_file_mtimes(warehouse.root)
    load_orders(
        warehouse, make_order_row(), make_order_row(seen="2025-01-01", price_cents=1)
    )
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_raw_status_breaks_ties_between_loads(warehouse):
    load_orders(warehouse, make_order_row(order_status="cancelled"))
    load_orders(warehouse, make_order_row(order_status="SHIPPED"))
    assert_same_rows(
        ORDER_STATES.staged(warehouse.current()).select("order_status"),
        [("cancelled",)],
    )


def test_interrupted_refresh_leaves_lines_and_mart_unchanged(warehouse, monkeypatch):
    load_orders(warehouse, make_order_row(), marts=["mart_revenue_daily"])
    repriced_row = make_order_row(seen="2025-02-01", price_cents=2500)
    inject_failure(monkeypatch, RevenueDailyMart, "compute")
    with pytest.raises(Stopped):
        load_orders(warehouse, repriced_row)
    assert_same_rows(
        ORDER_STATES.staged(warehouse.current()).select("price_cents"), [(1000,)]
    )
    load_orders(warehouse, repriced_row)
    assert_same_rows(read_daily_revenue(warehouse), [(date(2025, 1, 5), 25.0)])


def test_incremental_merge_processes_late_file_and_is_idempotent(zone, warehouse):
    def load_day(day: date, order_id: str, state: str) -> None:
        customer = make_raw_row(
            "customers", str(day), customer_id="c1", customer_state=state
        )
        land_file(zone.root, "orders", day, "a.json", [make_order_row(order_id)])
        land_file(zone.root, "customers", day, "a.json", [customer])
        append_new_files(zone, warehouse)

    load_day(date(2025, 3, 1), "o1", "QA")
    run_incremental_merge(warehouse, SETTINGS, ["mart_revenue_daily"], history=True)
    load_day(date(2025, 2, 1), "o2", "XE")
    run_incremental_merge(warehouse, SETTINGS)
    assert_same_rows(read_daily_revenue(warehouse), [(date(2025, 1, 5), 20.0)])
    history_df = CUSTOMER_HISTORY.read(warehouse.current())
    assert_same_rows(
        history_df.select("version_no", "customer_state"), [(1, "XE"), (2, "QA")]
    )

    mtimes_before = get_file_mtimes(warehouse.root)
    run_incremental_merge(warehouse, SETTINGS)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_mart_built_during_concurrent_load_is_not_published(warehouse):
    load_orders(warehouse, make_order_row())
    with pytest.raises(ConcurrentModificationError), warehouse.release("slow") as txn:
        apply_load(txn, LoadBatch(), SETTINGS, ["mart_revenue_daily"])
        load_orders(warehouse, make_order_row("o2"))
    refresh(warehouse, LoadBatch(), SETTINGS, ["mart_revenue_daily"])
    assert_same_rows(read_daily_revenue(warehouse), [(date(2025, 1, 5), 20.0)])


@pytest.mark.parametrize(("upserts_per_fold", "appends_left"), [(9, 4), (3, 1), (1, 0)])
def test_compaction_preserves_updates_and_deletes(
    spark, warehouse, configure, upserts_per_fold, appends_left
):
    configure({keyed.UPSERTS_PER_COMPACTION_CONF[0]: str(upserts_per_fold)})
    table = KeyedTable("s.t", ("id",))

    def to_df(*pairs):
        return spark.createDataFrame(pairs, "id int, value string")

    with warehouse.release("changes") as txn:
        table.replace(txn, to_df((1, "a"), (2, "a"), (None, "a"), (4, "a")))
        table.upsert(txn, to_df((None, "b")), stale=to_df((None, ""), (1, ""), (2, "")))
        table.upsert(txn, to_df((1, "c"), (3, "c")))
        table.upsert(txn, to_df((3, "d")))
        table.upsert(txn, to_df((1, "e")))
    assert_same_rows(
        table.read(warehouse.current()), [(1, "e"), (3, "d"), (4, "a"), (None, "b")]
    )
    assert (len(txn.folders(table.log)) if table.log in txn else 0) == appends_left


def test_base_table_is_not_shuffled_when_changes_are_too_large_to_broadcast(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable("s.t", ("id",))
    with warehouse.release("fill") as txn:
        table.replace(txn, spark.range(1000).withColumn("value", F.lit("old")))
        table.upsert(txn, spark.range(900, 1100).withColumn("value", F.lit("new")))
    matched_df = table.find(txn, spark.range(850, 1200))
    assert_same_rows(matched_df.groupBy("value").count(), [("old", 50), ("new", 200)])
    for df in (matched_df, table.read(txn)):
        plan_above_scan, bucketed_scan, _ = get_final_plan(df).partition(
            "Bucketed: true"
        )
        assert bucketed_scan and "LeftAnti" in plan_above_scan
        assert "Exchange" not in plan_above_scan and "Broadcast" not in plan_above_scan
    assert not spark.catalog.listTables(pattern="tillhouse_*")


def test_single_day_change_prunes_full_row_scan_to_its_month_partition(
    spark, warehouse
):
    load_orders(
        warehouse,
        *(
            make_order_row(f"o{n}", order_purchase_timestamp=datetime(2024, n, 5))
            for n in range(1, 7)
        ),
    )
    snapshot = warehouse.current()
    schema = "order_id string, order_item_id short, order_date date"
    changed_df = spark.createDataFrame([("o3", 1, date(2024, 3, 5))], schema)
    for df in (
        ORDER_STATES.find(snapshot, changed_df),
        ORDER_STATES.read_days(snapshot, changed_df),
    ):
        assert_same_rows(df.select("order_id"), [("o3",)])
        assert re.search(
            r"PartitionFilters: \[[^\]]*_month#\d+ = 2024-03-01\)\]", get_final_plan(df)
        )
    assert "GreaterThanOrEqual(order_id,o3)" in get_final_plan(
        ORDER_STATES.find(snapshot, changed_df)
    )


def test_new_bucket_count_applies_at_next_compaction(spark, warehouse, configure):
    table = KeyedTable("s.t", ("id",))
    with warehouse.release("grow") as txn:
        table.replace(txn, spark.range(10))
        configure({keyed.MIN_BUCKETS_CONF[0]: "7"})
        table.upsert(txn, spark.range(1000))
        assert txn.tables[table.base].layout.buckets == int(keyed.MIN_BUCKETS_CONF[1])
        table.fold(txn)
    assert (
        len(txn.read(table.base).inputFiles()) == 7 and table.read(txn).count() == 1000
    )


def test_initial_load_sizes_buckets_by_distinct_key_count(warehouse, configure):
    configure(TEN_ROWS_PER_BUCKET)
    load_orders(warehouse, *make_unrelated_lines(80) * 3)
    assert 7 <= get_bucket_count(warehouse, ORDER_STATES.table) <= 9
    assert ORDER_STATES.read(warehouse.current()).count() == 80


def test_table_is_rebucketed_as_soon_as_it_exceeds_bucket_capacity(
    warehouse, configure
):
    configure(TEN_ROWS_PER_BUCKET)
    for num_lines, expected_buckets in ((1, 4), (20, 4), (100, 10)):
        load_orders(warehouse, *make_unrelated_lines(num_lines))
        assert get_bucket_count(warehouse, ORDER_STATES.table) == expected_buckets
    assert_same_rows(
        ORDER_STATES.read(warehouse.current()).select("order_id"),
        [(f"o{n}",) for n in range(100)],
    )


def test_latest_record_wins_after_change_log_compaction(warehouse):
    for day in range(1, 6):
        if day == 5:
            warehouse.compact(ORDER_STATES.table.log)
            warehouse.compact(ORDER_STATES.table.base)
        load_orders(
            warehouse, make_order_row(seen=f"2025-02-0{day}", price_cents=100 * day)
        )
    assert_same_rows(
        ORDER_STATES.staged(warehouse.current()).select("price_cents"), [(500,)]
    )


def test_hash_collision_does_not_merge_distinct_keys(spark, warehouse):
    df = spark.createDataFrame(
        [("x", None, 1), (None, "x", 2)], "a string, b string, value int"
    )
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 1
    table = KeyedTable("s.t", ("a", "b"))
    first_row_df = df.where("value = 1")
    with warehouse.release("fill") as txn:
        table.replace(txn, df)
        table.upsert(txn, first_row_df.withColumn("value", F.lit(3)))
    assert_same_rows(table.read(txn), [("x", None, 3), (None, "x", 2)])
    assert_same_rows(table.find(txn, first_row_df), [("x", None, 3)])


def test_watermark_append_skips_late_orders_and_is_idempotent(spark, warehouse):
    def make_line(order_id, day, **columns):
        return make_order_row(
            order_id, order_purchase_timestamp=datetime(2025, 1, day), **columns
        )

    initial_rows = [make_line("old", 5), make_line("moves", 4)]
    new_rows = [
        make_line("late", 5),
        make_line("new", 6),
        make_line("moves", 7, seen="2025-02-01"),
    ]
    backdated_rows = [
        make_line("corrected", 9),
        make_line("corrected", 2, seen="2025-02-01"),
    ]
    append_newer_lines(warehouse, make_df(spark, "raw_orders", *initial_rows))
    for _ in range(2):
        append_newer_lines(
            warehouse,
            make_df(spark, "raw_orders", *initial_rows, *new_rows, *backdated_rows),
        )
        assert_same_rows(
            DATED_LINES.read(warehouse.current()).select("order_id", "loaded_by"),
            [("old", "initial"), ("moves", "increment"), ("new", "increment")],
        )


def test_late_batches_split_and_merge_customer_versions(spark, warehouse):
    def update_and_read_history(*updates):
        rows = [
            make_raw_row(
                "customers",
                f"2025-01-0{day}",
                customer_id="c1",
                customer_state=state,
                _batch_id=batch_id,
            )
            for day, state, batch_id in updates
        ]
        update_customer_history(warehouse, make_df(spark, "raw_customers", *rows))
        history_df = CUSTOMER_HISTORY.read(warehouse.current())
        return history_df.select(
            "version_no", "customer_state", F.day("valid_from"), F.day("valid_to")
        )

    assert_same_rows(
        update_and_read_history((1, "QA", "a"), (3, " qa", "a")), [(1, "QA", 1, None)]
    )
    assert_same_rows(
        update_and_read_history((2, "XE", "a")),
        [(1, "QA", 1, 2), (2, "XE", 2, 3), (3, "QA", 3, None)],
    )
    assert_same_rows(update_and_read_history((2, "QA", "b")), [(1, "QA", 1, None)])


def test_customer_activity_buckets_scale_with_customer_count(warehouse, configure):
    configure(TEN_ROWS_PER_BUCKET)
    load_orders(warehouse, *make_unrelated_lines(80), marts=["int_customer_activity"])
    assert (
        7 <= get_bucket_count(warehouse, LIVE_MARTS["int_customer_activity"].table) <= 9
    )
    assert read_live_mart(warehouse, "int_customer_activity").count() == 80


def test_located_lines_buckets_scale_with_line_count(warehouse, configure):
    configure(TEN_ROWS_PER_BUCKET)
    load_orders(warehouse, *make_unrelated_lines(80), marts=["located_lines"])
    assert 7 <= get_bucket_count(warehouse, LIVE_MARTS["located_lines"].table) <= 9
    assert (
        read_live_mart(warehouse, "located_lines").where("customer_missing").count()
        == 80
    )


def test_daily_revenue_buckets_do_not_scale_with_line_count(warehouse, configure):
    configure(TEN_ROWS_PER_BUCKET)
    load_orders(
        warehouse,
        *(make_order_row(f"o{n}") for n in range(80)),
        marts=["mart_revenue_daily"],
    )
    assert (
        get_bucket_count(warehouse, ORDER_STATES.table) >= 7
        and get_bucket_count(warehouse, RevenueDailyMart.table) == 4
    )
    assert_same_rows(read_daily_revenue(warehouse), [(date(2025, 1, 5), 800.0)])


def test_customer_mart_bucket_sizing_includes_customers_without_orders(
    spark, warehouse, configure
):
    configure(TEN_ROWS_PER_BUCKET)
    customers_df = make_df(
        spark,
        "raw_customers",
        *(make_raw_row("customers", customer_id=f"c{n}") for n in range(80)),
    )
    for batch, settings in (
        (LoadBatch(customers=customers_df), SETTINGS),
        (LoadBatch(), replace(SETTINGS, inactive_days=1)),
    ):
        refresh(warehouse, batch, settings, ["mart_customers"])
        assert 7 <= get_bucket_count(warehouse, LIVE_MARTS["mart_customers"].table) <= 9
    assert read_live_mart(warehouse, "mart_customers").count() == 80


def test_order_mart_is_rebucketed_when_backfill_follows_small_load(
    warehouse, configure
):
    configure(TEN_ROWS_PER_BUCKET)
    for num_lines in (1, 100):
        load_orders(warehouse, *make_unrelated_lines(num_lines), marts=["mart_orders"])
    assert get_bucket_count(warehouse, LIVE_MARTS["mart_orders"].table) == 10
    assert_same_rows(
        read_live_mart(warehouse, "mart_orders").select("order_id"),
        [(f"o{n}",) for n in range(100)],
    )


def test_watermark_append_sizes_buckets_by_line_count(spark, warehouse, configure):
    configure(TEN_ROWS_PER_BUCKET)
    append_newer_lines(
        warehouse, make_df(spark, "raw_orders", *make_unrelated_lines(80))
    )
    assert 7 <= get_bucket_count(warehouse, DATED_LINES) <= 9
    assert DATED_LINES.read(warehouse.current()).count() == 80


def test_replayed_and_stale_records_write_no_files_after_rebucketing(
    warehouse, configure
):
    configure(TEN_ROWS_PER_BUCKET)
    for num_lines in (1, 100):
        load_orders(warehouse, *make_unrelated_lines(num_lines))
    mtimes_before = get_file_mtimes(warehouse.root)
    load_orders(
        warehouse,
        *make_unrelated_lines(100),
        make_order_row("o7", seen="2025-01-01", price_cents=1),
    )
    assert (
        get_bucket_count(warehouse, ORDER_STATES.table) == 10
        and get_file_mtimes(warehouse.root) == mtimes_before
    )


def test_daily_revenue_is_recomputed_from_lines_in_all_buckets(warehouse, configure):
    configure(TEN_ROWS_PER_BUCKET)
    load_orders(
        warehouse,
        *(make_order_row(f"o{n}") for n in range(80)),
        marts=["mart_revenue_daily"],
    )
    load_orders(
        warehouse, make_order_row("o7", seen="2025-02-01", order_status="cancelled")
    )
    assert get_bucket_count(warehouse, ORDER_STATES.table) >= 7
    assert_same_rows(read_daily_revenue(warehouse), [(date(2025, 1, 5), 790.0)])


@pytest.fixture
def small_table(spark, warehouse, configure):
    """Create a four-bucket table with keys 0, 1 and null, in a session with 16 shuffle partitions."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    configure(TEN_ROWS_PER_BUCKET | no_broadcast_conf | shuffle_conf)
    table = KeyedTable("s.t", ("id",))
    with warehouse.release("fill") as txn:
        table.replace(
            txn,
            spark.createDataFrame(
                [(key, "old") for key in (0, 1, None)], "id long, value string"
            ),
        )
    return table


@pytest.mark.parametrize(("keys", "tasks"), [(20, 4), (200, 16)])
def test_lookup_uses_bucketed_join_unless_batch_far_exceeds_bucket_capacity(
    spark, warehouse, small_table, keys, tasks
):
    lookup_keys_df = spark.createDataFrame(
        [(key,) for key in (None, *range(1, keys))], "id long"
    )
    matched_df = small_table.find(warehouse.current(), lookup_keys_df)
    assert matched_df.rdd.getNumPartitions() == tasks
    assert_same_rows(matched_df, [(1, "old"), (None, "old")])


def test_compaction_skips_bucketed_join_for_oversized_batch(
    spark, warehouse, small_table, monkeypatch
):
    plans, original_replace = [], Transaction.replace

    def replace_spy(txn, name, df, *layout):
        if name == small_table.base:
            plans.append(get_final_plan(df))
        original_replace(txn, name, df, *layout)

    monkeypatch.setattr(Transaction, "replace", replace_spy)
    with warehouse.release("grow") as txn:
        small_table.upsert(txn, spark.range(1, 200).withColumn("value", F.lit("new")))
    (plan,) = plans
    assert set(re.findall(r"hashpartitioning\(_other_hash#\w+, (\d+)\)", plan)) == {
        "16"
    }
    assert_same_rows(
        small_table.read(txn),
        [(0, "old"), (None, "old"), *((key, "new") for key in range(1, 200))],
    )


def load_all(warehouse, orders=(), customers=(), products=()):
    table_rows = {
        "raw_orders": orders,
        "raw_customers": customers,
        "raw_products": products,
    }
    batch = LoadBatch(
        *(
            make_df(warehouse.spark, name, *rows) if rows else None
            for name, rows in table_rows.items()
        )
    )
    refresh(warehouse, batch, SETTINGS, ["mart_orders"])


def make_customer_row(customer_id, state, seen="2025-01-10"):
    return make_raw_row(
        "customers", seen, customer_id=customer_id, customer_state=state
    )


def make_product_row(product_id, category, seen="2025-01-10"):
    return make_raw_row(
        "products", seen, product_id=product_id, product_category_name=category
    )


@pytest.mark.parametrize(
    ("state", "category", "expected"), [("QA", "toys", 2), ("XE", "games", 4)]
)
def test_refresh_scans_lines_twice_to_merge_and_twice_more_if_dimensions_change(
    warehouse, state, category, expected
):
    load_all(
        warehouse,
        [make_order_row(), make_order_row("o2")],
        [make_customer_row("c1", "QA")],
        [make_product_row("p1", "toys")],
    )
    seen = "2025-02-01"
    dimensions = [make_customer_row("c1", state, seen)], [
        make_product_row("p1", category, seen)
    ]
    with recorded_scans(warehouse.spark) as scans:
        load_all(warehouse, [make_order_row(seen=seen, price_cents=2500)], *dimensions)
    assert sum("stg_orders_base" in location for location, _ in scans) == expected
    assert not any("mart_orders_base" in location for location, _ in scans)
    mart_df = read_live_mart(warehouse, "mart_orders").select(
        "price_dollars", "customer_state", "product_category_name"
    )
    assert_same_rows(mart_df, [(25.0, state, category), (10.0, state, category)])


def test_dimension_changes_apply_once_to_updated_duplicate_and_null_key_lines(
    warehouse, empty_dir
):
    null_date_row = make_order_row(
        "undated", customer_id=None, order_purchase_timestamp=None
    )
    updated_row = make_order_row(
        seen="2025-02-01",
        customer_id="c2",
        order_purchase_timestamp=datetime(2024, 3, 1),
    )
    null_fk_row = make_order_row("unlinked", customer_id=None, product_id=None)
    seen = "2025-03-01"
    batches = [
        ([], [make_customer_row("c1", "QA")], []),
        (
            [
                make_order_row(),
                make_order_row(None, None),
                make_order_row(None),
                null_date_row,
                null_fk_row,
            ],
            [],
            [make_product_row("p1", "toys")],
        ),
        ([updated_row, updated_row], [], []),
        (
            [make_order_row(None, None, seen, price_cents=None)] * 2,
            [make_customer_row("c1", None, seen), make_customer_row(None, "XE", seen)]
            * 2,
            [
                make_product_row("p1", "games", seen),
                make_product_row(None, "books", seen),
            ],
        ),
    ]
    for batch in batches:
        load_all(warehouse, *batch)
    raw = {
        f"raw_{entity}": sum(rows, [])
        for entity, *rows in zip(LoadBatch._fields, *batches, strict=True)
    }
    assert_same_rows(
        read_live_mart(warehouse, "mart_orders"),
        run_sql(models_sql.KEYED_ORDERS, empty_dir, **raw),
    )
    written_df = (
        warehouse.current()
        .last_write(LIVE_MARTS["mart_orders"].table.log)
        .select("order_id", "order_item_id")
    )
    assert_same_rows(written_df, [("o1", 1), (None, None), (None, 1), ("undated", 1)])


def test_base_table_is_counted_when_row_count_metadata_is_missing(
    warehouse, small_table
):
    snapshot = warehouse.current()
    snapshot.marks.clear()
    assert small_table.stored_rows(snapshot) == 3
