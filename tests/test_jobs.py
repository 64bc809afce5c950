"""Tests for the build, audit and publish jobs, and for recovery from an interrupted ELT run."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_same_rows,
    get_final_plan,
    make_df,
    make_order_row,
    make_page_row,
    make_raw_row,
    recorded_scans,
    inject_failure,
)
from tillhouse.models.catalog import MARTS, select_models
from tillhouse.plans import audit, build, publish
from tillhouse.plans.build import ModelBuildError, run_build
from tillhouse.plans.elt import run_elt
from tillhouse.plans.load import create_raw_tables
from tillhouse.quality.expectations import find_orphan_rows, find_duplicate_keys
from tillhouse.quality.revenue import layer_totals
from tillhouse.quality.suite import DATA_TESTS
from tillhouse.queries.inputs import LAST_DAY, SETTINGS, read_models
from tillhouse.sources.warehouse import Transaction, Warehouse


@pytest.fixture
def models(spark, awkward_dir):
    return read_models(spark, awkward_dir)


@pytest.fixture
def line_shuffles(configure, monkeypatch):
    """Count the order line shuffles for each monthly mart written, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_counts = {}
    original_replace = Transaction.replace

    def replace_spy(txn, name, df, *layout, **options):
        if "order_month" in df.columns:
            plan_above_scan = get_final_plan(df).partition("FileScan")[0]
            shuffle_counts[name] = plan_above_scan.count("Exchange") + options.get(
                "rebalance", True
            )
        original_replace(txn, name, df, *layout, **options)

    monkeypatch.setattr(Transaction, "replace", replace_spy)
    return shuffle_counts


@pytest.mark.parametrize(
    ("selectors", "names"),
    [
        (["stg_customers"], ["stg_customers"]),
        (["stg_customers+"], ["stg_customers", "mart_orders", "mart_customers"]),
        (
            ["int_customer_activity+"],
            ["int_customer_activity", "mart_customers", "mart_customer_churn_monthly"],
        ),
        (
            ["+mart_revenue_daily", "stg_products"],
            ["stg_orders", "stg_products", "mart_revenue_daily"],
        ),
        (["marts"], [mart.name for mart in MARTS]),
    ],
)
def test_selectors(selectors, names):
    assert [model.name for model in select_models(selectors)] == names


def test_build_registers_views_and_writes_marts_to_target_schema(
    spark, models, warehouse
):
    run_build(
        models.raw,
        warehouse,
        SETTINGS,
        select_models(["+mart_revenue_daily"]),
        schema="finance",
    )
    assert warehouse.current().names() == ["finance.mart_revenue_daily"]
    assert_same_rows(spark.table("stg_orders"), models["stg_orders"])


@pytest.mark.parametrize("selector", ["stg_customers+", "mart_orders"])
def test_order_mart_rebuild_shuffles_lines_once(
    models, warehouse, line_shuffles, selector
):
    run_build(models.raw, warehouse, SETTINGS, select_models([selector]))
    assert line_shuffles == {"marts.mart_orders": 1}
    assert_same_rows(warehouse.read("marts.mart_orders"), models["mart_orders"])


def test_failed_build_reports_model_name_and_publishes_no_marts(models, warehouse):
    invalid_raw = models.raw._replace(
        customers=models.raw.customers.drop("customer_city")
    )
    with pytest.raises(ModelBuildError, match="mart_customers"):
        run_build(
            invalid_raw,
            warehouse,
            SETTINGS,
            select_models(["mart_revenue_daily", "mart_customers"]),
        )
    assert warehouse.current().names() == []


@pytest.mark.parametrize(
    ("release", "after"), [(1, False), (3, False), (4, True), (5, False)]
)
def test_rerun_after_interruption_matches_uninterrupted_run(
    spark, zone, warehouse, monkeypatch, release, after
):
    line = {
        "order_id": "o1",
        "customer_id": "c1",
        "order_status": "shipped",
        "price_cents": 250,
    }
    pages_df = make_df(
        spark,
        "api_pages",
        make_page_row(1, "orders", [line, line]),
        make_page_row(2, "customers", [{"customer_id": "c1"}]),
        make_page_row(3, "products", [{"id": 1, "title": "", "price": 1}]),
    )
    inject_failure(monkeypatch, Warehouse, "_publish", release, after)
    with pytest.raises(Stopped):
        run_elt(pages_df, zone, warehouse, SETTINGS)
    result = run_elt(pages_df, zone, warehouse, SETTINGS)
    assert result.status == "success"
    assert [row.row_count for row in result.summary().collect()] == [
        2,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
    ]


def test_error_in_one_data_test_does_not_abort_others(models, warehouse, monkeypatch):
    monkeypatch.setitem(
        DATA_TESTS,
        "unique_order_line",
        lambda m: m["stg_orders"].select("no_such_column"),
    )
    results_df = audit.run_data_tests(
        models,
        warehouse,
        ["unique_order_line", "not_null_order_id", "churn_rate_bounds"],
    )
    null_id_df = models["stg_orders"].where(F.isnull("order_id"))
    expected_failures = [
        ("unique_order_line", None, False),
        ("not_null_order_id", null_id_df.count(), False),
    ]
    assert_same_rows(results_df, [*expected_failures, ("churn_rate_bounds", 0, True)])
    assert_same_rows(warehouse.read("test_failures.not_null_order_id"), null_id_df)


def test_row_count_rerun_overwrites_snapshot_for_same_date(models, warehouse):
    audit.snapshot_row_counts(models, warehouse, LAST_DAY)
    audit.snapshot_row_counts(
        models.using(raw_products=models.raw.products.limit(2)), warehouse, LAST_DAY
    )
    history_df = audit.row_count_history(warehouse)
    assert history_df.count() == 8
    assert_same_rows(
        history_df.where("table_name = 'raw_products'"),
        [(LAST_DAY, "raw_products", 2, None)],
    )


def test_layer_totals_identify_models_with_join_fan_out(models):
    products_df = models["stg_products"]
    fanned_out_df = models.using(stg_products=products_df.union(products_df))[
        "int_order_lines_enriched"
    ]
    mismatches_df = layer_totals(
        models.using(int_order_lines_enriched=fanned_out_df)
    ).where("line_gap != 0")
    assert_same_rows(
        mismatches_df.select("model").distinct(),
        [("int_order_lines_enriched",), ("mart_order_lines",)],
    )


def test_every_line_is_published_or_quarantined_with_reason(models, warehouse):
    publish.publish_star(models, warehouse)
    quarantined_df = warehouse.read("quarantine.star_order_lines")
    assert (
        warehouse.read("star.order_lines").count() + quarantined_df.count()
        == models["stg_orders"].count()
    )
    reasons = {row.broken_constraint for row in quarantined_df.collect()}
    assert {
        "not_null(order_item_id)",
        "foreign_key(order_id)",
        "foreign_key(product_id)",
        "range(price)",
    } <= reasons


def test_star_schema_with_duplicate_primary_key_is_not_published(models, warehouse):
    products_df = models["stg_products"]
    with pytest.raises(
        publish.ConstraintViolationError, match=r"products\.primary_key"
    ):
        publish.publish_star(
            models.using(stg_products=products_df.union(products_df)), warehouse
        )
    assert warehouse.current().names() == []


def test_orphan_policies_preserve_all_lines(models, warehouse):
    lines_df = models["stg_orders"]
    publish.quarantine_orphans(models, warehouse)
    quarantined_df = warehouse.read("quarantine.order_lines").select(*lines_df.columns)
    assert_same_rows(
        warehouse.read("accepted.order_lines").union(quarantined_df), lines_df
    )

    publish.default_orphans(models, warehouse)
    for dimension, key in (
        ("defaulted.customers", "customer_id"),
        ("defaulted.products", "product_id"),
    ):
        assert find_orphan_rows(
            warehouse.read("defaulted.order_lines"), warehouse.read(dimension), key
        ).isEmpty()
        assert find_duplicate_keys(warehouse.read(dimension), key).isEmpty()


def test_full_build_shuffles_lines_once_per_monthly_mart(
    models, warehouse, line_shuffles
):
    run_build(models.raw, warehouse, SETTINGS)
    assert line_shuffles == {"marts.mart_orders": 1, "marts.mart_order_lines": 1}
    assert_same_rows(
        warehouse.read("marts.mart_order_lines"), models["mart_order_lines"]
    )


def test_elt_distributes_skewed_month_customer_and_product_across_tasks(
    spark, zone, warehouse, line_shuffles
):
    hot_keys = {
        "customer_id": "c1",
        "product_id": "p1",
        "order_purchase_timestamp": "2025-06-01T08:00:00",
    }
    pages_df = make_df(
        spark,
        "api_pages",
        make_page_row(
            1, "orders", [hot_keys | {"order_id": f"o{n}"} for n in range(400)]
        ),
    )
    run_elt(pages_df, zone, warehouse, SETTINGS)
    assert line_shuffles == {"marts.mart_orders": 1, "marts.mart_order_lines": 1}
    mart_df = warehouse.read("marts.mart_orders")
    assert mart_df.count() == 400 and len(mart_df.inputFiles()) >= min(
        spark.sparkContext.defaultParallelism, 8
    )


@pytest.mark.parametrize("selector", ["marts", "stg_customers+"])
def test_build_sizes_month_partitions_and_tasks_in_one_scan(
    spark, models, warehouse, selector
):
    with recorded_scans(spark) as scans:
        run_build(models.raw, warehouse, SETTINGS, select_models([selector]))
    sizing_columns = {"order_purchase_timestamp"}
    assert [columns for _, columns in scans if columns <= sizing_columns] == [
        sizing_columns
    ]
    assert_same_rows(warehouse.read("marts.mart_orders"), models["mart_orders"])


@pytest.mark.parametrize("tasks_per_core", [0, 2])
def test_task_sizing_handles_null_dates_duplicates_and_empty_input(
    spark, models, warehouse, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(build, "LINES_PER_TASK", 20)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    lines = [
        make_order_row(f"o{n}", order_purchase_timestamp=None)
        for n in range(20 * num_tasks)
    ]
    raw = models.raw._replace(orders=make_df(spark, "raw_orders", *lines, *lines))
    run_build(raw, warehouse, SETTINGS, select_models(["mart_orders"]))
    mart_df = warehouse.read("marts.mart_orders")
    assert (mart_df.count(), len(mart_df.inputFiles())) == (len(lines), num_tasks)


def test_elt_scans_line_product_keys_once_for_both_monthly_marts(
    spark, models, awkward_dir, zone, warehouse
):
    create_raw_tables(warehouse, adopt_from=awkward_dir)
    with recorded_scans(spark) as scans:
        run_elt(make_df(spark, "api_pages"), zone, warehouse, SETTINGS)
    assert [columns for _, columns in scans].count(
        {"order_id", "order_purchase_timestamp", "product_id"}
    ) == 1
    for mart in ("mart_orders", "mart_order_lines"):
        assert_same_rows(warehouse.read(f"marts.{mart}"), models[mart])


def test_monthly_marts_keep_one_row_per_line_with_duplicate_unknown_or_null_product(
    spark, models, warehouse
):
    lines = [
        make_order_row(f"o{n}", product_id=product_id)
        for n, product_id in enumerate(["p1", "p1", "unknown", None])
    ]
    products = [
        make_raw_row("products", product_id=product_id, product_category_name="toys")
        for product_id in ("p1", "p1", None)
    ]
    orders_df = make_df(spark, "raw_orders", *lines, *lines)
    run_build(
        models.raw._replace(
            orders=orders_df, products=make_df(spark, "raw_products", *products)
        ),
        warehouse,
        SETTINGS,
    )
    for mart in ("mart_orders", "mart_order_lines"):
        categories_df = warehouse.read(f"marts.{mart}").select(
            "order_id", "product_category_name"
        )
        assert_same_rows(
            categories_df, [("o0", "toys"), ("o1", "toys"), ("o2", None), ("o3", None)]
        )
