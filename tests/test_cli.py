"""Tests for the CLI commands against a small shop dataset after one pipeline run."""

import shlex
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    land_file,
    make_page_row,
    write_tables,
)
from tillhouse.analytics.directory import ANALYSES
from tillhouse.cli import main

ORDER_LINE = {
    "order_id": "o1",
    "order_item_id": 1,
    "customer_id": "c1",
    "product_id": "p1",
    "order_status": "Shipped",
    "order_purchase_timestamp": "2025-06-10T09:00:00",
    "price_cents": 123456,
    "freight_value_cents": 100,
}
PAGES = [
    make_page_row(
        1,
        "orders",
        [
            ORDER_LINE,
            ORDER_LINE
            | {"order_id": "o2", "order_status": "returned", "price_cents": -5},
        ],
    ),
    make_page_row(2, "orders", [ORDER_LINE | {"price_cents": "free"}], "b2"),
    make_page_row(3, "customers", [{"customer_id": "c1", "customer_unique_id": "u1"}]),
    make_page_row(
        4,
        "products",
        [
            {
                "id": 1,
                "title": "",
                "price": 1,
                "product_id": "p1",
                "product_category_name": "Tea",
            }
        ],
    ),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Path:
    root = Path(write_tables(tmp_path_factory.mktemp("shop"), api_pages=PAGES))
    command = f"run --pages {root}/api_pages.parquet --zone {root}/zone --warehouse {root}/warehouse"
    assert main(command.split(), spark) == 0
    return root


@pytest.fixture
def tillhouse(spark, shop, capsys):
    """Provide a CLI runner for the test warehouse that returns the exit code and combined stdout and stderr."""

    def run_command(command: str) -> tuple[int, str]:
        path_options = {
            "data": f"--data {shop}",
            "pages": f"--pages {shop}/api_pages.parquet",
            "zone": f"--zone {shop}/zone",
            "warehouse": f"--warehouse {shop}/warehouse",
        }
        return main(shlex.split(command.format(**path_options)), spark), "".join(
            capsys.readouterr()
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "exit_code", "printed"),
    [
        ("inspect-pages {pages} completeness", 0, "is_complete"),
        ("inspect-pages {pages} health", 0, "lost_pages"),
        ("inspect-zone {zone} files", 0, "raw/customers/ingestion_date=2025-07-01"),
        ("inspect-zone {zone} drift", 0, "change_kind"),
        ("inspect-zone {zone} schema --entities orders", 0, "mixed"),
        ("inspect-zone {zone} fit", 0, "refused_values"),
        ("load {zone} {warehouse}", 0, "raw.orders"),
        ("load {zone} {warehouse} --day 2025-07-01 orders", 0, "raw.orders"),
        ("load {zone} {warehouse} --infer products", 0, "raw_inferred.products"),
        ("load {zone} {warehouse} --infer carts", 2, "Nothing has been landed"),
        ("load {zone} {warehouse} carts", 2, "No schema is declared for carts"),
        ("load-errors {warehouse}", 0, "free"),
        ("build {warehouse} --select mart_revenue_daily --schema trial", 0, "1234.56"),
        (
            "build {warehouse} --select mart_revenue_daily --schema trial --revenue-statuses returned",
            1,
            "-0.05",
        ),
        ("build {warehouse} --select nothing", 2, "neither a model nor a layer"),
        ("lineage --select +mart_customers", 0, "int_customer_orders"),
        ("monitor {warehouse} freshness --as-of 2025-07-02", 0, "raw_orders"),
        ("monitor {warehouse} freshness --as-of 2025-07-03", 1, "raw_orders"),
        ("monitor {warehouse} missing-days --as-of 2025-07-03", 1, "2025-07-02"),
        ("monitor {warehouse} re-runs", 0, "content_count"),
        ("monitor {warehouse} late-customers", 0, "waiting_orders"),
        ("monitor {warehouse} arrival-lag", 0, "21"),
        ("monitor {warehouse} profile", 1, "seller_id"),
        ("monitor {warehouse} reconciliation", 0, "123456"),
        (
            "monitor {warehouse} reconciliation --revenue-statuses returned",
            1,
            "-123461",
        ),
        ("monitor {warehouse} layers", 0, "mart_order_lines"),
        ("monitor {warehouse} anomalies", 0, "none"),
        ("expired {warehouse} --keep 0", 2, "has to be kept"),
        ("test {warehouse} unique_order_line", 0, "pass"),
        ("test {warehouse} not_null_mart_products_product_id", 0, "pass"),
        ("test {warehouse}", 1, "FAIL  accepted_status"),
        ("count-rows {warehouse} --as-of 2025-07-01", 0, "mart_orders"),
        (
            "metric gross_revenue {warehouse} --grain month --by product_category_name",
            0,
            "1234.56",
        ),
        (
            "metric customer_churn_rate {warehouse} --grain day",
            2,
            "its finest is 'month'",
        ),
        (
            "metric gross_revenue {warehouse} --where colour red",
            2,
            "no dimension colour",
        ),
        (
            "sql {warehouse} 'SELECT cents_to_dollars(max(price_cents)) FROM int_order_lines_enriched'",
            0,
            "1234.56",
        ),
        ("show {warehouse}", 0, "marts.mart_customers"),
        ("query", 0, "churn_snapshot"),
        ("query nothing", 2, "no query 'nothing'"),
    ],
)
def test_command_exit_code_and_output(tillhouse, command, exit_code, printed):
    code, output = tillhouse(command)
    assert code == exit_code and printed in output


@pytest.mark.parametrize(
    ("command", "table", "printed"),
    [
        ("publish star {warehouse}", "star.order_lines", "1234.56"),
        (
            "archive {zone} {warehouse} --before 2025-08-01",
            "archive.files",
            "customers",
        ),
        ("compact {warehouse} raw.orders", "raw.orders", "123456"),
        ("watch api_pages {data} {warehouse}", "monitor.page_counts", "customers"),
        (
            "stream {zone} {warehouse} --marts mart_revenue_daily",
            "live.mart_revenue_daily",
            "1234.56",
        ),
        (
            "refresh {warehouse} --history --marts mart_orders",
            "live.mart_orders",
            "tea",
        ),
        ("compact {warehouse} live.mart_orders", "live.mart_orders", "tea"),
        (
            "build-carts {zone} {warehouse} --schema carts",
            "carts.mart_user_carts",
            "cart_dollars",
        ),
    ],
)
def test_command_writes_table(tillhouse, command, table, printed):
    assert tillhouse(command)[0] == 0
    assert printed in tillhouse(f"show {{warehouse}} {table}")[1]


@pytest.mark.parametrize("name", ANALYSES)
def test_every_analysis_runs_on_materialized_marts(tillhouse, name):
    code, output = tillhouse(f"analyze {{warehouse}} {name} --as-of 2025-07-01")
    assert code == 0, output


def test_analyses_default_to_mart_build_settings(tillhouse):
    tillhouse(
        "build {warehouse} --schema returns --revenue-statuses returned --inactive-days 5 --as-of 2025-07-01"
    )
    assert "-0.05" in tillhouse("analyze {warehouse} order-value --schema returns")[1]
    assert "1234.56" in tillhouse("analyze {warehouse} order-value")[1]
    assert (
        "1234.56"
        in tillhouse(
            "analyze {warehouse} order-value --schema returns --revenue-statuses shipped"
        )[1]
    )
    activity_command = "sql {warehouse} 'SELECT is_active FROM int_customer_activity' --as-of 2025-07-01"
    assert (
        "true" in tillhouse(activity_command)[1]
        and "false" in tillhouse(f"{activity_command} --schema returns")[1]
    )


def test_run_landed_builds_marts_and_exposes_inferred_tables_to_sql(
    tillhouse, tmp_path
):
    code, output = tillhouse(f"run-landed {{zone}} --warehouse {tmp_path}")
    assert code == 0 and "|orders|price_cents|1|" in output.replace(" ", "")
    statement = "SELECT (SELECT count(*) FROM raw_inferred_orders) * 100 + count(*) FROM mart_orders"
    assert "302" in tillhouse(f"sql --warehouse {tmp_path} '{statement}'")[1]


def test_sql_queries_inferred_only_warehouse_with_column_names_differing_by_case(
    tillhouse, tmp_path
):
    land_file(
        tmp_path / "zone",
        "pings",
        date(2025, 7, 1),
        "a.json",
        [{"id": 1, "ID": 2, "size": 4711}],
    )
    assert (
        tillhouse(
            f"load --zone {tmp_path}/zone --warehouse {tmp_path}/warehouse --infer"
        )[0]
        == 0
    )
    assert (
        "4711"
        in tillhouse(
            f"sql --warehouse {tmp_path}/warehouse 'SELECT size FROM raw_inferred_pings'"
        )[1]
    )


def test_build_can_expose_marts_to_sql(spark, tillhouse):
    assert (
        tillhouse(
            "build {warehouse} --select mart_revenue_daily --schema finance --expose"
        )[0]
        == 0
    )
    assert_same_rows(
        spark.sql("SELECT gross_revenue_dollars FROM finance.mart_revenue_daily"),
        [(1234.56,)],
    )


def test_report_prints_formatted_output_without_modifying_files(tillhouse, shop):
    mtimes_before = get_file_mtimes(shop)
    code, output = tillhouse("report {warehouse}")
    assert code == 0 and get_file_mtimes(shop) == mtimes_before
    assert "Top categories tea 2 lines $1,236.51" in " ".join(output.split())


def test_report_fails_on_missing_warehouse_without_creating_it(tillhouse, tmp_path):
    code, output = tillhouse(f"report --warehouse {tmp_path}/nowhere")
    assert code == 2 and "build them first" in output
    assert not (tmp_path / "nowhere").exists()


def test_extract_fails_only_if_a_selected_entity_fails(tillhouse, tmp_path):
    write_tables(
        tmp_path, api_pages=[PAGES[0], make_page_row(9, "users", [], http_status=500)]
    )
    command = f"extract --pages {tmp_path}/api_pages.parquet --zone {tmp_path}/zone"
    assert [tillhouse(f"{command} {entities}")[0] for entities in ("orders", "")] == [
        0,
        1,
    ]


def test_extract_reports_every_batch(spark, tillhouse, tmp_path):
    write_tables(
        tmp_path,
        api_pages=[
            make_page_row(i, "orders", [ORDER_LINE], f"batch{i}") for i in range(150)
        ],
    )
    command = f"extract --pages {tmp_path}/api_pages.parquet --zone {tmp_path}/zone"
    assert tillhouse(command)[1].count("\tsuccess\t") == 150
    assert tillhouse(f"{command} --output {tmp_path}/out")[0] == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 150


def test_query_writes_result_to_parquet(spark, tillhouse, shop, tmp_path):
    assert (
        tillhouse(f"query extract_summary --data {shop} --output {tmp_path}/out")[0]
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("rows_landed"),
        [(2,), (1,), (1,), (1,)],
    )
