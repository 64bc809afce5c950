"""Compare each exact-match query with its SQL or brute-force reference on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.brute_force import ExpectedResults, to_canonical_json, parse
from tests.support import assert_same_rows, collect_rows, run_sql
from tillhouse.queries import (
    analytics_sql,
    incremental_sql,
    jobs_sql,
    metrics_sql,
    models_sql,
    predictions_sql,
    quality_sql,
    streams_sql,
)
from tillhouse.queries.directory import QUERIES
from tillhouse.queries.jobs import SETTING_EFFECTS

SQL = {
    name: getattr(module, name.upper())
    for module in (
        analytics_sql,
        incremental_sql,
        jobs_sql,
        metrics_sql,
        models_sql,
        quality_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
EXACT_MATCH_QUERIES = [
    name for name in QUERIES if name in SQL or hasattr(ExpectedResults, name)
]
# Columns whose text or value depends on storage implementation details.
IGNORED_COLUMNS = ("data_type", "stored_files", "raw_field_value", "err_reason")


def normalize_rows(query_name: str, result_df: DataFrame) -> list[tuple]:
    """Collect a query's rows, dropping or normalizing unspecified details such as JSON formatting."""
    rows = collect_rows(result_df.drop(*IGNORED_COLUMNS))
    if query_name == "flatten_pages":
        return [(*row, to_canonical_json(parse(text))) for *row, text in rows]
    if query_name == "extract_land_json":
        return [
            (*row, to_canonical_json(parse(text) | {"_ingested_at": None}))
            for *row, text in rows
        ]
    return rows


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a result future per selected case. Queries run concurrently because planning dominates at this scale."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_exact_query"
    ]

    def run(name: str, data_dir: str) -> list[tuple]:
        return normalize_rows(name, QUERIES[name](spark, data_dir))

    pool = ThreadPoolExecutor(6)
    yield {
        (c["name"], c["tables"]): pool.submit(
            run, c["name"], request.getfixturevalue(c["tables"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_exact_query(request, results, name, tables):
    data_dir = request.getfixturevalue(tables)
    rows = results[name, tables].result()
    assert_same_rows(
        rows,
        (
            run_sql(SQL[name], data_dir)
            if name in SQL
            else getattr(ExpectedResults(data_dir), name)()
        ),
    )


def test_marts_and_analyses_respect_setting_overrides(spark, sample_dir):
    sales_sql = (
        f"SELECT * FROM ({models_sql.REVENUE_LINES}) WHERE order_date IS NOT NULL"
    )
    order_counts_sql = f"""SELECT count(DISTINCT order_id) AS order_count FROM ({sales_sql})
        WHERE order_id IS NOT NULL AND price_cents IS NOT NULL GROUP BY date_trunc('month', order_date)"""
    line_counts_sql = f"""SELECT count(*) AS line_count FROM ({sales_sql}), unnest(['day', 'week', 'month', 'year']) g(grain)
        GROUP BY grain, date_trunc(grain, order_date)"""
    statements = SQL | {
        "approx_unique_customers": line_counts_sql,
        "approx_order_value_quantiles": order_counts_sql,
        "customer_value_prediction": predictions_sql.VALUE_OUTCOMES,
        "revenue_forecast": predictions_sql.CATEGORY_REVENUE_OUTCOMES,
    }
    columns = {name: column for name, (_, column) in SETTING_EFFECTS.items()} | {
        "mart_customers": "is_active"
    }
    columns |= dict.fromkeys(
        ["mart_revenue_daily", "metric_revenue_by_category"], "gross_revenue_dollars"
    )
    totals_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*), coalesce(sum({column}::DECIMAL(30, 2)), 0)::DOUBLE FROM ({statements[name]})"
        for name, column in columns.items()
    )
    for default, override in {
        "'completed', 'shipped'": "'delivered'",
        " 90": " 60",
        " 91": " 61",
    }.items():
        totals_sql = totals_sql.replace(default, override)
    assert_same_rows(
        QUERIES["build_with_project_variables"](spark, sample_dir),
        run_sql(totals_sql, sample_dir),
    )
