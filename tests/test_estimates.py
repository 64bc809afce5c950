"""Tests that compare approximate query results with exact values."""

import pytest

from tests.support import read_rows, collect_rows, run_sql
from tillhouse.queries import metrics, quality
from tillhouse.queries.models_sql import REVENUE_LINES


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root) -> str:
    return (
        str(data_root / "sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_daily_sketches_roll_up_to_coarser_grains(spark, data_dir):
    exact_rows = run_sql(
        f"""
        SELECT grain, date_trunc(grain, order_date)::DATE, count(*), count(DISTINCT customer_id),
               count(DISTINCT order_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM ({REVENUE_LINES}))
        WHERE order_date IS NOT NULL GROUP BY 1, 2
        """,
        data_dir,
    )
    estimated_rows = collect_rows(metrics.approx_unique_customers(spark, data_dir))
    for estimate, exact in zip(sorted(estimated_rows), sorted(exact_rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert all(map(is_close, estimate[3:], exact[3:]))


def test_quantiles_are_order_values_within_rank_tolerance(spark, data_dir):
    values_by_month = dict(
        run_sql(
            f"""
            SELECT order_month, list(cents) FROM (
                SELECT order_month, sum(price_cents) AS cents FROM ({REVENUE_LINES})
                WHERE order_id IS NOT NULL AND order_month IS NOT NULL AND price_cents IS NOT NULL
                GROUP BY order_month, order_id)
            GROUP BY order_month
            """,
            data_dir,
        )
    )
    monthly_rows = collect_rows(metrics.approx_order_value_quantiles(spark, data_dir))
    assert sorted(month for month, *_ in monthly_rows) == sorted(values_by_month)
    for month, order_count, *quantiles in monthly_rows:
        values = values_by_month[month]
        assert order_count == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            assert (
                sum(value < quantile for value in values) / order_count
                <= probability + 0.005
            )
            assert (
                sum(value <= quantile for value in values) / order_count
                >= probability - 0.005
            )


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, data_dir):
    tables = {
        name: read_rows(data_dir, name)
        for name in ("raw_orders", "raw_customers", "raw_products")
    }
    profile = collect_rows(quality.approx_raw_profile(spark, data_dir))
    assert len(profile) == 17 + 9 + 13
    for table, column, row_count, null_count, distinct_count in profile:
        values = [row[column] for row in tables[table]]
        exact = len(set(values) - {None})
        assert (row_count, null_count) == (len(values), values.count(None))
        assert is_close(distinct_count, exact) and (distinct_count == 0) == (exact == 0)
