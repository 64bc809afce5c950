"""Registry of warehouse monitors and their alert conditions."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.models.catalog import RAW_TABLES, Models
from tillhouse.quality import feeds, revenue
from tillhouse.sources.schemas import ORDERS

# An order line that arrives later than this usually changes a month that has already been reported.
MAX_LAG_DAYS = 31


@dataclass(frozen=True)
class Monitor:
    """``rows`` computes the monitor's results, and the SQL predicate ``alert`` selects the rows to alert on."""

    rows: Callable[[Models], DataFrame]
    alert: str


def _get_raw_tables(models: Models) -> dict[str, DataFrame]:
    return {name: models[name] for name in RAW_TABLES}


def _latest_expected_date(models: Models) -> date:
    return models.settings.as_of - timedelta(days=1)


def _check_freshness(models: Models) -> DataFrame:
    return feeds.check_freshness(
        _get_raw_tables(models),
        datetime.now(UTC).replace(tzinfo=None),
        _latest_expected_date(models),
    )


def _check_revenue_reconciliation(models: Models) -> DataFrame:
    tables = (
        models[name] for name in ("raw_orders", "stg_orders", "mart_revenue_daily")
    )
    return revenue.reconcile_daily_revenue(*tables, models.settings.revenue_statuses)


MONITORS = {
    "freshness": Monitor(_check_freshness, "is_stale"),
    "missing-days": Monitor(
        lambda m: feeds.find_missing_days(_get_raw_tables(m), _latest_expected_date(m)),
        "true",
    ),
    "re-runs": Monitor(
        lambda m: feeds.find_redelivered_keys(m["raw_orders"], ORDERS),
        "content_count = 1",
    ),
    "late-customers": Monitor(
        lambda m: feeds.find_late_arriving_customers(m.raw.orders, m.raw.customers),
        "delay_days IS NULL",
    ),
    "arrival-lag": Monitor(
        lambda m: feeds.arrival_lags(m["raw_orders"]), f"lag_days > {MAX_LAG_DAYS}"
    ),
    "profile": Monitor(
        lambda m: feeds.profile_columns(_get_raw_tables(m)), "null_count = row_count"
    ),
    "reconciliation": Monitor(_check_revenue_reconciliation, "unexplained_cents != 0"),
    "layers": Monitor(revenue.layer_totals, "line_gap != 0 OR cents_gap != 0"),
    "anomalies": Monitor(
        lambda m: revenue.flag_anomalies(m["mart_revenue_daily"]), "alert != 'none'"
    ),
}
