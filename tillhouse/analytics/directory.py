"""Registry of the analyses and predictions that can be run on a warehouse, keyed by name.

They read the stored marts to avoid deduplicating the raw rows again, and use the revenue
statuses and inactivity threshold from the model settings.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame

from tillhouse.analytics import customers, delivery, reports
from tillhouse.metrics import churn, revenue, sketches
from tillhouse.models.catalog import Models
from tillhouse.models.history import customer_observations
from tillhouse.predict.customers import predict_churn, predict_value
from tillhouse.predict.delivery import predict_late_delivery
from tillhouse.predict.forecast import forecast_category_revenue
from tillhouse.predict.segments import segment_customers


@dataclass(frozen=True)
class AnalysisContext:
    """Input models and date parameters for an analysis.

    Time series run from ``first`` through ``last``. Predictions are trained on purchases before ``cutoff``, and
    the restatement uses ``closing`` as its closing date.
    """

    models: Models
    first: date
    last: date
    cutoff: date
    closing: date

    @classmethod
    def of_past_year(cls, models: Models) -> Self:
        """Create a context for the 365 days before the as-of date, using that date as cutoff and closing date."""
        as_of = models.settings.as_of
        return cls(
            models, as_of - timedelta(days=365), as_of - timedelta(days=1), as_of, as_of
        )

    @property
    def lines(self) -> DataFrame:
        return self.models["mart_order_lines"]

    @property
    def orders(self) -> DataFrame:
        return self.models["mart_orders"]

    @property
    def statuses(self) -> tuple[str, ...]:
        return self.models.settings.revenue_statuses

    @property
    def inactive_days(self) -> int:
        return self.models.settings.inactive_days


def _run_revenue_by_state(study: AnalysisContext) -> DataFrame:
    return revenue.by_state_at_purchase(
        study.lines, customer_observations(study.models.raw.customers), study.statuses
    )


def _run_late_delivery_prediction(study: AnalysisContext) -> DataFrame:
    staging_dfs = (
        study.models[name] for name in ("stg_orders", "stg_customers", "stg_products")
    )
    return predict_late_delivery(*staging_dfs, study.cutoff)


ANALYSES: dict[str, Callable[[AnalysisContext], DataFrame]] = {
    "revenue-grains": lambda ctx: revenue.revenue_by_grain(ctx.lines, ctx.statuses),
    "revenue-definitions": lambda ctx: revenue.revenue_by_definition(
        ctx.lines, ctx.statuses
    ),
    "revenue-by-state": _run_revenue_by_state,
    "restatement": lambda ctx: revenue.restatement(
        ctx.models.raw.orders, ctx.closing, ctx.statuses
    ),
    "order-value": lambda ctx: revenue.average_order_value(ctx.lines, ctx.statuses),
    "order-quantiles": lambda ctx: sketches.order_value_quantiles(
        ctx.lines, ctx.statuses
    ),
    "unique-buyers": lambda ctx: sketches.estimate_distinct_by_period(
        sketches.daily_sketches(ctx.lines, ctx.statuses)
    ),
    "categories": lambda ctx: reports.compute_category_performance(ctx.lines),
    "category-mix": lambda ctx: revenue.category_mix(ctx.orders, ctx.statuses),
    "sellers": lambda ctx: delivery.compute_seller_performance(ctx.lines),
    "active-customers": lambda ctx: churn.daily_active_customers(
        ctx.orders, ctx.first, ctx.last, ctx.inactive_days
    ),
    "churn-history": lambda ctx: churn.monthly_churn_history(ctx.orders),
    "churn-snapshots": lambda ctx: churn.month_end_snapshots(
        ctx.orders, ctx.first, ctx.last, ctx.inactive_days
    ),
    "churn-limits": lambda ctx: churn.by_inactivity_limit(
        ctx.orders, ctx.models.settings.as_of
    ),
    "lapses": lambda ctx: churn.lapsed_customers(ctx.orders),
    "cohorts": lambda ctx: customers.compute_cohort_value(ctx.lines),
    "order-gaps": lambda ctx: customers.compute_order_intervals(ctx.orders),
    "people": lambda ctx: customers.with_identity_group_totals(
        customers.resolve_identities(ctx.models.raw.customers), ctx.lines
    ),
    "segments": lambda ctx: segment_customers(ctx.models["mart_customers"]),
    "churn-risk": lambda ctx: predict_churn(
        ctx.lines, ctx.cutoff, inactive_days=ctx.inactive_days
    ),
    "future-value": lambda ctx: predict_value(
        ctx.lines, ctx.cutoff, statuses=ctx.statuses
    ),
    "late-deliveries": _run_late_delivery_prediction,
    "forecast": lambda ctx: forecast_category_revenue(
        ctx.lines, ctx.cutoff, statuses=ctx.statuses
    ),
}
