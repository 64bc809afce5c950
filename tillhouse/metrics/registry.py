"""Metric registry: define each metric once and query it by grain, dimension and filter."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import GRAINS, period_start, in_date_range
from tillhouse.settings import BOOKED_STATUSES


@dataclass(frozen=True)
class Metric:
    """A metric defined by the SQL aggregate ``measure`` over the rows of ``model`` that match ``filters``.

    ``grain`` is the finest supported granularity of the ``time`` column.
    """

    name: str
    description: str
    model: str
    measure: str
    unit: str
    time: str
    grain: str
    dimensions: tuple[str, ...] = ()
    filters: Mapping[str, Sequence[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class MetricRequest:
    """Query parameters for a metric. ``filters`` maps dimensions to allowed values; dates are inclusive."""

    grain: str | None = None
    dimensions: Sequence[str] = ()
    filters: Mapping[str, Sequence[object]] = field(default_factory=dict)
    start: date | None = None
    end: date | None = None


GROSS_REVENUE = Metric(
    name="gross_revenue",
    description="The prices of booked order lines, without freight.",
    model="mart_order_lines",
    measure="sum(price_cents) / 100D",
    unit="USD",
    time="order_date",
    grain="day",
    dimensions=("product_category_name", "seller_id", "order_status"),
    filters={"order_status": BOOKED_STATUSES},
)
CUSTOMER_CHURN_RATE = Metric(
    name="customer_churn_rate",
    description="The unweighted mean of the monthly churn mart's rates.",
    model="mart_customer_churn_monthly",
    measure="avg(churn_rate)",
    unit="ratio",
    time="cohort_month",
    grain="month",
)
METRICS = {metric.name: metric for metric in (GROSS_REVENUE, CUSTOMER_CHURN_RATE)}


def evaluate(metric: Metric, df: DataFrame, request: MetricRequest) -> DataFrame:
    """Evaluate a request against the DataFrame of the metric's model.

    Returns ``period_start``, the requested dimensions, ``row_count`` and a column named after the
    metric. Raises ``ValueError`` for an unsupported grain or dimension.
    """
    grain = request.grain or metric.grain
    if grain not in GRAINS[GRAINS.index(metric.grain) :]:
        raise ValueError(
            f"{metric.name} has no grain {grain!r}; its finest is {metric.grain!r}"
        )
    if unknown := sorted(
        {*request.dimensions, *request.filters} - set(metric.dimensions)
    ):
        raise ValueError(f"{metric.name} has no dimension {', '.join(unknown)}")

    df = df.where(in_date_range(metric.time, request.start, request.end))
    for column, values in (*metric.filters.items(), *request.filters.items()):
        predicate = F.col(column).isin([value for value in values if value is not None])
        df = df.where(predicate | F.isnull(column) if None in values else predicate)
    return df.groupBy(
        period_start(metric.time, grain).alias("period_start"), *request.dimensions
    ).agg(F.count("*").alias("row_count"), F.expr(metric.measure).alias(metric.name))
