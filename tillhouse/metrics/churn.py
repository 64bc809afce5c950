"""Churn and activity metrics over the full order history.

Order lines are first aggregated to one row per customer and day or month. Each window partition
therefore holds at most one row per date, regardless of how many orders a customer has placed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    build_date_spine,
    to_calendar_date,
    start_of_day,
    month_start,
)
from tillhouse.functions.money import sum_or_zero
from tillhouse.models.lines import (
    PURCHASED_AT,
    order_date,
    order_month,
    filter_purchases,
)
from tillhouse.operators.joins import union_all
from tillhouse.settings import INACTIVE_DAYS

CANDIDATE_INACTIVITY_DAYS = (30, 60, 90, 120, 180)


def rate_for_month(churn_mart: DataFrame, day: date | None = None) -> DataFrame:
    """Return the churn mart row for the month containing ``day``, or the latest row if ``day`` is omitted."""
    if day:
        return churn_mart.where(to_calendar_date("cohort_month") == day.replace(day=1))
    return churn_mart.orderBy(F.desc_nulls_last("cohort_month")).limit(1)


def rate_summary(churn_mart: DataFrame, day: date) -> DataFrame:
    """Return the given month's, the latest and the average churn rate. A rate outside [0, 1] fails the query."""
    selections = {
        "month": rate_for_month(churn_mart, day),
        "latest": rate_for_month(churn_mart),
        "average": churn_mart.agg(F.avg("churn_rate").alias("churn_rate")),
    }
    summary = union_all(
        df.select(F.lit(name).alias("selection"), "*")
        for name, df in selections.items()
    )
    rate = F.col("churn_rate")
    range_error = F.raise_error(
        F.concat(F.lit("Churn rate out of bounds: "), rate.cast("string"))
    )
    return summary.withColumn(
        "churn_rate", F.when(~rate.between(0, 1), range_error).otherwise(rate)
    )


def monthly_churn_history(lines: DataFrame) -> DataFrame:
    """Compute monthly churn as the share of the previous month's buyers with no purchase in the current month.

    The month after the latest purchase is excluded because it has not been observed yet.
    """
    months = (
        _customer_months(lines)
        .groupBy(start_of_day("following_month").alias("cohort_month"))
        .agg(
            F.count("*").alias("active_customers_prior"),
            F.count_if("lapsed").alias("churned_customers"),
        )
        .withColumn(
            "observed",
            F.isnotnull(F.lead("cohort_month").over(Window.orderBy("cohort_month"))),
        )
    )
    exact_rate = F.col("churned_customers").cast("decimal(15,0)") / F.col(
        "active_customers_prior"
    )
    return (
        months.where("observed")
        .drop("observed")
        .withColumn("churn_rate", F.round(exact_rate, 4).cast("double"))
    )


def lapsed_customers(lines: DataFrame) -> DataFrame:
    """Return the churned customers counted by ``monthly_churn_history``, with their lapse and return months."""
    months = _customer_months(lines)
    last_month = months.agg(month_start(F.max("last_order_at"))).scalar()
    return months.where(
        F.col("lapsed") & (F.col("following_month") <= last_month)
    ).select(
        "customer_id",
        F.col("following_month").alias("lapsed_month"),
        "last_order_at",
        F.col("next_order_month").alias("returned_month"),
    )


def month_end_snapshots(
    lines: DataFrame, first: date, last: date, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Compute inactivity-based churn: customers active at the previous month end but not at the current one."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    # A customer's last purchase in a month keeps them active at every month end before the ``expiry`` month.
    months = _customer_months(lines).withColumn(
        "expiry",
        month_start(F.date_add(to_calendar_date("last_order_at"), inactive_days + 1)),
    )
    month = F.col("order_month")
    expiry = F.col("expiry")
    previous_expiry = F.lag("expiry").over(customer_window)
    months = months.withColumns(
        {
            "is_first": F.isnull(previous_expiry),
            "was_active": F.coalesce(previous_expiry >= month, F.lit(False)),
            "is_active": expiry > month,
            "expires": (expiry > month)
            & F.coalesce(expiry < F.col("next_order_month"), F.lit(True)),
        }
    )
    was_active = F.col("was_active")
    is_active = F.col("is_active")
    false_lit = F.lit(False)
    events = F.array(
        _delta_event(
            month,
            joined=F.col("is_first"),
            woke=is_active & ~was_active,
            churned=was_active & ~is_active,
        ),
        _delta_event(
            expiry, joined=false_lit, woke=false_lit, churned=F.col("expires")
        ),
    )
    totals = (
        union_all(
            [
                months.select(F.inline(events)),
                build_date_spine(lines.sparkSession, first, last, "at", "month"),
            ]
        )
        .groupBy("at")
        .agg(
            *(
                F.count_if(event_type).alias(event_type)
                for event_type in ("joined", "woke", "churned")
            )
        )
    )
    cumulative_window = Window.orderBy("at")
    snapshots = totals.select(
        F.col("at").alias("snapshot_month"),
        F.sum("joined").over(cumulative_window).alias("cohort_size"),
        F.sum(F.col("woke") - F.col("churned"))
        .over(cumulative_window)
        .alias("active_customers"),
        F.col("churned").alias("churned_customers"),
    )
    return snapshots.where(
        F.col("snapshot_month").between(first.replace(day=1), last)
    ).withColumn("churn_rate", F.try_divide("churned_customers", "cohort_size"))


def daily_active_customers(
    lines: DataFrame, first: date, last: date, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return exact counts of active and ordering customers for each date in the range.

    Each purchase date starts an activity interval that ends at the next purchase date or the inactivity
    threshold. A running total of interval starts and ends avoids a distinct count over a sliding window.
    """
    days = filter_purchases(lines).select("customer_id", order_date()).distinct()
    next_order = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    intervals = days.withColumn(
        "closes", F.least(next_order, F.date_add("order_date", inactive_days + 1))
    )
    events = F.array(
        _delta_event(F.col("order_date"), step=F.lit(1)),
        _delta_event(F.col("closes"), step=F.lit(-1)),
    )
    totals = (
        union_all(
            [
                intervals.select(F.inline(events)),
                build_date_spine(lines.sparkSession, first, last, "at"),
            ]
        )
        .groupBy("at")
        .agg(
            sum_or_zero("step").alias("net"),
            F.count_if(F.col("step") == 1).alias("ordering_customers"),
        )
    )
    active = F.sum("net").over(Window.orderBy("at"))
    counts = totals.select(
        F.col("at").alias("activity_date"),
        active.alias("active_customers"),
        "ordering_customers",
    )
    return counts.where(F.col("activity_date").between(first, last))


def by_inactivity_limit(
    lines: DataFrame, as_of: date, thresholds: Sequence[int] = CANDIDATE_INACTIVITY_DAYS
) -> DataFrame:
    """Compare activity metrics on ``as_of`` across candidate inactivity thresholds, to help choose one.

    A lapse is a gap after a purchase that exceeds the threshold. A high ``return_rate`` means that
    the threshold marks many customers as churned who later buy again.
    """
    days = (
        filter_purchases(lines)
        .select("customer_id", order_date())
        .where(F.col("order_date") <= as_of)
        .distinct()
    )
    next_order = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gaps = days.select(
        F.datediff(F.coalesce(next_order, F.lit(as_of)), "order_date").alias("length"),
        F.isnull(next_order).alias("ongoing"),
    )
    gap_counts = gaps.groupBy("length", "ongoing").count()
    ongoing = F.col("ongoing")
    lapsed = F.col("length") > F.col("inactive_days")
    return (
        gap_counts.withColumn(
            "inactive_days", F.explode(F.lit(sorted(set(thresholds))))
        )
        .groupBy("inactive_days")
        .agg(
            sum_or_zero("count", ongoing & ~lapsed).alias("active_customers"),
            sum_or_zero("count", ongoing & lapsed).alias("inactive_customers"),
            sum_or_zero("count", lapsed).alias("lapses"),
            sum_or_zero("count", lapsed & ~ongoing).alias("returns"),
        )
        .withColumn("return_rate", F.try_divide("returns", "lapses"))
    )


def _delta_event(event_date: Column, **deltas: Column) -> Column:
    return F.struct(
        event_date.alias("at"), *(delta.alias(name) for name, delta in deltas.items())
    )


def _customer_months(lines: DataFrame) -> DataFrame:
    """Return one row per customer and purchase month, flagged ``lapsed`` if the next month has no purchase."""
    next_month = F.lead("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    return (
        filter_purchases(lines)
        .groupBy("customer_id", order_month())
        .agg(F.max(PURCHASED_AT).alias("last_order_at"))
        .withColumns(
            {
                "following_month": F.add_months("order_month", 1),
                "next_order_month": next_month,
            }
        )
        .withColumn(
            "lapsed", ~F.col("next_order_month").eqNullSafe(F.col("following_month"))
        )
    )
