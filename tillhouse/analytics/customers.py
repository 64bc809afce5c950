"""Customer cohort analysis, order intervals and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_to_dollars, sum_or_zero
from tillhouse.models.lines import order_date, order_month, filter_purchases
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def compute_cohort_value(lines: DataFrame) -> DataFrame:
    """Compute retention and cumulative value per customer, by first-purchase month and month offset."""
    monthly_revenue = (
        filter_purchases(lines)
        .groupBy("customer_id", order_month())
        .agg(sum_or_zero("price_cents").alias("cents"))
    )
    cohort_totals = (
        monthly_revenue.withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("order_month", "cohort_month")
            .cast("int")
            .alias("month_offset"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = F.first("active_customers").over(cumulative_window)
    return cohort_totals.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention_rate"),
        cents_to_dollars("cents").alias("revenue_dollars"),
        (cents_to_dollars(F.sum("cents").over(cumulative_window)) / cohort_size).alias(
            "value_per_customer_dollars"
        ),
    )


def compute_order_intervals(lines: DataFrame) -> DataFrame:
    """Compute each customer's order count and the exact mean, median and maximum days between orders.

    Orders are pre-aggregated by day, so even the largest account sorts only one row per day. A day with
    n orders contributes n - 1 zero-day gaps and one gap since the previous order date.
    """
    daily_orders = (
        filter_purchases(lines)
        .where(F.isnotnull("order_id"))
        .groupBy("customer_id", "order_id")
        .agg(F.min(order_date()).alias("day"))
        .groupBy("customer_id", "day")
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "gap",
            F.datediff(
                "day",
                F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")),
            ),
        )
    )
    interday_gap = F.struct("gap", F.lit(1).cast("bigint").alias("orders"))
    same_day_gaps = F.struct(
        F.lit(0).alias("gap"), (F.col("orders") - 1).alias("orders")
    )
    gaps = daily_orders.select(
        "customer_id", F.inline(F.array(interday_gap, same_day_gaps))
    ).where(F.col("orders") > 0)
    return gaps.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.try_divide(F.sum("gap"), F.sum("orders") - 1).alias("mean_gap_days"),
        F.percentile("gap", 0.5, F.col("orders")).alias("median_gap_days"),
        F.max("gap").alias("longest_gap_days"),
    )


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Assign each account a ``group_id``: the minimum ``customer_id`` in its connected component.

    Accounts are linked transitively by any ``customer_unique_id`` they have ever shared. Edges go only to
    the minimum ``customer_id`` per unique ID, which avoids a pairwise explosion on widely shared IDs.
    """
    id_pairs = (
        raw_customers.select("customer_id", "customer_unique_id")
        .dropna(subset="customer_id")
        .distinct()
    )
    min_customer_ids = id_pairs.groupBy("customer_unique_id").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges = lookup(id_pairs, min_customer_ids, "customer_unique_id", "inner").select(
        "customer_id", "first_holder"
    )
    roots = connected_components(edges).withColumnRenamed("node", "customer_id")
    accounts = (
        id_pairs.select("customer_id").distinct().join(roots, "customer_id", "left")
    )
    return materialize(
        accounts.select(
            "customer_id", F.coalesce("root", "customer_id").alias("group_id")
        )
    )


def with_identity_group_totals(
    identity_groups: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add the group's size, order count and revenue to each account returned by ``resolve_identities``."""
    group_sizes = identity_groups.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    group_sales = (
        lookup(lines, identity_groups, "customer_id", "inner")
        .groupBy("group_id")
        .agg(
            F.count_distinct("order_id").alias("group_orders"),
            cents_to_dollars(F.sum("price_cents")).alias("group_revenue_dollars"),
        )
    )
    group_totals = group_sizes.join(group_sales, "group_id", "left").fillna(0)
    return lookup(identity_groups, group_totals, "group_id").select(
        "customer_id", *group_totals.columns
    )
