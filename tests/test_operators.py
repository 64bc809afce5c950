"""Test generic operators against plain Python references and check their query plans under data skew."""

import random
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    make_order_row,
    run_sql,
)
from tillhouse.metrics import churn, revenue
from tillhouse.models.lines import PURCHASED_AT
from tillhouse.models.staging import ORDER_STAGING
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.timeline import join_as_of, build_version_history
from tillhouse.queries import loading, metrics_sql, models
from tillhouse.queries.inputs import FIRST_DAY, LAST_DAY, read_staged_order_lines

START = datetime(2025, 3, 9)


def test_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(60_000, numPartitions=8).select(
        skewed_key, F.md5(F.col("id").cast("string"))
    )
    dimension_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    assert "skew=true" in get_final_plan(lookup(facts_df, dimension_df, "key"))


def test_staging_deduplicates_before_shuffle_and_prunes_columns(spark, sample_dir):
    plan = get_final_plan(models.int_customer_activity(spark, sample_dir))
    assert plan.rindex("Exchange") < plan.index("row_number(), 1, Partial")
    assert "price_cents" not in plan


def test_json_is_parsed_in_the_jvm(spark, sample_dir):
    assert "Python" not in get_final_plan(loading.stg_orders_evolved(spark, sample_dir))


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(1000), 1000)
    chain = nodes[:300]
    star = nodes[300:900]
    cycle = nodes[900:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


@pytest.fixture(scope="module")
def observations() -> list[tuple]:
    """Generate many observations per hour, with runs of equal values that often cross hour boundaries."""
    rng, rows = random.Random(5), []
    for key, row_count in (("hot", 600), ("rare", 5), ("once", 1)):
        value = None
        for minute in sorted(rng.sample(range(0, 4000, 5), row_count)):
            value = rng.choice([value] * 12 + ["a", "b", None])
            rows.append((key, START + timedelta(minutes=minute), value))
    return rows


def test_version_history_starts_new_version_on_value_change(spark, observations):
    expected = []
    for key, rows in groupby(observations, key=lambda row: row[0]):
        change_rows = [next(run) for _, run in groupby(rows, key=lambda row: row[2])]
        end_times = [time for _, time, _ in change_rows[1:]] + [None]
        expected += [
            (key, value, n + 1, time, end_times[n])
            for n, (_, time, value) in enumerate(change_rows)
        ]
    rows = spark.createDataFrame(
        observations, "key string, seen timestamp_ntz, value string"
    )
    assert_same_rows(build_version_history(rows, "key", "seen", ["value"]), expected)


def test_as_of_join_matches_version_valid_at_event_time(spark, observations):
    times = [START + timedelta(minutes=minute) for minute in range(-200, 4300, 35)]
    facts = [
        (key, time)
        for key in ("hot", "rare", "once", "stranger", None)
        for time in times
    ]

    def get_value_as_of(key: str | None, time: datetime) -> str | None:
        history = [row for row in observations if row[0] == key]
        return ([row for row in history if row[1] <= time] or history[:1] or [(None,)])[
            -1
        ][-1]

    null_key_row = (None, START, "x")
    history_df = spark.createDataFrame(
        [*observations, null_key_row], "key string, valid_from timestamp_ntz, v string"
    )
    joined_df = join_as_of(
        spark.createDataFrame(facts, "key string, at timestamp_ntz"),
        history_df,
        "key",
        "at",
        ["v"],
    )
    assert_same_rows(joined_df, [(*fact, get_value_as_of(*fact)) for fact in facts])


@pytest.mark.parametrize("days", [0, 10, 31])
def test_activity_metrics_respect_custom_inactivity_threshold(spark, awkward_dir, days):
    lines_df = read_staged_order_lines(spark, awkward_dir, PURCHASED_AT)
    for metric_fn, sql in (
        (churn.month_end_snapshots, metrics_sql.CHURN_SNAPSHOT),
        (churn.daily_active_customers, metrics_sql.METRIC_ACTIVE_CUSTOMERS),
    ):
        expected = run_sql(
            sql.replace("- 90", f"- {days}").replace("- 91", f"- {days + 1}"),
            awkward_dir,
        )
        assert_same_rows(metric_fn(lines_df, FIRST_DAY, LAST_DAY, days), expected)


def test_churn_rate_rounds_half_up(spark):
    def make_purchase(customer: int, month: int) -> dict:
        return make_order_row(
            f"{customer}/{month}",
            customer_id=str(customer),
            **{PURCHASED_AT: datetime(2025, month, 1)},
        )

    rows = [make_purchase(i, 1) for i in range(800)] + [
        make_purchase(i, 2) for i in range(57, 800)
    ]
    history_df = churn.monthly_churn_history(
        ORDER_STAGING.stage(make_df(spark, "raw_orders", *rows))
    )
    assert history_df.collect() == [(datetime(2025, 2, 1), 800, 57, 0.0713)]


def test_rate_summary_raises_on_out_of_bounds_churn_rate(spark):
    mart_df = spark.createDataFrame(
        [(datetime(2025, 3, 1), 1.5)], "cohort_month timestamp_ntz, churn_rate double"
    )
    with pytest.raises(Exception, match=r"out of bounds: 1\.5"):
        churn.rate_summary(mart_df, date(2025, 3, 15)).collect()


def test_restatement_shuffles_order_states_once(spark):
    unchanged = [make_order_row("unchanged")] * 2
    repriced = [
        make_order_row("repriced"),
        make_order_row("repriced", seen="2025-02-10", price_cents=1200),
    ]
    cancelled = [
        make_order_row(None, None),
        make_order_row(None, None, seen="2025-02-10", order_status="cancelled"),
    ]
    late = [
        make_order_row(
            "late", seen="2025-02-10", order_status=" Shipped", price_cents=cents
        )
        for cents in (None, 5, 7)
    ]
    daily_df = revenue.restatement(
        make_df(spark, "raw_orders", *unchanged, *repriced, *cancelled, *late),
        date(2025, 1, 31),
    )
    assert (
        sum(
            "Exchange" in node and "order_id" in node
            for node in get_final_plan(daily_df).splitlines()
        )
        == 1
    )
    assert_same_rows(daily_df, [(date(2025, 1, 5), 3000, 2207, 7, -800)])
