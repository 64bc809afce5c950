"""Temporal operators that avoid sorting all rows for a key in a single task.

Each key's rows are bucketed by hour and sorted within each bucket. Windows over the whole key read
only one summary row per hour, so their size is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_calendar_date
from tillhouse.operators.joins import union_all


def build_version_history(
    observations: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of the tracked columns. Observations must be unique per key and timestamp.

    Returns the key, the tracked columns, a 1-based ``version_no``, ``valid_from`` and the exclusive
    ``valid_to``, which is null for a key's current version.
    """
    hour_window = Window.partitionBy(key, "hour").orderBy("valid_from")
    runs = (
        observations.select(
            key,
            _epoch_hour(time_column),
            F.col(time_column).alias("valid_from"),
            F.struct(*tracked_columns).alias("state"),
        )
        .withColumn(
            "repeated", F.lag("state").over(hour_window).eqNullSafe(F.col("state"))
        )
        .where(~F.col("repeated"))
        .withColumns(
            {
                "nth": F.row_number().over(hour_window),
                "next_in_hour": F.lead("valid_from").over(hour_window),
            }
        )
    )
    hourly_summary = runs.groupBy(key, "hour").agg(
        F.min_by("state", "nth").alias("opening"),
        F.max_by("state", "nth").alias("closing"),
        F.max("nth").alias("runs"),
        F.min("valid_from").alias("first_run"),
        F.min("next_in_hour").alias("second_run"),
    )

    key_window = Window.partitionBy(key).orderBy("hour")
    preceding_hours = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_hours = (
        Window.partitionBy(key)
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # An hour's first run doesn't start a new version if its state is unchanged from the previous bucket.
    carried_forward = F.col("carried")
    first_change = F.when(carried_forward == 1, F.col("second_run")).otherwise(
        F.col("first_run")
    )
    hourly_summary = hourly_summary.withColumn(
        "carried",
        F.lag("closing").over(key_window).eqNullSafe(F.col("opening")).cast("int"),
    )
    hourly_context = hourly_summary.select(
        key,
        "hour",
        carried_forward,
        F.coalesce(
            F.sum(F.col("runs") - carried_forward).over(preceding_hours), F.lit(0)
        ).alias("versions_before"),
        F.min(first_change).over(following_hours).alias("next_change"),
    )
    return (
        runs.join(hourly_context, [key, "hour"])
        .where(F.col("nth") > carried_forward)
        .select(
            key,
            "state.*",
            (F.col("versions_before") + F.col("nth") - carried_forward)
            .cast("int")
            .alias("version_no"),
            "valid_from",
            F.coalesce("next_in_hour", "next_change").alias("valid_to"),
        )
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Point-in-time join: add ``value_columns`` from the version of each fact's key valid at ``time_column``.

    Versions take effect at ``valid_from``. Facts that predate their key's first version use that
    version, and facts with no matching key get nulls. Facts and versions are unioned and forward-filled
    in time order instead of joined pairwise, so the work is linear in the number of rows.
    """
    changes = versions.where(F.isnotnull(key)).select(
        key,
        _epoch_hour("valid_from"),
        F.col("valid_from").alias(time_column),
        F.struct(*value_columns).alias("state"),
    )
    events = union_all(
        [
            facts.select("*", _epoch_hour(time_column), F.lit(True).alias("is_fact")),
            changes,
        ]
    )

    changed_at = F.when(F.isnotnull("state"), F.col(time_column))
    hourly_summary = events.groupBy(key, "hour").agg(
        F.min_by("state", changed_at).alias("opening"),
        F.max_by("state", changed_at).alias("closing"),
    )
    key_window = Window.partitionBy(key).orderBy("hour")
    initial_state = F.coalesce(
        F.last("closing", True).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first("opening", True).over(
            key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )
    hourly_initial_states = hourly_summary.select(
        key, "hour", initial_state.alias("state")
    )

    # Nulls sort first, so each hour starts with its initial state and changes precede facts with the same timestamp.
    fill_window = (
        Window.partitionBy(key, "hour")
        .orderBy(time_column, "is_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = union_all([events, hourly_initial_states]).withColumn(
        "state", F.last("state", True).over(fill_window)
    )
    return filled.where("is_fact").select(*facts.columns, "state.*")


def _epoch_hour(time_column: str) -> Column:
    return (
        F.unix_date(to_calendar_date(time_column)).cast("bigint") * 24
        + F.hour(time_column)
    ).alias("hour")
