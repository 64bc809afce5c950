"""Date and time helpers for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

GRAINS = ("day", "week", "month", "quarter", "year")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Return the first date of the period containing ``timestamp``. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return (
        to_calendar_date(timestamp)
        if grain == "day"
        else F.trunc(to_calendar_date(timestamp), grain)
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first date of the month containing ``timestamp``."""
    return period_start(timestamp, "month")


def explode_periods(timestamp: ColumnOrName, grains: tuple[str, ...]) -> Column:
    """Explode a timestamp into one row per grain, with ``grain`` and ``period_start`` columns."""
    periods = [
        F.struct(
            F.lit(g).alias("grain"), period_start(timestamp, g).alias("period_start")
        )
        for g in grains
    ]
    return F.inline(F.array(*periods))


def in_date_range(
    timestamp: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Check whether the date is between ``start`` and ``end``, inclusive. A bound of None is ignored."""
    after_start = to_calendar_date(timestamp) >= start if start else F.lit(True)
    return after_start & (to_calendar_date(timestamp) <= end) if end else after_start


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:00 to 01:00 the next day counts as one."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed hours with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast(
        "double"
    ) / 3600


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_iso_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 string with a UTC offset."""
    return F.concat(
        F.replace(as_column(timestamp).cast("string"), F.lit(" "), F.lit("T")),
        F.lit("+00:00"),
    )


def build_date_spine(
    spark: SparkSession, start: date, end: date, column_name: str, grain: str = "day"
) -> DataFrame:
    """Build a date spine with the first date of each day or month from ``start`` through ``end``."""
    if end < start:
        raise ValueError(f"The range from {start} to {end} is empty")
    dates = F.sequence(
        period_start(F.lit(start), grain), F.lit(end), F.expr(f"interval 1 {grain}")
    )
    return spark.range(1, numPartitions=1).select(F.explode(dates).alias(column_name))
