"""Money helpers. Amounts are summed in integer cents and converted once, so totals don't depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column


def cents_to_dollars(cents: ColumnOrName) -> Column:
    """Convert cents to floating-point dollars."""
    return as_column(cents).cast("double") / 100.0


def cents_to_decimal_dollars(cents: ColumnOrName, precision: int = 18) -> Column:
    """Convert cents to exact dollars of type ``decimal(precision, 2)``."""
    return (as_column(cents).cast(f"decimal({precision},0)") * Decimal("0.01")).cast(
        f"decimal({precision},2)"
    )


def dollars_to_cents(amount: ColumnOrName) -> Column:
    """Convert floating-point dollars back to cents, rounding to the nearest cent."""
    return F.rint(as_column(amount) * 100).cast("bigint")


def sum_dollars(cents: ColumnOrName) -> Column:
    """Aggregate cents to a total in dollars, or null if there are no values."""
    return cents_to_dollars(F.sum(cents))


def mean_dollars(cents: ColumnOrName) -> Column:
    """Aggregate cents to a mean in dollars, or null if there are no values."""
    return F.try_divide(sum_dollars(cents), F.count(cents))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no values."""
    filtered_value = value if where is None else F.when(where, as_column(value))
    return F.coalesce(F.sum(filtered_value), F.lit(0))
