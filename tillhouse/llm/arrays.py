"""Array helpers built from native Spark expressions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def drop_first(values: Column, count: int) -> Column:
    """Return the array without its first ``count`` elements."""
    return F.slice(values, count + 1, F.size(values))


def rolling_hashes(hashes: Column, width: int) -> Column:
    """Hash each window of ``width`` consecutive hashes. A shorter array yields one hash; an empty array yields none.

    Uses a shift-and-xor polynomial with the recurrence ``((previous ^ outgoing << width - 1) << 1) ^ incoming``.
    Array functions carry no state between elements, so each value is computed from the closed form.
    """

    def hash_window(values: Column, start: Column) -> Column:
        terms = (
            F.shiftleft(values[start + offset], width - 1 - offset)
            for offset in range(width)
        )
        return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

    def pad_to_width(values: Column) -> Column:
        is_short = F.size(values).between(1, width - 1)
        zeros = F.array_repeat(F.lit(0).cast("bigint"), width - F.size(values))
        return F.when(is_short, F.concat(values, zeros)).otherwise(values)

    def hash_all_windows(values: Column) -> Column:
        return F.transform(
            drop_first(values, width - 1), lambda _, start: hash_window(values, start)
        )

    return let(let(hashes, pad_to_width), hash_all_windows)


def count_below(sorted_values: Column, max_size: int, value: Column) -> Column:
    """Count elements less than ``value`` by binary search in an ascending array of at most ``max_size`` elements."""
    steps = F.lit([1 << bit for bit in range(max_size.bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
