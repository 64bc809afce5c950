"""Round-trip JSON numbers through a variant without losing precision.

A variant stores numbers of up to 38 digits exactly. Longer numbers, or those with an exponent, become the nearest
double, which rounds ``9007199254740993e0`` and overflows ``1e400`` to infinity. Such numbers are
therefore wrapped in a prefixed string before parsing, and unwrapped when serializing back to JSON.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

EXACT_NUMBER_PREFIX = "tillhouse:exact-number:"

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Numbers whose formatting survives a variant round trip, and numbers that at least keep their value.
_FORMAT_PRESERVED_PATTERN = r"(?!-0(?!\.))-?(?![\d.]{39})\d++(?:\.\d++(?<!0))?"
_VALUE_PRESERVED_PATTERN = r"-?(?:[\d.]{1,38}+|(?=[\d.]{1,15}+[eE])(?:[\d.]++[eE]-\d\d?|\d{1,5}+(?:\.\d++)?[eE]\+?\d))"


def wrap_numbers(json_text: ColumnOrName, keep_spelling: bool = True) -> Column:
    """Wrap the numbers that a variant would alter in prefixed strings. Invalid JSON stays invalid.

    Disable ``keep_spelling`` for variants that will be persisted, so ``3.50`` and ``1e-5`` stay numeric.
    """
    safe_pattern = rf"{_FORMAT_PRESERVED_PATTERN if keep_spelling else _VALUE_PRESERVED_PATTERN}(?![\d.eE+-])"
    # Capture everything up to the next unsafe number outside a string, then that number if it is in a value position.
    next_unsafe_pattern = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|{safe_pattern})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
    return F.regexp_replace(
        json_text, next_unsafe_pattern, f'$1"{EXACT_NUMBER_PREFIX}$2"'
    )


def wrap_numbers_in_fields(json_text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Wrap numbers in ``fields``, except plain integers, to preserve formatting. Field names aren't regex-escaped."""
    pattern = rf'("(?:{"|".join(fields)})"\s*+:\s*+)(?=-0|-?\d++[.eE])({_NUMBER_PATTERN})(?=\s*+[,}}])'
    return (
        F.regexp_replace(json_text, pattern, f'$1"{EXACT_NUMBER_PREFIX}$2"')
        if fields
        else as_column(json_text)
    )


def to_lossless_json(value: ColumnOrName) -> Column:
    """Serialize a value to JSON, restoring wrapped numbers to numeric literals."""
    return F.regexp_replace(
        F.to_json(value),
        rf'"{EXACT_NUMBER_PREFIX}(?<!\\"{EXACT_NUMBER_PREFIX})({_NUMBER_PATTERN})"(?!:)',
        "$1",
    )


def is_wrapped_sql(value_sql: str) -> str:
    """Build a SQL predicate that checks whether a string is a wrapped number."""
    return f"startswith({value_sql}, '{EXACT_NUMBER_PREFIX}')"


def unwrap_number_sql(value_sql: str) -> str:
    """Build a SQL expression that restores a wrapped number's original text and leaves other strings unchanged."""
    return f"if({is_wrapped_sql(value_sql)}, substr({value_sql}, {len(EXACT_NUMBER_PREFIX) + 1}), {value_sql})"


def is_whole_number_sql(number_sql: str) -> str:
    """Build a SQL predicate that checks whether a numeric string is a whole number once its exponent is applied."""
    integer_digits = rf"length(regexp_extract({number_sql}, r'\d+', 0))"
    exponent = (
        rf"coalesce(try_cast(regexp_extract({number_sql}, r'[eE](.*)') AS double), 0)"
    )
    significant_digits = (
        rf"length(regexp_replace({number_sql}, r'[.0]*+(?:[eE].*)?\z|\D', ''))"
    )
    return f"{significant_digits} <= greatest({integer_digits} + {exponent}, 0)"
