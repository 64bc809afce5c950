"""Convert the fields of a JSON line to column types. Invalid values become null.

The functions expect the raw line in ``json_text`` and each value as a string in the ``fields`` struct.
That string is enough to convert most values. The line is re-parsed only when it is ambiguous: ``1.5``
may have been sent as a string, or as the number ``1.50``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.json_numbers import is_whole_number_sql

# Matches text that could be a stringified array, object, boolean or number.
_MAYBE_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:true|false|-?Infinity|-?\d[\d.E+-]*)\z)"
# Captures everything up to the next number outside a string, then that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Matches an ISO 8601 date with optional time and offset. The cast rejects invalid calendar dates.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"


def as_string(field: str) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return F.expr(
        f"CASE WHEN fields.{field} IS NOT NULL AND {_is_string_sql(field)} THEN fields.{field} END"
    )


def as_text(field: str) -> Column:
    """Return the value of a JSON string, or the original text of a number or boolean."""
    return F.expr(f"""
        CASE WHEN fields.{field} IS NULL OR {_is_string_sql(field)} THEN fields.{field}
             WHEN left(fields.{field}, 1) NOT IN ('[', '{{') THEN {_original_text_sql(field)}
        END""")


def as_integer(field: str, data_type: str) -> Column:
    """Cast a whole number (``3``, ``3.0``, ``3e2``) or a string of digits to ``data_type``, if it fits."""
    value_sql = f"fields.{field}"
    original_sql = _original_text_sql(field)
    # A number with an exponent has been parsed as a double, which may have lost precision.
    return F.expr(rf"""
        CASE WHEN {value_sql} IS NULL OR {value_sql} RLIKE r'\A-?\d+\z' THEN try_cast({value_sql} AS {data_type})
             WHEN {value_sql} RLIKE r'E|\.0\z' AND NOT {_is_string_sql(field)} AND {is_whole_number_sql(original_sql)}
             THEN if({value_sql} IN ('0.0', '-0.0'), 0Y, try_cast(try_cast({original_sql} AS decimal(20, 0)) AS {data_type}))
        END""")


def as_utc_timestamp(field: str) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp. Values without an offset are assumed to be in UTC."""
    value_sql = f"fields.{field}"
    return F.expr(f"""
        CASE WHEN NOT {value_sql} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN NULL
             WHEN octet_length({value_sql}) > length('YYYY-MM-DD hh:mm:ss') AND substr({value_sql}, -6, 1) IN ('+', '-')
             THEN try_cast(left({value_sql}, length({value_sql}) - 6) AS timestamp_ntz)
                  - try_cast(right({value_sql}, 6) AS INTERVAL HOUR TO MINUTE)
             ELSE try_cast({value_sql} AS timestamp_ntz)
        END""")


def _is_string_sql(field: str) -> str:
    source_type = (
        f"schema_of_variant(try_variant_get(try_parse_json(json_text), '$.{field}'))"
    )
    return f"(NOT fields.{field} RLIKE r'{_MAYBE_NON_STRING_PATTERN}' OR {source_type} = 'STRING')"


def _original_text_sql(field: str) -> str:
    with_quoted_numbers = (
        f"""regexp_replace(json_text, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    )
    return (
        f"try_variant_get(try_parse_json({with_quoted_numbers}), '$.{field}', 'string')"
    )
