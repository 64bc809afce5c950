"""Inspect JSON values stored in Spark's variant type.

A missing field is SQL null, while an explicit JSON null is a variant of JSON type ``null``. The
``*_or_null`` functions return null unless the value has the requested type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the first three letters of a schema_of_variant type name to its JSON type.
_KIND_BY_TYPE = """map(
    'ARR', 'array', 'BIG', 'number', 'BOO', 'boolean', 'DEC', 'number',
    'DOU', 'number', 'OBJ', 'object', 'STR', 'string', 'VOI', 'null'
)"""


def json_kind(value: Column) -> Column:
    """Return the JSON type (array, boolean, null, number, object or string), or SQL null for a missing value."""
    return F.try_element_at(
        F.expr(_KIND_BY_TYPE), F.substring(F.schema_of_variant(value), 1, 3)
    )


def is_integer_literal(value: Column) -> Column:
    """Check whether a value is a number that has no fraction or exponent and fits in 64 bits."""
    return F.schema_of_variant(value) == "BIGINT"


def string_or_null(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def boolean_or_null(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def integer_or_null(value: Column) -> Column:
    """Return the value if it is an integer literal, otherwise null."""
    return F.when(is_integer_literal(value), value.try_cast("bigint"))
