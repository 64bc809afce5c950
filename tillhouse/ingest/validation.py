"""Required-field validation for extracted records before they are landed.

Validation is lenient about representation and never modifies a record: ``3``, ``3.0``, ``"3"`` and ``true``
are all accepted as integers, and extra fields are ignored. Numbers are validated by their exact value.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.json_numbers import (
    is_whole_number_sql,
    is_wrapped_sql,
    unwrap_number_sql,
)
from tillhouse.operators.json_text import compute_once

# Required fields and their types by entity. Unlisted entities have no required fields.
REQUIRED_FIELDS = {
    "products": {"id": "integer", "title": "string", "price": "number"},
    "users": {"id": "integer", "firstName": "string", "lastName": "string"},
    "carts": {"id": "integer", "total": "number", "userId": "integer"},
}
NOT_AN_OBJECT = "*"

_VALUE_AS_STRING_SQL = "CAST({value} AS string)"
# SQL predicates that check whether a JSON value is valid for each type.
_TYPE_CHECK_TEMPLATES = {
    "string": f"schema_of_variant({{value}}) = 'STRING' AND NOT {is_wrapped_sql(_VALUE_AS_STRING_SQL)}",
    "number": rf"""
        {_VALUE_AS_STRING_SQL} RLIKE r'\A *[+-]?\d+(\.\d+)? *\z'
        OR schema_of_variant({{value}}) RLIKE '^(BOOLEAN|DECIMAL|DOUBLE)'
        OR {is_wrapped_sql(_VALUE_AS_STRING_SQL)}""",
    "integer": rf"""
        {_VALUE_AS_STRING_SQL} RLIKE r'\A *[+-]?\d+(\.0+)? *\z'
        OR schema_of_variant({{value}}) = 'BOOLEAN'
        OR (schema_of_variant({{value}}) = 'DOUBLE' OR {is_wrapped_sql(_VALUE_AS_STRING_SQL)}) AND {is_whole_number_sql(unwrap_number_sql(_VALUE_AS_STRING_SQL))}""",
}


def judge_records(records: DataFrame) -> DataFrame:
    """Validate each ``record`` against the required fields of its ``entity``.

    Adds ``is_valid`` and ``bad_fields``: the comma-separated invalid field names, or '*' for a non-object.
    """
    bad_fields = F.when(F.expr("try_cast(record AS struct<>) IS NULL"), NOT_AN_OBJECT)
    for entity, required in REQUIRED_FIELDS.items():
        field_errors = [
            F.expr(f"if({_build_type_check_sql(name, expected_type)}, NULL, '{name}')")
            for name, expected_type in required.items()
        ]
        bad_fields = bad_fields.when(
            F.col("entity") == entity, F.concat_ws(",", *field_errors)
        )
    validated = compute_once(records, bad_fields=bad_fields.otherwise(""))
    return validated.withColumn("is_valid", F.col("bad_fields") == "")


def count_failures_by_field(validated: DataFrame) -> DataFrame:
    """Count dropped records by entity and invalid field combination, with their share of the entity's records."""
    counts = validated.groupBy("entity", "bad_fields").agg(
        F.count("*").alias("dropped_records")
    )
    return (
        counts.withColumn(
            "entity_records",
            F.sum("dropped_records").over(Window.partitionBy("entity")),
        )
        .where(F.col("bad_fields") != "")
        .withColumn("dropped_share", F.col("dropped_records") / F.col("entity_records"))
    )


def _build_type_check_sql(field: str, expected_type: str) -> str:
    return _TYPE_CHECK_TEMPLATES[expected_type].format(
        value=f"try_variant_get(record, '$.{field}')"
    )
