"""Infer schemas from all landed records, without sampling, so that rare fields aren't missed."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillhouse.functions.json_numbers import EXACT_NUMBER_PREFIX
from tillhouse.functions.json_values import is_integer_literal, json_kind
from tillhouse.operators.joins import union_all
from tillhouse.operators.json_text import JSON_FIELDS_TYPE, with_json_fields
from tillhouse.sources.scratch import Workspace, materialize

_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
}
# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def profile_paths(lines: DataFrame) -> DataFrame:
    """Count the values at every path in the lines' JSON objects, at any depth.

    Returns ``entity``, ``path``, ``kind``, ``fits_double`` and ``count``. A path is an array of field
    names in which null represents array elements. Each iteration flattens one level of nesting and
    passes only the nested objects and arrays to the next.
    """
    with Workspace(lines.sparkSession) as workspace:
        levels = [workspace.keep(_explode_top_level_fields(lines))]
        while not (containers := levels[-1].where(F.isnotnull("container"))).isEmpty():
            levels.append(
                workspace.keep(_classify_values(_explode_members(containers)))
            )
        counts = (
            union_all(levels)
            .groupBy("entity", "parent", "key", "kind", "fits_double")
            .count()
        )
        return materialize(
            counts.select(
                "entity", _member_path().alias("path"), "kind", "fits_double", "count"
            )
        )


def nested_schema(lines: DataFrame) -> DataFrame:
    """Return one row per entity and field path (e.g. ``products[].id``) with its inferred type and counts."""
    profile = profile_paths(lines)
    segments = F.transform(
        "path", lambda name: F.coalesce(F.concat(F.lit("."), name), F.lit("[]"))
    )
    is_null = F.col("kind") == "null"
    return profile.groupBy(
        "entity", F.substr(F.array_join(segments, ""), F.lit(2)).alias("field_path")
    ).agg(
        _common_type().alias("inferred_type"),
        F.sum(F.when(is_null, 0).otherwise(F.col("count"))).alias("value_count"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
    )


def infer_table_schema(lines: DataFrame) -> StructType:
    """Infer a schema with one column per top-level JSON field, using types that represent all values losslessly.

    Mixed types, wrapped numbers and nested values use variant. Nested keys don't become separate columns.
    """
    is_lossy = (_common_type() == "double") & ~F.bool_and("fits_double")
    types = (
        _explode_top_level_fields(lines)
        .groupBy("key")
        .agg(F.when(~is_lossy, _common_type()))
        .collect()
    )
    return StructType(
        [
            StructField(name, _SCALAR_TYPES.get(dtype, VariantType()))
            for name, dtype in sorted(types)
        ]
    )


def collect_field_names(records: DataFrame, fields: Column) -> dict[str, list[str]]:
    """Collect the distinct keys of the ``fields`` map for each entity that has records."""
    names_by_entity: dict[str, set[str | None]] = defaultdict(set)
    for entity, name in (
        records.select("entity", F.explode_outer(F.map_keys(fields)))
        .distinct()
        .collect()
    ):
        names_by_entity[entity].add(name)
    return {entity: sorted(names - {None}) for entity, names in names_by_entity.items()}


def build_field_columns(fields: Column, schema: StructType) -> list[Column]:
    """Build select expressions that expand a map of variants into a schema of any width. JSON nulls become SQL nulls.

    ``ingestion_date`` is reserved for the partition column, so a source field with that name gets a suffix.
    """
    names = [
        "ingestion_date_as_sent" if name == "ingestion_date" else name
        for name in schema.names
    ]
    output_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(names, schema, strict=True)
        ]
    )
    non_null_fields = F.to_variant_object(
        F.map_filter(fields, lambda _, value: ~F.is_variant_null(value))
    )
    return (
        [F.inline(F.array(non_null_fields.cast(schema).cast(output_schema)))]
        if names
        else []
    )


def count_non_nulls(df: DataFrame, group_col: str) -> DataFrame:
    """Return ``row_count`` and each column's non-null count (``filled_count``) per group, omitting all-null columns."""
    non_null_cols = F.json_object_keys(
        F.to_json(F.struct("*"), {"ignoreNullFields": "true"})
    )
    counts = (
        df.select(group_col, F.explode(non_null_cols).alias("column_name"))
        .groupBy(group_col, "column_name")
        .count()
    )
    # The grouping column is non-null in every row, so the highest count is the group's row count.
    row_count = F.max("count").over(Window.partitionBy(group_col))
    return counts.select(
        group_col,
        "column_name",
        row_count.alias("row_count"),
        F.col("count").alias("filled_count"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each raw table column's ``data_type`` and non-null count (``filled_count``), with the table's ``row_count``."""
    column_types = df.sparkSession.createDataFrame(
        df.dtypes, "column_name string, data_type string"
    )
    daily_counts = count_non_nulls(df, "ingestion_date")
    totals = daily_counts.groupBy("column_name").agg(
        F.sum("filled_count").alias("filled_count")
    )
    profile = column_types.withColumn(
        "row_count", F.lit(df.count()).cast("bigint")
    ).join(totals, "column_name", "left")
    return profile.fillna(0)


def _explode_top_level_fields(lines: DataFrame) -> DataFrame:
    records = with_json_fields(lines, F.col("json_text"))
    return _classify_values(
        records.select(
            "entity",
            F.array().cast("array<string>").alias("parent"),
            F.explode("fields"),
        )
    )


def _member_path() -> Column:
    return F.array_append("parent", F.col("key"))


def _explode_members(containers: DataFrame) -> DataFrame:
    """Return one ``key``/``value`` row per object field or array element. Array elements have a null key."""
    container = F.col("container")
    empty_keys = F.array().cast("array<string>").alias("key")
    elements = F.arrays_zip(
        empty_keys, container.try_cast("array<variant>").alias("value")
    )
    members = F.coalesce(F.map_entries(container.try_cast(JSON_FIELDS_TYPE)), elements)
    return containers.withColumn("parent", _member_path()).select(
        "entity", "parent", F.inline(members)
    )


def _classify_values(members: DataFrame) -> DataFrame:
    value = F.col("value")
    json_type = F.col("json_kind")
    digit_count = F.length(F.translate(value.cast("string"), "-.", ""))
    return members.withColumn("json_kind", json_kind(value)).select(
        "entity",
        "parent",
        "key",
        F.when(json_type == "object", "struct")
        .when(
            json_type == "number",
            F.when(is_integer_literal(value), "bigint").otherwise("double"),
        )
        .when(
            (json_type == "string")
            & value.cast("string").startswith(EXACT_NUMBER_PREFIX),
            "wrapped number",
        )
        .otherwise(json_type)
        .alias("kind"),
        ((json_type != "number") | (digit_count <= _DOUBLE_DIGITS)).alias(
            "fits_double"
        ),
        F.when(json_type.isin("object", "array"), value).alias("container"),
    )


def _common_type() -> Column:
    """Aggregate to the common type of the non-null values: 'mixed' if they are incompatible, 'null' if there are none."""
    dtype = F.nullif("kind", F.lit("null"))
    return (
        F.when(F.count(dtype) == 0, "null")
        .when(F.min(dtype) == F.max(dtype), F.min(dtype))
        .when(F.bool_and(dtype.isin("bigint", "double")), "double")
        .otherwise("mixed")
    )
