"""Load landed JSON lines using a declared schema.

Fields are matched by exact name; missing fields are null and extra fields are ignored. Strings are truncated to
the column's maximum length. If a value can't be cast, the whole line is rejected and the reason is recorded.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conversions import as_integer, as_text, as_utc_timestamp
from tillhouse.operators.joins import union_all
from tillhouse.operators.json_text import compute_once, with_json_fields
from tillhouse.sources.schemas import LOADED_ENTITIES, TEXT, TIME, Entity, Field

LINE_COLUMNS = ("file_path", "line_number")


def type_lines(
    lines: DataFrame, entity: Entity, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Replace ``json_text`` with the entity's typed columns and ``error``, which is null for valid lines.

    Blank lines get an error with a null reason. ``extra`` maps additional fields to their conversions,
    which never cause a line to be rejected.
    """
    fields, extra = entity.record_fields, extra or {}
    first_error = F.coalesce(line_parse_error(), *map(_cast_error, fields))
    return compute_once(
        _convert_fields(lines, fields, extra), error=first_error
    ).select(
        *(name for name in lines.columns if name != "json_text"),
        *map(_truncate_to_max_length, fields),
        *extra,
        "error",
    )


def cast_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast like ``type_lines``, without rejecting lines or truncating strings. ``misfits`` lists fields that failed to cast."""
    failed_fields = (
        F.expr(f"if({_cast_failed_sql(field)}, '{field.name}', NULL)")
        for field in fields
    )
    return _convert_fields(lines, fields, {}).select(
        *(name for name in lines.columns if name != "json_text"),
        *(field.name for field in fields),
        F.array_compact(F.array(*failed_fields)).alias("misfits"),
    )


def get_accepted_rows(typed_lines: DataFrame) -> DataFrame:
    """Return the valid rows from ``type_lines`` to load into the raw table."""
    return typed_lines.where(F.isnull("error")).drop("error", "entity")


def get_rejected_lines(typed_lines: DataFrame) -> DataFrame:
    """Return one row per rejected line with its first error. Blank lines aren't reported."""
    return typed_lines.where(F.isnotnull("error.err_reason")).select(
        *LINE_COLUMNS, "entity", "ingestion_date", "error.*"
    )


def get_recent_errors(errors: DataFrame, limit: int = 100) -> DataFrame:
    """Return up to ``limit`` load errors, ordered by most recent ingestion date, then by file and line."""
    return errors.orderBy(F.desc("ingestion_date"), *LINE_COLUMNS).limit(limit)


def column_fit(
    lines: DataFrame, entities: Iterable[Entity] = LOADED_ENTITIES
) -> DataFrame:
    """Count the values in each declared column that would be missing, rejected or truncated on load.

    The load-error table can't provide this: it records only each line's first error, and truncation isn't an error.
    """
    return union_all(
        _convert_fields(
            lines.where(F.col("entity") == entity.name), entity.record_fields, {}
        )
        .where(F.isnotnull("fields"))
        .agg(F.array(*map(_column_fit_stats, entity.record_fields)).alias("columns"))
        .select(F.lit(entity.name).alias("entity"), F.inline("columns"))
        for entity in entities
    )


def line_parse_error() -> Column:
    """Return an error struct for lines whose ``fields`` couldn't be parsed, and null otherwise."""
    reason = r"CASE WHEN NOT json_text RLIKE r'(?U)\A\s*\z' THEN 'not one valid JSON object' END"
    return _error_when("fields IS NULL", "CAST(NULL AS string)", "json_text", reason)


def _convert_fields(
    lines: DataFrame, fields: Iterable[Field], extra: Mapping[str, Column]
) -> DataFrame:
    conversions = {field.name: _cast_field(field) for field in fields} | dict(extra)
    string_schema = f"struct<{', '.join(f'{name}: string' for name in conversions)}>"
    return compute_once(
        with_json_fields(lines, F.col("json_text"), shape=string_schema), **conversions
    )


def _cast_field(field: Field) -> Column:
    if field.data_type == TEXT:
        return as_text(field.name)
    if field.data_type == TIME:
        return as_utc_timestamp(field.name)
    return as_integer(field.name, field.data_type)


def _truncate_to_max_length(field: Field) -> Column | str:
    return (
        F.expr(f"left({field.name}, {field.max_length}) AS {field.name}")
        if field.max_length
        else field.name
    )


def _cast_failed_sql(field: Field) -> str:
    return f"fields.{field.name} IS NOT NULL AND {field.name} IS NULL"


def _column_fit_stats(field: Field) -> Column:
    too_long = (
        f"length({field.name}) > {field.max_length}" if field.max_length else "false"
    )
    return F.expr(f"""
        struct('{field.name}' AS column_name,
               count(*) AS records,
               count_if(fields.{field.name} IS NULL) AS missing_values,
               count_if({_cast_failed_sql(field)}) AS refused_values,
               count_if({too_long}) AS cut_values)""")


def _cast_error(field: Field) -> Column:
    expected = {TEXT: "text", TIME: "an ISO 8601 date or time"}.get(
        field.data_type, f"a whole {field.data_type}"
    )
    return _error_when(
        _cast_failed_sql(field),
        f"'{field.name}'",
        f"fields.{field.name}",
        f"'not {expected}'",
    )


def _error_when(condition: str, column: str, value: str, reason: str) -> Column:
    error = f"struct({column} AS column_name, {value} AS raw_field_value, {reason} AS err_reason)"
    return F.expr(f"CASE WHEN {condition} THEN {error} END")
