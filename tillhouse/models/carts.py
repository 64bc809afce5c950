"""User and cart models. These entities have no raw tables, so they are built directly from landed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conversions import as_utc_timestamp
from tillhouse.functions.json_numbers import unwrap_number_sql, wrap_numbers
from tillhouse.functions.money import sum_or_zero
from tillhouse.ingest.validation import REQUIRED_FIELDS, judge_records
from tillhouse.operators.json_text import compute_once, with_json_fields
from tillhouse.operators.latest import latest_per_key

_RECENCY_COLUMNS = ["ingested_at", "file_path", "line_number"]


def read_users(lines: DataFrame) -> DataFrame:
    """Replace ``json_text`` with parsed user columns, one row per line. ``is_usable`` is false for invalid records."""
    name_columns = F.col("fields.firstName").alias("first_name"), F.col(
        "fields.lastName"
    ).alias("last_name")
    return _read(lines, "users", {"user_id": "id"}, *name_columns)


def read_carts(lines: DataFrame) -> DataFrame:
    """Replace ``json_text`` with parsed cart columns, one row per line. ``is_usable`` is false for invalid records."""
    # Decimals sum exactly. Any remainder beyond their precision or scale is summed as a double.
    exact = _number("total").try_cast("decimal(28,9)")
    remainder = _number("total").try_cast("double") - F.coalesce(
        exact.cast("double"), F.lit(0.0)
    )
    return _read(
        lines,
        "carts",
        {"cart_id": "id", "user_id": "userId"},
        exact.alias("total"),
        remainder.alias("total_rest"),
    )


def summarize_user_carts(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Aggregate cart count and value per user, using the latest record for each user and cart.

    Carts with no matching user are still counted, in rows flagged ``user_missing``.
    """
    latest_users = latest_per_key(
        users.where("is_usable"), ["user_id"], _RECENCY_COLUMNS
    )
    totals = (
        latest_per_key(carts.where("is_usable"), ["cart_id"], _RECENCY_COLUMNS)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("cart_count"),
            (sum_or_zero("total") + F.sum("total_rest")).alias("cart_dollars"),
        )
    )
    user_missing = F.isnull("is_usable").alias("user_missing")
    joined = latest_users.join(totals, "user_id", "full").fillna(
        0, ["cart_count", "cart_dollars"]
    )
    return joined.select(
        "user_id", user_missing, "first_name", "last_name", "cart_count", "cart_dollars"
    )


def _read(
    lines: DataFrame, entity: str, ids: dict[str, str], *value_columns: Column
) -> DataFrame:
    """Parse landed records. A record is usable if it passes validation and its ``ids`` fit in a bigint."""
    wrapped = compute_once(lines, text=wrap_numbers("json_text"))
    validated = judge_records(
        with_json_fields(wrapped, F.col("text"), "record", "variant")
    )
    schema = ", ".join(
        f"{name}: string" for name in (*REQUIRED_FIELDS[entity], "_ingested_at")
    )
    id_columns = {
        name: _number(field).try_cast("decimal(20,0)").try_cast("bigint")
        for name, field in ids.items()
    }
    typed = compute_once(
        compute_once(validated, fields=F.col("record").try_cast(f"struct<{schema}>")),
        **id_columns,
    )
    return typed.select(
        *lines.drop("json_text").columns,
        *ids,
        *value_columns,
        as_utc_timestamp("_ingested_at").alias("ingested_at"),
        F.expr(
            " AND ".join(["is_valid", *(f"{name} IS NOT NULL" for name in ids)])
        ).alias("is_usable"),
    )


def _number(field: str) -> Column:
    """Return the numeric string for a value that passes numeric validation, mapping booleans to 1 and 0."""
    return F.expr(
        f"decode(fields.{field}, 'true', '1', 'false', '0', trim({unwrap_number_sql(f'fields.{field}')}))"
    )
