"""Detect schema drift in sources and handle known schema changes in staging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conversions import as_integer, as_string
from tillhouse.functions.json_values import json_kind
from tillhouse.ingest.typed import LINE_COLUMNS, get_accepted_rows, type_lines
from tillhouse.models.staging import lower_trimmed
from tillhouse.operators.joins import union_all
from tillhouse.operators.json_text import with_json_fields
from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.scratch import materialize

_ENTITY_DAY_KEY = ["entity", "ingestion_date"]


def field_changes(lines: DataFrame) -> DataFrame:
    """Return the top-level fields that were added, removed or retyped since the entity's previous ingestion date.

    A field's type on a given day is its most frequent JSON type, so a few bad records aren't reported
    as schema drift. A field that is always null has no type to compare.
    """
    daily_types = materialize(_get_dominant_daily_types(lines))
    previous_date = F.lag("ingestion_date").over(
        Window.partitionBy("entity").orderBy("ingestion_date")
    )
    date_pairs = (
        daily_types.select(*_ENTITY_DAY_KEY)
        .distinct()
        .withColumn("previous_date", previous_date)
        .dropna()
    )

    fields = daily_types.dropna(subset="field_name")
    current_fields = fields.withColumnRenamed("kind", "new_type").join(
        date_pairs, _ENTITY_DAY_KEY
    )
    previous_fields = fields.withColumnsRenamed(
        {"kind": "old_type", "ingestion_date": "previous_date"}
    )
    type_pairs = (
        union_all(
            [
                current_fields,
                previous_fields.join(date_pairs, ["entity", "previous_date"]),
            ]
        )
        .groupBy(*_ENTITY_DAY_KEY, "field_name", "previous_date")
        .agg(
            *(
                F.coalesce(F.max(name), F.lit("absent")).alias(name)
                for name in ("old_type", "new_type")
            )
        )
    )
    old, new = F.col("old_type"), F.col("new_type")
    change = (
        F.when(old == "absent", "added")
        .when(new == "absent", "removed")
        .when((old != new) & (old != "null") & (new != "null"), "retyped")
    )
    return type_pairs.select(
        *_ENTITY_DAY_KEY,
        "field_name",
        "previous_date",
        change.alias("change_kind"),
        old,
        new,
    ).dropna()


def stage_evolved_orders(lines: DataFrame) -> DataFrame:
    """Stage order lines directly from landed files, supporting both the old and new feed schemas.

    The feed renamed ``freight_value_cents`` to ``freight_cents`` and added ``sales_channel``.
    The original column name is preserved for downstream models.
    """
    new_fields = {
        "freight_cents": as_integer("freight_cents", "bigint"),
        "sales_channel": as_string("sales_channel"),
    }
    orders = get_accepted_rows(
        type_lines(lines.where(F.col("entity") == ORDERS.name), ORDERS, new_fields)
    )
    return latest_per_key(
        orders, ORDERS.key, ["_ingested_at", "_batch_id", *LINE_COLUMNS]
    ).select(
        *ORDERS.key,
        "customer_id",
        lower_trimmed("order_status").alias("order_status"),
        "order_purchase_timestamp",
        "price_cents",
        F.coalesce("freight_value_cents", "freight_cents").alias("freight_value_cents"),
        "sales_channel",
        F.col("_ingested_at").alias("ingested_at"),
    )


def _get_dominant_daily_types(lines: DataFrame) -> DataFrame:
    """Return each field's most frequent JSON type per day. A day with only empty objects keeps a row with no field name."""
    field_values = (
        with_json_fields(lines, F.col("json_text"))
        .where(F.isnotnull("fields"))
        .select(
            *_ENTITY_DAY_KEY, F.explode_outer("fields").alias("field_name", "value")
        )
    )
    type_counts = field_values.groupBy(
        *_ENTITY_DAY_KEY, "field_name", json_kind(F.col("value")).alias("kind")
    ).count()
    precedence = F.struct(F.col("kind") == "null", -F.col("count"), "kind")
    return type_counts.groupBy(*_ENTITY_DAY_KEY, "field_name").agg(
        F.min_by("kind", precedence).alias("kind")
    )
