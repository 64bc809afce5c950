"""Jobs that publish valid rows and quarantine invalid ones for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_numbers import to_lossless_json
from tillhouse.ingest.pages import extract_page_records
from tillhouse.ingest.validation import count_failures_by_field, judge_records
from tillhouse.models import star
from tillhouse.models.catalog import Models
from tillhouse.models.marts import order_headers
from tillhouse.models.star import StarTable
from tillhouse.operators.joins import union_all
from tillhouse.quality import orphans
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.warehouse import TableLayout, Warehouse


class ConstraintViolationError(RuntimeError):
    """Raised when a written table violates one of its constraints. Nothing is published."""


def publish_star(models: Models, warehouse: Warehouse) -> None:
    """Validate and publish ``star.<table>``, writing rejected rows to ``quarantine.star_<table>``."""
    published: dict[str, DataFrame] = {}
    with warehouse.release("publish star schema") as txn:

        def write_table(table: StarTable, source_df: DataFrame) -> None:
            name = f"star.{table.name}"
            validated_df = txn.workspace.keep(table.judge(source_df, published))
            rejected_df = validated_df.where(F.isnotnull("broken_constraint"))
            txn.replace_all(
                {
                    name: table.accepted(validated_df),
                    f"quarantine.star_{table.name}": rejected_df,
                }
            )
            published[table.name] = txn.read(name)

        lines, *_ = run_concurrently(
            warehouse.spark,
            lambda: txn.workspace.keep(models["stg_orders"]),
            lambda: write_table(star.CUSTOMER_TABLE, models["stg_customers"]),
            lambda: write_table(star.PRODUCT_TABLE, models["stg_products"]),
        )
        write_table(star.ORDER_TABLE, order_headers(lines))
        write_table(star.LINE_TABLE, lines)

        violations = union_all(
            table.violations(published) for table in star.STAR_TABLES
        )
        if violation_counts := violations.groupBy("constraint").count().collect():
            raise ConstraintViolationError(
                ", ".join(
                    f"{constraint}: {count} rows"
                    for constraint, count in sorted(violation_counts)
                )
            )


def quarantine_orphans(models: Models, warehouse: Warehouse) -> None:
    """Split the staged lines into ``accepted.order_lines`` and ``quarantine.order_lines``."""
    lines = models["stg_orders"]
    with warehouse.release("quarantine orphan lines") as txn:
        flagged_lines = orphans.flag_orphans(
            lines, models["stg_customers"], models["stg_products"]
        )
        flagged_lines = txn.workspace.keep(
            flagged_lines.select(*lines.columns, "customer_missing", "product_missing")
        )
        txn.replace_all(
            {
                "accepted.order_lines": flagged_lines.where(
                    ~orphans.is_orphan()
                ).select(*lines.columns),
                "quarantine.order_lines": flagged_lines.where(orphans.is_orphan()),
            }
        )


def default_orphans(models: Models, warehouse: Warehouse) -> None:
    """Publish ``defaulted.order_lines``, all of which match ``defaulted.customers`` and ``defaulted.products``."""
    with warehouse.release("default orphan lines") as txn:
        dimensions = [models["stg_customers"], models["stg_products"]]
        customers, products = map_concurrently(
            warehouse.spark, txn.workspace.keep, dimensions
        )
        flagged_lines = orphans.flag_orphans(models["stg_orders"], customers, products)
        txn.replace_all(
            {
                "defaulted.customers": orphans.with_unknown_row(
                    customers, "customer_id"
                ),
                "defaulted.products": orphans.with_unknown_row(products, "product_id"),
                "defaulted.order_lines": orphans.map_orphans_to_unknown(flagged_lines),
            }
        )


def validate_source_records(pages: DataFrame, warehouse: Warehouse) -> None:
    """Check a source's data quality by validating its API response records without landing them.

    ``screened.records`` holds all records unchanged, partitioned by ``is_valid``.
    ``screened.dropped`` counts the invalid records per entity and reason.
    """
    record_json = to_lossless_json("record").alias("record_json")
    validated_df = judge_records(extract_page_records(pages)).select(
        "response_id",
        "record_no",
        "entity",
        "batch_id",
        "is_valid",
        "bad_fields",
        record_json,
    )
    with warehouse.release("screen records") as txn:
        txn.replace(
            "screened.records", validated_df, TableLayout(partition_by=("is_valid",))
        )
        txn.replace(
            "screened.dropped", count_failures_by_field(txn.read("screened.records"))
        )
