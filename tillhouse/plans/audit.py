"""Audit jobs: run data quality tests and record row count history."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_true
from tillhouse.models.catalog import STORED_TABLES, Models
from tillhouse.operators.joins import union_all
from tillhouse.quality.feeds import row_counts
from tillhouse.quality.suite import DATA_TESTS, KEY_TESTS, ORDER_TESTS, KeyTest
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import Workspace, materialize
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILURE_SCHEMA = "test_failures"
ROW_COUNTS = "audit.row_counts"


def run_data_tests(
    models: Models, warehouse: Warehouse, test_names: Sequence[str] | None = None
) -> DataFrame:
    """Run the named tests (all by default) and write each test's failing rows to ``test_failures.<name>``.

    Returns ``test_name``, ``failures`` and ``passed``. A test that raises an error is reported as
    failed with a null failure count, and the remaining tests still run.
    """
    test_names = list(test_names or DATA_TESTS)
    if unknown_tests := [name for name in test_names if name not in DATA_TESTS]:
        raise ValueError(
            f"Unknown test {', '.join(unknown_tests)}; choose from {', '.join(DATA_TESTS)}"
        )

    def run_test(name: str) -> DataFrame:
        failure_table = f"{FAILURE_SCHEMA}.{name}"
        try:
            release.replace(failure_table, DATA_TESTS[name](models))
        except Exception:
            log.exception("Could not run the test %s", name)
            release.drop(failure_table)
            return warehouse.spark.range(1).select(
                F.lit(name), F.lit(None).cast("bigint")
            )
        return release.read(failure_table).agg(F.lit(name), F.count("*"))

    with warehouse.release("run data tests") as release:
        if sum(name in ORDER_TESTS for name in test_names) > 1:
            models = models.using(
                stg_orders=release.workspace.keep(models["stg_orders"])
            )
        failure_counts = map_concurrently(warehouse.spark, run_test, test_names)
    results = union_all(df.toDF("test_name", "failures") for df in failure_counts)
    return results.withColumn("passed", is_true(F.col("failures") == 0))


def run_key_tests(models: Models, warehouse: Warehouse) -> DataFrame:
    """Run the customer and product key tests. Each result includes the table, column, rule and tested row count."""
    with Workspace(warehouse.spark) as workspace:
        # Materialize these models once, since several tests read each of them.
        for model_names in (["stg_customers", "stg_products"], ["mart_customers"]):
            materialized = map_concurrently(
                warehouse.spark, workspace.keep, [models[name] for name in model_names]
            )
            models = models.using(**dict(zip(model_names, materialized, strict=True)))
        results = run_data_tests(models, warehouse, [test.name for test in KEY_TESTS])
        counts = (
            test.rows(models).agg(*map(F.lit, (test.name, *test)), F.count("*"))
            for test in KEY_TESTS
        )
        test_metadata = union_all(
            df.toDF("name", *KeyTest._fields, "rows_tested") for df in counts
        )
        return materialize(
            test_metadata.join(
                results.withColumnRenamed("test_name", "name"), "name"
            ).drop("name")
        )


def snapshot_row_counts(models: Models, warehouse: Warehouse, run_date: date) -> None:
    """Record row counts for the raw tables and marts, overwriting any existing snapshot for ``run_date``."""
    _write_row_counts(warehouse, run_date, _stored_table_row_counts(models))


def backfill_row_counts(
    models: Models, warehouse: Warehouse, run_dates: Sequence[date]
) -> None:
    """Backfill row count snapshots, using only the raw rows ingested on or before each run date."""
    with Workspace(warehouse.spark) as workspace:

        def count_rows_as_of(run_date: date) -> DataFrame:
            as_of_models = Models(
                models.raw.where(F.col("ingestion_date") <= run_date), models.settings
            )
            # Materialize the staged order lines once, since all five marts depend on them.
            return workspace.keep(
                _stored_table_row_counts(
                    as_of_models.using(
                        stg_orders=workspace.keep(as_of_models["stg_orders"])
                    )
                )
            )

        for run_date, counts in zip(
            run_dates,
            map_concurrently(warehouse.spark, count_rows_as_of, run_dates),
            strict=True,
        ):
            _write_row_counts(warehouse, run_date, counts)


def row_count_history(warehouse: Warehouse) -> DataFrame:
    """Return all row count snapshots, with each table's change since its previous snapshot."""
    previous_count = F.lag("row_count").over(
        Window.partitionBy("table_name").orderBy("run_date")
    )
    return warehouse.read(ROW_COUNTS).withColumn(
        "row_change", F.col("row_count") - previous_count
    )


def _stored_table_row_counts(models: Models) -> DataFrame:
    return row_counts({name: models[name] for name in STORED_TABLES})


def _write_row_counts(warehouse: Warehouse, run_date: date, counts: DataFrame) -> None:
    with warehouse.release(f"count rows on {run_date}") as release:
        release.replace_day(
            ROW_COUNTS,
            counts.select(F.lit(run_date).alias("run_date"), "*"),
            "run_date",
            run_date,
        )
