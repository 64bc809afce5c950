"""Transform job: build the models, publish the marts atomically and check for negative revenue."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_dollars, dollars_to_cents
from tillhouse.models.catalog import (
    MARTS,
    MODEL_BY_NAME,
    MODELS,
    Model,
    Models,
    get_upstream_models,
)
from tillhouse.models.lines import order_month
from tillhouse.models.marts import BY_ORDER_MONTH
from tillhouse.operators.joins import union_all
from tillhouse.operators.slices import SlicedRows
from tillhouse.quality.suite import negative_revenue_days
from tillhouse.session import map_concurrently
from tillhouse.settings import ModelSettings
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import RawTables
from tillhouse.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

MART_SCHEMA = "marts"
# Approximate maximum number of order lines that one task joins, sorts and writes for a month-partitioned mart.
LINES_PER_TASK = 500_000


class ModelBuildError(RuntimeError):
    """Raised when a model fails to build. The previous build's marts remain published."""


@dataclass(frozen=True)
class BuildResult:
    """Result of a build. ``models`` reads the stored marts; ``negative_revenue_days`` counts revenue test failures."""

    models: Models
    built: tuple[str, ...]
    negative_revenue_days: int

    @property
    def succeeded(self) -> bool:
        return self.negative_revenue_days == 0

    def summary(self) -> DataFrame:
        """Return one row per built model with its row count, dollar total and number of failed test rows."""
        model_name = F.col("table_name")
        failure_count = F.when(
            model_name == "mart_revenue_daily", self.negative_revenue_days
        ).otherwise(0)
        return compute_table_stats(self.models, self.built).select(
            model_name.alias("model"),
            F.when(model_name.isin([mart.name for mart in MARTS]), "table")
            .otherwise("view")
            .alias("materialized"),
            "row_count",
            "dollars",
            failure_count.cast("bigint").alias("failed_test_rows"),
        )


def run_build(
    raw: RawTables,
    warehouse: Warehouse,
    settings: ModelSettings,
    selected_models: Sequence[Model] = MODELS,
    schema: str = MART_SCHEMA,
) -> BuildResult:
    """Overwrite the selected marts in ``schema`` and register the selected views in the session.

    Other marts are left unchanged. A failed revenue test is reported but doesn't block publishing. The
    settings are published with the marts; see ``get_last_build_settings``.
    """
    spark = warehouse.spark
    marts = [model for model in selected_models if model.is_table]
    monthly_marts = [mart for mart in marts if mart.layout == BY_ORDER_MONTH]
    models = Models(raw, settings)
    register_views(
        models, [model.name for model in selected_models if not model.is_table]
    )

    def materialize_model(model: Model) -> tuple[str, DataFrame]:
        with _wrap_build_errors(model):
            return model.name, materialize(models[model.name])

    def write_mart(mart: Model) -> None:
        with _wrap_build_errors(mart):
            df = (sliced_models if mart in monthly_marts else models)[mart.name]
            release.replace(
                f"{schema}.{mart.name}",
                df,
                mart.layout,
                rebalance=mart not in monthly_marts,
            )

    # Deduplication is the most expensive step, so materialize staging models that are read more than once.
    reused_models = [
        model
        for model in MODELS
        if model.layer == "staging" and _is_reused(model, marts)
    ]
    models = models.using(
        **dict(map_concurrently(spark, materialize_model, reused_models))
    )
    with _wrap_build_errors(*monthly_marts):
        sliced_models = (
            _slice_by_month(models, monthly_marts) if monthly_marts else models
        )
    with warehouse.release(f"build {schema} as of {settings.as_of}") as release:
        map_concurrently(spark, write_mart, marts)
        if marts:
            release.marks[_settings_key(schema)] = settings.to_json()
    models = with_stored_marts(models, release, schema)

    should_test_revenue = MODEL_BY_NAME["mart_revenue_daily"] in marts
    failure_count = (
        negative_revenue_days(models["mart_revenue_daily"]).count()
        if should_test_revenue
        else 0
    )
    log.info(
        "Published %d marts in %s; %d days have negative revenue",
        len(marts),
        schema,
        failure_count,
    )
    return BuildResult(
        models, tuple(model.name for model in selected_models), failure_count
    )


def get_last_build_settings(
    tables: Snapshot, schema: str = MART_SCHEMA
) -> ModelSettings | None:
    """Return the settings of the schema's last build, if any. Analyses use them to stay consistent with its marts."""
    settings_json = tables.marks.get(_settings_key(schema))
    return ModelSettings.from_json(settings_json) if settings_json else None


def with_stored_marts(
    models: Models, tables: Snapshot, schema: str = MART_SCHEMA
) -> Models:
    """Return models that read the published marts instead of recomputing them."""
    published_marts = [mart.name for mart in MARTS if f"{schema}.{mart.name}" in tables]
    return models.using(
        **{name: tables.read(f"{schema}.{name}") for name in published_marts}
    )


def register_views(models: Models, names: Iterable[str]) -> None:
    """Register the named raw tables and models as temporary views."""
    for name in names:
        models[name].createOrReplaceTempView(name)


def register_functions(spark: SparkSession) -> None:
    """Register ``cents_to_dollars`` as a temporary SQL function."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION cents_to_dollars(cents BIGINT) RETURNS DOUBLE RETURN cents / 100D"
    )


def compute_table_stats(models: Models, names: Iterable[str]) -> DataFrame:
    """Compute ``row_count`` for each named raw table or model, plus total ``dollars`` if it has an amount column."""
    return union_all(_aggregate_table_stats(name, models[name]) for name in names)


def _is_reused(staging_model: Model, marts: Sequence[Model]) -> bool:
    is_sliced = staging_model.name == "stg_orders" and any(
        mart.layout == BY_ORDER_MONTH for mart in marts
    )
    return (
        is_sliced
        or sum(staging_model.name in get_upstream_models(mart) for mart in marts) > 1
    )


def _slice_by_month(models: Models, marts: Sequence[Model]) -> Models:
    """Return models that shuffle the order lines once for both dimension lookups and the month-partitioned write."""
    lines = models["stg_orders"]
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    slices = SlicedRows.of(
        lines, [order_month()], "order_id", parallelism, LINES_PER_TASK
    )
    if _is_reused(MODEL_BY_NAME["stg_products"], marts):
        slices = slices.storing("product_id")
    return replace(models.using(stg_orders=slices.rows), lookup=slices.lookup)


def _settings_key(schema: str) -> str:
    return f"settings of the marts in {schema}"


def _aggregate_table_stats(name: str, rows: DataFrame) -> DataFrame:
    amount = MODEL_BY_NAME[name].amount if name in MODEL_BY_NAME else None
    # Sum as decimal, since a table's total in cents could overflow a 64-bit integer.
    total = (
        sum_dollars(dollars_to_cents(amount).cast("decimal(20,0)"))
        if amount
        else F.lit(None).cast("double")
    )
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        total.alias("dollars"),
    )


@contextmanager
def _wrap_build_errors(*models: Model) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise ModelBuildError(
            f"Could not build {' and '.join(model.name for model in models)}: {error}"
        ) from error
