"""End-to-end pipeline: extract, load, transform and test.

Every stage commits its progress together with its output: the landing zone tracks batches, and the
warehouse tracks loaded files and releases. An interrupted run can be retried with the same arguments.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.catalog import STORED_TABLES
from tillhouse.plans.build import (
    MART_SCHEMA,
    BuildResult,
    compute_table_stats,
    run_build,
)
from tillhouse.plans.extract import ExtractResult, run_extract
from tillhouse.plans.load import append_new_files, raw_tables, reload_all_files
from tillhouse.quality.feeds import row_counts
from tillhouse.settings import ModelSettings
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import LOADED_ENTITIES
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = (
    "extract",
    *(f"load_{entity.name}" for entity in LOADED_ENTITIES),
    "transform",
)


@dataclass(frozen=True)
class RunResult:
    """Result of a pipeline run. ``build`` is None if the run stopped before the transform stage."""

    extract: ExtractResult
    build: BuildResult | None

    @property
    def status(self) -> str:
        """'partial_failure' if a batch or the revenue test failed, otherwise 'stopped' or 'success'."""
        if self.extract.failed_batches or (self.build and not self.build.succeeded):
            return "partial_failure"
        return "success" if self.build else "stopped"

    def summary(self) -> DataFrame:
        """Return the stored size and dollar total of every raw table and mart, with the run's status."""
        if self.build is None:
            raise ValueError("The run was stopped before the marts were built")
        return compute_table_stats(self.build.models, STORED_TABLES).withColumn(
            "overall_status", F.lit(self.status)
        )


def run_elt(
    pages: DataFrame,
    zone: LandingZone,
    warehouse: Warehouse,
    settings: ModelSettings,
    *,
    full_refresh: bool = False,
    stop_after: str = STAGES[-1],
    schema: str = MART_SCHEMA,
) -> RunResult:
    """Land the API responses, load the landed files and rebuild the marts.

    New files are appended to the raw tables; ``full_refresh`` rebuilds those tables from all files instead.
    ``stop_after`` ends the run after one of ``STAGES``. A failed batch doesn't abort the run.
    """
    stages = STAGES[: STAGES.index(stop_after) + 1]
    extract_result = run_extract(pages, zone)
    if entities := [
        entity for entity in LOADED_ENTITIES if f"load_{entity.name}" in stages
    ]:
        load_files = reload_all_files if full_refresh else append_new_files
        load_files(zone, warehouse, entities)
    build_result = None
    if "transform" in stages:
        raw = raw_tables(warehouse.current())
        log.info("Raw rows: %s", dict(row_counts(raw._asdict()).collect()))
        build_result = run_build(raw, warehouse, settings, schema=schema)
    result = RunResult(extract_result, build_result)
    log.info("The run ended after %s with status %s", stop_after, result.status)
    return result
