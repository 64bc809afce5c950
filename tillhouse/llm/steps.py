"""Intermediate tables for jobs that shuffle the corpus several times."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import Workspace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()
_active_step_counts: Counter[SparkSession] = Counter()
_original_conf_values: dict[SparkSession, str | None] = {}


class StepWorkspace(Workspace):
    """A workspace for jobs in which each step's shuffle is roughly the size of the corpus.

    Spark usually keeps shuffle files until their plan is garbage collected, which can take half an hour.
    This workspace deletes them once a step's table is written, so the largest step determines peak disk usage.
    """

    compression = "zstd"

    def keep(self, df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return super().keep(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the original setting when the last active step ends.

    Spark exposes this only as a session-level setting, and it does not affect results. Using a dedicated
    session instead would start a second set of Python workers on every executor.
    """
    with _CONF_LOCK:
        _original_conf_values.setdefault(
            spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
        )
        _active_step_counts[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CONF_LOCK:
            _active_step_counts[spark] -= 1
            if not _active_step_counts[spark]:
                del _active_step_counts[spark]
                if (original_value := _original_conf_values.pop(spark)) is None:
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
                else:
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
