"""SparkSession defaults, job-specific sessions and helpers for running actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the lookup table's partitions are this small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording the Python call site of every expression slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same few hundred plans. These two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8
# Spark sizes input splits by compressed bytes, which greatly underestimates the cost of parsing JSON.
JSON_SPLIT_BYTES = "16m"
# Snappy, Spark's default, compresses IDs and timestamps poorly, and they make up most of an order line.
TABLE_CODEC = "zstd"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return ``spark`` if it already has ``settings``, otherwise a configured clone. The original is not modified."""
    if all(spark.conf.get(name, None) == value for name, value in settings.items()):
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def json_session(spark: SparkSession) -> SparkSession:
    """Return a session for parsing JSON that allows duplicate keys and defaults to small input splits."""
    key = "spark.sql.files.maxPartitionBytes"
    settings = {
        "spark.sql.variant.allowDuplicateKeys": "true",
        key: spark.conf.get(key, None) or JSON_SPLIT_BYTES,
    }
    return with_settings(spark, settings)


def field_session(spark: SparkSession) -> SparkSession:
    """Return a session for tables with one column per JSON field. Names are case-sensitive, as in JSON."""
    settings = {
        "spark.sql.caseSensitive": "true",
        # With thousands of columns, the defaults for these two settings use too much memory and planning time.
        "spark.sql.parquet.columnarReaderBatchSize": "256",
        "spark.sql.variant.pushVariantIntoScan": "false",
    }
    return with_settings(json_session(spark), settings)


def get_table_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for stored and intermediate tables: the session's if set, else ``TABLE_CODEC``."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or TABLE_CODEC


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently, so one job's straggler tasks don't leave the cluster idle.

    Results are returned in input order. If any actions fail, the first error is raised after all
    have finished. The jobs inherit the caller's job group and can be cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
