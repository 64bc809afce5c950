"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives the executors that made it, cuts the lineage, and tells the optimizer its
true size. Later steps read only the columns that they need from it.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import get_table_codec
from tillhouse.sources.paths import StoragePath


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    scratch_dir = _get_scratch_root(spark).new_subfolder(prefix)
    scratch_dir.remove_at_exit()
    return str(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is deleted when the application exits."""
    spark = rows.sparkSession
    return _write_and_read(
        rows, StoragePath(spark, create_scratch_dir(spark, "table")) / "rows"
    )


class Workspace:
    """A context manager that deletes its intermediate tables on exit."""

    compression: str | None = None

    def __init__(self, spark: SparkSession) -> None:
        self._folder = _get_scratch_root(spark).new_subfolder("work")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse until the context exits."""
        return _write_and_read(rows, self._folder / uuid.uuid4().hex, self.compression)


def _write_and_read(
    rows: DataFrame, path: StoragePath, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(
        str(path), compression=compression or get_table_codec(path.spark)
    )
    return path.spark.read.schema(rows.schema).parquet(str(path))


def _get_scratch_root(spark: SparkSession) -> StoragePath:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return StoragePath(spark, root)
