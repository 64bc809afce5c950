"""Spark catalog helpers for bucketed tables and for views used by external tools.

Spark can join bucketed data on its bucket column without a shuffle, but reads bucketing metadata
only from the catalog. A bucketed directory is therefore registered as an external table just long
enough to write it or plan a read. Dropping an external table leaves its files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.columns import quoted
from tillhouse.session import get_table_codec, with_settings
from tillhouse.sources.paths import StoragePath


def write_bucketed(
    df: DataFrame,
    table_dir: StoragePath,
    bucket_column: str,
    num_buckets: int,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
) -> None:
    """Write one file per partition and bucket to a new directory."""
    writer = (
        df.repartition(num_buckets, bucket_column)
        .write.partitionBy(list(partition_by))
        .bucketBy(num_buckets, bucket_column)
    )
    if sort_by:
        writer = writer.sortBy(*sort_by)
    with _temp_external_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=table_dir.absolute(),
            compression=get_table_codec(table_dir.spark),
        )


def read_bucketed(
    table_dir: StoragePath,
    schema: StructType,
    bucket_column: str,
    num_buckets: int,
    partition_by: Sequence[str],
) -> DataFrame:
    """Read a directory written by ``write_bucketed``. The columns and bucket count must match the write."""
    spark = table_dir.spark
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    # Without catalog partition management, partitions are discovered from storage, even after the table is dropped.
    ddl_session = with_settings(
        spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
    )
    with _temp_external_table(spark) as table_name:
        ddl_session.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {partition_clause} "
            f"CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS LOCATION :folder",
            {"folder": table_dir.absolute()},
        )
        return spark.table(table_name).selectExpr(*map(quoted, schema.names))


def create_view(
    qualified_name: str, table_dir: StoragePath, schema: StructType
) -> None:
    """Create or atomically replace the persistent view ``database.view`` over a Parquet directory."""
    database, _, view = map(quoted, qualified_name.partition("."))
    has_files = table_dir.total_bytes() > 0
    select_list = ", ".join(
        f"CAST({quoted(field.name) if has_files else 'NULL'} AS {field.dataType.simpleString()}) {quoted(field.name)}"
        for field in schema
    )
    source_clause = (
        f"FROM parquet.{quoted(table_dir.absolute())}" if has_files else "LIMIT 0"
    )
    table_dir.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table_dir.spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{view} AS SELECT {select_list} {source_clause}"
    )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
