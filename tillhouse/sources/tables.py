"""Read input tables with their declared schemas. Each is a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.paths import StoragePath
from tillhouse.sources.schemas import TABLE_SCHEMAS

# Cap the micro-batch size to limit reprocessing after a failure.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 1024**3)}


class RawTables(NamedTuple):
    """The three raw tables that feed the marts, either in full or for a single load."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame

    def where(self, condition: Column) -> "RawTables":
        """Filter all three tables by the same condition."""
        return RawTables(*(df.where(condition) for df in self))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the raw orders, customers and products tables from ``data_dir``."""
    return RawTables(
        *(read_table(spark, data_dir, f"raw_{entity}") for entity in RawTables._fields)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    options: Mapping[str, str] = STREAM_OPTIONS,
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    path = f"{data_dir}/{table_name}.parquet"
    if StoragePath(spark, path).is_file():
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    return (
        create_stream_reader(spark, options)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(path)
    )


def create_stream_reader(spark: SparkSession, options: Mapping[str, str]):
    """Create a stream reader that, unlike Spark's default, includes late-arriving files with old modification times."""
    return spark.readStream.options(maxFileAge="36500d", **options)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.inline(F.array(F.lit(None).cast(_to_struct_type(schema)))))
        .limit(0)
    )


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``df`` to ``spark`` so that it is evaluated with that session's configuration."""
    return (
        df if df.sparkSession is spark else create_empty_df(spark, df.schema).union(df)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
