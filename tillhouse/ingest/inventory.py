"""File-level inventory of the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.json_text import with_json_fields
from tillhouse.sources.lines import FILE_KEY
from tillhouse.sources.scratch import materialize


def file_inventory(lines: DataFrame) -> DataFrame:
    """Return each file's line, parseable record and byte counts, plus the number of files in its partition."""
    file_stats = materialize(
        with_json_fields(lines, F.col("json_text"), shape="struct<>")
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count("fields").alias("record_count"),
            F.sum(F.octet_length("json_text")).alias("text_bytes"),
        )
    )
    with_partition_key = file_stats.withColumn(
        "folder", F.struct("entity", "ingestion_date")
    )
    partition_counts = with_partition_key.groupBy("folder").agg(
        F.count("*").alias("partition_files")
    )
    return lookup(with_partition_key, partition_counts, "folder", "inner").drop(
        "folder"
    )
