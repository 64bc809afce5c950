"""Track the source file path and line number of each landed line.

Spark splits large files into blocks and doesn't expose line numbers. A scan therefore records three internal
columns: ``_file``, the ``_block`` offset in that file, and a ``_position`` that increments within the block.

Files restored from the archive are named ``restored_<first line>_<original path>.json``
to preserve their original paths and line numbers. A file with gaps in its line numbers is
restored as an excerpt, in which each line is prefixed with its number and a tab.
"""

from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_true
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Workspace, materialize

FILE_KEY = ["entity", "ingestion_date", "file_path"]
DAY_PREFIX = "ingestion_date="
SCAN_SCHEMA = "entity string, ingestion_date date, json_text string, _file string, _block bigint, _position bigint"
# Restored files are split into chunks of about this many lines to parallelize the write.
LINES_PER_PIECE = 50_000

_BYTE_ORDER_MARK = "\ufeff"
_EXCERPT_PREFIX = "restored_excerpt_"
_RESTORED_NAME_PATTERN = r"\Arestored_(?:excerpt_)?(-?\d+)_(.*)\.json\z"
# Characters that URL encoding doesn't escape but that have special meaning in paths.
_PATH_ESCAPES = {".": "%2E", "*": "%2A", "~": "%7E"}


def encode_folder_name(entity: str) -> str:
    """Encode an entity name for use in a path. Decode it with ``urllib.parse.unquote_plus``."""
    return quote_plus(entity).translate(str.maketrans(_PATH_ESCAPES))


def partition_path(base_dir: str) -> Column:
    """Build the partition path for a row's ``entity`` and ``ingestion_date`` under ``base_dir`` in the landing zone."""
    date_str = F.col("ingestion_date").cast("string")
    return F.concat(
        F.lit(f"{base_dir}/"),
        _url_encode(F.col("entity")),
        F.lit(f"/{DAY_PREFIX}"),
        date_str,
        F.lit("/"),
    )


def to_lines(text_df: DataFrame, entity: str) -> DataFrame:
    """Convert text source rows to an entity's lines, recording each line's source file and block."""
    file_name = F.col("_metadata.file_name")
    is_excerpt = file_name.startswith(_EXCERPT_PREFIX)
    parts = F.split("value", "\t", 2)
    return text_df.select(
        F.lit(entity).alias("entity"),
        "ingestion_date",
        F.when(is_excerpt, parts[1]).otherwise(F.col("value")).alias("json_text"),
        file_name.alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.when(is_excerpt, parts[0].cast("bigint")).alias("_position"),
    )


def with_positions(lines_df: DataFrame) -> DataFrame:
    """Fill ``_position`` in read order for lines without an explicit number. Values are consecutive within a block."""
    return lines_df.withColumn(
        "_position", F.coalesce("_position", F.monotonically_increasing_id())
    )


def with_file_path(scan_df: DataFrame) -> DataFrame:
    """Add ``file_path`` to scanned lines, for callers that don't need line numbers."""
    return scan_df.select("*", _decode_original_path())


def number_lines(scan_df: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Materialize a scan and add ``file_path`` and ``line_number``. Requires one row per line of each whole file.

    A task can't know how many lines precede its block, so offsets come from a cumulative sum of
    per-block line counts. This avoids sorting a file or holding it in a single task. Call this after
    parsing so that only the parsed rows are materialized.
    """
    materialize_fn = workspace.keep if workspace else materialize
    file_columns = ["entity", "ingestion_date", "_file"]
    lines_df = materialize_fn(scan_df)
    blocks_df = lines_df.groupBy(*file_columns, "_block").agg(
        F.min("_position").alias("start"), F.count("*").alias("lines")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy(*file_columns).orderBy("_block")
    ) - F.col("lines")
    is_excerpt = F.col("_file").startswith(_EXCERPT_PREFIX)
    offset = F.when(is_excerpt, 0).otherwise(
        _first_line_number() + preceding_lines - F.col("start")
    )
    offsets_df = materialize_fn(
        blocks_df.select(
            *file_columns, "_block", _decode_original_path(), offset.alias("_shift")
        )
    )
    data_columns = lines_df.drop("_file", "_block", "_position").columns
    line_number = (F.col("_position") + F.col("_shift")).alias("line_number")
    return lines_df.join(offsets_df, [*file_columns, "_block"]).select(
        "file_path", line_number, *data_columns
    )


def to_restored_files(lines_df: DataFrame, path_column: str) -> DataFrame:
    """Return each line's landing path (as ``path_column``) and text, partitioned by path and sorted by line number."""
    line_number = F.col("line_number")
    first_line = F.col("first")
    line_count = F.col("count")
    file_stats_df = lines_df.groupBy(*FILE_KEY).agg(
        F.min(line_number).alias("first"),
        F.count("*").alias("count"),
        is_true(
            F.try_subtract(F.max(line_number), F.min(line_number)) < F.count("*")
        ).alias("gapless"),
        F.bool_or(F.col("json_text").startswith(_BYTE_ORDER_MARK)).alias("marked"),
    )
    file_metadata_df = file_stats_df.select(
        "*",
        partition_path("raw").alias("folder"),
        _encode_original_path().alias("origin"),
    )
    # Readers strip a byte order mark at the start of a file, but preserve one after a line number prefix.
    use_plain_format = F.col("gapless") & ~F.col("marked")
    chunk_id = F.when(
        use_plain_format,
        (line_number - (line_number - first_line) % LINES_PER_PIECE).cast("string"),
    ).otherwise(
        F.concat(
            F.lit("excerpt_"),
            F.pmod(F.xxhash64(line_number), F.ceil(line_count / LINES_PER_PIECE)).cast(
                "string"
            ),
        )
    )
    path = F.concat(
        "folder",
        F.concat_ws("_", F.lit("restored"), chunk_id, "origin"),
        F.lit(".json"),
    )
    # Replace LF with CR: JSON treats them the same, but only LF would split the line.
    text = F.concat_ws(
        "\t",
        F.when(~use_plain_format, line_number),
        F.replace("json_text", F.lit("\n"), F.lit("\r")),
    )

    join_key = F.struct(*FILE_KEY).alias("file")
    joined_df = lookup(
        lines_df.select(join_key, line_number, "json_text"),
        file_metadata_df.select(join_key, "*"),
        "file",
        "inner",
    )
    # An explicit partition count prevents AQE coalescing; task cost depends on file count, not data size.
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = joined_df.select(
        path.alias(path_column), line_number, text.alias("text")
    ).repartition(num_partitions, path_column)
    return chunks_df.sortWithinPartitions(path_column, line_number).select(
        path_column, "text"
    )


def _url_encode(text: Column) -> Column:
    escaped = F.url_encode(text)
    for character, escape in _PATH_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return escaped


def _encode_original_path() -> Column:
    """Encode just the file name if the file is in its date partition, otherwise the full path prefixed with a slash."""
    file_name = F.substring_index("file_path", "/", -1)
    is_in_partition = F.concat(partition_path("raw"), file_name) == F.col("file_path")
    return _url_encode(
        F.when(is_in_partition, file_name).otherwise(F.concat(F.lit("/"), "file_path"))
    )


def _decode_file_name() -> Column:
    """URL-decode ``_file``. Spark reports file names as URI path segments, so plus signs are literal."""
    return F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))


def _decode_original_path() -> Column:
    file_name = _decode_file_name()
    original_path = F.when(
        file_name.rlike(_RESTORED_NAME_PATTERN),
        F.url_decode(F.regexp_extract(file_name, _RESTORED_NAME_PATTERN, 2)),
    ).otherwise(file_name)
    full_path = F.when(original_path.startswith("/"), F.substr(original_path, F.lit(2)))
    return full_path.otherwise(F.concat(partition_path("raw"), original_path)).alias(
        "file_path"
    )


def _first_line_number() -> Column:
    return F.coalesce(
        F.regexp_extract(_decode_file_name(), _RESTORED_NAME_PATTERN, 1).try_cast(
            "bigint"
        ),
        F.lit(1),
    )
