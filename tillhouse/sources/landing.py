"""Append-only landing zone that stores extracted records as files.

    <root>/raw/<entity>/ingestion_date=YYYY-MM-DD/*.json or *.parquet
    <root>/quarantine/<entity>/ingestion_date=YYYY-MM-DD/*.json
    <root>/batches/*.parquet    summaries of landed batches

Two Parquet layouts are supported. The ``parquet`` format stores every field as a variant column.
``typed-parquet`` stores declared fields as typed columns and everything else as JSON in ``other_fields``.

Files are read as *lines*: ``file_path``, ``line_number``, ``entity``, ``ingestion_date`` and
``json_text``. All loaders accept this schema, whether the source is the landing zone, the archive or a table.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.json_numbers import to_lossless_json
from tillhouse.operators.joins import union_all
from tillhouse.session import field_session, json_session
from tillhouse.sources.blocks import BLOCK_SCHEMA, NUL_DELIMITED_OPTIONS, to_blocks
from tillhouse.sources.lines import (
    DAY_PREFIX,
    FILE_KEY,
    SCAN_SCHEMA,
    to_lines,
    to_restored_files,
    encode_folder_name,
    with_file_path,
    with_positions,
)
from tillhouse.sources.paths import StoragePath
from tillhouse.sources.tables import (
    STREAM_OPTIONS,
    create_stream_reader,
    create_empty_df,
)

FILE_FORMATS = ("json", "parquet", "typed-parquet")
MISFIT_FIELDS = "misfit_fields"
OTHER_FIELDS = "other_fields"
# Holds each row's destination path in a staged write. Named to avoid collisions with record fields.
TARGET_PATH_COLUMN = "_landing_target"

# Each rename is a storage round trip (and a copy on object stores), so run them concurrently.
_MAX_CONCURRENT_MOVES = 8
# The staging directory isn't read until the write completes, so tasks can commit directly to it.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
_READY_MARKER = "_READY"
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_TEXT_OPTIONS = {"lineSep": "\n", "pathGlobFilter": "*.json"}


class NoLandedFilesError(FileNotFoundError):
    """An entity was to be loaded of which nothing has been landed."""


class _FileSelection(NamedTuple):
    days: list[date]
    names: list[str] | None = None


class StagedWrite:
    """Writes files to a staging directory, hidden from readers until they are committed together."""

    def __init__(self, staging_dir: StoragePath) -> None:
        self._stage = staging_dir

    def write(self, df: DataFrame, file_format: str) -> None:
        """Stage each row for the path in ``TARGET_PATH_COLUMN``: a file, or a directory if it ends with a slash."""
        compression = "snappy" if file_format == "parquet" else "none"
        writer = (
            df.write.format(file_format)
            .options(compression=compression, **_COMMITTER_V2_OPTIONS)
            .partitionBy(TARGET_PATH_COLUMN)
        )
        writer.save(str(self._stage / uuid.uuid4().hex))


class LandingZone:
    """A landing zone whose records are stored in one of ``FILE_FORMATS``."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "json"
    ) -> None:
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"Unknown file format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
            )
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.file_format = file_format

    def entities(self) -> list[str]:
        """List the entities that have at least one date partition."""
        return [
            unquote_plus(entity_dir.name)
            for entity_dir in (self.root / "raw").children()
            if entity_dir.children(DAY_PREFIX)
        ]

    def days(self, entity: str) -> list[date]:
        """List the entity's ingestion dates in ascending order."""
        partition_dirs = self._folder(entity).children(DAY_PREFIX)
        return [
            date.fromisoformat(partition_dir.name.removeprefix(DAY_PREFIX))
            for partition_dir in partition_dirs
        ]

    def require(self, entities: Iterable[str]) -> None:
        """Raise ``NoLandedFiles`` unless something has been landed for each of the entities."""
        if missing := [entity for entity in entities if not self.days(entity)]:
            raise NoLandedFilesError(
                f"Nothing has been landed in {self.root} for {', '.join(missing)}; extract it first"
            )

    def files(
        self,
        entity: str,
        days: Iterable[date] | None = None,
        extension: str | None = None,
    ) -> DataFrame:
        """List the entity's files without opening them, as ``FILE_KEY`` plus the stored file name in ``_file``."""
        pattern = f"*.{extension or self.file_format.removeprefix('typed-')}"
        if (
            listing_df := self._read(entity, days, "binaryFile", pathGlobFilter=pattern)
        ) is None:
            return create_empty_df(
                self.spark,
                "entity string, ingestion_date date, file_path string, _file string",
            )
        files_df = listing_df.withColumns(
            {"entity": F.lit(entity), "_file": F.col("_metadata.file_name")}
        )
        return with_file_path(files_df).select(*FILE_KEY, "_file")

    def days_with_new_files(
        self, entity: str, known_files_df: DataFrame | None
    ) -> list[date]:
        """List the entity's ingestion dates that have files not in ``known_files_df``."""
        if known_files_df is None:
            return self.days(entity)
        dates_df = (
            self.files(entity)
            .join(known_files_df, FILE_KEY, "left_anti")
            .select("ingestion_date")
            .distinct()
        )
        return sorted(row.ingestion_date for row in dates_df.collect())

    def landed_batches(self) -> DataFrame | None:
        """Return the summaries of all landed batches, or None if there are none yet."""
        batches_dir = self.root / "batches"
        return (
            self.spark.read.parquet(str(batches_dir))
            if batches_dir.children("part-")
            else None
        )

    def read_columns(
        self, entity: str, days: Iterable[date] | None = None
    ) -> DataFrame | None:
        """Read the entity's Parquet files with schema merging, or return None if there are no files.

        The result is bound to a ``field_session`` because column names may differ only in case.
        """
        return self._read(
            entity, days, "parquet", pathGlobFilter="*.parquet", mergeSchema="true"
        )

    def scan(
        self,
        entity: str,
        days: Iterable[date] | None = None,
        file_names: list[str] | None = None,
    ) -> DataFrame:
        """Read the entity's lines as input for ``number_lines``, optionally filtered by date and file name."""
        is_json = self.file_format == "json"
        df = (
            self._read(entity, days, "text", **_TEXT_OPTIONS)
            if is_json
            else self.read_columns(entity, days)
        )
        if df is None:
            return create_empty_df(self._session(), SCAN_SCHEMA)
        df = _filter_by_file_names(df, file_names)
        if not is_json:
            df = df.select(
                self._record_text().alias("value"), "ingestion_date", "_metadata"
            )
        return with_positions(to_lines(df, entity))

    def scan_new(
        self, entity: str, known_files_df: DataFrame | None
    ) -> DataFrame | None:
        """Scan only the files not in ``known_files_df``, or return None if there are none."""
        scan_dfs = [
            self.scan(entity, days, file_names)
            for days, file_names in self._new_files(entity, known_files_df)
            if days
        ]
        return union_all(scan_dfs) if scan_dfs else None

    def scan_all(self, entities: Iterable[str] | None = None) -> DataFrame:
        """Scan the given entities (all by default) and union the results."""
        scan_dfs = [
            self.scan(entity)
            for entity in (self.entities() if entities is None else entities)
        ]
        return union_all([create_empty_df(self._session(), SCAN_SCHEMA), *scan_dfs])

    def new_blocks(
        self, entity: str, extension: str, known_files_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the entity's binary files not in ``known_files_df`` as blocks of bounded size."""
        block_dfs = [create_empty_df(self.spark, BLOCK_SCHEMA)]
        for days, file_names in self._new_files(entity, known_files_df, extension):
            segments_df = self._read(
                entity,
                days,
                "text",
                pathGlobFilter=f"*.{extension}",
                **NUL_DELIMITED_OPTIONS,
            )
            if segments_df is not None:
                block_dfs.append(
                    to_blocks(_filter_by_file_names(segments_df, file_names), entity)
                )
        return union_all(block_dfs)

    def stream(
        self, entity: str, options: Mapping[str, str] = STREAM_OPTIONS
    ) -> DataFrame:
        """Read the entity's JSON lines as a stream. Pass each micro-batch through ``with_positions``."""
        self._folder(entity).make_folder()
        reader = create_stream_reader(
            self._session(), {**options, **_TEXT_OPTIONS}
        ).schema("value string, ingestion_date date")
        return to_lines(reader.format("text").load(str(self._folder(entity))), entity)

    @contextmanager
    def delivery(self) -> Iterator[StagedWrite]:
        """Stage files, then commit all of them if the ``with`` block succeeds or discard them if it raises."""
        staging_dir = (self.root / "_staging").new_subfolder("delivery")
        try:
            yield StagedWrite(staging_dir)
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / _READY_MARKER).write_new("")
        self._move_in(staging_dir)
        staging_dir.remove()

    def finish_deliveries(self) -> None:
        """Resume interrupted commits by moving the remaining files of fully staged writes into the landing zone."""
        for marker in (self.root / "_staging").glob(f"*/{_READY_MARKER}"):
            self._move_in(marker.parent)

    def restore(self, lines_df: DataFrame) -> None:
        """Write lines (e.g. from the archive) back to their entity and date partitions as JSON files.

        Subsequent reads return the same lines with their original file paths and line numbers.
        """
        with self.delivery() as staged_write:
            staged_write.write(to_restored_files(lines_df, TARGET_PATH_COLUMN), "text")

    def _folder(self, entity: str) -> StoragePath:
        return self.root / "raw" / encode_folder_name(entity)

    def _session(self) -> SparkSession:
        return (
            json_session(self.spark)
            if self.file_format == "json"
            else field_session(self.spark)
        )

    def _new_files(
        self,
        entity: str,
        known_files_df: DataFrame | None,
        extension: str | None = None,
    ) -> list[_FileSelection]:
        """Select new files: whole date partitions where every file is new, otherwise individual files by name."""
        if known_files_df is None:
            return [_FileSelection(self.days(entity))]
        flagged_df = known_files_df.select(*FILE_KEY, F.lit(True).alias("is_known"))
        new_file_name = F.when(F.isnull("is_known"), F.col("_file"))
        files_by_date = (
            self.files(entity, None, extension)
            .join(flagged_df, FILE_KEY, "left")
            .groupBy("ingestion_date")
        )
        summary_df = files_by_date.agg(
            F.when(F.bool_or("is_known"), F.collect_list(new_file_name)),
            F.count(new_file_name).alias("new"),
        )
        pending_partitions = summary_df.where("new > 0").drop("new").collect()
        full_partitions = _FileSelection(
            [day for day, file_names in pending_partitions if file_names is None]
        )
        return [
            full_partitions,
            *(
                _FileSelection([day], file_names)
                for day, file_names in pending_partitions
                if file_names
            ),
        ]

    def _record_text(self) -> Column:
        """Build an expression that serializes a Parquet row back to its source JSON record."""
        record = F.struct("*").dropFields("ingestion_date")
        if self.file_format == "parquet":
            return to_lossless_json(record)
        declared_json = F.to_json(
            record.dropFields(MISFIT_FIELDS, OTHER_FIELDS), _TIMESTAMP_OPTIONS
        )
        other_fields_json = F.nullif(
            F.expr(f"substr({OTHER_FIELDS}, 2, length({OTHER_FIELDS}) - 2)"), F.lit("")
        )
        return F.concat(
            F.lit("{"),
            F.concat_ws(",", other_fields_json, F.substr(declared_json, F.lit(2))),
        )

    def _read(
        self, entity: str, days: Iterable[date] | None, file_format: str, **options: str
    ) -> DataFrame | None:
        entity_dir = self._folder(entity)
        input_dirs = (
            [entity_dir]
            if days is None
            else [entity_dir / f"{DAY_PREFIX}{day}" for day in days]
        )
        paths = [str(input_dir) for input_dir in input_dirs if input_dir.exists()]
        if not paths:
            return None
        df = self._session().read.load(
            paths, file_format, basePath=str(entity_dir), **options
        )
        return df if "ingestion_date" in df.columns else None

    def _move_in(self, staging_dir: StoragePath) -> None:
        def move_partition_files(partition_dir: StoragePath) -> None:
            list(move_pool.map(self._move_file_in, partition_dir.children("part-")))

        # Limit file listing to a few target partitions at a time.
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as move_pool, ThreadPoolExecutor(
            _MAX_CONCURRENT_MOVES
        ) as listing_pool:
            list(
                listing_pool.map(
                    move_partition_files,
                    (
                        partition_dir
                        for write_dir in staging_dir.children()
                        for partition_dir in write_dir.children(TARGET_PATH_COLUMN)
                    ),
                )
            )

    def _move_file_in(self, staged_file: StoragePath) -> None:
        relative_path = unquote(
            staged_file.parent.name.removeprefix(f"{TARGET_PATH_COLUMN}=")
        )
        if relative_path.endswith("/"):
            relative_path += staged_file.name.replace(".txt", ".json")
        target = self.root / relative_path
        target.parent.make_folder()
        staged_file.move_to(target)


def _filter_by_file_names(df: DataFrame, file_names: list[str] | None) -> DataFrame:
    """Filter by file name, if given. Spark pushes this down to the file listing, so other files aren't opened."""
    return (
        df
        if file_names is None
        else df.where(F.col("_metadata.file_name").isin(file_names))
    )
