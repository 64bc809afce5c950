"""Archive job: compact old landing files into a few compressed Parquet files, preserving every line.

The job deletes nothing; ``archive.files`` lists the landing files that a retention policy can safely expire.
Reloads read expired files from ``archive.lines``, and ``LandingZone.restore`` can write them back.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import is_in_dates, union_all
from tillhouse.session import json_session
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.lines import FILE_KEY, number_lines, with_file_path
from tillhouse.sources.tables import bind_to_session
from tillhouse.sources.warehouse import TableLayout, Snapshot, Warehouse

ARCHIVED_LINES = "archive.lines"
ARCHIVED_FILES = "archive.files"
_LAYOUT = TableLayout(
    partition_by=("entity", "ingestion_date"), sort_by=("file_path", "line_number")
)


class ArchiveMismatchError(RuntimeError):
    """Raised when the written archive doesn't match the landing files. Nothing is published."""


def archive_before(zone: LandingZone, warehouse: Warehouse, cutoff: date) -> None:
    """Archive and verify landing files dated before ``cutoff``, skipping those already archived."""
    zone.finish_deliveries()
    with warehouse.release(f"archive before {cutoff}") as release:
        archived_files = (
            release.read(ARCHIVED_FILES) if ARCHIVED_FILES in release else None
        )
        pending_days = {
            entity: [
                day
                for day in zone.days_with_new_files(entity, archived_files)
                if day < cutoff
            ]
            for entity in zone.entities()
        }
        if not any(pending_days.values()):
            return
        source_lines = union_all(
            zone.scan(entity, days) for entity, days in pending_days.items()
        )
        release.append(
            ARCHIVED_LINES,
            _exclude_archived(number_lines(source_lines, release.workspace), release),
            _LAYOUT,
        )

        archive_digests = release.workspace.keep(
            _file_digests(release.last_write(ARCHIVED_LINES))
        )
        source_digests = _exclude_archived(
            _file_digests(with_file_path(source_lines)), release
        )
        mismatch = (
            archive_digests.union(source_digests)
            .groupBy(*archive_digests.columns)
            .count()
            .where(F.col("count") != 2)
            .first()
        )
        if mismatch:
            raise ArchiveMismatchError(
                f"The archived lines of {mismatch.file_path} differ from the file"
            )
        release.append(ARCHIVED_FILES, archive_digests)


def archived_entities(tables: Snapshot) -> set[str]:
    """Return the entities that have archived files."""
    if ARCHIVED_FILES not in tables:
        return set()
    return {
        entity
        for (entity,) in tables.read(ARCHIVED_FILES)
        .select("entity")
        .distinct()
        .collect()
    }


def read_expired_lines(
    zone: LandingZone, tables: Snapshot, entity: str, days: list[date] | None = None
) -> DataFrame | None:
    """Read archived lines for files no longer in the landing zone, optionally filtered to ``days``.

    Returns None if no archive exists.
    """
    if ARCHIVED_LINES not in tables:
        return None
    lines = tables.read(ARCHIVED_LINES).where(F.col("entity") == entity)
    lines = (
        lines if days is None else lines.where(is_in_dates("ingestion_date", set(days)))
    )
    return bind_to_session(
        lines.join(zone.files(entity, days), FILE_KEY, "left_anti"),
        json_session(zone.spark),
    )


def storage_overview(zone: LandingZone, tables: Snapshot) -> DataFrame:
    """Summarize file, line and byte counts per entity and day for the archive and for unarchived landing files."""
    unarchived_lines = _exclude_archived(with_file_path(zone.scan_all()), tables)
    storage_tiers = [
        unarchived_lines.withColumns(
            {"storage": F.lit(zone.file_format), "stored_in": F.col("_file")}
        )
    ]
    if ARCHIVED_LINES in tables:
        archive = tables.read(ARCHIVED_LINES)
        storage_tiers.append(
            archive.withColumns(
                {"storage": F.lit("parquet"), "stored_in": F.input_file_name()}
            )
        )
    file_stats = (
        union_all(storage_tiers)
        .groupBy(*FILE_KEY, "storage", "stored_in")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.octet_length("json_text")).alias("bytes"),
        )
    )
    return file_stats.groupBy("entity", "ingestion_date", "storage").agg(
        F.count_distinct("file_path").alias("source_files"),
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("text_bytes"),
        F.count_distinct("stored_in").alias("stored_files"),
    )


def _exclude_archived(rows: DataFrame, tables: Snapshot) -> DataFrame:
    return (
        rows.join(tables.read(ARCHIVED_FILES), FILE_KEY, "left_anti")
        if ARCHIVED_FILES in tables
        else rows
    )


def _file_digests(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*FILE_KEY).agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("json_text")).alias("text_bytes"),
        F.sum(F.xxhash64("json_text").cast("decimal(20,0)")).alias("checksum"),
    )
