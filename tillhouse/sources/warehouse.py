"""Parquet tables with atomic multi-table commits.

Spark writes every result to a new directory. A small manifest then lists the directories that make
up each table, and readers use the latest manifest. A job that fails partway commits nothing,
and replacing a table never deletes files that a running query might be reading.

    <root>/_releases/0000000007.json
    <root>/_running/<job>/          exists while a job's transaction is in progress
    <root>/<schema>/<table>/_write=<job>-<id>/[<column>=<value>/]part-*.parquet
"""

import json
import re
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import quoted
from tillhouse.session import map_concurrently, field_session, get_table_codec
from tillhouse.sources.metastore import create_view, read_bucketed, write_bucketed
from tillhouse.sources.paths import OwnFolder, StoragePath
from tillhouse.sources.scratch import Workspace
from tillhouse.sources.tables import create_empty_df

_PUBLISH_LOCK = threading.Lock()
_WRITE_PREFIX = "_write="


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist in the snapshot."""


class ConcurrentModificationError(RuntimeError):
    """Raised when another job commits a conflicting change during a transaction."""


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning, bucketing and sort order within files."""

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    buckets: int = 1


UNPARTITIONED = TableLayout()


@dataclass(frozen=True)
class TableMetadata:
    """A table's manifest entry. ``adopted`` is an external path that holds additional rows."""

    schema: dict
    layout: TableLayout
    folders: list[str]
    adopted: str | None = None

    @classmethod
    def from_dict(cls, entry: dict) -> Self:
        """Deserialize ``asdict`` output, restoring the tuples that a JSON round trip turns into lists."""
        layout = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in entry["layout"].items()
        }
        return cls(**entry | {"layout": TableLayout(**layout)})


class Snapshot:
    """The tables, named ``schema.table``, and the consumer offsets (``marks``) of one warehouse version."""

    def __init__(
        self,
        root: StoragePath,
        tables: dict[str, TableMetadata],
        marks: dict[str, object],
    ) -> None:
        self.spark = root.spark
        self.root = root
        self.tables = tables
        self.marks = marks

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted table names that start with ``prefix``."""
        return sorted(name for name in self.tables if name.startswith(prefix))

    def note(self, name: str) -> TableMetadata:
        """Return a table's metadata. Raises ``TableNotFoundError`` if the table is not in this snapshot."""
        if name not in self:
            raise TableNotFoundError(
                f"The warehouse at {self.root} has no table {name}"
            )
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        external_path = self.note(name).adopted
        df = self._read_folders(name, self.folders(name))
        return (
            df.union(self.spark.read.schema(df.schema).parquet(external_path))
            if external_path
            else df
        )

    def read_fields(self, name: str) -> DataFrame:
        """Read a table with one column per JSON field, where column names may differ only in case."""
        return Snapshot(
            StoragePath(field_session(self.spark), str(self.root)),
            self.tables,
            self.marks,
        ).read(name)

    def last_write(self, name: str) -> DataFrame:
        """Read back the rows from a table's most recent write."""
        return self._read_folders(name, self.folders(name)[-1:])

    def folders(self, name: str) -> list[StoragePath]:
        """Return the table's data directories within the warehouse."""
        return [self._home(name) / folder for folder in self.tables[name].folders]

    def expose(self, schema: str) -> None:
        """Register a Spark catalog view for each table in a schema, for SQL and BI users. See ``create_view``."""
        for name in self.names(f"{schema}."):
            metadata = self.tables[name]
            if (
                metadata.adopted
                or len(metadata.folders) != 1
                or "/" in metadata.folders[0]
            ):
                raise ValueError(
                    f"{name} wasn't written in one piece, so no view can be pointed at it"
                )
            create_view(
                name, self.folders(name)[0], StructType.fromJson(metadata.schema)
            )

    def _read_folders(self, name: str, folders: list[StoragePath]) -> DataFrame:
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        if (layout := metadata.layout).bucket_by and len(folders) == 1:
            return read_bucketed(
                folders[0],
                schema,
                layout.bucket_by,
                layout.buckets,
                layout.partition_by,
            )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", str(self._home(name)))
            .parquet(*map(str, folders))
        )
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def _home(self, name: str) -> StoragePath:
        # Tables can safely share a base path because each write gets its own subdirectory.
        schema, _, table = (re.sub(r"\W", "_", part) for part in name.partition("."))
        return self.root / schema / table


class Transaction(Snapshot):
    """Uncommitted changes. A transaction reads its own writes; other readers see them only after commit."""

    def __init__(
        self, base: Snapshot, workspace: Workspace, job_dir: OwnFolder
    ) -> None:
        super().__init__(base.root, dict(base.tables), dict(base.marks))
        self.workspace = workspace
        self._job = job_dir

    def create(
        self,
        name: str,
        schema: StructType,
        layout: TableLayout = UNPARTITIONED,
        adopt: str | None = None,
    ) -> None:
        """Create or reset a table, either empty or backed by the Parquet data at ``adopt``, which is read in place."""
        self.tables[name] = TableMetadata(
            schema.toNullable().jsonValue(), layout, [], adopt
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout = UNPARTITIONED,
        rebalance: bool = True,
    ) -> None:
        """Overwrite a table with ``rows``, which may be derived from the table itself.

        ``rebalance`` is unnecessary if the rows are already partitioned by the layout's partition columns.
        """
        folder = self._write(name, rows, layout, rebalance)
        self.tables[name] = TableMetadata(
            rows.schema.toNullable().jsonValue(), layout, [folder]
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several unpartitioned tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(
        self, name: str, rows: DataFrame, layout: TableLayout = UNPARTITIONED
    ) -> None:
        """Append rows that match the table's schema. ``layout`` applies only if the table is new."""
        if name not in self:
            self.replace(name, rows, layout)
            return
        metadata = self.tables[name]
        expected_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(metadata.schema)
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, but the new rows have {dict(rows.dtypes)}"
            )
        self.tables[name] = replace(
            metadata,
            folders=[*metadata.folders, self._write(name, rows, metadata.layout)],
        )

    def replace_day(self, name: str, rows: DataFrame, date_col: str, day: date) -> None:
        """Overwrite one partition of a table partitioned by ``date_col``, leaving other partitions' files untouched."""
        if name in self:
            metadata = self.tables[name]
            if metadata.adopted or metadata.layout.partition_by != (date_col,):
                raise ValueError(
                    f"{name} is not wholly partitioned by {date_col}; compact it first"
                )
            retained = [
                path
                for folder in metadata.folders
                for path in self._other_days(name, folder, date_col, day)
            ]
            self.tables[name] = replace(metadata, folders=retained)
        self.append(
            name,
            rows.where(F.col(date_col) == day),
            TableLayout(partition_by=(date_col,)),
        )

    def take_unread(self, name: str, consumer: str) -> DataFrame | None:
        """Return the rows written since ``consumer`` last read the table, or None. The offset advances on commit."""
        if name not in self:
            return None
        offset_key = _consumer_offset_key(consumer, name)
        write_ids = {
            folder: folder.partition("/")[0] for folder in self.tables[name].folders
        }
        consumed_ids, self.marks[offset_key] = self.marks.get(offset_key), sorted(
            set(write_ids.values())
        )
        if consumed_ids is None:
            return self.read(name)
        unread = [
            self._home(name) / folder
            for folder, write_id in write_ids.items()
            if write_id not in consumed_ids
        ]
        return self._read_folders(name, unread) if unread else None

    def compact(self, name: str) -> None:
        """Compact a table's writes and external data, keeping each consumer's read and unread rows separate."""
        metadata = self.note(name)
        offset_keys = tuple(
            key for key in self.marks if key.endswith(_consumer_offset_key("", name))
        )
        by_consumers: dict[tuple[str, ...], list[str]] = defaultdict(
            list, {offset_keys: []}
        )
        for folder in metadata.folders:
            by_consumers[
                tuple(
                    key
                    for key in offset_keys
                    if folder.partition("/")[0] in self.marks[key]
                )
            ].append(folder)
        compacted = {}
        for keys, folders in by_consumers.items():
            self.tables[name] = replace(
                metadata,
                folders=folders,
                adopted=metadata.adopted if keys == offset_keys else None,
            )
            compacted[keys] = self._write(
                name, self.read(name).hint("rebalance"), metadata.layout
            )
        self.tables[name] = replace(
            metadata, folders=list(compacted.values()), adopted=None
        )
        self.marks |= {
            key: sorted(write_id for keys, write_id in compacted.items() if key in keys)
            for key in offset_keys
        }

    def drop(self, name: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        self.tables.pop(name, None)

    def _other_days(
        self, name: str, folder: str, date_col: str, day: date
    ) -> list[str]:
        excluded = f"{date_col}={day}"
        path = self._home(name) / folder
        if (path / excluded).exists():
            return [
                f"{folder}/{child.name}"
                for child in path.children(f"{date_col}=")
                if child.name != excluded
            ]
        return [] if path.name == excluded else [folder]

    def _write(
        self, name: str, rows: DataFrame, layout: TableLayout, rebalance: bool = True
    ) -> str:
        self._job.make_folder()
        folder = (
            self._home(name)
            / f"{_WRITE_PREFIX}{self._job.name}-{uuid.uuid4().hex[:12]}"
        )
        if layout.bucket_by:
            write_bucketed(
                rows,
                folder,
                layout.bucket_by,
                layout.buckets,
                layout.partition_by,
                layout.sort_by,
            )
            return folder.name
        if layout.partition_by and rebalance:
            # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
            rows = rows.hint("rebalance", *layout.partition_by)
        if layout.sort_by:
            rows = rows.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        rows.write.partitionBy(list(layout.partition_by)).parquet(
            str(folder), compression=get_table_codec(self.spark)
        )
        return folder.name


class Warehouse:
    """A directory of versioned tables on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._notes = self.root / "_releases"
        self._jobs = self.root / "_running"

    def current(self) -> Snapshot:
        """Return the latest snapshot. Tables read from it are consistent with each other."""
        return self._snapshot(self._last_number())

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.current().read(name)

    def expired_folders(
        self, keep_releases: int, longest_job: timedelta = timedelta(days=2)
    ) -> list[str]:
        """List the write directories not used by the last ``keep_releases`` snapshots or by a running job.

        A failed job's directories expire immediately, and a killed job's after ``longest_job``. The
        warehouse never deletes them; pass them to the storage system's own cleanup process.
        """
        if keep_releases < 1:
            raise ValueError("The newest release has to be kept")
        # Order matters: a job that commits concurrently is seen either as running or through its snapshot.
        write_dirs = self.root.glob(f"*/*/{_WRITE_PREFIX}*")
        running_jobs = [
            job.name
            for job in self._jobs.children()
            if _is_modified_within(job, longest_job)
        ]
        retained = map(
            self._snapshot, range(self._last_number(), 0, -1)[:keep_releases]
        )
        # A snapshot references a whole write directory or, after a partition overwrite, its remaining partitions.
        in_use = {
            folder.partition("/")[0]
            for snapshot in retained
            for table in snapshot.tables.values()
            for folder in table.folders
        }
        active_prefixes = tuple(_WRITE_PREFIX + job for job in running_jobs)
        expired = (
            path
            for path in write_dirs
            if path.name not in in_use and not path.name.startswith(active_prefixes)
        )
        return sorted(
            str(self.root / path.parent.parent.name / path.parent.name / path.name)
            for path in expired
        )

    def store(
        self, name: str, rows: DataFrame, layout: TableLayout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite one table and read it back."""
        with self.release(f"store {name}") as txn:
            txn.replace(name, rows, layout)
        return txn.read(name)

    def compact(self, name: str) -> None:
        """Rewrite a table with many appends or external data into a few warehouse-managed files."""
        with self.release(f"compact {name}") as txn:
            txn.compact(name)

    @contextmanager
    def release(self, label: str) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        base = self.current()
        job_dir = OwnFolder(self.spark, f"{self._jobs}/w{uuid.uuid4().hex}")
        try:
            with Workspace(self.spark) as workspace:
                txn = Transaction(base, workspace, job_dir)
                yield txn
            if (txn.tables, txn.marks) != (base.tables, base.marks):
                with _PUBLISH_LOCK:
                    self._publish(label, base, txn)
        finally:
            job_dir.remove()

    def _publish(self, label: str, base: Snapshot, txn: Transaction) -> None:
        version = self._last_number()
        latest = self._snapshot(version)
        tables = _rebase_changes(base.tables, txn.tables, latest.tables)
        manifest = {
            "label": label,
            "tables": {name: asdict(table) for name, table in tables.items()},
            "marks": _rebase_changes(base.marks, txn.marks, latest.marks),
        }
        self._note(version + 1).write_new(json.dumps(manifest))

    def _note(self, version: int) -> StoragePath:
        return self._notes / f"{version:010d}.json"

    def _last_number(self) -> int:
        # A stream can create too many manifests to list. Versions are contiguous, so use exponential search.
        upper = 1
        while self._note(upper).exists():
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda version: not self._note(version).exists(),
        )

    def _snapshot(self, version: int) -> Snapshot:
        manifest = (
            json.loads(self._note(version).read_text())
            if version
            else {"tables": {}, "marks": {}}
        )
        tables = {
            name: TableMetadata.from_dict(table)
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self.root, tables, manifest["marks"])


def _consumer_offset_key(consumer: str, name: str) -> str:
    return f"{consumer} has read {name}"


def _is_modified_within(folder: StoragePath, max_age: timedelta) -> bool:
    return folder.exists() and folder.modified_at() > datetime.now(UTC) - max_age


def _rebase_changes[Entry](
    base: dict[str, Entry], pending: dict[str, Entry], latest: dict[str, Entry]
) -> dict[str, Entry]:
    """Apply the changes between ``base`` and ``pending`` to ``latest``. Raises if another job changed the same entries."""
    changed = {
        name
        for name in base.keys() | pending.keys()
        if base.get(name) != pending.get(name)
    }
    if conflicts := sorted(
        name for name in changed if base.get(name) != latest.get(name)
    ):
        raise ConcurrentModificationError(
            f"Another job has changed {', '.join(conflicts)}; run this one again"
        )
    unchanged = {name: entry for name, entry in latest.items() if name not in changed}
    return unchanged | {name: pending[name] for name in changed & pending.keys()}
