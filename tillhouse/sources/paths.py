"""Path utilities for any file system Spark supports. Intended only for metadata operations and small files."""

import uuid
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A ``pathlib``-style file or directory path backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str, file_system=None) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = file_system or self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.path}/{name}", self._fs)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "StoragePath":
        return StoragePath(self.spark, self.path.rpartition("/")[0], self._fs)

    def absolute(self) -> str:
        """Return the fully qualified URI, for consumers that would resolve a relative path differently."""
        return self._fs.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._location).isFile()

    def children(self, prefix: str = "") -> list["StoragePath"]:
        """List entries whose names start with ``prefix``, sorted by name. A missing directory gives an empty list."""
        statuses = self._fs.listStatus(self._location) if self.exists() else []
        names = sorted(status.getPath().getName() for status in statuses)
        return [self / name for name in names if name.startswith(prefix)]

    def glob(self, pattern: str) -> list["StoragePath"]:
        """List the paths under this directory that match a glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._location) or []
        return [
            StoragePath(self.spark, status.getPath().toString(), self._fs)
            for status in statuses
        ]

    def total_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._location).getLength()

    def modified_at(self) -> datetime:
        """Return the modification time. For a directory, this is when its list of entries last changed."""
        return datetime.fromtimestamp(
            self._fs.getFileStatus(self._location).getModificationTime() / 1000, UTC
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._location)

    def read_text(self) -> str:
        stream = self._fs.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "StoragePath") -> None:
        """Move this file to ``target`` without overwriting. The parent directory must exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"Could not move {self} to {target}")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        subdir = OwnFolder(
            self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}", self._fs
        )
        subdir.make_folder()
        return subdir


class OwnFolder(StoragePath):
    """A directory created by the current run, and therefore the only kind of path it may delete."""

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._location)
