"""File system utilities built on Spark's Hadoop FileSystem client."""

import posixpath
import uuid
from collections.abc import Sequence
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Markers, staging directories and checksums that Spark writes alongside data files.
_WRITER_ARTIFACT_PATTERNS = ("_SUCCESS", "_temporary", ".spark-staging-*", ".*.crc")


class Location:
    """A file or directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def make_folder(self) -> "Location":
        self._files.mkdirs(self._handle)
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of directory entries matching a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def any_name(self, pattern: str) -> str | None:
        """Return the name of any directory entry matching a glob pattern, or None."""
        return next(
            (entry.getPath().getName() for entry in self._entries(pattern)), None
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._handle).getLength()

    def holds(self, pattern: str) -> bool:
        """Return whether any directory entry matches a glob pattern."""
        return len(self._entries(pattern)) > 0

    def mark(self) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._files.createNewFile(self._handle)

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._handle, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def require_only(self, patterns: Sequence[str]) -> None:
        """Raise ``FileExistsError`` if this path contains anything but the output to overwrite."""
        allowed_glob = "{" + ",".join([*patterns, *_WRITER_ARTIFACT_PATTERNS]) + "}"
        if self.is_file() or len(self._entries("*")) > len(self._entries(allowed_glob)):
            raise FileExistsError(
                f"{self.path} holds files that this job does not write"
            )

    @cached_property
    def _handle(self) -> JavaObject:
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _entries(self, pattern: str) -> Sequence:
        if not self.exists():
            return []
        return self._files.listStatus(
            self._handle, self._hadoop_class("GlobFilter")(pattern)
        )


class ManagedDirectory(Location):
    """A uniquely named directory created by this run. The library never deletes anything else."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, posixpath.join(parent.path, prefix + uuid.uuid4().hex)
        )
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._handle, True)
