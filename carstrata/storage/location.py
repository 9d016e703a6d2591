"""Path abstraction for any file system that Spark is configured to access."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_STAGING_PREFIX = ".staging-"


class Location:
    """A file or directory path with basic Hadoop file system operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        # Include the session config, since storage credentials are often set there.
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def url(self) -> str:
        """The path with its special characters percent-encoded, as Spark reports it."""
        return self._hadoop_path(self.path).toUri().toString()

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return self._at(self.path.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._hadoop_path(self.path))

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def children(self, pattern: str) -> list[Location]:
        """List the paths in this directory that match a glob pattern, sorted by name."""
        return [self._at(status.getPath().toString()) for status in self._glob(pattern)]

    def last_child(self, pattern: str) -> Location | None:
        """Return the last path in ``children``, if any, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return (
            self._at(statuses[len(statuses) - 1].getPath().toString())
            if statuses
            else None
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        with closing(self._files.open(self._hadoop_path(self.path))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        with closing(self._files.create(self._hadoop_path(self.path), False)) as stream:
            stream.write(content)

    def read_text(self) -> str:
        """Read a small file as text."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(text.encode())

    def rename_to(self, target: Location) -> None:
        """Move this file or directory, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(
                f"{target} exists already; is another job writing to the same table?"
            )
        if not self._files.rename(
            self._hadoop_path(self.path), self._hadoop_path(target.path)
        ):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging path and rename it to this location if the block succeeds."""
        staging = self.parent / f"_{self.name}{_STAGING_PREFIX}{uuid.uuid4().hex}"
        yield staging
        staging.rename_to(self)

    def abandoned_attempts(self) -> list[Location]:
        """List staging paths left in this directory by interrupted runs, where a later run has committed the target."""
        staging_paths = self.children(f"_*{_STAGING_PREFIX}*")
        return [
            staging
            for staging in staging_paths
            if (self / staging.name[1:].partition(_STAGING_PREFIX)[0]).exists()
        ]

    def _at(self, path: str) -> Location:
        location = copy.copy(self)
        location.path = path
        return location

    def _glob(self, pattern: str):
        return self._files.globStatus(self._hadoop_path((self / pattern).path)) or []


def format_numbered_name(prefix: str, number: int) -> str:
    """Append a zero-padded number to the prefix so that names sort in numeric order."""
    return f"{prefix}{number:010d}"
