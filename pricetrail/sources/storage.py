"""File system utilities (listing, marker files, renames) for any Hadoop-compatible storage. Handles no row data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

from pricetrail.errors import StorageError


def generate_unique_name() -> str:
    """Return a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:12]}"


class Location:
    """A file or directory identified by a Hadoop URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    def __truediv__(self, name: str) -> Location:
        return self._on_same_file_system(f"{self.uri.rstrip('/')}/{name}")

    def _on_same_file_system(self, uri: str) -> Location:
        location = Location(self.spark, uri)
        location._fs = self._fs
        return location

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def absolute(self) -> Location:
        """The fully qualified location (scheme and absolute path), as Spark reports it for input files."""
        return self._on_same_file_system(self._fs.makeQualified(self._path).toString())

    @property
    def escaped_uri(self) -> str:
        """The percent-encoded absolute URI, as it appears in Spark's ``_metadata`` column."""
        return self.absolute._path.toUri().toString()

    @property
    def parent(self) -> Location:
        return self._on_same_file_system(self.absolute._path.getParent().toString())

    def exists(self) -> bool:
        """Return whether the path exists. Raises if the file system is unreachable."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """The sorted names inside this folder; none if it does not exist."""
        if not self.exists():
            return []
        if not self.is_folder():
            raise StorageError(f"{self.uri} is not a folder")
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise StorageError(f"cannot create {self.uri}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file. Raises if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Move this path to ``target``, which must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise StorageError(f"cannot move {self.uri} to {target.uri}")


class SessionFolder(Location):
    """A new directory that is deleted on application exit. It only contains data written by the current run."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, (parent / f"{prefix}-{generate_unique_name()}").uri
        )
        self._fs = parent._fs
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self, name: str) -> None:
        """Delete a path under this directory immediately instead of on exit."""
        if ".." in name:
            raise StorageError(f"{name} may lie outside {self.uri}")
        self._fs.delete((self / name)._path, True)


@contextmanager
def temporary_folder(parent: Location, prefix: str) -> Iterator[Location]:
    """Create a temporary directory that is deleted when the context exits."""
    temp_dir = parent / f"{prefix}-{generate_unique_name()}"
    temp_dir.make_folder()
    try:
        yield temp_dir
    finally:
        temp_dir._fs.delete(temp_dir._path, True)


def _previous_versions_dir(target: Location) -> Location:
    # Spark and most other readers skip names that start with an underscore.
    return target.parent / "_previous" / target.name


def publish(staged: Location, target: Location) -> None:
    """Move a staged file or directory to its final path.

    Any existing version is backed up to a sibling ``_previous`` directory, and is restored if the move
    fails.
    """
    backup = (
        _previous_versions_dir(target) / generate_unique_name()
        if target.exists()
        else None
    )
    if backup:
        target.rename(backup)
    try:
        staged.rename(target)
    except BaseException:
        if backup:
            backup.rename(target)
        raise


def find_latest_version(target: Location) -> Location | None:
    """Return the latest published version, if any, even if :func:`publish` crashed between its two renames."""
    if target.exists():
        return target
    versions_dir = _previous_versions_dir(target)
    return next((versions_dir / name for name in reversed(versions_dir.names())), None)
