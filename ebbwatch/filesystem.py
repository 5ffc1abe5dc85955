"""Small-file and directory helpers that use the Hadoop FileSystem API to support any Spark path."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations
from typing import Any

from pyspark.sql import SparkSession

# Marker file that identifies a directory as output managed by this library.
OUTPUT_MARKER = "_EBBWATCH"


class Location:
    """A path on any file system the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_unused(self) -> bool:
        """Return whether the path is missing or is an empty directory."""
        return (
            not self.exists() or not self._fs.listStatusIterator(self._path).hasNext()
        )

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the matching paths in order."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the last path in ``matches`` without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/.draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def move_to(self, target: "Location") -> None:
        """Rename to a path that must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def create_folder(self) -> None:
        """Create a directory that must not exist yet."""
        if self.exists():
            raise FileExistsError(self.uri)
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self.uri}")

    def reserve(self) -> Callable[[str], None]:
        """Check that the path does not exist and return a callback that deletes it or a subpath."""
        if self.exists():
            raise FileExistsError(self.uri)
        return lambda suffix: self._fs.delete(self._path.suffix(suffix), True)

    def create_until_exit(self) -> None:
        """Create a temporary directory that is deleted when the JVM exits."""
        self.create_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def create_for_block(self) -> Iterator[None]:
        """Create a temporary directory that is deleted when the context exits."""
        self.create_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)


def _pending_marker_location(spark: SparkSession, path: str) -> Location:
    """Return the location of the output marker while a write is in progress."""
    parent, _, name = Location(spark, path).uri.rpartition("/")
    return Location(spark, f"{parent}/.{name}{OUTPUT_MARKER}")


def has_unmanaged_data(spark: SparkSession, path: str) -> bool:
    """Return whether a path holds data other than this library's complete or partial output."""
    if Location(spark, path).is_unused():
        return False
    return not (
        Location(spark, f"{path}/{OUTPUT_MARKER}").exists()
        or _pending_marker_location(spark, path).exists()
    )


def require_replaceable(spark: SparkSession, paths: Sequence[str]) -> None:
    for path in paths:
        if has_unmanaged_data(spark, path):
            raise FileExistsError(
                f"{path} holds something other than an earlier output"
            )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[None]:
    """Check that a directory is safe to overwrite, and mark it as managed once the block succeeds.

    Spark's overwrite mode would otherwise delete another application's table. It also deletes the
    marker, so the marker stays next to the directory until the write completes. This allows an
    interrupted job to be rerun.
    """
    require_replaceable(spark, [path])
    pending_marker = _pending_marker_location(spark, path)
    pending_marker.touch()
    yield
    pending_marker.move_to(Location(spark, f"{path}/{OUTPUT_MARKER}"))


def require_disjoint_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise if any paths are equal or nested, since overwriting one would destroy the other."""
    uris = sorted(Location(spark, path).uri.rstrip("/") + "/" for path in paths)
    for outer, inner in combinations(uris, 2):
        if inner.startswith(outer):
            raise ValueError(f"paths must not overlap: {outer} and {inner}")
