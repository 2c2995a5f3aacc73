"""File utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession

_IDENTITY_FILE = "identity.json"


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str) -> Any:
        return self._as_path(f"{self.path}/{name}")

    def child(self, name: str) -> Folder:
        """Return the subdirectory with this name."""
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._as_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """List non-hidden entries in lexicographic order, using a constant number of JVM calls."""
        dir_path = self._as_path(self.path)
        if not self._files.exists(dir_path):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(dir_path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        # The listing has the form "{folder/a,folder/b}", so each name has one trailing delimiter.
        names = (
            part[:-1]
            for part in listing.split(f"{self._files.makeQualified(dir_path)}/")[1:]
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    @staticmethod
    def draft_name() -> str:
        """Generate a unique staging name that listings and Spark readers ignore."""
        return f"_draft-{uuid.uuid4().hex}"

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged file or directory by renaming it, so readers never see a partial write."""
        target = self._entry(name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")
        if not self._files.rename(self._entry(staging_name), target):
            raise OSError(f"Could not publish {self.path}/{name}.")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_record(self, name: str) -> dict[str, Any] | None:
        """Read a small JSON record, or return None if it does not exist."""
        return json.loads(self.read_text(name)) if self.has(name) else None

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a small JSON record. An existing record is never overwritten."""
        staging_name = self.draft_name()
        stream = self._files.create(self._entry(staging_name), False)
        try:
            stream.write(json.dumps(record, indent=2).encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def record_once(self, name: str, record: dict[str, Any]) -> dict[str, Any]:
        """Write the record if it does not exist yet, and return the stored record."""
        existing = self.read_record(name)
        if existing is None:
            self.write_record(name, record)
        return record if existing is None else existing

    def identity(self) -> str:
        """Return this directory's persistent random ID. A directory recreated at the same path gets a new ID."""
        return self.record_once(_IDENTITY_FILE, {"id": uuid.uuid4().hex[:16]})["id"]


def find_first_missing_index(exists: Callable[[int], bool], start: int = 0) -> int:
    """Return the number of entries indexed contiguously from 0, using exponential search from ``start``."""
    step = 1
    while exists(start + step - 1):
        start, step = start + step, 2 * step
    while step := step // 2:
        start += step * exists(start + step - 1)
    return start


class Journal:
    """An append-only log indexed contiguously from 0, so the latest record can be found without a directory listing."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._known = 0

    def length(self) -> int:
        """Return the number of records."""
        self._known = find_first_missing_index(
            lambda index: self._folder.has(f"{index}.json"), self._known
        )
        return self._known

    def append(self, record: dict[str, Any]) -> None:
        """Append a record."""
        self._folder.write_record(f"{self.length()}.json", record)

    def newest_first(self) -> Iterator[tuple[int, dict[str, Any]]]:
        """Lazily yield ``(index, record)`` pairs, newest first."""
        for index in reversed(range(self.length())):
            yield index, json.loads(self._folder.read_text(f"{index}.json"))
