"""Streaming source for directory-backed topics that tracks offsets instead of scanning for new files.

Spark's file source lists the whole directory on every trigger and tracks every file it has seen. This source
stores a single offset in the job's checkpoint. Each trigger checks whether the next offset exists and lists
only the new batches, so its cost does not depend on the length of the topic's history.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import MESSAGE_SCHEMA, to_ddl
from tickloom.sources.files import find_first_missing_index

_BYTES_PER_TASK = 64 << 20
_ROWS_PER_BATCH = 10_000
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def offset_folder_name(offset: int) -> str:
    """Return the directory name of the topic batch at this offset."""
    return f"offset={offset}"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), remainder
    authority = urlsplit(remainder).netloc
    encoded_path = quote(remainder.removeprefix(f"//{authority}"))
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{encoded_path}"
    )


class TopicSource(DataSource):
    """Topic data source with the options ``folder`` and ``start``, the starting offset when there is no checkpoint."""

    @classmethod
    def name(cls) -> str:
        return "folder_topic"

    def schema(self) -> str:
        return to_ddl(MESSAGE_SCHEMA)

    def streamReader(self, schema: StructType) -> TopicReader:
        return TopicReader(self.options, to_arrow_schema(schema))


class TopicReader(DataSourceStreamReader):
    """Stream reader for a topic. Committed batches are immutable, so replaying an offset range returns the same messages."""

    def __init__(self, options: Mapping[str, str], schema: pa.Schema) -> None:
        self._files, self._root = open_folder(options["folder"])
        self._start = int(options.get("start", 0))
        self._min_tasks = int(options.get("tasks", 1))
        self._schema = schema
        self._end = 0

    def initialOffset(self) -> dict[str, int]:
        return {"offset": self._start}

    def latestOffset(self) -> dict[str, int]:
        self._end = find_first_missing_index(
            lambda offset: self._describe(offset).type == fs.FileType.Directory,
            self._end,
        )
        return {"offset": self._end}

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> Sequence[InputPartition]:
        """Assign new files to tasks round-robin in size order, to avoid creating one task per small batch."""
        batch_dirs = map(self._path, range(start["offset"], end["offset"]))
        listings = (
            self._files.get_file_info(fs.FileSelector(batch_dir, recursive=True))
            for batch_dir in batch_dirs
        )
        files = [
            file
            for listing in listings
            for file in listing
            if file.is_file and file.extension == "parquet"
        ]
        paths = [
            file.path for file in sorted(files, key=lambda file: (file.size, file.path))
        ]
        n_tasks = max(
            self._min_tasks,
            math.ceil(sum(file.size for file in files) / _BYTES_PER_TASK),
        )
        return [
            InputPartition(paths[task_index::n_tasks])
            for task_index in range(min(n_tasks, len(paths)) or 1)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            with pq.ParquetFile(path, filesystem=self._files) as file:
                for batch in file.iter_batches(
                    _ROWS_PER_BATCH, columns=self._schema.names, use_threads=False
                ):
                    yield batch.cast(self._schema)

    def _path(self, offset: int) -> str:
        return f"{self._root}/{offset_folder_name(offset)}"

    def _describe(self, offset: int) -> fs.FileInfo:
        return self._files.get_file_info(self._path(offset))
