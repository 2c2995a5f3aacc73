"""Topics: ordered logs of keyed JSON messages that connect the streaming jobs."""

from __future__ import annotations

import logging
from bisect import bisect_left
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.dataframes import empty_df
from tickloom.functions.times import MICROS_PER_MILLI, epoch_micros
from tickloom.schemas import MESSAGE_SCHEMA, MESSAGE_ORDER, cast_exprs, to_ddl
from tickloom.session import AVAILABLE_NOW_WRAPPER_CONF, ensure_session_conf
from tickloom.sources.batch_tables import batch_folder_name
from tickloom.sources.files import Folder, find_first_missing_index
from tickloom.sources.tables import stream_files
from tickloom.sources.topic_source import TopicSource, offset_folder_name, open_folder

logger = logging.getLogger(__name__)

KAFKA_SCHEME = "kafka://"
#: Starting positions for a job with no checkpoint: the first message, or the next one to be published.
EARLIEST, LATEST = STARTS = ("earliest", "latest")
#: ``EARLIEST``, ``LATEST``, or a timestamp from which to replay published messages.
StartPosition = str | datetime

_PUBLISHED = "_published.json"


class Topic(Protocol):
    """Interface for publishing and reading rows that match ``MESSAGE_SCHEMA``."""

    def has(self, label: str) -> bool:
        """Return whether batch ``label`` is known to be published, so republishing it would be a no-op."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append the messages as batch ``label``."""

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""

    def stream(self, start: StartPosition = EARLIEST) -> DataFrame:
        """Stream messages from the job's checkpoint, or from ``start`` if it has none."""


def parse_start(text: str) -> StartPosition:
    """Parse one of :data:`STARTS` or an ISO-8601 timestamp. Timestamps without a time zone are treated as UTC."""
    return text if text in STARTS else datetime.fromisoformat(text)


def open_topic(
    spark: SparkSession, address: str, messages_per_batch: int | None = None
) -> Topic:
    """Open a topic at ``kafka://<brokers>/<topic>`` or a folder path. Only Kafka supports ``messages_per_batch``.

    A per-trigger file limit would break a folder topic's ordering; use the consumer's ``rows_per_step`` instead.
    """
    if address.startswith(KAFKA_SCHEME):
        brokers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, brokers, name, messages_per_batch)
    if messages_per_batch is not None:
        raise ValueError("A folder topic is limited by its consumer's rows_per_step.")
    return FolderTopic(spark, address)


class FolderTopic:
    """A Parquet-backed topic laid out as ``offset=<number>/batch=<label>``. Publishing is idempotent per label.

    A micro-batch always reads whole published batches, so ordering is preserved without sorting or
    repartitioning by key on write. A retention policy may delete the contents of old offset folders,
    but must keep the folders themselves.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._end = 0

    def end_offset(self) -> int:
        """Return the next offset, which equals the number of published batches."""
        self._end = find_first_missing_index(
            lambda offset: self._folder.has(offset_folder_name(offset)), self._end
        )
        return self._end

    def offset_of(self, start: StartPosition) -> int:
        """Resolve ``start`` to an offset. Timestamps use binary search, treating purged offsets as older than any."""
        end = self.end_offset()
        if not isinstance(start, datetime):
            return {EARLIEST: 0, LATEST: end}[start]

        def is_at_or_after_start(offset: int) -> bool:
            metadata = self._folder.read_record(
                f"{offset_folder_name(offset)}/{_PUBLISHED}"
            )
            return metadata is not None and metadata["micros"] >= epoch_micros(start)

        return bisect_left(range(end), True, key=is_at_or_after_start)

    def has(self, label: str) -> bool:
        """Return whether ``label`` is published. It is at its first attempted offset, unless that attempt failed."""
        attempt = self._folder.read_record(f"_attempts/{label}.json")
        offsets = range(attempt["offset"], self.end_offset()) if attempt else ()
        return any(
            self._folder.has(f"{offset_folder_name(offset)}/{batch_folder_name(label)}")
            for offset in offsets
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append messages, atomically assigning their offset and making them visible."""
        batch_dir = batch_folder_name(label)
        staging_dir = self._folder.draft_name()
        if not self.has(label):
            self._folder.child("_attempts").record_once(
                f"{label}.json", {"offset": self.end_offset()}
            )
            messages.selectExpr(*cast_exprs(MESSAGE_SCHEMA)).write.parquet(
                f"{self._folder.path}/{staging_dir}/{batch_dir}"
            )
            self._folder.child(staging_dir).write_record(
                _PUBLISHED, {"micros": epoch_micros(datetime.now(UTC))}
            )
            self._folder.publish(staging_dir, offset_folder_name(self.end_offset()))

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        if not self.end_offset():
            return empty_df(self.spark, MESSAGE_SCHEMA)
        return self.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            self._folder.path, recursiveFileLookup=True
        )

    def stream(self, start: StartPosition = EARLIEST) -> DataFrame:
        """Stream messages from the job's checkpoint, or from ``start`` if it has none.

        Messages are read by offset using Arrow. File systems that only Hadoop can open fall back to Spark's
        file source, which lists all batches on every trigger and can only start from the earliest.
        """
        folder_path = self._folder.full_path()
        start_offset = self.offset_of(start)
        try:
            open_folder(folder_path)
        except (OSError, pa.ArrowException) as exc:
            if start != EARLIEST:
                raise
            logger.warning(
                "%s cannot be read by offset and is searched for new files instead: %s",
                folder_path,
                exc,
            )
            return stream_files(
                self.spark, f"{folder_path}/offset=*/batch=*", MESSAGE_SCHEMA
            )
        ensure_session_conf(self.spark, AVAILABLE_NOW_WRAPPER_CONF)
        self.spark.dataSource.register(TopicSource)
        reader = self.spark.readStream.format(TopicSource.name())
        return reader.options(
            folder=folder_path,
            start=start_offset,
            tasks=self.spark.sparkContext.defaultParallelism,
        ).load()


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        messages_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.write_options = {"kafka.bootstrap.servers": brokers, "topic": name}
        self.read_options = {
            "kafka.bootstrap.servers": brokers,
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        if messages_per_batch is not None:
            self.read_options["maxOffsetsPerTrigger"] = str(messages_per_batch)

    def has(self, label: str) -> bool:
        """Return False, because Kafka does not track batch labels."""
        return False

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append messages. The label is ignored."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, start: StartPosition = EARLIEST) -> DataFrame:
        """Stream messages from the job's checkpoint, or from ``start`` if it has none."""
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.options_from(start))
            .load()
        )

    def options_from(self, start: StartPosition) -> dict[str, str]:
        """Return the read options for ``start``. The connector prefers a timestamp over ``startingOffsets``."""
        if not isinstance(start, datetime):
            return self.read_options | {"startingOffsets": start}
        millis = epoch_micros(start) // MICROS_PER_MILLI
        return self.read_options | {
            "startingTimestamp": str(millis),
            "startingOffsetsByTimestampStrategy": "latest",
        }


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, repartitioned by key because per-key ordering requires a single producer."""
    return (
        messages.repartition("key")
        .sortWithinPartitions(*MESSAGE_ORDER)
        .selectExpr(
            "key",
            "value",
            "map_entries(CAST(headers AS map<string, binary>)) AS headers",
        )
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Each key maps to one partition, so offsets give the per-key order."""
    return records.selectExpr(
        "offset AS seq",
        "CAST(partition AS bigint) AS pos",
        "CAST(key AS string) AS key",
        "CAST(value AS string) AS value",
        "CAST(map_from_entries(headers) AS map<string, string>) AS headers",
    )
