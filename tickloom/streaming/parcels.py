"""Group rows by key and serialize each group as an Arrow table in a single binary value.

Spark converts a stateful processor's input to Python one value at a time, in the single task that owns the key.
Serializing rows upstream, across all tasks, gives the processor columnar data it can sort, store and convert in bulk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.keyed_rules import Record

PAYLOAD_COLUMN = "_parcel"

_MAX_CHUNKS = 1024
_ROWS_PER_CONVERSION = 10_000
# JSON timestamps default to millisecond precision, which would give distinct timestamps the same grouping key.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def serialize_row_groups(
    df: DataFrame, group_cols: Sequence[str], run_rows: int
) -> DataFrame:
    """Group each partition's rows by ``group_cols``, ``run_rows`` rows at a time, and serialize each group.

    The result has the grouping columns and a binary payload column containing the group's rows.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in rebatch_tables(map(pa.table, batches), run_rows):
            group_ids = (
                run["group"].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            sort_indices, sizes = np.argsort(group_ids, kind="stable"), np.bincount(
                group_ids
            )
            grouped, offsets = (
                pa.Table.from_struct_array(run["row"].take(sort_indices)),
                sizes.cumsum() - sizes,
            )
            payloads = [
                serialize_table(grouped.slice(offset, size))
                for offset, size in zip(offsets, sizes)
            ]
            yield from pa.table(
                {
                    "label": run["label"].take(sort_indices[offsets]),
                    PAYLOAD_COLUMN: payloads,
                }
            ).to_batches()

    group_key = F.struct(*dict.fromkeys(group_cols))
    keyed_df = df.select(
        group_key.alias("label"),
        F.to_json(group_key, _MICROSECOND_TIMESTAMP_OPTIONS).alias("group"),
        F.struct("*").alias("row"),
    )
    serialized_df = keyed_df.mapInArrow(
        serialize_partition,
        StructType([keyed_df.schema["label"]]).add(PAYLOAD_COLUMN, "binary"),
    )
    return serialized_df.select("label.*", PAYLOAD_COLUMN)


def rebatch_tables(tables: Iterable[pa.Table], run_rows: int) -> Iterator[pa.Table]:
    """Rebatch the input into tables of ``run_rows`` rows. Only the last table may be smaller."""
    buffer, n_buffered = [], 0
    for table in tables:
        buffer.append(table)
        n_buffered += len(table)
        if n_buffered >= run_rows or len(buffer) > _MAX_CHUNKS:
            combined, n_buffered = (
                pa.concat_tables(buffer).combine_chunks(),
                n_buffered % run_rows,
            )
            yield from (
                combined.slice(offset, run_rows)
                for offset in range(0, len(combined) - n_buffered, run_rows)
            )
            buffer = [combined.slice(len(combined) - n_buffered)]
    if n_buffered:
        yield pa.concat_tables(buffer).combine_chunks()


def serialize_table(table: pa.Table, compression: str | None = None) -> bytes:
    """Serialize a table and its schema in the Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: bytes) -> pa.Table:
    """Deserialize a table written by :func:`serialize_table`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def iter_records(table: pa.Table) -> Iterator[Record]:
    """Lazily yield the same records as ``table.to_pylist()``."""
    column_names = table.column_names
    for batch in table.to_batches(_ROWS_PER_CONVERSION):
        for values in zip(*map(_column_to_pylist, batch.columns)):
            yield dict(zip(column_names, values))


def _column_to_pylist(column: pa.Array) -> list:
    """Convert a column to a list, in bulk where that is lossless. NumPy numeric types cannot represent nulls."""
    data_type = column.type
    if pa.types.is_timestamp(data_type):
        return _timestamps_to_pylist(column)
    is_numeric = pa.types.is_integer(data_type) or pa.types.is_floating(data_type)
    if (
        pa.types.is_string(data_type)
        or pa.types.is_decimal(data_type)
        or (is_numeric and not column.null_count)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _timestamps_to_pylist(column: pa.Array) -> list:
    """Convert timestamps to datetimes, using the much faster epoch plus timedelta unless the UTC offset can vary."""
    epoch = pa.scalar(0, column.type).as_py()
    if epoch.tzinfo and epoch.tzinfo.utcoffset(None) is None:
        return column.to_pandas(timestamp_as_object=True).tolist()
    deltas = (
        column.view(pa.duration(column.type.unit))
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return [None if delta is None else epoch + delta for delta in deltas]
