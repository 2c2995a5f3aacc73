"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.dataframes import materialize
from tickloom.llm.texts import chunk_slices
from tickloom.session import new_workspace_path

T = TypeVar("T")
Arrays = Mapping[str, object]

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query and limit the Arrow batch size.

    Batches are kept small because several copies of each are held, off-heap and in the Python worker.
    """
    original_settings = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_SETTINGS}
    try:
        for key, value in _LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    with lean_execution(df.sparkSession):
        # A DataFrame captures the cleanup setting when it is created, so create a new one here.
        return materialize(df.select("*"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory shared by all executors and delete it on exit."""
    path = new_workspace_path(spark)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make the new folder {path}.")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null id and return one row per id.

    Keeps the greatest row by ``order`` (default: all other columns). The uniqueness check reads only
    the id column, so full rows are not shuffled if the ids are already unique.
    """
    df = df.where(F.col(id_column).isNotNull())
    if df.groupBy(id_column).count().agg(F.max("count")).first()[0] in (None, 1):
        return df
    order = order or [name for name in df.columns if name != id_column]
    return (
        df.groupBy(id_column)
        .agg(F.max_by(F.struct("*"), F.struct(*order)).alias("row"))
        .select("row.*")
    )


def make_table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Arrays], pa.Table]:
    """Return an executor-side function that converts named arrays to an Arrow table with the given Spark schema."""
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
    return lambda columns: pa.table(dict(columns), schema=arrow_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Arrays],
    schema: str,
    chunk_bytes: int,
    text_column: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows, each holding about ``chunk_bytes`` of text."""
    build_table = make_table_builder(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _release_freed_memory()
            for chunk_slice in chunk_slices(batch[text_column], chunk_bytes):
                yield from build_table(func(batch[chunk_slice])).to_batches()
        _release_freed_memory()

    return df.mapInArrow(process_batches, schema)


def _release_freed_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused, so the Arrow and NumPy allocators would otherwise each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def broadcast_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a small object. Each Python worker unpickles it once and keeps its state between tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> T:
        state = broadcast.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(state["pickled"])
        return state["value"]

    return get_value


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a fixed per-row overhead to account for empty texts."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
