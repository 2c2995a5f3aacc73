"""Read input tables stored as ``<folder>/<name>.parquet`` and write plain Parquet output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import (
    MODEL_VERSION_SCHEMA,
    ONLINE_LIST_SCHEMA,
    STORED_BAR_SCHEMA,
    TRADE_SCHEMA,
    Columns,
    to_ddl,
)

INPUT_TABLE_SCHEMAS: dict[str, Columns] = {
    "trades": {"trade_seq": "bigint", **TRADE_SCHEMA},
    "feed_frames": {
        "frame_id": "bigint",
        "exchange": "string",
        "received_at": "timestamp",
        "wait_seconds": "double",
        "payload": "string",
    },
    "history_pages": {
        "fetch_id": "bigint",
        "pair": "string",
        "since_ns": "bigint",
        "fetched_at": "timestamp",
        "wait_seconds": "double",
        "body": "string",
    },
    "stored_bars": STORED_BAR_SCHEMA,
    "bar_messages": {
        "message_seq": "bigint",
        "message_key": "string",
        "published_at": "timestamp",
        "payload": "string",
    },
    "forecast_log": {
        "run_id": "bigint",
        "model": "string",
        "split": "string",
        "product_id": "string",
        "start_time": "timestamp",
        "forecast": "double",
    },
    "predict_requests": {
        "request_id": "bigint",
        "product_id": "string",
        "prediction_horizon": "int",
        "requested_at": "timestamp",
    },
    "online_bars": ONLINE_LIST_SCHEMA,
    "symbol_map": {"symbol": "string", "product_id": "string"},
    "bar_settings": {
        "product_id": "string",
        "bar_type": "string",
        "threshold": "double",
    },
    "model_versions": MODEL_VERSION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream: existing files first, then new files as they arrive."""
    # The braces turn the path into a glob pattern, which the file source also accepts for a single file.
    pattern = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return stream_files(spark, pattern, INPUT_TABLE_SCHEMAS[name], files_per_batch)


def stream_files(
    spark: SparkSession, path: str, schema: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream.

    Without ``files_per_batch``, each micro-batch reads all new files. With it, Spark reads the oldest
    files first, and order-dependent jobs reject the stream unless file order matches arrival order.
    A consumer's ``rows_per_step`` does not have this restriction.
    """
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.selectExpr(*df.columns) if partition_by else written_df
