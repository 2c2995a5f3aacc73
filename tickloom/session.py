"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

#: Allow duplicate keys in JSON objects; the last value is used.
ALLOW_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
#: Make an availableNow query read the rest of a folder topic after replaying an uncommitted micro-batch.
AVAILABLE_NOW_WRAPPER_CONF = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"
#: Stateful rules require RocksDB. A query first started with another state store provider keeps using it.
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
#: Pre-aggregate each time window's trades within a partition before the shuffle.
MERGE_SESSIONS_LOCALLY_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

SESSION_DEFAULTS = {
    ALLOW_DUPLICATE_JSON_KEYS_CONF: "true",
    AVAILABLE_NOW_WRAPPER_CONF: "true",
    STATE_STORE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    MERGE_SESSIONS_LOCALLY_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs produce the same results in any other session."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_session_conf(spark: SparkSession, key: str) -> None:
    """Apply a project default to a caller-provided session, for settings that have no per-job option in Spark."""
    spark.conf.set(key, SESSION_DEFAULTS[key])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if unset.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique directory path for the tables of a single run."""
    return f"{ensure_checkpoint_dir(spark)}/tickloom-{uuid.uuid4().hex}"
