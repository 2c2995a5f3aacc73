"""Tests for the DataFrame helpers used by the corpus operators."""

from __future__ import annotations

import os
import time
from pathlib import Path

from tickloom.llm.frames import settle


def test_materialized_dataframe_is_readable_after_shuffle_cleanup(spark):
    local_dirs = [
        str(local_dir)
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files() -> set[str]:
        names = (
            name
            for local_dir in local_dirs
            for _, _, names in os.walk(local_dir)
            for name in names
        )
        return {name for name in names if Path(name).match("shuffle_*.data")}

    files_before = list_shuffle_files()
    counts_df = (
        spark.range(1000).selectExpr("id % 10 AS digit").groupBy("digit").count()
    )
    materialized_df = settle(counts_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert dict(materialized_df.collect()) == dict.fromkeys(range(10), 100)
