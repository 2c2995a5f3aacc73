"""Shared fixtures: the Spark session, sample tables and directories for synthetic tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import DataDirectory
from tickloom import build_session
from tickloom.operators.series import UNSPLIT_ROW_LIMIT_KEY
from tickloom.sources.files import Folder


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST and a half-hour offset to expose results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
        # Hadoop spawns a process for every local file it writes, and vfork is the fastest launch mechanism.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            " -Djdk.lang.Process.launchMechanism=vfork"
        ),
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_root) -> DataDirectory:
    return DataDirectory(sample_root / "sf0.01")


@pytest.fixture
def tables(tmp_path) -> DataDirectory:
    """Return an empty data directory for the test to populate."""
    return DataDirectory(tmp_path / "data")


@pytest.fixture
def workspace(tmp_path) -> str:
    return str(tmp_path / "workspace")


@pytest.fixture
def cut_series(spark):
    """Force even short series to be split into spans, as happens to hot keys on a cluster."""
    spark.conf.set(UNSPLIT_ROW_LIMIT_KEY, "3")
    yield
    spark.conf.unset(UNSPLIT_ROW_LIMIT_KEY)


@pytest.fixture(params=["whole", "cut"])
def either_layout(request):
    """Run a test twice: with unsplit series and with series split into spans."""
    if request.param == "cut":
        request.getfixturevalue("cut_series")


@pytest.fixture
def crash_before(monkeypatch):
    """Return a function that injects a one-time failure into the next batch publish for a given table."""
    original_publish = Folder.publish

    def inject_failure(table_name: str) -> None:
        def failing_publish(folder: Folder, staging: str, name: str) -> None:
            if folder.path.endswith(table_name):
                monkeypatch.setattr(Folder, "publish", original_publish)
                raise OSError("made-up crash")
            original_publish(folder, staging, name)

        monkeypatch.setattr(Folder, "publish", failing_publish)

    return inject_failure
