"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from tickloom.llm.blocks import BLOCK_BYTES_SETTING, FAN_OUT_SETTING


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so a small corpus is partitioned into many blocks and shards, like a large one."""
    spark.conf.set(BLOCK_BYTES_SETTING, "40000")
    yield
    spark.conf.unset(BLOCK_BYTES_SETTING)


@pytest.fixture
def relays(spark, small_blocks):
    """Lower the fan-out so keys are routed through two relay levels, as in a very large corpus."""
    spark.conf.set(FAN_OUT_SETTING, "3")
    yield
    spark.conf.unset(FAN_OUT_SETTING)
