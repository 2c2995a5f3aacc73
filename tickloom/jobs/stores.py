"""Batch jobs that update the offline and online stores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tickloom.dataframes import materialize
from tickloom.operators.online_lists import gather_lists, last_entries
from tickloom.operators.stored_bars import classify_changes
from tickloom.schemas import BAR_KEY, STORED_BAR_SCHEMA
from tickloom.sources.batch_tables import KeyedTable
from tickloom.sources.daily_tables import DailyTable
from tickloom.sources.messages import encode_lists


def merge_bars(incoming_bars: DataFrame, offline_table: DailyTable) -> DataFrame:
    """Upsert new and changed bars into the offline table, and return the action taken for each key."""
    changes = materialize(classify_changes(incoming_bars, offline_table.read()))
    offline_table.upsert(
        changes.filter("action != 'unchanged'").selectExpr(*STORED_BAR_SCHEMA),
        uuid.uuid4().hex,
    )
    return changes.selectExpr(*BAR_KEY, "n_messages", "winning_seq", "action")


def rebuild_online_store(stored_bars: DataFrame, online_table: KeyedTable) -> None:
    """Overwrite the online list of each product in ``stored_bars`` with its latest bars."""
    online_table.upsert(
        encode_lists(gather_lists(last_entries(stored_bars))), uuid.uuid4().hex
    )
