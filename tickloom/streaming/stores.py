"""Streaming jobs that load the bar topic into the offline and the online store."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.dataframes import (
    cached,
    count_written,
    materialize,
    single_row_df,
    run_concurrently,
    repartition_for_parsing,
    aggregate_by,
)
from tickloom.operators.online_lists import (
    append_bars,
    final_lists,
    gather_lists,
    last_entries,
)
from tickloom.operators.stored_bars import with_epoch_millis
from tickloom.schemas import BAR_SCHEMA, BAR_KEY, EPOCH_MILLIS_SCHEMA, Columns
from tickloom.sources.batch_tables import AppendTable, KeyedTable
from tickloom.sources.daily_tables import DailyTable
from tickloom.sources.messages import (
    BAR_MESSAGE_ERROR_SCHEMA,
    select_bar_message_errors,
    decode_bars,
    decode_lists,
    encode_lists,
    select_valid_bars,
)
from tickloom.streaming.consumer import Consumer

logger = logging.getLogger(__name__)

WRITE_LOG: Columns = {
    "label": "string",
    "trigger": "string",
    "n_messages": "bigint",
    "n_bytes": "bigint",
    "n_faulty": "bigint",
    "n_written": "bigint",
    "first_seq": "bigint",
    "last_seq": "bigint",
    "seconds": "double",
    "written_at": "timestamp",
}


def invalid_messages_table(consumer: Consumer) -> AppendTable:
    """The bar messages that a job could not use, with the reason."""
    return consumer.table("quarantine", BAR_MESSAGE_ERROR_SCHEMA)


def write_log(consumer: Consumer) -> AppendTable:
    """The size and duration of each write of a job on the bar topic.

    ``trigger`` is the consumer's cause for it. ``n_written`` was counted by the write itself: the rows of the days or
    the lists that it renewed. It is null where the write had been made before a restart.
    """
    return consumer.table("write_log", WRITE_LOG)


def start_offline_load(
    messages: DataFrame,
    offline: DailyTable,
    consumer: Consumer,
    from_start: bool = False,
) -> StreamingQuery:
    """Upsert bars with the table's own columns and key. The last message of a key replaces its whole row.

    Last means by arrival number, in whatever order the micro-batches bring the messages.
    ``from_start`` forgets the consumer's progress and reads the whole topic again.
    """
    if from_start:
        consumer.rewind()
    fields = {
        name: kind
        for name, kind in offline.layout.columns.items()
        if name not in EPOCH_MILLIS_SCHEMA
    }
    reading = consumer.reading()

    def process(bars: DataFrame, label: str) -> int | None:
        return offline.upsert(with_epoch_millis(bars), label, source=reading)

    return start_bar_consumer(
        messages, process, consumer, fields, offline.layout.key, needs_order=False
    )


def start_online_load(
    messages: DataFrame,
    online: KeyedTable,
    consumer: Consumer,
    on_append: Callable[[DataFrame, str], None] | None = None,
) -> StreamingQuery:
    """Merge every bar into its product's list of most recently received bars.

    ``on_append`` sees the result of ``append_bars`` before the lists change, so it too sees every
    bar exactly once.
    """
    return start_bar_consumer(
        messages,
        lambda bars, label: append_to_online_store(bars, online, label, on_append),
        consumer,
    )


def append_to_online_store(
    bars: DataFrame,
    online: KeyedTable,
    label: str,
    on_append: Callable[[DataFrame, str], None] | None = None,
) -> int | None:
    """Offer bars to their products' lists, unless this label has been applied, and count the lists written."""
    if online.has(label):
        return None
    held = decode_lists(
        online.read().join(bars.select("product_id").distinct(), "product_id")
    )
    if on_append:
        appended = materialize(append_bars(held, bars))
        on_append(appended, label)
        lists = gather_lists(last_entries(appended, ["offer_no"]))
    else:
        lists = final_lists(held, bars)
    return count_written(
        encode_lists(lists), lambda counted: online.upsert(counted, label)
    )


def start_bar_consumer(
    messages: DataFrame,
    process: Callable[[DataFrame, str], int | None],
    consumer: Consumer,
    fields: Columns = BAR_SCHEMA,
    key: Sequence[str] = BAR_KEY,
    needs_order: bool = True,
) -> StreamingQuery:
    """Hand each step's usable bars to ``process``, set the rest aside and log the write with the count it returns."""
    set_aside = invalid_messages_table(consumer)
    log = write_log(consumer)

    def decode(batch: DataFrame, label: str) -> None:
        started = time.monotonic()
        with cached(
            decode_bars(repartition_for_parsing(batch, "seq"), fields, key)
        ) as decoded:
            size = aggregate_by(
                decoded,
                [],
                n_messages="count(*)",
                n_bytes="coalesce(sum(octet_length(value)), 0)",
                n_faulty="count(reason)",
                first="min(struct(seq, pos))",
                last="max(struct(seq, pos))",
            ).first()
            if not size.n_messages:
                return
            if needs_order:
                consumer.check_order(label, size.first, size.last)
            n_written, _ = run_concurrently(
                batch.sparkSession,
                lambda: process(select_valid_bars(decoded, fields), label),
                lambda: size.n_faulty
                and set_aside.append(select_bar_message_errors(decoded), label),
            )
        seconds = time.monotonic() - started
        logger.info(
            "Wrote %d messages (%d faulty) in %.1f s.",
            size.n_messages,
            size.n_faulty,
            seconds,
        )
        entry = single_row_df(
            consumer.spark,
            label=label,
            trigger=consumer.cause_of(label, size.n_messages),
            n_written=n_written,
            **{name: size[name] for name in ("n_messages", "n_bytes", "n_faulty")},
            first_seq=size.first.seq,
            last_seq=size.last.seq,
            seconds=seconds,
            written_at=F.current_timestamp(),
        )
        log.append(entry, label)

    return consumer.start(messages, decode)
