"""Corpus-wide aggregation for workloads with about one key per word.

Shuffling one row per word window costs several times the size of the text. Instead, documents are
partitioned into blocks. Each block pre-aggregates its keys and sends one compressed row to each shard
of the key range; the shard sees a key's entries from all blocks and returns one value per entry. A key
reaches its shard at most once per block, regardless of skew.

With very many shards, a block's rows would be nearly empty. Blocks then send to wider key ranges,
where a *relay* merges the rows of many blocks and repartitions them into narrower ranges. This keeps
the row count proportional to the corpus size, at the cost of one extra shuffle of the keys per level.

Block assignment depends only on the document IDs, so a retried task sends the same rows. The text is
shuffled once, and every pass over the blocks reuses that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import union_all
from tickloom.llm.arrays import (
    sizes_to_offsets,
    compress_ints,
    compress_sorted_ints,
    run_start_mask,
    decompress_ints,
    decompress_sorted_ints,
)
from tickloom.llm.frames import (
    Arrays,
    deduplicate_by_id,
    make_table_builder,
    estimate_text_bytes,
)

#: Target bytes of text per block. A task needs about 30 times as much memory.
BLOCK_BYTES_SETTING = "spark.tickloom.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 6 << 20
#: Maximum number of rows that one block or relay sends.
FAN_OUT_SETTING = "spark.tickloom.llm.maxFanOut"
DEFAULT_FAN_OUT = 4096

_MIN_SPLIT_BYTES = 256 << 10
_REQUEST_SCHEMA = "sender long, shard long, parts array<binary>"
RESPONSE_SCHEMA = "sender long, shard long, answer binary"


class DocumentBlocks:
    """The ``doc_id`` and ``text`` of all documents, hash-partitioned into blocks of bounded size.

    If ``docs`` has only these columns and unique IDs, pass an estimated ``n_bytes`` to skip two passes over the data.
    """

    def __init__(self, docs: DataFrame, n_bytes: int | None = None) -> None:
        if n_bytes is None:
            n_bytes = estimate_text_bytes(
                docs := deduplicate_by_id(
                    docs.select(F.col("doc_id").cast("long"), "text")
                )
            )
        self._spark = docs.sparkSession
        self.n_bytes = n_bytes
        block_bytes = int(
            self._spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        target_parallelism = min(
            4 * self._spark.sparkContext.defaultParallelism,
            self.n_bytes // _MIN_SPLIT_BYTES,
        )
        self.count = max(1, target_parallelism, math.ceil(self.n_bytes / block_bytes))
        #: Size of the hashed key range. It grows with the corpus to keep collisions rare at any scale.
        self.key_space = self.count << 32
        self._rows = docs.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(self.count))
        )

    def ask(
        self,
        map_fn: Callable[..., Sequence[np.ndarray]],
        reduce_fn: Callable[..., np.ndarray],
        *prior_responses: DataFrame,
        key_space: int | None = None,
    ) -> DataFrame:
        """Send each block's entries to the shards, and return the responses for a later :meth:`visit`.

        ``map_fn(documents, *prior_responses)`` returns ascending keys below ``key_space``, plus additional
        arrays with one element or row per key. ``reduce_fn`` receives these arrays for one shard, flattened
        and concatenated across all blocks, and returns one integer per entry.
        """
        to_response_table = make_table_builder(self._spark, RESPONSE_SCHEMA)

        def reduce_shard(requests: pa.Table) -> pa.Table:
            entries = ShardEntries(requests)
            return to_response_table(
                entries.answers(reduce_fn(entries.keys, *entries.columns()))
            )

        def handle_requests(requests: DataFrame) -> DataFrame:
            return requests.groupBy("shard").applyInArrow(reduce_shard, RESPONSE_SCHEMA)

        return self.consult(
            map_fn,
            handle_requests,
            *prior_responses,
            key_space=key_space or self.key_space,
            n_shards=self.count,
        )

    def consult(
        self,
        map_fn: Callable[..., Sequence[np.ndarray]],
        handler: Callable[[DataFrame], DataFrame],
        *prior_responses: DataFrame,
        key_space: int,
        n_shards: int,
    ) -> DataFrame:
        """Like :meth:`ask`, but for shards that read or write their own table.

        ``handler`` maps request rows to :data:`RESPONSE_SCHEMA` rows, using one :class:`ShardEntries` per shard.
        """
        max_fan_out = int(self._spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT)))
        relay_levels = max(math.ceil(math.log(n_shards, max_fan_out)) - 1, 0)
        fan_out = math.ceil(n_shards ** (1 / (relay_levels + 1)))
        shard_width = -(-key_space // n_shards) * fan_out**relay_levels

        def build_requests(documents: pa.Table, *answers: np.ndarray) -> Arrays:
            return _partition_by_shard(
                documents["block"][0], shard_width, *map_fn(documents, *answers)
            )

        requests = self.visit(build_requests, _REQUEST_SCHEMA, *prior_responses)
        return self._answered(
            requests, handler, shard_width, fan_out, relay_levels
        ).repartition("sender")

    def visit(
        self, func: Callable[..., Arrays], schema: str, *answers: DataFrame
    ) -> DataFrame:
        """Apply ``func(documents, *answers)`` to each block. Responses are aligned with the entries the block sent."""
        to_table = make_table_builder(self._spark, schema)
        n_rounds = len(answers)
        blocks = self._rows.toDF(*self._rows.columns).groupBy("block")
        if not answers:
            return blocks.applyInArrow(
                lambda documents: to_table(func(documents)), schema
            )

        def process_block(documents: pa.Table, responses: pa.Table) -> pa.Table:
            responses_by_round = (
                responses.filter(pc.equal(responses["question"], index))
                for index in range(n_rounds)
            )
            return to_table(
                func(documents, *map(_concat_responses, responses_by_round))
            )

        responses = union_all(
            df.withColumn("question", F.lit(index)) for index, df in enumerate(answers)
        )
        return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
            process_block, schema
        )

    def _answered(
        self,
        requests: DataFrame,
        handler: Callable[[DataFrame], DataFrame],
        shard_width: int,
        fan_out: int,
        relay_levels: int,
    ) -> DataFrame:
        to_request_table = make_table_builder(self._spark, _REQUEST_SCHEMA)
        to_response_table = make_table_builder(self._spark, RESPONSE_SCHEMA)

        def forward_requests(request_table: pa.Table) -> pa.Table:
            entries = ShardEntries(request_table)
            order = np.argsort(entries.keys, kind="stable")
            columns = (
                column.reshape(len(order), -1)[order] for column in entries.columns()
            )
            return to_request_table(
                _partition_by_shard(
                    request_table["relay"][0],
                    shard_width // fan_out,
                    entries.keys[order],
                    *columns,
                )
            )

        def route_responses(
            request_table: pa.Table, response_table: pa.Table
        ) -> pa.Table:
            entries = ShardEntries(request_table)
            values_in_key_order = _concat_responses(response_table).reshape(
                len(entries.keys), -1
            )
            values = np.empty_like(values_in_key_order)
            values[np.argsort(entries.keys, kind="stable")] = values_in_key_order
            return to_response_table(entries.answers(values))

        if not relay_levels:
            return handler(requests)
        relay_requests = requests.selectExpr("*", f"sender DIV {fan_out} AS relay")
        forwarded_requests = (
            relay_requests.toDF(*relay_requests.columns)
            .groupBy("shard", "relay")
            .applyInArrow(forward_requests, _REQUEST_SCHEMA)
        )
        responses = self._answered(
            forwarded_requests,
            handler,
            shard_width // fan_out,
            fan_out,
            relay_levels - 1,
        )
        responses = responses.selectExpr("*", f"shard DIV {fan_out} AS wider").groupBy(
            "wider", "sender"
        )
        grouped_requests = relay_requests.toDF(*relay_requests.columns).groupBy(
            "shard", "relay"
        )
        return grouped_requests.cogroup(responses).applyInArrow(
            route_responses, RESPONSE_SCHEMA
        )


class ShardEntries:
    """The entries that one key range received from multiple senders."""

    def __init__(self, requests: pa.Table) -> None:
        self._asked = requests.sort_by("sender")
        keys, *self._columns = zip(*self._asked["parts"].to_pylist())
        keys = [decompress_sorted_ints(part) for part in keys]
        self.keys = np.concatenate(keys)
        self._offsets = sizes_to_offsets([len(part) for part in keys])

    def columns(self) -> list[np.ndarray]:
        """Return the value arrays sent with ``keys``, flattened and concatenated across senders."""
        return [
            np.concatenate([decompress_ints(part) for part in parts])
            for parts in self._columns
        ]

    def answers(self, values: np.ndarray) -> Arrays:
        """Build one response row per sender, given one value or one row of values per key."""
        payloads = [
            compress_ints(part) for part in np.split(values, self._offsets[1:-1])
        ]
        return {
            "sender": self._asked["sender"],
            "shard": self._asked["shard"],
            "answer": payloads,
        }


def _partition_by_shard(
    sender: pa.Scalar, shard_width: int, keys: np.ndarray, *columns: np.ndarray
) -> Arrays:
    shards = keys // np.uint64(shard_width)
    starts = np.flatnonzero(run_start_mask(shards))
    shard_slices = map(slice, starts, [*starts[1:], len(keys)])
    parts = [
        [
            compress_sorted_ints(keys[shard_slice]),
            *(compress_ints(column[shard_slice]) for column in columns),
        ]
        for shard_slice in shard_slices
    ]
    return {
        "sender": pa.repeat(sender, len(parts)),
        "shard": shards[starts],
        "parts": parts,
    }


def _concat_responses(answers: pa.Table) -> np.ndarray:
    payloads = answers.sort_by("shard")["answer"].to_pylist()
    return np.concatenate(
        [decompress_ints(payload) for payload in payloads] or [np.zeros(0, np.uint8)]
    )


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct keys and their counts."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    return distinct_keys, counts.astype(np.uint32)


def total_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each entry in a shard, the total count of its key across all blocks."""
    key_indices = dense_key_indices(keys)
    return np.bincount(key_indices, counts).astype(np.int64)[key_indices]


def dense_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank, which is also its index in the responses to :func:`count_keys`."""
    order = np.argsort(keys)
    key_indices = np.empty(len(keys), np.int32)
    key_indices[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.int32) - 1
    return key_indices
