"""Apply a user-defined stateful rule to each key's rows in order.

Use this for logic that has no closed form. A rule is opaque and sequential, so a single task processes all rows
of a key, however many there are. The built-in bars do not have this limitation and are much faster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import arrow_schema, materialize, union_all
from tickloom.schemas import Columns, cast_exprs, to_ddl

#: A row keyed by column name. Nulls are None, decimals are ``Decimal`` and timestamps are timezone-aware.
Record = dict[str, Any]

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class KeyedRule:
    """A stateful rule whose ``step(row, state)`` mutates the key's state in place and yields zero or more rows.

    A key's ``state`` columns are all initialised to None. Rows are sorted by the ``order`` columns, which should be
    non-null and unique within a key. Spark may re-execute any step, so it must depend only on its arguments.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    state: Columns
    output: Columns
    step: Callable[[Record, Record], Iterable[Mapping[str, Any]]]

    def __post_init__(self) -> None:
        if not (self.key and self.order and self.state and self.output):
            raise ValueError(
                "A rule needs at least one key, order, state and output column."
            )
        if conflicting_columns := sorted(set(self.key) & self.state.keys()):
            raise ValueError(
                f"The state is saved beside the key, so it cannot have the columns {conflicting_columns} too."
            )


class FoldResult(NamedTuple):
    """The rows emitted by a rule and the final state of each key."""

    emitted: DataFrame
    states: DataFrame


def fold_by_key(
    df: DataFrame, rule: KeyedRule, initial_states: DataFrame | None = None
) -> FoldResult:
    """Apply a rule to a DataFrame, optionally resuming from an earlier run's state given as ``initial_states``.

    Spark sorts the rows, spilling to disk if needed, and each task holds one batch at a time, so a key's history
    is not limited by memory. The final states can be used to initialise a streaming query.
    """
    key, order = (
        F.struct(*names).alias(alias)
        for alias, names in (("key", rule.key), ("place", rule.order))
    )
    keyed_df = df.select(key, order, F.struct("*").alias("row"))
    if initial_states is not None:
        keyed_df = union_all(
            [
                keyed_df,
                initial_states.select(
                    key, F.struct(*map(F.expr, cast_exprs(rule.state))).alias("state")
                ),
            ]
        )
    result_columns = {
        "key": keyed_df.dtypes[0][1],
        "state": f"struct<{to_ddl(rule.state)}>",
        "row": f"struct<{to_ddl(rule.output)}>",
    }
    schema = arrow_schema(result_columns)

    def apply_rule(records: Iterator[Record]) -> Iterator[Record]:
        for group_key, group in groupby(records, itemgetter("key")):
            state = dict.fromkeys(rule.state)
            for record in group:
                if record["row"] is None:
                    state = record["state"]
                else:
                    yield from (
                        {"row": dict(emitted)}
                        for emitted in rule.step(record["row"], state)
                    )
            yield {"key": group_key, "state": state}

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = apply_rule(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    # State rows have a null ``place``, so they sort before their key's input rows.
    folded = materialize(
        keyed_df.repartition("key")
        .sortWithinPartitions("key", "place")
        .mapInArrow(fold_partition, to_ddl(result_columns))
    )
    final_states = folded.filter("row IS NULL").select("key.*", "state.*")
    return FoldResult(folded.filter("row IS NOT NULL").select("row.*"), final_states)
