"""Small DataFrame helpers used throughout the library.

Expressions are written as Spark SQL strings. They stay close to their mathematical definitions, and each costs
one JVM call instead of one per operator, which matters when the plan is rebuilt for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import Columns, to_ddl
from tickloom.session import ensure_checkpoint_dir

T = TypeVar("T")

MAX_BROADCAST_ROWS = 500_000
_MAX_FAN_OUT = 8
_SALTS_PER_TASK = 4
_SALTS_PER_BAND = 32
# The salts are already distinct. With collect_set, Spark would optimize away the upstream deduplication
# and send all duplicates to a single task.
_SALT_LIST_AGG = {"_salt": "collect_list(_salt)"}


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in aggregates.items())
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order``. Partial aggregation avoids skew on hot keys."""
    return _pick_per_key(rows, keys, order, "max_by")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``; see :func:`last_per_key`."""
    return _pick_per_key(rows, keys, order, "min_by")


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    deduped_df = aggregate_by(
        rows,
        keys,
        _row=f"{agg_func}(struct({value_columns}), struct({', '.join(order)}))",
    )
    return deduped_df.selectExpr(
        *(name if name in keys else f"_row.`{name}`" for name in rows.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory, so the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize the narrow side of a join and add a broadcast hint if it has at most ``max_rows`` rows."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def with_group_totals(
    rows: DataFrame, key: str, id_column: str, /, **aggs: tuple[str, str]
) -> DataFrame:
    """Add group aggregates, given as ``name=(sum|min|max, expr)``, to each row. ``key`` must be non-null.

    Uses two-phase salted aggregation and a salted join back to the rows, so no task processes an entire group.
    """
    salted_df = _with_salt(rows, id_column)
    partial_df = aggregate_by(
        salted_df,
        [key, "_salt"],
        **{name: f"{fn}({expr})" for name, (fn, expr) in aggs.items()},
    )
    totals_df = aggregate_by(
        partial_df,
        [key],
        **{name: f"{fn}({name})" for name, (fn, _) in aggs.items()},
        **_SALT_LIST_AGG,
    )
    return salted_df.join(
        with_columns(totals_df, _salt="explode(_salt)"), [key, "_salt"]
    ).drop("_salt")


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with one row per key, salting the join key to handle skew.

    The join is null-safe. Each lookup row is replicated only to the salts that occur for its key. Those salts are
    encoded as one bitmask per band of salts, so even a hot key needs only a few rows to list them.
    """
    salted_df = _with_salt(rows, id_column).withColumn("_key", F.struct(*keys))
    lookup_df = lookup_df.withColumn("_key", F.struct(*keys)).drop(*keys)
    banded_df = salted_df.selectExpr(
        "_key", "_salt", f"_salt - _salt % {_SALTS_PER_BAND} AS _band"
    )
    bitmasks_df = aggregate_by(
        banded_df, ["_key", "_band"], _bits="bit_or(shiftleft(1L, int(_salt - _band)))"
    )
    salts_expr = f"filter(sequence(_band, _band + {_SALTS_PER_BAND - 1}), (salt, bit) -> getbit(_bits, bit) = 1)"
    replicated_df = with_columns(
        bitmasks_df.join(lookup_df, "_key"), _salt=f"explode({salts_expr})"
    ).drop("_band", "_bits")
    return salted_df.join(replicated_df, ["_key", "_salt"], "left").drop(
        "_key", "_salt"
    )


def _with_salt(rows: DataFrame, id_column: str) -> DataFrame:
    n_salts = _SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.withColumn("_salt", F.pmod(F.xxhash64(id_column), F.lit(n_salts)))


def repartition_for_parsing(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition before expensive parsing if the input has too few partitions to use the available cores.

    The fan-out is capped so that a small micro-batch does not produce thousands of small files.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions = rows.rdd.getNumPartitions()
    return (
        rows.repartition(min(cores, _MAX_FAN_OUT * partitions), unique_column)
        if 0 < partitions <= cores
        else rows
    )


def empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
        )
        .limit(0)
    )


def single_row_df(spark: SparkSession, /, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def arrow_schema(columns: Columns) -> pa.Schema:
    """Convert column definitions to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(columns)))


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, object]], columns: Columns
) -> DataFrame:
    """Create a small single-partition DataFrame from in-memory records."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema(columns))
    ).coalesce(1)


def observe_write(
    rows: DataFrame, write_fn: Callable[[DataFrame], object], /, **aggregates: str
) -> dict[str, Any]:
    """Write ``rows`` with ``write_fn`` and return aggregate metrics observed in the same pass."""
    observation = Observation()
    write_fn(
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in aggregates.items()),
        )
    )
    return observation.get


def count_written(rows: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write ``rows`` with ``write_fn`` and return the row count observed in the same pass."""
    return observe_write(rows, write_fn, n_rows="count(*)")["n_rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
