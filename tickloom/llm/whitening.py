"""PCA whitening of embeddings: project onto the principal components and scale each to unit variance.

Entries are quantized by rounding down, so the scatter matrix is an exact integer sum. It is therefore independent
of partitioning, and a large mean causes no loss of precision. Eigenvalues come from the exact characteristic
polynomial, and its modular residues and the eigenvectors are also computed on the executors. The amount of data
collected to the driver depends only on the dimension, and no vectors are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain, islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.dataframes import aggregate_by
from tickloom.llm import spectrum
from tickloom.llm.frames import make_table_builder
from tickloom.llm.texts import list_column
from tickloom.sources.files import Folder

T = TypeVar("T")
U = TypeVar("U")

# Quantized values are clipped to this magnitude so that the difference of any two fits in 64 bits.
_GRID_LIMIT = 2.0**61
# With this limb width and block size, sums of limb products are exact in double precision.
_LIMB_BITS = 18
_BLOCK_ROWS = 1 << 16
_DIGIT_BITS = 62
_MOMENTS_SCHEMA = "cell long, place int, digit long"
_METADATA_FILE = "whitening.json"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``n`` vectors quantized to ``resolution`` steps per unit.

    ``sums`` holds the exact sum of each dimension. Each row of ``components`` is a unit eigenvector of the
    covariance matrix. ``variances`` holds the eigenvalues in descending order, in squared quantization steps,
    and ``explained`` holds the explained variance ratios.
    """

    resolution: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: tuple[float, ...]
    explained: tuple[float, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, so the same transform can be applied to new vectors and search queries."""
        Folder(spark, path).write_record(
            _METADATA_FILE, asdict(self) | {"components": self.components.tolist()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a saved model. It produces exactly the same coordinates as the original."""
        record = Folder(spark, path).read_record(_METADATA_FILE)
        if record is None:
            raise FileNotFoundError(f"{path} holds no saved whitening.")
        sums, variances, explained = (
            tuple(record[name]) for name in ("sums", "variances", "explained")
        )
        components = np.array(record["components"]).reshape(len(variances), len(sums))
        return cls(
            record["resolution"], record["n"], sums, components, variances, explained
        )


def fit_whitening(
    vectors: DataFrame,
    n_components: int = 8,
    resolution: int = 1024,
    column: str = "embedding",
) -> WhiteningModel:
    """Fit the top principal components on all vectors, with entries quantized to ``floor(resolution * entry)``.

    Vectors that are null, empty or contain a null or non-finite entry are dropped, as are vectors that do not
    have the most common length (ties go to the longer length). Rows are not deduplicated, and quantized values
    are clipped to a magnitude of 2**61. Zero-variance directions cannot be whitened, so the model may have fewer
    than ``n_components``, and has none for an empty table or a single vector. Repeated eigenvalues get
    orthogonal components.
    """
    valid_df = _usable(vectors.select(F.col(column).alias("vector")))
    spark = vectors.sparkSession
    dimension_counts = valid_df.groupBy(F.size("vector").alias("dimension")).count()
    dimension = dimension_counts.selectExpr(
        "max_by(dimension, struct(count, dimension))"
    ).first()[0]
    if dimension is None:
        return WhiteningModel(resolution, 0, (), np.empty((0, 0)), (), ())

    moments = _compute_moments(
        valid_df.filter(F.size("vector") == dimension), dimension, resolution
    )
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    primes = spectrum.choose_moduli(scatter)
    polynomial = spectrum.chinese_remainder(
        _parallel_map(spark, spectrum.polynomial_modulo, scatter, primes), primes
    )
    roots = list(islice(spectrum.positive_roots(polynomial), n_components))
    components = _parallel_map(
        spark, spectrum.eigenvectors, scatter, spectrum.cluster_roots(roots)
    )
    return WhiteningModel(
        resolution,
        n,
        tuple(sums),
        np.array([*chain.from_iterable(components)]).reshape(-1, dimension),
        variances=tuple(float(root / n**2) for root in roots),
        explained=tuple(float(root / scatter.trace()) for root in roots),
    )


def whiten(
    vectors: DataFrame,
    model: WhiteningModel,
    id_column: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``whitened`` coordinates and ``deviation``.

    ``deviation`` is the exact squared distance to the mean in quantization steps, multiplied by ``model.n``
    squared, or null if it exceeds 38 digits. Invalid vectors are dropped as in :func:`fit_whitening`. Null and
    duplicate ids are kept, other columns are ignored, and an empty input yields an empty result.
    """
    n, dimension = model.n, len(model.sums)
    valid_df = _usable(
        vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    )
    schema = f"id {valid_df.schema['id'].dataType.simpleString()}, whitened array<double>, deviation string"
    build_table = make_table_builder(vectors.sparkSession, schema)
    # The mean is an integer plus remainder / n. Subtract the integer part before any floating-point rounding.
    mean_floor, remainders = (
        np.array([divmod(total, n) for total in model.sums], np.int64).reshape(-1, 2).T
    )
    projection = model.components.T / np.sqrt(model.variances)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shifted = (
                _quantize(batch["vector"], dimension, model.resolution) - mean_floor
            )
            whitened = np.einsum("rd,dc->rc", shifted - remainders / n, projection)
            whitened_col = list_column(
                whitened.ravel(), np.full(len(shifted), len(model.variances))
            )
            columns = {
                "id": batch["id"],
                "whitened": whitened_col,
                "deviation": _squared_deviations(shifted, remainders, n),
            }
            yield from build_table(columns).to_batches()

    projected = valid_df.filter(F.size("vector") == dimension).mapInArrow(
        project_batches, schema
    )
    return projected.select(
        F.col("id").alias(id_column),
        "whitened",
        F.col("deviation").try_cast("decimal(38, 0)"),
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, or 0 if empty."""
    # Aggregate one matrix row per group to keep the generated code small enough to compile.
    error_exprs = (
        f"abs(covar_pop(value, whitened[{column}]) - int(row = {column}))"
        for column in range(n_components)
    )
    entries = whitened.selectExpr("whitened", "posexplode(whitened) AS (row, value)")
    row_errors = aggregate_by(
        entries, ["row"], error=f"array_max(array({', '.join(['0D', *error_exprs])}))"
    )
    return row_errors.selectExpr("coalesce(max(error), 0D)").first()[0]


def _usable(df: DataFrame) -> DataFrame:
    """Keep non-empty, finite, null-free vectors. Spark sorts NaN above infinity, so checking min and max catches it."""
    is_finite = (
        "array_max(vector) < double('inf') AND array_min(vector) > double('-inf')"
    )
    # For an absent value, array_contains returns null instead of false if the array has a null entry.
    has_no_nulls = "NOT array_contains(vector, double('inf'))"
    return df.withColumn("vector", F.col("vector").cast("array<double>")).filter(
        f"{is_finite} AND {has_no_nulls}"
    )


def _quantize(vectors: pa.Array, dimension: int, resolution: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy().reshape(-1, dimension)
    return np.floor(
        entries.clip(-_GRID_LIMIT / resolution, _GRID_LIMIT / resolution) * resolution
    ).astype(np.int64)


def _compute_moments(vectors: DataFrame, dimension: int, resolution: int) -> np.ndarray:
    """Compute the exact Gram matrix of the quantized vectors, with a constant 1 prepended to each vector.

    Each task emits the upper triangle of its partial sums. These can overflow any SQL type, so they are split
    into digits that Spark sums separately.
    """
    build_table = make_table_builder(vectors.sparkSession, _MOMENTS_SCHEMA)
    triangle = np.triu_indices(dimension + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dimension + 1, dimension + 1), object)
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                sums += _block_moments(
                    _quantize(
                        batch["vector"].slice(start, _BLOCK_ROWS), dimension, resolution
                    )
                )
        cells = sums[np.triu_indices(dimension + 1)]
        for place in range(math.ceil(abs(cells).max().bit_length() / _DIGIT_BITS)):
            digits = (
                np.sign(cells) * ((abs(cells) >> _DIGIT_BITS * place) % 2**_DIGIT_BITS)
            ).astype(np.int64)
            columns = {
                "cell": np.arange(len(cells)),
                "place": np.full(len(cells), place),
                "digit": digits,
            }
            yield from build_table(columns).to_batches()

    totals = aggregate_by(
        vectors.mapInArrow(sum_partition, _MOMENTS_SCHEMA),
        ["cell", "place"],
        total="sum(digit::decimal(28, 0))",
    )
    cells = np.zeros(len(triangle[0]), object)
    for cell, place, total in totals.collect():
        cells[cell] += int(total) << _DIGIT_BITS * place
    moments = np.zeros((dimension + 1, dimension + 1), object)
    moments[triangle] = moments.T[triangle] = cells
    return moments


def _block_moments(block: np.ndarray) -> np.ndarray:
    """Compute a block's moments exactly in floating point by subtracting column minimums and multiplying limb by limb."""
    col_min = block.min(axis=0)
    shifted = np.column_stack((np.ones(len(block), np.int64), block - col_min))
    bit_offsets = range(0, int(shifted.max()).bit_length(), _LIMB_BITS)
    limbs = {
        offset: (shifted >> offset & 2**_LIMB_BITS - 1).astype(float)
        for offset in bit_offsets
    }
    products = sum(
        np.einsum("ri,rj->ij", limbs[left], limbs[right])
        .astype(np.int64)
        .astype(object)
        << left + right
        for left in bit_offsets
        for right in bit_offsets
    )
    origin = np.array([0, *col_min.tolist()], object)
    cross_terms = np.outer(products[0], origin)
    return (
        products + cross_terms + cross_terms.T + len(block) * np.outer(origin, origin)
    )


def _squared_deviations(
    shifted: np.ndarray, remainders: np.ndarray, n: int
) -> list[str]:
    """Return each row's sum of ``(n * shifted - remainders) ** 2`` as a decimal string."""
    if shifted.shape[1] * max(int(abs(shifted).max(initial=0)), n) ** 2 >= 2**63:
        shifted = shifted.astype(object)
        remainders = remainders.astype(object)
    squares = (shifted * shifted).sum(axis=1)
    cross_terms = shifted @ remainders
    constant = int(remainders @ remainders)
    return [
        str(n * (n * square - 2 * cross) + constant)
        for square, cross in zip(squares.tolist(), cross_terms.tolist())
    ]


def _parallel_map(
    spark: SparkSession,
    func: Callable[[np.ndarray, T], U],
    matrix: np.ndarray,
    items: Sequence[T],
) -> list[U]:
    """Broadcast ``matrix`` and compute ``func(matrix, item)`` for each item in parallel on the executors."""
    sc = spark.sparkContext
    matrix_bc = sc.broadcast(matrix)
    n_partitions = max(1, min(len(items), sc.defaultParallelism))
    return (
        sc.parallelize(items, n_partitions)
        .map(lambda item: func(matrix_bc.value, item))
        .collect()
    )
