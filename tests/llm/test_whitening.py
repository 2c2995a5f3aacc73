"""Test whitening against exact arithmetic and NumPy's eigensolver."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_clashing_columns
from tickloom.llm import queries, spectrum
from tickloom.llm.whitening import WhiteningModel, fit_whitening, identity_error, whiten


def charpoly_by_crt(matrix: np.ndarray) -> list[int]:
    primes = spectrum.choose_moduli(matrix)
    return spectrum.chinese_remainder(
        [spectrum.polynomial_modulo(matrix, prime) for prime in primes], primes
    )


def reference_charpoly(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence."""
    coefficients, power = [1], matrix * 0
    for k in range(1, len(matrix) + 1):
        power = matrix @ (
            power + coefficients[-1] * np.identity(len(matrix), int).astype(object)
        )
        coefficients.append(-power.trace() // k)
    return coefficients


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def quantize(vectors) -> np.ndarray:
    return np.array(
        [
            [math.floor(1024 * entry) + 100_000 for entry in vector]
            for vector in vectors
        ],
        object,
    )


def reference_whitening(
    quantized: np.ndarray, n_components: int
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return the whitened coordinates, the scaled squared deviations and the explained variance ratios."""
    scaled = len(quantized) * quantized - quantized.sum(axis=0)
    centred = (scaled / len(quantized)).astype(float)
    variances, components = np.linalg.eigh(centred.T @ centred / len(quantized))
    top_variances = variances[::-1][:n_components]
    components = components[:, ::-1][:, :n_components]
    components = components * np.sign(
        components[abs(components).argmax(axis=0), range(n_components)]
    )
    return (
        centred @ components / np.sqrt(top_variances),
        (scaled**2).sum(axis=1).tolist(),
        top_variances / variances.sum(),
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 7), st.integers(1, 9), st.sampled_from([1, 3, 10**15]), st.randoms()
)
def test_charpoly_is_exact_including_sparse_and_singular_matrices(
    n_cols, n_rows, max_abs, rng
):
    entries = [
        rng.randint(-max_abs, max_abs) * rng.randint(0, 1)
        for _ in range(n_cols * n_rows)
    ]
    matrix = np.array(entries, object).reshape(n_rows, n_cols)
    assert charpoly_by_crt(matrix.T @ matrix) == reference_charpoly(matrix.T @ matrix)


def test_finds_close_and_small_roots_with_multiplicity():
    roots = [10**30 + 1, 10**30, 64, 64, 64, 7, 7, 1]
    actual = list(
        spectrum.positive_roots(
            charpoly_by_crt(np.diag(np.array([0, *roots, 0], object)))
        )
    )
    assert len(actual) == len(roots)
    assert all(
        abs(value / root - 1) < Fraction(1, 2**127)
        for value, root in zip(actual, roots)
    )
    assert list(map(len, spectrum.cluster_roots(actual))) == [2, 3, 2, 1]


def test_eigenvectors_are_accurate_for_ill_conditioned_matrix():
    axes = np.array([[2, 3, 6], [6, 2, -3], [-3, 6, -2]], object)
    matrix = axes.T @ np.diag(np.array([10**40, 3, 2], object)) @ axes
    actual = [
        spectrum.eigenvectors(matrix, [root])[0]
        for root in spectrum.positive_roots(charpoly_by_crt(matrix))
    ]
    assert actual == (axes / 7).tolist()


def test_drops_invalid_vectors_and_keeps_duplicates(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(60, 10)) * np.arange(1, 11) + 1e6
    ).tolist()
    valid_rows = [
        *enumerate(vectors),
        (3, vectors[3]),
        (3, vectors[4]),
        (None, vectors[5]),
    ]
    invalid_vectors = [
        [*vectors[0][:-1], entry] for entry in (None, math.nan, math.inf, -math.inf)
    ]
    df = make_vectors_df(
        spark,
        [
            *valid_rows,
            *(
                (100, vector)
                for vector in [None, [], [1.0], [1.0] * 11, *invalid_vectors]
            ),
        ],
    )
    model = fit_whitening(df)
    result_df = whiten(df, model)
    ids, whitened, deviations = zip(*result_df.collect())
    expected = reference_whitening(quantize(vector for _, vector in valid_rows), 8)
    assert (ids, model.n, list(deviations)) == (
        tuple(vec_id for vec_id, _ in valid_rows),
        63,
        expected[1],
    )
    assert np.allclose(whitened, expected[0], atol=1e-10) and np.allclose(
        model.explained, expected[2], atol=0
    )
    assert identity_error(result_df, 8) < 1e-12
    assert np.array_equal(fit_whitening(df.repartition(5)).components, model.components)


def test_orthogonalizes_tied_components_and_drops_zero_variance_directions(spark):
    corners = [
        [x + y, x - y, 5.0, z]
        for x in (0.0, 1.0)
        for y in (0.0, 1.0)
        for z in (0.0, 0.5)
    ]
    df = make_vectors_df(spark, list(enumerate(corners)))
    model = fit_whitening(df)
    assert model.variances == (2**19, 2**19, 2**16)
    assert identity_error(whiten(df, model), 3) < 1e-14


def test_sums_large_values_exactly(spark):
    vectors = (np.random.default_rng(2).normal(size=(30, 3)) * [1e14, 1e7, 1]).tolist()
    df = make_vectors_df(spark, list(enumerate(vectors)))
    model = fit_whitening(df)
    assert [
        row.deviation for row in whiten(df, model).collect()
    ] == reference_whitening(quantize(vectors), 1)[1]
    assert identity_error(whiten(df, model), 3) < 1e-9
    assert (
        whiten(make_vectors_df(spark, [(1, [1e300, -1e300, 0.0])]), model)
        .first()
        .deviation
        is None
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = make_vectors_df(spark, list(enumerate(vectors)))
    assert whiten(df, fit_whitening(df)).collect() == [
        (vec_id, [], 0) for vec_id, vector in enumerate(vectors) if vector
    ]
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.embedding_whitening(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("n_vectors", [0, 30])
def test_reloaded_model_matches_original_on_new_vectors(spark, workspace, n_vectors):
    vectors = list(
        enumerate(
            (np.random.default_rng(3).normal(size=(40, 4)) + [2e15, 0, 0, 0]).tolist()
        )
    )
    train_df, holdout_df = (
        make_vectors_df(spark, split).coalesce(2)
        for split in (vectors[:n_vectors], vectors[30:])
    )
    model = fit_whitening(train_df)
    with pytest.raises(FileNotFoundError):
        WhiteningModel.load(spark, workspace)
    model.save(spark, workspace)
    whitened = whiten(holdout_df, WhiteningModel.load(spark, workspace)).collect()
    assert whitened == whiten(holdout_df, model).collect() and len(whitened) == min(
        n_vectors, 10
    )


def test_query_matches_reference_on_sample_data(spark, sample):
    table = sample.sql(
        "SELECT vec_id, embedding FROM embeddings ORDER BY vec_id"
    ).to_pydict()
    whitened, deviations, explained = reference_whitening(
        quantize(table["embedding"]), 8
    )
    actual = (
        queries.embedding_whitening(spark, sample.dir)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    assert actual[["vec_id", "component", "n", "deviation"]].to_numpy().tolist() == [
        [vec_id, component, len(deviations), deviation]
        for vec_id, deviation in zip(table["vec_id"], deviations)
        for component in range(1, 9)
    ]
    assert np.allclose(actual.whitened, whitened.ravel(), atol=1e-10)
    assert np.allclose(
        actual.explained, np.tile(explained, len(deviations)), rtol=1e-12, atol=0
    )
    assert actual.identity_error.max() < 1e-12
