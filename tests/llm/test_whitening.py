import math

import numpy as np
import pyarrow as pa
import pytest

from freightbook.llm.feast import InertiaCounter, slice_spectrum, solve_interval
from freightbook.llm.queries import whitened_components
from freightbook.llm.whitening import fit_whitening, whiten
from tests.llm.support import embeddings_table, read_rows, write_embeddings

SPECTRA = {
    "dense": np.linspace(50, 70, 64),
    "spiked": np.r_[4000, 900, np.linspace(50, 70, 62)],
    "steep": 10.0 ** -np.arange(0, 20, 0.5),
    "tied": np.repeat([3.0, 2.0, 1.0], [10, 25, 5]),
    "nearly_tied": 1 + 1e-9 * np.arange(30),
    "low_rank": np.r_[5.0, 4.0, np.zeros(38)],
    "single": np.array([7.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("rotated", [True, False])
def test_contour_solver_matches_dense_solver(name, rotated):
    spectrum = SPECTRA[name] / SPECTRA[name].sum()
    size = len(spectrum)
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size))).Q
    matrix = rotation * spectrum @ rotation.T if rotated else np.diag(spectrum)
    matrix = (matrix + matrix.T) / 2

    eigenpairs = [
        solve_interval(matrix, interval)
        for interval in slice_spectrum(InertiaCounter(matrix), 16)
    ]

    values, vectors = (np.hstack(arrays) for arrays in zip(*eigenpairs))
    assert len(values) >= min(16, size)
    expected = np.linalg.eigvalsh(matrix)[-len(values) :]
    np.testing.assert_allclose(np.sort(values), expected, rtol=0, atol=1e-14)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-13)
    np.testing.assert_allclose(
        vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-7
    )


def test_inertia_counts_eigenvalues_and_detects_missed_eigenvalue():
    matrix = np.cov(np.random.default_rng(2).normal(size=(40, 100)))
    matrix /= np.trace(matrix)
    shifts = np.linspace(-0.01, 0.08, 50)
    spectrum = np.linalg.eigvalsh(matrix)
    assert InertiaCounter(matrix).above(shifts).tolist() == [
        (spectrum > s).sum() for s in shifts
    ]

    intervals = list(slice_spectrum(InertiaCounter(matrix), 16))
    assert all(interval.near <= 16 for interval in intervals)
    most_populated = max(intervals, key=lambda interval: interval.inside)
    with pytest.raises(ArithmeticError):
        solve_interval(matrix, most_populated._replace(near=most_populated.inside - 1))


def assert_equals_dense_solution(
    actual: list, rows: list[tuple], components: int
) -> None:
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector is not None and None not in vector and np.isfinite(vector).all()
    ]
    valid_rows.sort(key=lambda row: row[0])
    dim = max(len(vector) for _, vector in valid_rows)
    padded = np.array(
        [[*vector, *[0] * (dim - len(vector))] for _, vector in valid_rows], "f4"
    )
    quantized = np.floor(64 * padded.astype(float)).astype(int) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    n = len(distinct)
    offsets = len(distinct) * quantized - distinct.sum(0)
    covariance = np.cov(distinct.T - 1_000_000, bias=True)
    values, axes = (
        part[..., ::-1][..., :components] for part in np.linalg.eigh(covariance)
    )
    expected_whitened = offsets / n @ axes / np.sqrt(values)

    actual = sorted(actual, key=lambda row: (row.component, row.vec_id))
    assert [row[:4] for row in actual] == [
        (vec_id, component + 1, n, int(offset @ offset))
        for component in range(components)
        for (vec_id, _), offset in zip(valid_rows, offsets)
    ]
    actual_whitened = (
        np.array([row.whitened for row in actual]).reshape(components, -1).T
    )
    signs = np.sign((actual_whitened * expected_whitened).sum(0))
    np.testing.assert_allclose(
        actual_whitened * signs, expected_whitened, rtol=0, atol=1e-8
    )
    variance_ratios = np.repeat(values / np.trace(covariance), len(valid_rows))
    np.testing.assert_allclose(
        [row.explained for row in actual], variance_ratios, rtol=1e-10
    )
    (error,) = {row.identity_error for row in actual}
    assert 0 <= error < 1e-9


def test_query_matches_dense_solution(spark, small_corpus):
    result_df = whitened_components(spark, small_corpus)
    expected_types = ["bigint", "int", "bigint", "bigint", "double", "double", "double"]
    assert [dtype for _, dtype in result_df.dtypes] == expected_types
    rows = read_rows(small_corpus, "embeddings", "vec_id", "embedding")
    assert_equals_dense_solution(result_df.collect(), rows, 16)


def test_handles_invalid_short_and_duplicate_vectors(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(6, 20)).tolist()
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [],
        [0.5],
        *[vectors[0]] * 30,
    ]
    rows = [*enumerate(vectors + edge_cases, start=-2), (0, vectors[2])]
    actual = whitened_components(spark, write_embeddings(tmp_path, rows)).collect()
    assert_equals_dense_solution(actual, rows, components=7)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 2], ids=str)
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    assert (
        whitened_components(
            spark, write_embeddings(tmp_path, enumerate(vectors))
        ).count()
        == 0
    )


def test_deviation_is_null_on_overflow(spark, tmp_path):
    rows = [(1, [1e30]), (2, [2.0**40]), (3, [0.0])]
    result_df = whitened_components(spark, write_embeddings(tmp_path, rows))
    assert sorted(result_df.select("vec_id", "deviation", "whitened").collect()) == [
        (2, None, 1.0),
        (3, None, -1.0),
    ]


def test_model_with_repeated_eigenvalues_whitens_unseen_rows(spark):
    def make_embeddings_df(vectors):
        return spark.createDataFrame(embeddings_table(enumerate(vectors), pa.float64()))

    model = fit_whitening(
        make_embeddings_df([[9.0, 5.0], [1.0, 5.0], [5.0, 9.0], [5.0, 1.0]])
    )
    np.testing.assert_allclose(model.variances, [8, 8])
    actual = (
        whiten(make_embeddings_df([[8.0, 9.0, 77.0], [5.0], None]), model)
        .orderBy("vec_id")
        .collect()
    )
    np.testing.assert_allclose(
        [np.linalg.norm(row.whitened) for row in actual], [5 / 8**0.5] * 2
    )
