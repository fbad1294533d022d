import numpy as np
import pytest

from fieldlake.llm import queries
from fieldlake.llm.eigen import (
    count_eigenvalues_below,
    leading_eigenpairs,
    tridiagonalise,
)
from fieldlake.llm.whitening import fit, max_identity_error, whiten
from tests.llm.corpora import get_executed_plan, get_sample_folder, read_sample_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_eigenvalues(eigenvalues, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_wilkinson_matrix(size):
    return (
        np.diag(abs(np.arange(size) - size // 2.0))
        + np.eye(size, k=1)
        + np.eye(size, k=-1)
    )


MATRICES = {
    "spread": make_matrix_with_eigenvalues(np.linspace(-3, 9, 64)),
    "one entry": np.array([[4.0]]),
    "two by two": np.array([[1.0, 2.0], [2.0, 1.0]]),
    "zero": np.zeros((5, 5)),
    "identity": np.eye(40),
    "diagonal": np.diag([1.0, 3.0, 3.0, 0.0, 2.0, 3.0]),
    "all equal": make_matrix_with_eigenvalues(np.full(64, 7.0)),
    "equal values": make_matrix_with_eigenvalues(np.repeat([5.0, 2.0, 0.0], 20)),
    "tight cluster": make_matrix_with_eigenvalues(1 + 1e-13 * np.arange(50)),
    "rank one": np.ones((30, 30)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(40)),
    "nearly double": make_wilkinson_matrix(41),
    "glued": np.kron(np.eye(4), make_wilkinson_matrix(11))
    + 1e-12 * (np.eye(44, k=1) + np.eye(44, k=-1)),
    "tiny": 1e-200 * make_matrix_with_eigenvalues(np.arange(9.0)),
    "huge": 1e200 * make_matrix_with_eigenvalues(np.arange(9.0)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-12 * abs(expected).max()
    assert abs(eigenvalues - expected[:32]).max() <= tolerance
    assert abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-12


def test_sturm_counts_match_known_eigenvalues():
    tridiagonal, _ = tridiagonalise(make_matrix_with_eigenvalues(np.arange(20.0)))
    assert count_eigenvalues_below(tridiagonal, np.arange(21) - 0.5).tolist() == list(
        range(21)
    )


def reference_whitening(vectors, n_components):
    centred = vectors - vectors[0]
    centred -= centred.mean(0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    return (
        centred
        @ eigenvectors[:, ::-1][:, :n_components]
        / np.sqrt(eigenvalues[::-1][:n_components])
    )


def assert_equal_up_to_signs(whitened_df, expected):
    actual = np.array([row.whitened for row in whitened_df.orderBy("vec_id").collect()])
    assert abs(actual * np.sign((actual * expected).sum(0)) - expected).max() < 1e-6


def test_sample_embeddings_match_reference(spark):
    vectors = np.array(
        [
            embedding
            for _, embedding in sorted(
                read_sample_rows("embeddings", "vec_id", "embedding")
            )
        ]
    )
    whitened_df = queries.whitened_embeddings(spark, get_sample_folder())
    assert_equal_up_to_signs(whitened_df, reference_whitening(vectors, 32))
    assert max_identity_error(whitened_df) < 1e-12
    assert "Exchange" not in get_executed_plan(whitened_df)


def test_large_offset_preserves_precision(spark):
    vectors = 1e9 + np.random.default_rng(1).normal(size=(500, 6)) * np.arange(1, 7)
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    model = fit(df, components=4)
    assert_equal_up_to_signs(whiten(df, model), reference_whitening(vectors, 4))
    variances = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert model.explained == pytest.approx(variances[:4] / variances.sum(), rel=1e-9)


def test_handles_invalid_vectors_and_column_name_collisions(spark):
    # The valid vectors lie in a plane and have equal variance along both of its axes.
    valid_vectors = [
        [1.0, 0.0, 5.0],
        [-1.0, 0.0, 5.0],
        [0.0, 1.0, 5.0],
        [0.0, -1.0, 5.0],
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [1.0, -np.inf, 1.0],
        [1e300, 0.0, 0.0],
    ]
    invalid_vectors += [[1.0, 2.0], [1.0] * 100_000]
    rows = [(None, vector) for vector in valid_vectors + invalid_vectors]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS Whitened", "2 AS vector"
    )
    model = fit(df)
    assert (model.moments.count, model.explained.tolist()) == (
        8,
        pytest.approx([0.5, 0.5]),
    )
    whitened_df = whiten(df, model)
    assert whitened_df.columns == ["vec_id", "embedding", "vector", "whitened"]
    norms = [
        row.whitened and np.linalg.norm(row.whitened) for row in whitened_df.collect()
    ]
    assert norms == [pytest.approx(2**0.5)] * 8 + [None] * 8
    assert max_identity_error(whitened_df) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None, []], [None, None]), ([[0.1, 0.7]] * 3, [[]] * 3)],
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = spark.createDataFrame(list(enumerate(vectors)), VECTORS_SCHEMA)
    whitened_df = whiten(df, fit(df))
    assert [row.whitened for row in whitened_df.collect()] == expected
    assert max_identity_error(whitened_df) == 0
