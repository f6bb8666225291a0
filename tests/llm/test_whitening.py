"""Test whitening against NumPy's dense decompositions and on numerically difficult matrices."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.llm.bidiagonal import bidiagonalise, dqds, right_singular_pairs
from tallyhouse.llm.whitening import centred_factor, fit_whitening
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def with_singular_values(values, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.normal(size=(len(values),) * 2))[0] for _ in range(2)
    )
    return left * values @ right


def bidiagonal(diagonal, superdiagonal):
    return np.diag(np.array(diagonal, float)) + np.diag(
        np.array(superdiagonal, float), 1
    )


EDGE_CASE_MATRICES = {
    "random": np.random.default_rng(1).normal(size=(120, 120)),
    "one entry": np.array([[-3.0]]),
    "identity": np.eye(6),
    "rotation": with_singular_values(np.ones(24)),
    "ties": with_singular_values(np.repeat([5.0, 2.0, 1.0], 7)),
    "near ties": with_singular_values(1 + 10.0 ** -np.arange(1, 17)),
    "graded": with_singular_values(10.0 ** -np.arange(0, 10, 0.5)),
    "low rank": with_singular_values(np.array([4.0, 3.0, 3.0, 0, 0, 0, 0])),
    "zero columns": np.random.default_rng(2).normal(size=(6, 6)) * [0, 1, 1, 0, 1, 0],
    "diagonal ties": np.diag([1.0, 3.0, 0.0, 3.0, 1.0, 2.0]),
    "equal blocks": np.kron(np.eye(4), [[2.0, 1.0], [0.0, 1.0]]),
    "glued blocks": bidiagonal([3, 2, 1, 2, 3] * 4, ([1, 1, 1, 1, 1e-9] * 4)[:-1]),
    "zero on the diagonal": bidiagonal([1, 0, 2, 0, 1], [1, 1, 1, 1]),
    "huge": 1e200 * with_singular_values(np.array([3.0, 2.0, 1.0])),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("name", EDGE_CASE_MATRICES)
def test_singular_pairs_match_dense_svd(name):
    matrix = EDGE_CASE_MATRICES[name]
    values, vectors = right_singular_pairs(matrix, len(matrix))
    scale = values[0] or 1
    rank = np.linalg.matrix_rank(matrix)
    matrix, values = matrix / scale, values / scale
    assert np.allclose(
        values, np.linalg.svd(matrix, compute_uv=False), rtol=0, atol=1e-14
    )
    assert np.allclose(vectors.T @ vectors, np.eye(rank), rtol=0, atol=1e-13)
    residuals = matrix.T @ matrix @ vectors - vectors * values[:rank] ** 2
    assert np.abs(residuals).max(initial=0) < 1e-12


def test_small_integer_matrices():
    rng = np.random.default_rng(8)
    for size in rng.integers(2, 7, 1500):
        matrix = rng.choice([0.0, 0.0, 0.0, 1.0, -1.0, 2.0], (size, size))
        values, vectors = right_singular_pairs(matrix, size)
        whitened = matrix @ vectors / values[: vectors.shape[1]]
        assert np.allclose(
            whitened.T @ whitened, np.eye(np.linalg.matrix_rank(matrix)), atol=1e-10
        )


def test_bidiagonalization_preserves_gram_matrix():
    matrix = EDGE_CASE_MATRICES["random"]
    diagonal, superdiagonal, basis = bidiagonalise(matrix)
    reduced = bidiagonal(diagonal, superdiagonal) @ basis.T
    assert np.allclose(reduced.T @ reduced, matrix.T @ matrix)


def test_dqds_has_high_relative_accuracy_for_tiny_values():
    q = [10.0**-k for k in (0, 40, 8, 60, 16, 2)]
    e = [1e-3, 1e-30, 1e-9, 1e-50, 1.0]

    def count_eigenvalues_below(bound):
        count, offset = 0, -Fraction(bound)
        for q_i, e_i in zip(q, [*e, 0], strict=True):
            pivot = Fraction(q_i) + offset
            count += pivot < 0
            offset = Fraction(e_i) * offset / pivot - Fraction(bound)
        return count

    for index, value in enumerate(dqds(q, e)[::-1]):
        assert (
            count_eigenvalues_below(value * (1 - 1e-14))
            == index
            == count_eigenvalues_below(value * (1 + 1e-14)) - 1
        )


@pytest.fixture(scope="module")
def cloud():
    rng = np.random.default_rng(4)
    return 1e6 + rng.normal(size=(900, 12)) @ with_singular_values(
        2.0 ** -np.arange(-4, 8)
    )


@pytest.fixture(scope="module")
def vectors(frame, cloud):
    return frame(SCHEMA, enumerate(cloud.tolist())).repartition(9)


@pytest.mark.parametrize("merge_bytes", [1, 2**25])
def test_factor_is_independent_of_merge_tree(vectors, cloud, merge_bytes):
    count, mean, factor = centred_factor(vectors, "embedding", merge_bytes)
    assert count == len(cloud) and np.allclose(mean, cloud.mean(0), rtol=1e-14)
    assert np.array_equal(factor, np.triu(factor))
    assert np.allclose(
        factor.T @ factor / count, np.cov(cloud.T, bias=True), rtol=0, atol=1e-11
    )


def test_whitened_vectors_match_dense_svd(vectors, cloud):
    model = fit_whitening(vectors, components=10)
    left, values, _ = np.linalg.svd(cloud - cloud.mean(0), full_matrices=False)
    whitened = np.array(
        [vector for _, vector in collect_sorted_rows(model.apply(vectors))]
    )
    expected = left[:, :10] * math.sqrt(len(cloud))
    assert np.allclose(
        whitened, expected * np.sign((whitened * expected).sum(0)), atol=1e-6
    )
    assert np.allclose(
        model.explained, (values**2 / (values**2).sum())[:10], rtol=1e-9, atol=0
    )
    assert model.identity_error(vectors) < 1e-11
    assert model.identity_error(vectors.filter("vec_id < 50")) > 0.05


def test_invalid_vectors_are_excluded_from_fit_and_mapped_to_null(frame):
    valid = [[2.0, 0.0, 7.0], [-2.0, 0.0, 7.0], [0.0, 2.0, 7.0], [0.0, -2.0, 7.0]] * 2
    invalid = [None, [], [1.0], [1.0] * 5000]
    invalid += [[1.0, entry, 7.0] for entry in (None, math.nan, -math.inf)]
    schema = f"{SCHEMA}, vector string, factor string, task string"
    df = frame(
        schema, [(None, v, "a", "b", None) for v in valid + invalid]
    ).repartition(20)
    model = fit_whitening(df)
    assert (model.count, model.components) == (8, 2) and np.allclose(
        model.explained, 0.5
    )
    result_df = model.apply(df, to="whitened")
    assert result_df.columns == [*df.columns, "whitened"]
    whitened = [row.whitened for row in result_df.collect()]
    assert whitened.count(None) == len(invalid)
    assert np.allclose(
        np.cov(np.array([v for v in whitened if v]).T, bias=True), np.eye(2)
    )


@pytest.mark.parametrize("points", [[], [None], [[1.0, 2.0]], [[0.1, 1e6 / 3]] * 7])
def test_zero_variance_produces_no_components(frame, points):
    df = frame(SCHEMA, enumerate(points))
    model = fit_whitening(df)
    assert model.components == 0 and model.identity_error(df) == 0
    assert [vector for _, vector in collect_sorted_rows(model.apply(df))] == [
        p and [] for p in points
    ]
