"""Whitening against a dense eigensolver, on made-up vectors."""

import numpy as np
import pytest

from kontor.llm.whitening import complete_vectors, largest_eigenvectors, whiten

SCHEMA = "vec_id long, vector array<long>, component string, n string"


def dense(matrix):
    values, axes = np.linalg.eigh(matrix)
    return values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("size, count", [(5, 32), (64, 32), (400, 12)])
def test_eigenpairs_match_a_dense_solver(size, count):
    rows = np.random.default_rng(size).standard_normal((3 * size, size)) * np.linspace(1, 4, size)
    matrix = rows.T @ rows / len(rows)
    found, axes = largest_eigenvectors(lambda v: matrix @ v, size, count)
    values, want = dense(matrix)
    k = min(size, count)
    assert np.allclose(found, values[:k], rtol=1e-12)
    assert np.allclose(np.abs(np.einsum("ij,ij->j", axes, want[:, :k])), 1, atol=1e-10)


def test_equal_eigenvalues_are_all_found():
    found, axes = largest_eigenvectors(lambda v: np.diag([3.0, 3, 3, 2, 2, 1]) @ v, 6, 4)
    assert np.allclose(found, [3, 3, 3, 2]) and np.allclose(axes.T @ axes, np.eye(4))


def test_whitened_rows_far_from_zero(spark):
    draw = np.random.default_rng(2)
    x = np.floor(draw.standard_normal((300, 9)) @ draw.standard_normal((9, 9)) * 50).astype(int) + 10**6
    x[7] = x[8]
    rows = [(i, [int(c) for c in v], "c", "n") for i, v in enumerate(x)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(20), components=4).toPandas()
    assert len(found) == 1200 and set(found["n"]) == {300} and found["identity_error"].max() < 1e-9
    centred = x - x.mean(axis=0)
    values, axes = dense(centred.T @ centred / 300)
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = centred @ axes[:, :4] / np.sqrt(values[:4])
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-8)
    assert np.allclose(white.T @ white / 300, np.eye(4), atol=1e-9)
    assert np.allclose(found[found["vec_id"] == 0].sort_values("component")["explained"], values[:4] / values.sum())
    exact = {i: sum((300 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for i, v in enumerate(x)}
    assert {i: int(d) for i, d in zip(found["vec_id"], found["deviation"])} == exact


def test_deviations_beyond_64_bits_stay_exact(spark):
    rows = [(1, [4 * 10**9, 0], "", ""), (2, [-4 * 10**9, 5], "", ""), (None, [0, 1], "", "")]
    found = {(r.vec_id, int(r.deviation)) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, (12 * 10**9) ** 2 + 36), (2, (12 * 10**9) ** 2 + 81), (None, 9)}


def test_vectors_without_spread_have_no_components(spark):
    for rows in ([], [(1, [5, 6], "", "")], [(1, [5, 6], "", ""), (2, [5, 6], "", "")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_only_complete_vectors_stay(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")]), (6, [])]
    assert [r.vec_id for r in complete_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()] == [1]
