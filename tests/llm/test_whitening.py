"""Whitening and its eigenvalue solver against numpy's."""

import math

import numpy as np
import pytest

from starload.llm import spectrum, whitening


@pytest.mark.parametrize("values", [[9, 4, 2, 1, 0.5], [5, 5, 5, 1, 1], [3, 0, 0, 0, 0], [1e6, 1e-3, 1e-4, 0, 0],
                                    [2.0], [0, 0]])
def test_leading_eigenpairs(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = spectrum.leading_eigenpairs(matrix, 4)
    assert np.allclose(found, values[:4], rtol=1e-12, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(max(values), 1))
    for shift in (-1.0, 0.3, 4.5, 7.0):
        assert spectrum.above(matrix, shift) == sum(v > shift for v in values)


def plain(vectors: np.ndarray) -> dict:
    """The same result by numpy, over all rows at once."""
    numbers = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    distinct = np.unique(numbers, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    return {"n": n, "deviation": [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in numbers],
            "whitened": (numbers - sums / n) @ axes / np.sqrt(values),
            "explained": values / (centred ** 2).sum() * n}


def test_whitened_vectors(spark):
    """Copies, unusable vectors, another length and a column named like a result."""
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(600, 12)) * np.linspace(2, 0.1, 12) + 0.5).astype(np.float32)
    vectors[300:500] = vectors[0]
    odd = [None, [], [math.nan] * 12, [math.inf] + [0.0] * 11, [None] + [1.0] * 11, [1e30] * 12]
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)] + [(1000 + i, v, 7) for i, v in enumerate(odd)]
    rows += [(2000, [1.0, 2.0], 7), (2001, [3.0, 4.0], 7), (2002, [5.0], 7), (None, vectors[1].tolist(), 7)]
    got = whitening.whiten_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(5)).collect()
    want = plain(vectors)
    by_id: dict = {}
    for r in got:
        by_id.setdefault(r["vec_id"], {})[r["component"]] = r
    assert set(by_id) == {*range(600), 2000, 2001, 2002, None}
    white = np.array([[by_id[i][c]["whitened"] for c in (1, 2, 3, 4)] for i in range(600)])
    signs = np.sign((white * want["whitened"]).sum(0))
    assert np.allclose(white * signs, want["whitened"], atol=1e-9)
    for i in range(600):
        assert by_id[i][1]["deviation"] == want["deviation"][i] and by_id[i][1]["n"] == want["n"]
    assert np.allclose([by_id[0][c]["explained"] for c in (1, 2, 3, 4)], want["explained"])
    assert by_id[0][1]["identity_error"] < 1e-9
    assert abs(by_id[2000][1]["whitened"]) == pytest.approx(1) and by_id[2000][2]["whitened"] is None
    assert by_id[2002][1]["whitened"] is None and by_id[2002][1]["deviation"] == 0


def test_exact_deviation_of_large_numbers():
    fit = whitening.Fit(3, [2 ** 40, 5])
    numbers = np.array([[2 ** 41, -7]])
    assert fit.deviation(numbers)[0] == (3 * 2 ** 41 - 2 ** 40) ** 2 + 26 ** 2


def test_no_usable_vector(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([(1, None)], schema)).count() == 0


def test_embeddings_table(spark, sf):
    import duckdb
    ids, vectors = zip(*duckdb.sql(f"SELECT vec_id, embedding FROM read_parquet('{sf}/embeddings.parquet') "
                                   "ORDER BY vec_id").fetchall())
    want = plain(np.array(vectors, np.float32))
    rows = whitening.whiten_embeddings(spark, sf).collect()
    assert len(rows) == 4 * len(ids)
    assert {(r["vec_id"], r["deviation"]) for r in rows} == set(zip(ids, want["deviation"]))
    assert max(r["identity_error"] for r in rows) < 1e-9
    place = {i: at for at, i in enumerate(ids)}
    assert all(abs(abs(r["whitened"]) - abs(want["whitened"][place[r["vec_id"]], r["component"] - 1])) < 1e-8
               for r in rows)
