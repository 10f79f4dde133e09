"""Whitening against NumPy's dense eigenvectors, on small vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civispark.llm import whitening

SCHEMA = "id string, vector array<long>, n int, component string"


def whitened(spark, vectors, components=16):
    rows = [(str(i), None if v is None else [None if x is None else int(x) for x in v], 1, "c") for i, v in enumerate(vectors)]
    return whitening.whiten(spark, spark.createDataFrame(rows, SCHEMA), "id", "vector", components).collect()


def test_equals_dense_eigenvectors(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 40)) * np.linspace(90, 20, 40)).astype(int) + 10**9
    vectors = [*x, x[0], x[0], None, [None] * 40, []]
    got = whitened(spark, vectors, 5)
    assert len(got) == 302 * 5
    off = 300 * x.astype(object) - x.astype(object).sum(axis=0)
    centred = off.astype(float) / 300
    values, basis = np.linalg.eigh(centred.T @ centred / 300)
    values, basis = values[::-1], basis[:, ::-1]
    mine = np.zeros((302, 5))
    for r in got:
        row = int(r["id"]) if int(r["id"]) < 300 else 0
        assert r["n"] == 300 and int(r["deviation"]) == (off[row] ** 2).sum() and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        mine[int(r["id"]), r["component"] - 1] = r["whitened"]
    assert np.array_equal(mine[300], mine[0])
    expected = centred @ basis[:, :5] / np.sqrt(values[:5])
    sign = np.sign((mine[:300] * expected).sum(axis=0))
    assert np.abs(mine[:300] - sign * expected).max() < 1e-7


def test_huge_entries_stay_exact(spark):
    vectors = [[2**60, 0], [-(2**60), 4], [0, 1]]
    off = 3 * np.array(vectors, object) - np.array(vectors, object).sum(axis=0)
    got = whitened(spark, vectors)
    assert {(r["id"], int(r["deviation"])) for r in got} == {(str(i), v) for i, v in enumerate((off**2).sum(axis=1))}


def test_few_directions(spark):
    assert whitened(spark, [[3, 4]] * 5) == []  # no variance, no component
    assert {r["component"] for r in whitened(spark, [[0, 0, 7], [1, 2, 7], [3, 6, 7]])} == {1}
    lengths = whitened(spark, [[1, 2], [2, 1], [5], [6], [8]])
    assert {(r["id"], r["n"]) for r in lengths} == {("0", 2), ("1", 2), ("2", 3), ("3", 3), ("4", 3)}
    empty = whitening.whiten(spark, spark.createDataFrame([], SCHEMA), "id", "vector")
    assert empty.count() == 0 and empty.columns[0] == "id"


def test_quantised(spark):
    rows = [([0.5, -0.26],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([1e30],), ([],)]
    got = spark.createDataFrame(rows, "v array<double>").select(whitening.quantised(F.col("v"), 4).alias("q")).collect()
    assert [r["q"] for r in got] == [[2, -2], None, None, None, None, None, []]


def test_spectra_that_hardly_differ():
    rng = np.random.default_rng(2)
    turn, _ = np.linalg.qr(rng.normal(size=(80, 80)))
    for values in (np.linspace(1.01, 1, 80), np.r_[1000, np.ones(79)], np.r_[np.arange(20, 0, -1), np.zeros(60)], np.logspace(0, -12, 80)):
        matrix = (turn * values) @ turn.T
        found, basis, _ = whitening.leading_eigenvectors(lambda block, m=matrix: m @ block, 80, 10)
        assert np.allclose(found, values[:10][values[:10] > 1e-11], rtol=1e-6, atol=1e-12)
        assert np.allclose(basis.T @ basis, np.eye(len(found)), atol=1e-12)
