"""Whitening against numpy's own decompositions, and its laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelstats.llm import whitening
from panelstats.llm.whitening import bidiagonalise, principal_directions, squared_singular_values, whiten, whitened_embeddings


def matrices():
    rng = np.random.default_rng(4)
    q = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    yield "random", rng.normal(size=(20, 20))
    yield "equal values", 3.0 * q
    yield "pairs of equal values", q * np.repeat([9.0, 5, 5, 5, 2, 2, 1, 1, 1, 1], 2) @ q.T
    yield "graded", q * 10.0 ** -np.arange(20) @ q.T
    yield "low rank", rng.normal(size=(20, 3)) @ rng.normal(size=(3, 20))
    yield "diagonal", np.diag(np.arange(20.0))
    yield "one column", np.outer(np.ones(20), np.eye(20)[7])
    yield "zero", np.zeros((20, 20))
    yield "single", np.array([[2.0]])


@pytest.mark.parametrize(("name", "a"), list(matrices()), ids=[n for n, _ in matrices()])
def test_singular_values_and_directions(name, a):
    r = np.linalg.qr(a, mode="r")
    diagonal, upper, v = bidiagonalise(r)
    want = np.linalg.svd(a, compute_uv=False) ** 2
    assert np.allclose(v.T @ v, np.eye(len(a)), atol=1e-13)
    assert squared_singular_values(diagonal, upper) == pytest.approx(want, rel=1e-10, abs=1e-14 * want[0])
    values, directions = principal_directions(r, 8)
    assert len(values) == min(8, np.linalg.matrix_rank(a)) or name == "graded"
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-9)
    gram = a.T @ a
    assert np.allclose(gram @ directions, directions * values, atol=1e-10 * max(want[0], 1e-300))


def test_whitened_rows(spark, monkeypatch):
    monkeypatch.setattr(whitening, "JOINED", 2)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 17)
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).tolist()
    made += [made[0]] * 3 + [[0.0] * 5]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0], []]
    rows = [(i if i else None, v, "x") for i, v in enumerate(made + odd)]
    table = spark.createDataFrame(rows, "key long, v array<double>, n string").repartition(7)
    got = whiten(table, "key", "v").toPandas()
    x = np.floor(1024 * np.array(made)) + 100_000
    n = len(x)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 5 * n and set(got["n"]) == {n} and set(got["component"]) == {1, 2, 3, 4, 5}
    assert (got["identity_error"] < 1e-9).all()
    total = [int(s) for s in x.sum(0)]
    for c in range(5):
        part = got[got["component"] == c + 1].set_index("key").sort_index()
        assert part["explained"].iloc[0] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        want = centred @ vectors[:, c] / values[c] ** 0.5
        mine = np.array([part["whitened"].get(float(i)) for i in range(1, n)])
        assert np.allclose(mine * np.sign(mine[0] * want[1]), want[1:], atol=1e-8)
        for i in (1, 50, n - 1):
            assert part["deviation"].get(float(i)) == sum((n * int(a) - s) ** 2 for a, s in zip(x[i], total))


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(table).count() == whiten(table.limit(0)).count() == whiten(table.limit(1)).count() == 0


def test_embeddings_of_a_table_folder(spark, data_dir):
    got = whitened_embeddings(spark, str(data_dir / "sf0.001"))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    n = spark.read.parquet(str(data_dir / "sf0.001" / "embeddings.parquet")).count()
    worst = got.agg({"identity_error": "max", "vec_id": "count"}).first()
    assert worst["max(identity_error)"] < 1e-9 and worst["count(vec_id)"] == 8 * n
