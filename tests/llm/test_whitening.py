"""Whitening against a direct eigendecomposition, on vectors made up here."""

import numpy as np
import pytest

from roadspeed.llm.whitening import Spectrum, whitened


def test_rank_one_updates_follow_the_scatter():
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (300, 12)) * np.arange(12)
    x[:, 3] = x[:, 5]
    parts = [Spectrum.empty(12).add_rows(x[i : i + 45]) for i in range(0, 300, 45)]
    total = parts[0]
    for part in parts[1:]:
        total = total.merge(part)
    c = x - x.mean(axis=0)
    assert total.n == 300 and (total.sums == x.sum(axis=0)).all()
    assert np.allclose(total.components.T @ total.components, np.eye(12), atol=1e-10)
    assert np.allclose(total.components * total.variances @ total.components.T, c.T @ c, rtol=1e-9, atol=1e-5)


@pytest.mark.parametrize("size", [1, 3, 20])
def test_whitened_matches_direct_decomposition(spark, size):
    rng = np.random.default_rng(size)
    vectors = (rng.normal(0, 1, (200, size)) * np.linspace(1, 3, size)).astype(np.float32).tolist()
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [0.5] * (size + 1)]
    rows = [(i, v, "n") for i, v in enumerate([*vectors, vectors[0], vectors[0], *odd])]
    df = spark.createDataFrame(rows, "id int, embedding array<float>, n string").repartition(5)
    found = {r["id"]: r for r in whitened(df).collect()}
    assert sorted(found) == list(range(202))

    x = np.floor(256 * np.array(vectors, dtype=float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    variances, components = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    k = min(size, 4)
    want = ((x - mean) @ components / np.sqrt(variances))[:, ::-1][:, :k]
    got = np.array([[w["value"] for w in found[i]["whitened"]] for i in range(200)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert [w["component"] for w in found[0]["whitened"]] == list(range(1, k + 1))
    assert np.allclose([w["explained"] for w in found[0]["whitened"]], variances[::-1][:k] / variances.sum())
    assert found[0]["whitened"] == found[200]["whitened"] and found[0]["n"] == n and found[0]["identity_error"] < 1e-9
    assert all(found[i]["deviation"] == ((n * x[i] - distinct.sum(axis=0)) ** 2).sum() for i in range(200))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_no_variance_gives_no_components(spark, vectors):
    df = spark.createDataFrame([(v,) for v in vectors], "embedding array<double>")
    rows = whitened(df).collect()
    assert [r["whitened"] for r in rows] == [[] for v in vectors if v]
