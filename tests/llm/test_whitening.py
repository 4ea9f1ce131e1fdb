"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from stockroom.llm.whitening import embedding_whitening, refine, whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


@pytest.mark.parametrize("values", [
    np.linspace(1, 3, 40), [10] * 5 + [10 - 1e-9] * 3 + [5, 5 - 1e-7] + list(np.linspace(1, 3, 20)), [1.0] * 20,
    [3.0] * 9 + list(3 + 1e-13 * np.arange(9)), [1e8] + [1e-3] * 12, [0.0] * 4])
def test_refined_eigenvectors(values):
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refine(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    scale = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-14 * scale
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-15 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-16


def test_every_embedding(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [(r[0], r[1]) for r in table if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((different - 1_000_000).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = sorted((i, int(d), *np.abs(w).round(8)) for (i, _), d, w in zip(
        rows, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ vectors[:, :16] / np.sqrt(values[:16])))

    found = embedding_whitening(spark, odd).toPandas()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-12
    by_row = found["whitened"].to_numpy().reshape(-1, 16)  # a vector's components follow each other
    assert (found["component"].to_numpy().reshape(-1, 16) == np.arange(1, 17)).all()
    got = sorted((i, int(d), *np.abs(w).round(8)) for i, d, w in zip(found["vec_id"][::16], found["deviation"][::16], by_row))
    assert np.allclose(np.array(got, float), np.array(expected, float), atol=2e-8)
    assert np.allclose(found["explained"][:16], values[:16] / values.sum(), rtol=1e-10)


def test_odd_vectors(spark):
    frame = spark.createDataFrame([(1, [0.0, 0.0], 1), (2, [1.0, 1.0], 1), (2, [1.0, 1.0], 1), (None, [2.0, 2.0], None),
                                   (4, None, 1), (5, [], 1), (6, [1.0, None], 1), (7, [float("nan"), 1.0], 1),
                                   (8, [1.0], 1), (9, [float("-inf"), 1.0], 1)], SCHEMA)
    found = whiten(frame).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["whitened"] is None) for r in found) == [
        (0, 1, False), (0, 2, True), (1, 1, False), (1, 2, True), (2, 1, False), (2, 1, False), (2, 2, True), (2, 2, True)]
    assert {round(r["explained"], 12) for r in found} == {0.0, 1.0}
    assert whiten(frame.where("vec_id = 2")).where("whitened IS NOT NULL OR deviation <> 0").isEmpty()
    assert whiten(frame.where("false")).count() == 0


def test_very_large_entries_stay_exact(spark):
    x = [[1e6, -1e6], [5.0, 6.0], [7.0, 1.0]]
    found = whiten(spark.createDataFrame([(i, v, 1) for i, v in enumerate(x)], SCHEMA)).where("component = 1").collect()
    grid = [[int(c * 64) for c in v] for v in x]
    sums = [sum(c) for c in zip(*grid)]
    assert {r["vec_id"]: r["deviation"] for r in found} == {
        i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(grid)}
