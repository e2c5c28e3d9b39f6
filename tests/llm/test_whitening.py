"""Refined eigenvectors and whitened vectors against plain numpy and whole-number arithmetic."""

import math

import numpy as np
import pytest

from roadlens.llm import jobs
from roadlens.llm.eigen import refined_eigenvectors
from roadlens.llm.whitening import fit, whiten

rng = np.random.default_rng(4)


@pytest.mark.parametrize("values", [
    rng.random(40), np.repeat(rng.random(5), 8) + 1e-9 * rng.random(40), np.ones(40), 10.0 ** -(np.arange(40) / 3),
    np.append(rng.random(10), np.zeros(30)), rng.random(140)])
def test_eigenvectors_are_right_to_double_precision(values):
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14


def test_eigenvectors_of_nothing():
    assert (refined_eigenvectors(np.zeros((3, 3)))[1] == np.eye(3)).all()
    assert refined_eigenvectors(np.zeros((0, 0)))[0].shape == (0,)


def test_whitened_vectors_equal_plain_arithmetic(spark, tmp_path):
    vectors = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0] + 40).astype(np.float32).tolist()
    vectors += [vectors[0]] * 40 + [[1.0, 2.0]]
    odd = [None, [float("nan")] * 6, [1.0, float("-inf")] + [0.0] * 4, [None] * 6]
    rows = [(i if i else None, v, 0) for i, v in enumerate(vectors + odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_vectors(spark, str(tmp_path)).toPandas()

    whole = [[math.floor(64 * x) + 1_000_000 for x in v + [0.0] * (6 - len(v))] for v in vectors]
    n, sums = len(whole), [sum(c) for c in zip(*whole)]
    steps = np.array(whole, float)
    centred = steps - np.array(sums) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    parts = int((values > 1e-9).sum())
    assert len(found) == n * parts and set(found.component) == set(range(1, parts + 1)) and set(found.n) == {n}
    for key, row in found[found.component == 1].set_index("vec_id").iterrows():
        place = int(key) if key == key else 0
        assert row.deviation == sum((n * x - s) ** 2 for x, s in zip(whole[place], sums))
    assert np.allclose(found.groupby("component").explained.first(), values[:parts] / values.sum(), rtol=1e-9)
    table = found.fillna({"vec_id": 0}).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(table.T @ table / n - np.eye(parts)).max() < 1e-9
    assert found.identity_error.max() < 1e-9
    # Up to its sign, each column is the projection on a unit eigenvector.
    own = np.linalg.eigh(covariance)[1][:, ::-1][:, :parts]
    assert np.allclose(np.abs(table), np.abs(centred @ own / np.sqrt(values[:parts])), atol=1e-7)


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    model = fit(table)
    assert [tuple(r) for r in whiten(table, model).orderBy("vec_id").collect()] == [(1, [], 0), (2, [], 0)]
    assert whiten(table.limit(0), fit(table.limit(0))).count() == 0


def test_very_large_entries_stay_exact(spark):
    table = spark.createDataFrame([(1, [1e12]), (2, [-3.0])], "vec_id long, embedding array<double>")
    apart = 64 * 10 ** 12 + 192
    assert {int(r.deviation) for r in whiten(table, fit(table)).collect()} == {apart ** 2}
