import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.embedding_whitening import fixed_point, leading_components, whiten


def plain_whitening(rows, components):
    """Expected values for each id by a dense solver, and exact deviations in Python's own integers."""
    x = np.array([v for _, v in rows], object)
    n, total = len(rows), x.sum(axis=0)
    centred = np.array((x * n - total) / n, float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviations = [sum(d * d for d in n * v - total) for v in x]
    return deviations, centred @ axes / np.sqrt(values), values / np.square(centred).sum() * n


@pytest.mark.parametrize("size", [1, 10**9])
def test_matches_a_dense_solver(spark, size):
    rng = np.random.default_rng(5)
    scale = np.array([900, 500, 490, 300, 100, 50, 20, 9, 4, 3.0]) * size
    made = (rng.normal(size=(400, 10)) * scale @ np.linalg.qr(rng.normal(size=(10, 10)))[0]).astype(int) + 100_000
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(3, rows[3][1]), (None, rows[4][1])]
    odd = [(900, None), (901, []), (902, [None] + [1] * 9)]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("component", F.lit("clash"))
    got = whiten(df.repartition(5), components=4).collect()
    deviations, whitened, shares = plain_whitening(rows, 4)
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {402}
    assert max(r.identity_error for r in got) < 1e-12
    assert {(r.vec_id, int(r.deviation)) for r in got} == {(i, d) for (i, _), d in zip(rows, deviations)}
    assert np.allclose([next(r.explained for r in got if r.component == k + 1) for k in range(4)], shares)
    place = {i: k for k, (i, _) in enumerate(rows)}
    for k in range(4):
        own = [(r.whitened, whitened[place[r.vec_id], k]) for r in got if r.component == k + 1]
        sign = np.sign(own[0][0] * own[0][1])
        assert np.allclose([a * sign for a, _ in own], [b for _, b in own], atol=1e-9)


def test_lengths_apart_and_directions_without_variance(spark):
    rows = [(1, [1, 5, 5]), (2, [3, 5, 5]), (3, [5, 5, 5]), (4, [7, 7]), (5, [1, 0]), (6, [0, 1]), (7, [8])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(1, 1), (2, 1), (3, 1), (4, 1), (4, 2), (5, 1), (5, 2), (6, 1), (6, 2)]
    first = sorted(abs(r.whitened) for r in got if r.vec_id < 4)
    assert np.allclose(first, [0, 1.5**0.5, 1.5**0.5]) and np.allclose([r.explained for r in got if r.vec_id < 4], 1)
    assert whiten(spark.createDataFrame([], "vec_id long, vector array<long>")).count() == 0


def test_fixed_point(spark):
    df = spark.createDataFrame([([0.5, -0.3, None, float("nan"), float("inf"), 2e30],), (None,)], "v array<float>")
    assert [r[0] for r in df.select(fixed_point("v", 10)).collect()] == [[5, -4, None, None, None, None], None]


def test_components_of_a_large_matrix_with_close_eigenvalues():
    rng = np.random.default_rng(2)
    values = np.sort(np.r_[5, 5, 4.999, 4.99, rng.uniform(0, 4.9, 396)])[::-1]
    axes = np.linalg.qr(rng.normal(size=(400, 400)))[0]
    matrix = (axes * values) @ axes.T
    found, vectors = leading_components(lambda x: matrix @ x, 400, 6)
    assert np.allclose(found, values[:6], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
