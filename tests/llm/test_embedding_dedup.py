import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import embedding_dedup
from tests.llm.corpus import grouped


def plain_links(rows, least=0.95):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    return [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= least]


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 40)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    near = [base[i % 12] + rng.normal(size=16) * 0.12 for i in range(120)]
    rows = list(enumerate([*base.tolist(), *[v.tolist() for v in near], *(3 * base[:5]).tolist(), *base[:3].tolist()]))
    n = len(rows)
    rows += [(n, None), (n + 1, []), (n + 2, [0.0] * 16), (n + 3, [None] + [1.0] * 15), (n + 4, [float("nan")] * 16), (n + 5, [float("inf")] + [1.0] * 15)]
    links = plain_links(rows)
    groups = grouped(links, [i for i, _ in rows])
    degree = {i: sum(i in pair for pair in links) for i, _ in rows}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit("clash"))
    got = embedding_dedup.near_duplicates(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (degree[i], groups[i], groups[i] == i) for i, _ in rows
    }
    assert len(links) > 100 and len(got) == len(rows)


def test_vectors_that_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 20)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(1500, 8))
    near = base + rng.normal(size=base.shape) * 0.27
    vectors = np.concatenate([base, near]) @ rng.normal(size=(8, 256))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    degree = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(df).collect()}
    assert degree.sum() > 1000 and got == dict(enumerate(degree.tolist()))


def test_each_length_is_compared(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 20)
    rng = np.random.default_rng(2)
    vectors = [v for n, size in ((60, 8), (50, 12), (3, 5)) for v in rng.normal(size=(n, size)).tolist()]
    vectors += [[x * 1.01 + 0.01 for x in v] for v in vectors]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = [np.array(v) / np.linalg.norm(v) for v in vectors]
    degree = [sum(len(a) == len(b) and a @ b >= 0.95 for b in unit) - 1 for a in unit]
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(df).collect()}
    assert min(degree) >= 1 and got == dict(enumerate(degree))


def test_null_ids_never_name_a_group_with_other_ids(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.01]), (3, [1.0, 0.02]), (None, [0.0, 1.0])]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [(0, 0, 0, True), (0, 2, 3, False), (3, 2, 3, True), (5, 2, 3, False)]


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
