import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import simhash_dedup
from orderlake.llm.buckets import block_pairs
from orderlake.llm.linked import components
from tests.llm.corpus import documents, grouped, sentence


def plain_fingerprint(text, size):
    """The fingerprint by its definition, one bit at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, size, distance):
    prints = {i: plain_fingerprint(t, size) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= distance]
    return prints, grouped(links, list(prints))


@pytest.mark.parametrize("block_rows", [8192, 4])
def test_groups_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(simhash_dedup, "BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    texts = [None, "", "  \n", "One", "one", "É é", "a b c"]
    for _ in range(12):
        words = sentence(rng, 300).split()
        for edits in (0, 0, 1, 2, 4):
            copy = list(words)
            for k in rng.sample(range(300), edits):
                copy[k] = "edit"
            texts.append("\t".join(copy))
    rows = list(enumerate(texts))
    prints, groups = plain_groups(rows, 4, 4)
    assert len(set(groups.values())) < len(set(prints.values()))
    got = simhash_dedup.near_duplicates(documents(spark, texts), shingle_words=4, max_distance=4).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], groups[i]) for i, _ in rows}
    assert len(got) == len(rows)


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_masks_cover_every_difference(distance):
    masks = np.array(simhash_dedup.covering_masks(distance), np.uint64)
    rng = np.random.default_rng(0)
    for _ in range(3000):
        change = np.uint64(sum(1 << int(b) for b in rng.choice(64, distance, replace=False)))
        assert (masks & change == 0).any()


def test_odd_rows(spark):
    docs = documents(spark, ["same text here", "same text here"]).withColumn("fingerprint", F.lit("clash"))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = simhash_dedup.near_duplicates(docs).collect()
    assert len(rows) == 6 and {r.component_id for r in rows} == {0}
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    pairs = [(b, a) if a % 2 else (a, b) for a, b in chain + star] + [(5, 5)]
    found = components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}}


def test_bucketed_rows_are_never_broadcast(spark):
    items = spark.range(2000).withColumnRenamed("id", "item").groupBy("item").count()
    rows = items.select("item", F.explode(F.sequence(F.lit(1), F.lit(30))).alias("table"))
    cells = block_pairs(rows.select("item", F.expr("item div 4 * 100 + table").alias("bucket")), "bucket", "item", 100)
    assert cells.count() == 60_000
    cells.collect()
    assert "BroadcastHashJoin" not in cells._jdf.queryExecution().executedPlan().toString()
