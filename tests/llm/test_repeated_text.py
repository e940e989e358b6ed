import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import suffix_dedup
from orderlake.llm.repeats import Units, word_units
from orderlake.llm.substring_dedup import compacted_chains, remove_repeated_passages
from orderlake.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import documents, sentence


def plain_removal(units, window):
    """Removed positions of each sequence, by remembering every window."""
    seen, out = set(), []
    for own in units:
        gone = set()
        for i in range(len(own) - window + 1):
            key = own[i : i + window] if isinstance(own, bytes) else tuple(own[i : i + window])
            if key in seen:
                gone |= set(range(i, i + window))
            seen.add(key)
        out.append(gone)
    return out


def texts():
    rng = random.Random(8)
    passages = [sentence(rng, n) for n in (7, 20, 21, 45, 90)]
    made = [None, "", " \n", "a b", "tick " * 90, "tock\t" * 70 + "end", "x" * 500, "xy" * 150]
    for _ in range(50):
        parts = [sentence(rng, rng.choice([0, 2, 30])), rng.choice(passages), sentence(rng, 5), rng.choice(passages)]
        made.append("  ".join(parts))
    return made + made[10:14] + ["tick " * 50]


def by_length(texts):
    """Words coded by length alone, so that a great many different passages look equal at first."""
    return Units(np.array([len(w) for t in texts for w in t.split()], np.uint64), np.cumsum([0, *[len(t.split()) for t in texts]]))


@pytest.mark.parametrize("coded", ["well", "badly"])
def test_words_match_a_full_search(spark, coded):
    made = texts()
    units = [(t or "").encode().split() for t in made]
    gone = plain_removal(units, 20)
    expected = {i: (len(u), len(g), b" ".join(w for k, w in enumerate(u) if k not in g).decode()) for i, (u, g) in enumerate(zip(units, gone))}
    codes = word_units if coded == "well" else lambda texts: by_length(texts)
    got = remove_repeated_passages(documents(spark, made).repartition(5), window=20, units=codes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected


@pytest.mark.parametrize("most", [20_000, 2])
def test_bytes_match_a_full_search(spark, monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "MAX_STRETCHES", most)
    made = texts()
    units = [(t or "").encode() for t in made]
    gone = plain_removal(units, 100)
    expected = {
        i: (len(u), len(g), sum(k - 1 not in g for k in g), bytes(b for k, b in enumerate(u) if k not in g))
        for i, (u, g) in enumerate(zip(units, gone))
    }
    got = remove_repeated_strings(documents(spark, made).repartition(5), window=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_unbranched_paths_become_one_chain(spark):
    passage = " ".join(f"word{i}" for i in range(200))
    made = [f"{passage} a b c", f"x y {passage}", f"z {passage} d", "nothing else " * 3]
    docs = documents(spark, made).selectExpr("doc_id as id", "text")
    rows = [r for r in compacted_chains(docs, word_units, 20).collect() if r.chain is not None]
    longest = {i: max((r for r in rows if r.id == i), key=lambda r: r["count"]) for i in range(3)}
    assert len({r.chain for r in longest.values()}) == 1 and longest[0].source and not longest[1].source
    assert all(r["count"] > 140 for r in longest.values()) and len(rows) <= 9
    assert longest[1].start == longest[0].start + 2 == longest[2].start + 1


def test_long_patterned_words_stay_apart(spark):
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    swapped = pattern.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"word{i}" for i in range(19))
    got = remove_repeated_passages(documents(spark, [f"{pattern} {rest}", f"{swapped} {rest}"]), window=20).collect()
    assert [r.n_removed for r in got] == [0, 0]


def test_repeated_rows_and_ids(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = documents(spark, [text, text, "other " + text]).withColumn("path", F.lit(1))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    for found in (remove_repeated_passages(docs), remove_repeated_strings(docs)):
        rows = found.collect()
        assert len(rows) == 9 and all(r.n_removed > 0 for r in rows if r.doc_id is not None)
    assert remove_repeated_passages(docs.limit(0)).count() == remove_repeated_strings(docs.limit(0)).count() == 0
