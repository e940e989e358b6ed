import random
import re

from pyspark.sql import functions as F

from orderlake.llm.decontaminate import contaminated_words
from tests.llm.corpus import documents, sentence


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(texts, items, window=10):
    """Hit word positions and items of every text, comparing every window with every run of words."""
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            theirs = words(item_text)
            size = min(window, len(theirs))
            wanted = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in wanted:
                    hit |= set(range(i + 1, i + size + 1))
                    found.add(str(item))
        out.append((len(own), sorted(hit), sorted(found)))
    return out


def test_hits_match_a_full_comparison(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.choice([10, 11, 14, 40]))) for i in range(30)]
    items += [(30, "zz, top!"), (31, "solo"), (32, ""), (33, None), (34, items[0][1]), (35, "one two three four five six"), (9, items[3][1])]
    texts = [None, "", "...", "Solo", "zz top", "ZZ-TOP zz.top", "one two three four five six seven", "one two three four five"]
    for _ in range(60):
        item = words(rng.choice(items[:30])[1])
        begin = rng.randrange(max(1, len(item) - 9))
        part = item[begin : begin + rng.choice([5, 9, 10, 12, 40])]
        shared = ";  ".join(part)
        shared = shared.upper() if rng.random() < 0.2 else shared.replace("k", "K")
        texts.append(sentence(rng, rng.choice([0, 3, 50])) + ", " + shared + "\n" + sentence(rng, 20))
    texts += [texts[9]] * 3
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in contaminated_words(documents(spark, texts), benchmark).collect()}
    expected = dict(enumerate(plain_hits(texts, items)))
    assert sum(bool(hit) for _, hit, _ in expected.values()) > 15
    # upper-casing is undone for ASCII letters only, so accented words differ
    assert got == expected


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([(None, "a b c"), (1, None)], "item_id long, text string")
    docs = documents(spark, ["x a b c", None]).withColumn("hit_words", F.lit(1)).withColumn("words", F.lit(2))
    rows = contaminated_words(docs.union(docs), benchmark).collect()
    assert len(rows) == 4 and {(r.n_words, tuple(r.hit_words), tuple(r.hit_items), r.words) for r in rows} == {(4, (2, 3, 4), (), 2), (0, (), (), 2)}
    assert contaminated_words(docs, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0
    assert contaminated_words(docs.limit(0), benchmark).count() == 0
