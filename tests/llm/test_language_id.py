import random

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm.language_id import LONGEST_RUN, LanguageModel, add_language, hashed_runs, learn_languages
from tests.llm.corpus import documents

# made-up languages that share letters and words
SYLLABLES = {"aa": ["ka", "lo", "mi", "the"], "bb": ["éto", "ska", "lom", "the"], "cc": ["мир", "лом", "ска", "the"]}


def made_up(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3]))) for _ in range(n))


def test_held_out_texts_are_told(spark):
    rng = random.Random(6)
    langs = [rng.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(300)]
    texts = [made_up(rng, lang, rng.choice([4, 9, 60])) for lang in langs]
    docs = documents(spark, texts).withColumn("lang", F.element_at(F.array(*map(F.lit, langs)), (F.col("doc_id") + 1).cast("int")))
    learned = F.col("doc_id") % 3 != 0
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 10 != 1, F.col("lang"))).withColumn("row", F.lit("clash"))
    model = learn_languages(docs, learn_from=learned)
    assert model.languages == ["aa", "bb", "cc"]
    got = add_language(docs, model).where(~learned).collect()
    assert len(got) == 100 and all(0 <= r.language.score <= 1 and r.row == "clash" for r in got)
    assert np.mean([r.language.lang == langs[r.doc_id] for r in got]) > 0.97


def test_counts_and_likelihoods_match_plain_ones(spark):
    texts = ["Ab, c!", "ab", "", "été\nÉTÉ 12 x", "b" * 3000]
    docs = documents(spark, [*texts, None]).withColumn("lang", F.when(F.col("doc_id") < 2, F.lit("aa")).otherwise(F.lit("bb")))
    model = learn_languages(docs, smoothing=1.0)
    alone = [hashed_runs([t.encode()])[0] for t in texts]
    together, sizes = hashed_runs([t.encode() for t in texts])
    assert (np.concatenate(alone, axis=1) == together).all() and sizes.tolist() == [a.shape[1] for a in alone]
    # "ab c ", where signs other than letters are one space: "Ab, c!" starts an n-gram of each length at 5 places
    assert alone[0].shape == (LONGEST_RUN, 5) and (alone[0][:, :2][:2, 0] == alone[1][:2, 0]).all()

    counts = np.ones((65536, 2))
    for lang, runs in zip([0, 0, 1, 1, 1], alone):
        np.add.at(counts[:, lang], runs.ravel(), 1)
    weights = np.log(counts / counts.sum(axis=0))
    assert np.allclose(model.weights, weights, atol=1e-5)
    plain = np.array([weights[runs.ravel()].sum(axis=0) for runs in alone])
    assert np.allclose(model.scores([t.encode() for t in texts]), plain, rtol=1e-5)


def test_texts_without_a_language(spark):
    docs = documents(spark, [None, "", "123 !?", "ab", "ab"])
    told = add_language(docs, learn_languages(docs)).select("language.*").collect()
    assert [tuple(r) for r in told] == [("und", 0.0)] * 3 + [("en", 1.0)] * 2
    nothing = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert nothing.languages == [] and {r.language.lang for r in add_language(docs, nothing).collect()} == {"und"}
    assert add_language(docs.limit(0), learn_languages(docs)).count() == 0


def test_many_languages_are_scored_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    model = LanguageModel([f"l{i}" for i in range(9)], rng.normal(size=(65536, 9)).astype(np.float32))
    texts = [b"some words", b"", b"more of them " * 20, b"x"]
    whole = model.scores(texts)
    monkeypatch.setattr("orderlake.llm.language_id.CHUNK", 40)
    assert np.allclose(model.scores(texts), whole)
