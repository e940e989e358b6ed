import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm import spelling_variants as module
from orderlake.llm.spelling_variants import spelling_variants
from tests.llm.corpus import documents


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_all_pairs(counts, times):
    out = {}
    for word, n in counts.items():
        near = [other for other in counts if one_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        out[word] = (n, len(near), best if near and counts[best] >= times * n else None)
    return out


@pytest.mark.parametrize("block_rows", [8192, 3])
def test_variants_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "MAX_COUNTED", 50)
    rng = random.Random(3)
    # made-up words, many of them with letters changed
    words = ["aaaa", "aaaaa", "aaaaaa", "aaaab", "baaaa", "ananas", "anannas", "straße", "strasse", "Étage", "étage", "x" * 700, "x" * 701]
    words += ["".join(rng.choices("abcdé", k=rng.choice([4, 5, 6, 9, 14]))) for _ in range(60)]
    for word in words[:]:
        for _ in range(4):
            at = rng.randrange(len(word))
            words.append(word[:at] + rng.choice(["", "a", "b", word[at] + "c"]) + word[at + 1 :])
    texts = [" ".join(rng.choices(words, [1 / (1 + i % 40) ** 2 for i in range(len(words))], k=60)) for _ in range(80)]
    texts = [*texts, None, "", "1 2 3", "ABRIDGED, abridged; abriged", "zzzzxx " * 20 + "zzzzxy " * 6 + "zzzzyy " * 2]
    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts if t for w in t.translate(capitals).replace(",", " ").replace(";", " ").split() if not w.isdigit())
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 4}
    expected = by_all_pairs(counts, times=3)

    docs = documents(spark, texts).withColumn("word", F.lit("clash")).repartition(3)
    got = spelling_variants(docs, min_letters=4, times=3).collect()
    assert len(got) == len(expected) and {r.word: (r.n, r.n_near, r.form) for r in got} == expected
    forms = {r.word: r.form for r in got if r.form}
    assert len(forms) > 20 and any(form in forms for form in forms.values())
    for r in got:
        root = r.word
        while root in forms:
            root = forms[root]
        assert r.root == root and r.form_n == counts.get(r.form)


def test_no_words(spark):
    assert spelling_variants(documents(spark, [None, "", "short words"])).count() == 0
    assert spelling_variants(documents(spark, ["x"]).limit(0)).count() == 0
