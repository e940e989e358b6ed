"""Small made-up corpora that the tests of this folder share."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [f"{a}{b}" for a in ("ka", "lo", "Mi", "re", "sù", "tan", "ve", "zo") for b in ("n", "ra", "st", "x", "é", "um")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """A documents table with one row for each text."""
    rows = [(first_id + i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def grouped(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    """The smallest id reachable from each id, by plain union."""
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
