"""Scoring document quality from preferences between labelled documents.

Every pair of a good and a poor document says which of the two is preferred.
A Bradley-Terry model turns such pairs into one score for each document: the
chance that one is preferred is the logistic function of the score difference,
and scores are linear in features of the text.  A quantile of the labelled
scores becomes the threshold between the two classes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text_slices import add_from_text
from orderlake.session import cut_lineage

#: Scores at the threshold; documents from here on are predicted to be good.
GOOD_FROM = 0.3
#: Cells of like scores for each unit near zero; further out they are wider.
CELLS = 10
BYTE = np.arange(256)
UPPER = (BYTE >= 65) & (BYTE <= 90)
LETTER = UPPER | (BYTE >= 97) & (BYTE <= 122) | (BYTE >= 128)
DIGIT = (BYTE >= 48) & (BYTE <= 57)
SPACE = (BYTE >= 9) & (BYTE <= 13) | (BYTE == 32)
MARK = np.isin(BYTE, list(b".,;:'\"()-"))


def text_features(raw: bytes) -> list[float]:
    """Shares of signs, word repetition and lengths of a whole UTF-8 text; zeros for a text without words."""
    words = raw.split()
    if not words:
        return [0.0] * 12
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = len(raw), len(words)
    signs = counts[~(LETTER | DIGIT | SPACE)].sum()
    odd = counts[~(LETTER | DIGIT | SPACE | MARK)].sum()
    lines = raw.split(b"\n")
    return [
        1.0,
        counts[UPPER].sum() / size,
        counts[DIGIT].sum() / size,
        float(signs / n),
        float(odd / n),
        min(1.0, float(odd / n)),
        len(set(words)) / n,
        len(set(words)) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        size / n / 10,
        np.log1p(n) / 10,
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Linear preference scores; ``threshold`` divides predicted good from poor documents."""

    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    threshold: float

    def preference(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.scale) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that reach :data:`GOOD_FROM` at the threshold."""
        shifted = self.preference(features) - self.threshold + np.log(GOOD_FROM / (1 - GOOD_FROM))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def _scores(weights: np.ndarray) -> Column:
    products = F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda a, b: a + b)


def _sums(rows: DataFrame, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For good rows and for poor ones: row count, feature sums and sums of feature products in each cell of like scores."""
    products = F.flatten(F.transform("features", lambda a: F.transform("features", lambda b: a * b)))
    sums = Summarizer.sum(array_to_vector(F.concat(F.array(F.lit(1.0)), "features", products)))
    cells = rows.groupBy("good", F.round(CELLS * F.asinh(_scores(weights))).alias("cell")).agg(sums.alias("sums")).collect()
    width = len(weights)
    parts = [np.array([cell.sums.toArray() for cell in cells if cell.good == good]) for good in (True, False)]
    return [(x[:, 0], x[:, 1 : width + 1], x[:, width + 1 :].reshape(-1, width, width)) for x in parts]


def _middle_after(scores: DataFrame, rank: int) -> float:
    """The middle between the score at ``rank``, counted from 1, and the next higher one."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    for _ in range(3):  # narrows the range to a thousandth each time
        step = (high - low) / 1000 or 1.0
        inside = F.least(F.greatest(F.ceil((F.col("score") - low) / step), F.lit(0)), F.lit(1001))
        counts = np.zeros(1002, np.int64)
        for cell, count in scores.groupBy(inside).count().collect():
            counts[cell] = count
        cell = int(np.searchsorted(np.cumsum(counts), rank))
        low, high = low + (cell - 1) * step, low + cell * step
    up_to = F.col("score") <= high
    below, above = scores.agg(F.max(F.when(up_to, F.col("score"))), F.min(F.when(~up_to, F.col("score")))).first()
    return float(below if above is None else (below + above) / 2)


def fit_preferences(rows: DataFrame, ridge: float = 1e-3, steps: int = 20) -> QualityModel:
    """Fit weights by Newton steps on the mean logistic loss of all pairs of a good and a poor row.

    ``rows`` has ``features`` and ``good``.  The loss depends on score differences
    only, so the pairs are summed up between cells of rows with like scores, to
    first order within a cell: each step is one pass over the rows, and the
    cells are few whatever their number.  Without rows of both labels there are no
    preferences, and everything counts as good.
    """
    width = len(text_features(b""))
    counts = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(width), np.zeros(width), np.ones(width), -1.0)
    spread = Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("spread")
    spread = rows.select(spread).first()["spread"]
    centre, scale = spread["mean"].toArray(), spread["std"].toArray() + 1e-9
    scaled = F.array(*[(F.col("features")[i] - float(c)) / float(d) for i, (c, d) in enumerate(zip(centre, scale))])
    rows = rows.select("good", scaled.alias("features"))
    weights = np.zeros(width)
    for _ in range(steps):
        (n, x, xx), (m, y, yy) = _sums(rows, weights)
        s, t = x @ weights / n, y @ weights / m
        chance = 1 / (1 + np.exp(-np.clip(s[:, None] - t, -30, 30)))
        miss, bend = 1 - chance, chance * (1 - chance)
        # how features vary with the score inside a cell
        inner_x, inner_y = xx @ weights - s[:, None] * x, yy @ weights - t[:, None] * y
        slope = (n @ miss) @ y - (miss @ m) @ x + (bend @ m) @ inner_x + (n @ bend) @ inner_y
        across = x.T @ bend @ y
        curve = np.tensordot(bend @ m, xx, 1) + np.tensordot(n @ bend, yy, 1) - across - across.T
        pairs = n.sum() * m.sum()
        step = np.linalg.solve(curve / pairs + ridge * np.eye(width), slope / pairs + ridge * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-3:
            break
    return QualityModel(weights, centre, scale, _middle_after(rows.select(_scores(weights).alias("score")), counts[False]))


def _features() -> Callable[[list[bytes]], pa.Array]:
    return lambda texts: pa.array([text_features(text) for text in texts], pa.list_(pa.float64()))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    learn_from: Column | None = None,
) -> QualityModel:
    """Fit a model on all labelled documents whose ids meet ``learn_from``.

    Labels that are null or have no document are ignored.
    """
    known = labels.select(id_col, F.col(label_col).alias("label")).dropna().distinct()
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    if learn_from is not None:
        known, texts = known.where(learn_from), texts.where(learn_from)
    # features are far smaller than texts, so they come before the join; labels can be too many to broadcast
    featured = add_from_text(texts, "text", "features", "array<double>", _features).select(id_col, "features")
    rows = featured.join(known.hint("merge"), id_col).select("features", (F.col("label") >= 1).alias("good"))
    return fit_preferences(cut_lineage(rows))


def add_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add the score of every document; null texts count as empty.

    Only the text enters the score.  All rows are kept, and a column already
    called ``score_col`` is replaced.
    """

    def scorer() -> Callable[[list[bytes]], pa.Array]:
        return lambda texts: pa.array(model.score(np.array([text_features(text) for text in texts], float)))

    return add_from_text(docs, text_col, score_col, "double", scorer)
