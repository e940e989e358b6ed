"""Telling the language of a text by naive Bayes over hashed character n-grams.

Only letters count, in lower case; whatever lies between two words is one
space.  Runs of one to four characters are hashed into a fixed number of
features.  Each language has a probability for each feature, learned by
counting all labelled texts, and a text belongs to the language that makes its
n-grams most likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text_slices import add_from_text, text_slices

FEATURE_BITS = 16
LONGEST_RUN = 4
#: Stands for a text whose language can't be told.
UNDETERMINED = "und"
#: Features of a language that travel in one row.
PIECE = 1 << 12
CHUNK = 1 << 17


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def hashed_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all n-grams of the texts, a row for each length, and how many characters start one in each text.

    N-grams at the end of a text run into spaces, never into the next text.
    """
    end = "\n" * (LONGEST_RUN - 1)
    codes = np.frombuffer("".join([text.decode().lower().replace("\n", " ") + end for text in texts]).encode("utf-32-le"), np.uint32)
    letter, ends = _is_letter()[codes], codes == 10
    kept = letter | ends
    kept[1:] |= letter[:-1]  # a word, and one sign behind it
    ends = ends[kept]
    signs = np.where(letter, codes, 32)[kept].astype(np.uint64)
    size = max(0, len(signs) - len(end))
    runs = np.empty((LONGEST_RUN, size), np.int64)
    value = np.zeros(size, np.uint64)
    for k in range(LONGEST_RUN):
        value = (value + signs[k : k + size] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        runs[k] = value >> np.uint64(64 - FEATURE_BITS)
    inside = np.flatnonzero(~ends)
    text = np.cumsum(ends)[inside] // len(end)
    return runs[:, inside], np.bincount(text, minlength=len(texts))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and a row of log-probabilities for each feature with a column for each language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The log-likelihood of every text in each language."""
        runs, sizes = hashed_runs(texts)
        total = np.zeros((len(texts), len(self.languages)))
        text = np.repeat(np.arange(len(texts)), sizes)
        step = max(1, CHUNK // len(self.languages))
        for k in range(0, len(text), step):  # bounds the memory for long texts and many languages
            part = self.weights.take(runs[0, k : k + step], axis=0)
            for longer in runs[1:, k : k + step]:
                part += self.weights.take(longer, axis=0)
            begins = np.flatnonzero(np.diff(text[k : k + step], prepend=-1))
            total[text[k + begins]] += np.add.reduceat(part, begins, axis=0, dtype=float)
        return total

    def predict(self, texts: list[bytes]) -> pa.Array:
        """For each text the likeliest language, the first of equals, and its probability."""
        scores = self.scores(texts)
        best = scores.argmax(axis=1)
        chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(self.languages, pa.string()).take(pa.array(best)), pa.array(chance)], ["lang", "score"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each feature occurs in each language, in pieces."""
    counts: dict[str, np.ndarray] = {}
    for rows, texts in text_slices(batches):
        runs, sizes = hashed_runs(texts)
        ends = np.cumsum(sizes)
        for language, begin, end in zip(rows.column("lang").to_pylist(), ends - sizes, ends):
            own = counts.setdefault(language, np.zeros(1 << FEATURE_BITS, np.int64))
            if end - begin > 1000:
                own += np.bincount(runs[:, begin:end].ravel(), minlength=len(own))
            else:
                np.add.at(own, runs[:, begin:end].ravel(), 1)
    for language, own in counts.items():
        pieces = own.reshape(-1, PIECE)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(pieces)), pa.array(range(len(pieces)), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())],
            ["lang", "piece", "counts"],
        )


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for language, piece, counts in zip(*(column.to_pylist() for column in batch.columns)):
            known = totals.setdefault((language, piece), np.zeros(PIECE, np.int64))
            known += np.frombuffer(counts, np.int64)
    for (language, piece), counts in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([piece], pa.int32()), pa.array([counts.tobytes()], pa.binary())], batch.schema.names)


def learn_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", learn_from: Column | None = None, smoothing: float = 0.5
) -> LanguageModel:
    """Count the n-grams of all texts that have a language and meet ``learn_from``.

    All languages count as equally common beforehand.  The model grows with the
    number of languages, not with the texts.  Null and empty texts teach nothing.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.coalesce(F.col(text_col), F.lit("")).rlike(r"\p{L}"))
    if learn_from is not None:
        known = known.where(learn_from)
    rows = known.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    schema = "lang string, piece int, counts binary"
    totals = rows.mapInArrow(_counted, schema).repartition("lang", "piece").mapInArrow(_added, schema).collect()
    languages = sorted({r["lang"] for r in totals})
    counts = np.full((1 << FEATURE_BITS, len(languages)), smoothing)
    for r in totals:
        counts[r["piece"] * PIECE : (r["piece"] + 1) * PIECE, languages.index(r["lang"])] += np.frombuffer(r["counts"], np.int64)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def add_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """Add ``out_col``, a struct of the likeliest ``lang`` and its ``score`` from 0 to 1.

    Null texts and those without a letter are ``und`` with score 0, and so is
    everything if no language was learned.  Only the text enters.  All rows are
    kept, and a column already called ``out_col`` is replaced.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn(out_col, unknown)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predictor() -> Callable[[list[bytes]], pa.Array]:
        return sent.value.predict

    told = add_from_text(docs, text_col, out_col, "struct<lang:string, score:double>", predictor)
    source = F.col(text_col) if text_col != out_col else F.lit("")
    return told.withColumn(out_col, F.when(F.coalesce(source.rlike(r"\p{L}"), F.lit(False)), F.col(out_col)).otherwise(unknown))
