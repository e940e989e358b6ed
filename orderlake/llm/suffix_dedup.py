"""Removing repeated byte strings by sorting suffixes in range partitions.

Only suffixes that may repeat are sorted.  They travel as short stretches of
text that begin around a common gram; sampled splitters range-partition the
stretches by that leading gram, which keeps equal strings together.  Inside a
bucket all suffixes are sorted by multikey quicksort, eight bytes at a time:
strings that agree so far are split by their next eight bytes.  Strings that
agree to the end are repeats of the first among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orderlake.llm.buckets import whole_cells
from orderlake.llm.repeats import byte_units, covered, repeated_paths, with_paths
from orderlake.llm.stored import discard, stored
from orderlake.llm.text_slices import text_slices

GRAM_BYTES = 20
#: Grams that lead more stretches than this are settled string by string, as they would overfill a bucket.
MAX_STRETCHES = 20_000


def equal_strings(raw: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each string ``raw[start : start + size]`` the first of ``starts``' indices with an equal string.

    Multikey quicksort over whole arrays: each round sorts the strings that
    still agree with another by their next eight bytes.
    """
    first = np.arange(len(starts))
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    open_, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    offsets = [*range(0, size - 7, 8)] + ([size - 8] if size % 8 and size > 8 else [])
    for offset in offsets or [0]:
        key = np.zeros(len(open_), np.uint64)
        for k in range(min(8, size)):
            key = (key << np.uint64(8)) | padded[starts[open_] + offset + k]
        order = np.lexsort((key, group))  # stable, so earlier strings stay in front
        open_, group, key = open_[order], group[order], key[order]
        new = np.ones(len(open_), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1 if len(group) else new
        open_, group = open_[shared], group[shared]
    new = np.diff(group, prepend=0) != 0
    first[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))] if len(open_) else open_
    return first


def _stretches(batches: Iterator[pa.RecordBatch], window: int, gram: int, crowded: bool) -> Iterator[pa.RecordBatch]:
    """The paths of the texts as stretches with their leading gram; crowded ones as single strings."""
    for rows, texts in text_slices(batches):
        doc, start, lead, stretch = [], [], [], []
        for i, (text, paths) in enumerate(zip(texts, rows.column("paths").to_pylist())):
            for p in paths:
                begin, count = p["start"], p["count"]
                for k, n in ((begin + j, 1) for j in range(count)) if crowded else ((begin, count),):
                    doc.append(i)
                    start.append(k)
                    lead.append(text[begin + p["lead"] : begin + p["lead"] + gram])
                    stretch.append(text[k : k + n + window - 1])
        taken = pa.array(doc, pa.int64())
        columns = [rows.column("id").take(taken), rows.column("part").take(taken), pa.array(start, pa.int64()), pa.array(lead, pa.binary()), pa.array(stretch, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "part", "start", "lead", "stretch"])


def _repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Strings that equal an earlier one, as starts in their documents."""
    for table in whole_cells(batches, "lead"):
        leads = table["lead"].combine_chunks().dictionary_encode().indices.to_numpy()
        edges = np.flatnonzero(np.diff(leads, prepend=-1, append=-1))
        begin = 0
        while begin < len(edges) - 1:  # some thousand rows at a time, never parting a gram
            end = max(begin + 1, int(np.searchsorted(edges, edges[begin] + 5000, "right")) - 1)
            part = table.slice(edges[begin], edges[end] - edges[begin]).combine_chunks()
            begin = end
            texts = part["stretch"].to_pylist()
            raw = np.frombuffer(b"".join(texts), np.uint8)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            counts = sizes - window + 1
            row = np.repeat(np.arange(len(texts)), counts)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            same = equal_strings(raw, (np.cumsum(sizes) - sizes)[row] + inner, window)
            later = np.flatnonzero(same != np.arange(len(same)))
            # neighbouring starts of one stretch become one run
            new = np.ones(len(later), bool)
            new[1:] = (np.diff(later) != 1) | (np.diff(row[later]) != 0)
            runs = np.flatnonzero(new)
            taken, starts = pa.array(row[later[runs]]), part["start"].to_numpy()[row[later[runs]]] + inner[later[runs]]
            count = np.diff(runs, append=len(later))
            columns = [part[name].combine_chunks().take(taken) if isinstance(part[name], pa.ChunkedArray) else part[name].take(taken) for name in ("id", "part")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(starts), pa.array(count)], ["id", "part", "start", "count"])


def _cut(text: bytes, paths: list[dict], runs: list[dict], window: int) -> dict[str, int | bytes]:
    gone = covered(len(text), *np.array([(run["start"], run["count"]) for run in [*paths, *runs]]).T, window)
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    spans = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
    return {"n_removed": len(text) - len(kept), "n_spans": spans, "kept": kept}


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100) -> DataFrame:
    """Remove each byte inside a string of ``window`` bytes that also starts earlier.

    Texts are taken as UTF-8; earlier means in a document with a smaller id, or
    before it in the same one, and all strings are judged on the input.  Returns
    ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes, for every input row.  Null texts are empty and
    null ids come first.  Different texts with one id are ordered by checksum, and
    rows that repeat both id and text count as one document.  Other columns are
    ignored.
    """
    gram = min(GRAM_BYTES, window)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    paths = repeated_paths(rows, byte_units, window, gram)
    held = stored(with_paths(rows, paths), "texts-with-paths")
    discard(paths)

    schema = f"id {id_type}, part long, start long, lead binary, stretch binary"
    def with_open(crowded: bool) -> DataFrame:
        chosen = F.filter("paths", lambda p: p["open"] & ((p["paths"] > MAX_STRETCHES) == crowded))
        return held.withColumn("paths", chosen).where(F.size("paths") > 0)

    bucketed = with_open(False).mapInArrow(lambda batches: _stretches(batches, window, gram, crowded=False), schema)
    bucketed = stored(bucketed, "stretches").repartitionByRange("lead").sortWithinPartitions("lead", "id", "part", "start")
    run_schema = f"id {id_type}, part long, start long, count long"
    runs = bucketed.mapInArrow(lambda batches: _repeats(batches, window), run_schema)

    single = stored(with_open(True).mapInArrow(lambda batches: _stretches(batches, window, gram, crowded=True), schema), "single-strings")
    place = F.struct("id", "part", "start")
    firsts = single.groupBy("stretch").agg(F.min(place).alias("first"))
    later = single.join(firsts, "stretch").where(place != F.col("first"))
    runs = runs.union(later.select("id", "part", "start", F.lit(1).cast("long").alias("count")))

    lists = runs.groupBy("id", "part").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    same = held["id"].eqNullSafe(lists["id"]) & (held["part"] == lists["part"])
    none = F.array().cast("array<struct<start:long,count:long>>")
    settled = F.transform(F.filter("paths", lambda p: ~p["open"]), lambda p: F.struct(p["start"], p["count"]))
    full = held.join(lists, same, "left").select(
        held["id"], F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.coalesce(settled, none).alias("paths"), F.coalesce("runs", none).alias("runs"),
    )

    @arrow_udf("struct<n_removed:long,n_spans:long,kept:binary>")
    def cut(text: pa.Array, paths: pa.Array, runs: pa.Array) -> pa.Array:
        rows = zip(text, paths.to_pylist(), runs.to_pylist())
        kind = pa.struct({"n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})
        return pa.array([_cut(t.as_py(), p, r, window) if p or r else None for t, p, r in rows], kind)

    # texts that stay whole are not handed to Python
    repeats = (F.size("paths") > 0) | (F.size("runs") > 0)
    done = full.withColumn("cut", cut(F.when(repeats, F.col("text")), "paths", "runs"))
    return done.select(
        F.col("id").alias(id_col),
        F.octet_length("text").cast("long").alias("n_bytes"),
        *[F.coalesce(F.col("cut")[n], F.lit(0)).cast("long").alias(n) for n in ("n_removed", "n_spans")],
        F.coalesce(F.col("cut")["kept"], "text").alias("kept"),
    )
