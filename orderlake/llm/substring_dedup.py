"""Removing repeated passages by compacting the de Bruijn graph of the corpus.

Windows of words are the edges of the graph.  They enter it as short paths, runs
of neighbouring windows around one gram.  A join of every path with the one that
always follows it shows where the graph doesn't branch; there, paths compact into
chains.  A chain keeps the source coordinate of its first occurrence, and all its
occurrences are compared with the words at that source, so no hash decides alone
what is removed.  Where paths branch, at the ends of shared passages, they are
taken apart into single windows, which are settled one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.repeats import Units, anchored_paths, covered, with_paths, word_units
from orderlake.llm.stored import discard, stored
from orderlake.llm.text_slices import text_slices

GRAM_WORDS = 6


def compacted_chains(docs: DataFrame, units: Callable[[list[bytes]], Units], window: int) -> DataFrame:
    """Occurrences of the unbranched chains of ``docs`` (id, text), as far as they may repeat.

    Columns: id, part, start and count of the windows; ``chain``, equal for all
    occurrences of one chain and null if there is only one; ``source``, whether this
    is the first; ``open``, the runs of windows inside that another path may hold too.
    """
    found = anchored_paths(docs, units, window, min(GRAM_WORDS, window), ["start", "count", "next"])
    place = F.struct("id", "part", "start")
    paths = found.groupBy("anchor", "path").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), F.min("next").alias("next"), F.max("next").alias("last_next")
    )
    paths = stored(paths, "graph-paths")
    # a path continues a chain if another one is always followed by it, and occurs just as often
    steady = paths.where("n > 1 and next = last_next and next <> 0")
    steady = steady.select(F.col("next").alias("path"), "n", F.lit(True).alias("continues")).distinct()
    shared = paths.groupBy("anchor").agg((F.count("*") > 1).alias("branches"))
    graph = paths.drop("next", "last_next").join(steady, ["path", "n"], "left").join(shared, "anchor")

    marked = found.drop("next").join(graph, ["anchor", "path"]).withColumn("source", place == F.col("first"))
    marked = stored(
        marked.select(
            "id", "part", "start", "count", "source", F.when(F.col("n") > 1, F.col("path")).alias("path"),
            F.col("continues").isNull().cast("int").alias("begins"), (F.col("source") & F.col("branches")).alias("open"),
        ),
        "graph-occurrences",
    )
    discard(found)
    discard(paths)

    in_text = Window.partitionBy("id", "part").orderBy("start")
    run = F.struct("start", "count")
    chains = marked.withColumn("run", F.sum("begins").over(in_text)).groupBy("id", "part", "run").agg(
        F.min("start").alias("begin"),
        (F.max(F.col("start") + F.col("count")) - F.min("start")).alias("count"),
        F.min_by("path", "start").alias("chain"),
        F.bool_and("source").alias("source"),
        F.collect_set(F.when(F.col("open"), run)).alias("open"),
    )
    chains = stored(chains.drop("run").withColumnRenamed("begin", "start"), "graph-chains")
    discard(marked)
    return chains


def _digests(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """128-bit digests of the words of every chain, and of every window of the open runs, which have no chain."""
    for rows, texts in text_slices(batches):
        doc, start, chain, digest = [], [], [], []
        for i, (text, chains) in enumerate(zip(texts, rows.column("paths").to_pylist())):
            words = text.split()
            for c in chains:
                places = [k for run in c["open"] for k in range(run["start"], run["start"] + run["count"])]
                sizes = [window] * len(places)
                if c["chain"] is not None:
                    places.append(c["start"])
                    sizes.append(c["count"] + window - 1)
                    chain += [None] * (len(places) - 1) + [c["chain"]]
                else:
                    chain += [None] * len(places)
                digest += [xxhash.xxh3_128_digest(b" ".join(words[k : k + n])) for k, n in zip(places, sizes)]
                start += places
                doc += [i] * len(places)
        taken = pa.array(doc, pa.int64())
        high, low = np.frombuffer(b"".join(digest), np.int64).reshape(-1, 2).T
        columns = [rows.column("id").take(taken), rows.column("part").take(taken), pa.array(start, pa.int64()), pa.array(chain, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(high.copy()), pa.array(low.copy())], ["id", "part", "start", "chain", "high", "low"])


def _with_digests(docs: DataFrame, chains: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """The texts with their chains, and the digests of what the chains ask to compare."""
    held = stored(with_paths(docs, chains), "texts-with-chains")
    schema = f"id {docs.schema['id'].dataType.simpleString()}, part long, start long, chain long, high long, low long"
    digests = held.where("paths is not null").mapInArrow(lambda batches: _digests(batches, window), schema)
    return held, stored(digests, "chain-digests")


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        size, removed, kept = [], [], []
        for text, chains, single in zip(texts, rows.column("paths").to_pylist(), rows.column("starts").to_pylist()):
            words = text.split()
            runs = [(c["start"], c["count"]) for c in chains or () if not c["source"]] + [(s, 1) for s in single or ()]
            if runs:
                gone = covered(len(words), *np.array(runs).T, window)
                left = [word for word, out in zip(words, gone.tolist()) if not out]
            else:
                left = words
            size.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        columns = [rows.column("id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    units: Callable[[list[bytes]], Units] = word_units,
) -> DataFrame:
    """Remove each word inside a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same one;
    all passages are judged on the input.  Returns ``id_col``, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by single spaces, for
    every input row.  Words end at ASCII white space; null texts have none.  Null
    ids come first.  Different texts with one id are ordered by checksum, and rows
    that repeat both id and text count as one document.  Other columns are ignored.

    ``units`` gives each word its code in the graph.  If different words share a
    code, that costs time but changes no result: chains whose words differ from
    their source are taken apart into windows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    chains = compacted_chains(rows, units, window)
    held, digests = _with_digests(rows, chains, window)

    seen = [f(c).alias(f"{f.__name__}_{c}") for c in ("high", "low") for f in (F.min, F.max)]
    compared = digests.where("chain is not null").groupBy("chain").agg(*seen)
    unequal = stored(compared.where("min_high <> max_high or min_low <> max_low").select("chain", F.lit(True).alias("unequal")), "unequal-chains")
    if not unequal.isEmpty():
        discard(held)
        discard(digests)
        whole = F.array(F.struct("start", "count"))
        opened = chains.join(unequal, "chain", "left").select(
            "id", "part", "start", "count",
            F.when(F.col("unequal").isNull(), F.col("chain")).alias("chain"),
            (F.col("source") | F.col("unequal").isNotNull()).alias("source"),
            F.when(F.col("unequal"), whole).otherwise(F.col("open")).alias("open"),
        )
        held, digests = _with_digests(rows, opened, window)
    discard(chains)

    edges = digests.where("chain is null")
    place = F.struct("id", "part", "start")
    firsts = edges.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = edges.join(firsts, ["high", "low"]).where(place != F.col("first"))
    starts = later.groupBy("id", "part").agg(F.collect_set("start").alias("starts"))
    same = held["id"].eqNullSafe(starts["id"]) & (held["part"] == starts["part"])
    full = held.join(starts, same, "left").select(held["id"], "text", "paths", "starts")
    out = full.mapInArrow(lambda batches: _cut(batches, window), f"id {id_type}, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", id_col)
