"""Finding where long windows of a text may repeat, without listing every window.

A text is a sequence of units, words or bytes, and a window is a fixed number
of neighbouring units.  Each window is anchored at its smallest short gram, by
hash.  Neighbouring windows with the same anchor form a path: an unbranched run
of windows, stored as one row.  Equal windows have equal anchors, so only paths
whose anchor turns up again can repeat anything; most text is settled by
counting anchors alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.stored import discard, stored
from orderlake.llm.text_slices import text_slices

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
#: Bytes of the longest words that are coded by sums of powers.
SHORT_WORD = 64
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(1 << max(20, (size - 1).bit_length()), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RunHashes:
    """Hashes of any run of units in constant time, from one pass over the units' codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power_table(BASE, len(codes))[: len(codes)], out=self.sums[1:])
        self.back = _power_table(pow(BASE, -1, 1 << 64), len(codes) + 1)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[begin]) * self.back[begin] + (end - begin).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` units."""
        n = max(0, len(self.sums) - size)
        return _mixed((self.sums[size:] - self.sums[:n]) * self.back[:n])


@dataclass
class Units:
    """Units of some texts in a row: their codes, and where each text's units begin; the last entry is the end."""

    codes: np.ndarray
    begins: np.ndarray


def byte_units(texts: list[bytes]) -> Units:
    codes = BYTE_CODES[np.frombuffer(b"".join(texts), np.uint8)]
    return Units(codes, np.cumsum([0, *map(len, texts)]))


def word_units(texts: list[bytes]) -> Units:
    """Words between ASCII white space, coded by their bytes.

    Sums of powers tell short words apart, but regular patterns in long ones can
    cancel out, so those are hashed one by one.
    """
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    change = np.flatnonzero(np.diff(IS_SPACE[raw].view(np.int8))) + 1
    begin, end = change[::2], change[1::2]
    offsets = np.cumsum([0, *[len(text) + 1 for text in texts]])
    codes = RunHashes(BYTE_CODES[raw]).of(begin, end)
    for i in np.flatnonzero(end - begin > SHORT_WORD).tolist():
        codes[i] = xxhash.xxh3_64_intdigest(raw[begin[i] : end[i]].tobytes())
    return Units(codes, np.searchsorted(begin, offsets))


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def window_paths(units: Units, window: int, gram: int) -> dict[str, np.ndarray]:
    """All windows as paths, each with these fields.

    ``text`` is the text's number, ``start`` its first window, ``count`` its number
    of windows, ``lead`` the anchor's offset, ``anchor`` and ``path`` are hashes, and
    ``next`` is the hash of the path that follows in the text, or 0 at its end.
    """
    hashes = RunHashes(units.codes)
    grams = hashes.every(gram)
    low = np.uint64(32)  # the same number of bits in every call, so that equal windows always agree on their anchor
    placed = ((grams >> low) << low) | np.arange(len(grams), dtype=np.uint64)  # of equal grams the first wins
    at = (_sliding_minimum(placed, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(units.begins) - 1), np.diff(units.begins))
    inside = text[: len(at)] == text[window - 1 :][: len(at)] if len(at) else np.zeros(0, bool)
    starts = np.flatnonzero(inside)
    at = at[starts]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(first, append=len(at))
    begin = starts[first]
    text = text[begin]
    path = hashes.of(begin, begin + count + window - 1).view(np.int64)
    follows = np.append(text[1:] == text[:-1], False)[: len(text)]
    return {
        "text": text, "start": begin - units.begins[text], "count": count, "lead": at[first] - begin,
        "anchor": grams[at[first]].view(np.int64), "path": path, "next": np.where(follows, np.roll(path, -1), 0),
    }


def anchored_paths(docs: DataFrame, units: Callable[[list[bytes]], Units], window: int, gram: int, fields: list[str]) -> DataFrame:
    """Paths of ``docs`` (id, text) whose anchor turns up more than once; all others can't repeat.

    Columns: anchor, id, part, ``fields`` and path.  ``part`` tells texts apart that share an id.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    names = [*fields, "anchor", "path"]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(window_paths(units(texts), window, gram)["anchor"])], ["anchor"])

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = window_paths(units(texts), window, gram)
            parts = np.array([zlib.crc32(x) for x in texts], np.int64)[found["text"]]
            columns = [rows.column("id").take(pa.array(found["text"])), pa.array(parts), *[pa.array(found[name]) for name in names]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", *names])

    shared = docs.mapInArrow(anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(shared.select("anchor"), "shared-anchors")
    schema = f"id {id_type}, part long, " + ", ".join(f"{name} long" for name in names)
    found = stored(docs.mapInArrow(paths, schema).join(shared, "anchor"), "anchored-paths")
    discard(shared)
    return found


def repeated_paths(docs: DataFrame, units: Callable[[list[bytes]], Units], window: int, gram: int) -> DataFrame:
    """Paths of ``docs`` (id, text) that repeat an earlier one, and paths to be looked at window by window.

    Columns: id, part, start, count, lead, ``paths`` (how many share the anchor) and
    ``open``.  All windows of a path that isn't open start earlier elsewhere.  An
    open path is the first of its kind, but another path has the same anchor.
    Paths that can't repeat are left out.
    """
    found = anchored_paths(docs, units, window, gram, ["start", "count", "lead"])
    place = F.struct("id", "part", "start")
    firsts = found.groupBy("anchor", "path").agg(F.min(place).alias("first"))
    branching = firsts.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1")
    firsts = firsts.join(branching, "anchor", "left")
    marked = found.join(firsts, ["anchor", "path"]).withColumn("open", place == F.col("first"))
    marked = marked.where("not open or paths is not null")
    repeated = stored(marked.select("id", "part", "start", "count", "lead", "paths", "open"), "repeated-paths")
    discard(found)
    return repeated


def with_paths(docs: DataFrame, paths: DataFrame) -> DataFrame:
    """Every row of ``docs`` (id, text) with its paths as a list of structs, empty if it has none."""
    fields = [c for c in paths.columns if c not in ("id", "part")]
    lists = paths.groupBy("id", "part").agg(F.collect_list(F.struct(*fields)).alias("paths"))
    keyed = docs.withColumn("part", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    same = keyed["id"].eqNullSafe(lists["id"]) & (keyed["part"] == lists["part"])
    return keyed.join(lists, same, "left").select(keyed["id"], keyed["part"], "text", "paths")


def covered(size: int, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``size`` units lie in any of the runs of windows."""
    marks = np.zeros(size + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + counts + window - 1, -1)
    return np.cumsum(marks[:-1]) > 0
