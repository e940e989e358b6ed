"""Grouping spelling variants: words one letter apart, found through variable-length grams.

A gram is a run of letters that was extended for as long as it was frequent, so
every gram tells about equally much.  Words are decomposed into grams from the
left and again from the right.  Where a gram ends depends on its own letters
only, so a single edit leaves all grams before it, counted from the left, and
all grams behind it, counted from the right, as they were.  The bounds of the
grams that an edit can touch are therefore known for each place of a word, and
two words one edit apart always agree in all other grams.  Spark brings words
together that agree so; the few letters between are compared in numpy.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.buckets import block_pairs, whole_cells
from orderlake.llm.stored import stored
from orderlake.llm.text_slices import text_slices
from orderlake.session import cut_lineage

LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Runs of Latin letters; each is one byte in Latin-1.
WORD = re.compile("[a-zÀ-ÿ]+")
#: A longer gram could leave more than seven letters to compare, which no longer fit one number.
LONGEST_GRAM = 4
#: Grams above this share of all letters are extended.
FREQUENT = 1 / 500
BLOCK_ROWS = 8192
MAX_COUNTED = 200_000
MASK = (1 << 64) - 1
LETTERS = np.uint64((1 << 56) - 1)


def _counted(batches: Iterator[pa.RecordBatch], min_letters: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def taken() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for _, texts in text_slices(batches):
        found = WORD.findall(b"\n".join(texts).translate(LOWER_CASE).decode())
        counts.update(word for word in found if len(word) >= min_letters)
        if len(counts) > MAX_COUNTED:
            yield taken()
    yield taken()


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 7) -> DataFrame:
    """How often each word of at least ``min_letters`` letters occurs in all texts: ``word`` and ``n``.

    Words are maximal runs of A to Z and U+00C0 to U+00FF, of which only A to Z are lower-cased.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda batches: _counted(batches, min_letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """Runs of one to three letters that make up more than :data:`FREQUENT` of all letters of ``word``.

    There are at most ``3 / FREQUENT`` of them, however many words there are.
    """
    grams = [
        F.transform(F.sequence(F.lit(1), F.length("word") - size + 1), lambda at, size=size: F.substring("word", at, F.lit(size)))
        for size in range(1, LONGEST_GRAM)
    ]
    long_enough = words.where(F.length("word") >= LONGEST_GRAM)
    letters = long_enough.agg(F.sum(F.length("word"))).first()[0] or 0
    counted = long_enough.select(F.explode(F.concat(*grams)).alias("gram")).groupBy("gram").count()
    return frozenset(r["gram"] for r in counted.where(F.col("count") > FREQUENT * letters).collect())


def _gram_ends(word: str, frequent: frozenset[str]) -> list[int]:
    """Where the grams of ``word`` end, from the left; letters that don't fill a gram are left over."""
    ends, begin, end = [0], 0, 1
    while end <= len(word):
        if end - begin < LONGEST_GRAM and word[begin:end] in frequent:
            end += 1
        else:
            ends.append(end)
            begin, end = end, end + 1
    return ends


def _chained(raw: bytes, ends: list[int]) -> list[int]:
    """A hash of the letters up to each end, in time linear in the word."""
    hashes = [0]
    for begin, end in zip(ends, ends[1:]):
        hashes.append(xxhash.xxh64_intdigest(raw[begin:end], hashes[-1]))
    return hashes


def surroundings(word: str, frequent: frozenset[str], mirrored: frozenset[str]) -> Iterator[tuple[int, int, int]]:
    """What an edit leaves of ``word``: a hash of the grams it can't touch, the letters between, and places.

    There is one row for each set of grams that some edit can touch.  The letters
    between, at most seven, are the low bytes of a number with their count in the
    highest byte.  Bit ``i`` of the places says that an exchange of letter ``i``
    between belongs to this row, bit ``8 + i`` says so for leaving it out.  Of
    equal neighbours only the last is left out.
    """
    raw = word.encode("latin-1")
    size = len(raw)
    ahead = _gram_ends(word, frequent)
    behind = _gram_ends(word[::-1], mirrored)
    left, right = _chained(raw, ahead), _chained(raw[::-1], behind)[::-1]
    behind = [size - end for end in reversed(behind)]
    rows: dict[tuple[int, int], int] = {}
    a = b = 0
    for i in range(size + 1):
        if a + 1 < len(ahead) and ahead[a + 1] <= i:
            a += 1
        if behind[b] < i:
            b += 1
        rows.setdefault((a, b), 0)  # a letter may be missing here
        if i < size:
            touched = a, b + (behind[b] == i)
            last = i + 1 == size or raw[i + 1] != raw[i]
            rows[touched] = rows.get(touched, 0) | (257 if last else 1) << (i - ahead[a])
    for (a, b), places in rows.items():
        between = raw[ahead[a] : behind[b]]
        yield (left[a] * 0x9E3779B97F4A7C15 + right[b]) & MASK, int.from_bytes(between, "little") | len(between) << 56, places


def _surrounded(batches: Iterator[pa.RecordBatch], frequent: frozenset[str]) -> Iterator[pa.RecordBatch]:
    mirrored = frozenset(gram[::-1] for gram in frequent)
    for batch in batches:
        for k in range(0, batch.num_rows, 5000):
            part = batch.slice(k, 5000)
            found = [(i, *row) for i, word in enumerate(part.column("word").to_pylist()) for row in surroundings(word, frequent, mirrored)]
            row, bucket, between, places = (np.array(x, kind) for x, kind in zip(zip(*found), (np.int64, np.uint64, np.uint64, np.int32)))
            columns = [pa.array(bucket.view(np.int64)), *(part.column(c).take(pa.array(row)) for c in ("id", "n")), pa.array(between.view(np.int64)), pa.array(places)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "id", "n", "between", "places"])


def _exchanged(cell: np.ndarray, between: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a cell that differ in exactly one letter."""
    for i in range(7):
        rows = np.flatnonzero(places >> i & 1)
        rest = between[rows] & ~np.uint64(255 << 8 * i)
        order = np.lexsort((rest, cell[rows]))
        rows, rest = rows[order], rest[order]
        first = np.arange(len(rows))
        step = 1
        while len(first := first[first + step < len(rows)]):
            first = first[(rest[first] == rest[first + step]) & (cell[rows[first]] == cell[rows[first + step]])]
            yield rows[first], rows[first + step]
            step += 1


def _left_out(cell: np.ndarray, between: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of a cell of which the second lacks one letter of the first."""
    rows, shorter = [], []
    for i in range(7):
        on = np.flatnonzero(places >> (8 + i) & 1)
        letters, low = between[on] & LETTERS, np.uint64((1 << 8 * i) - 1)
        rows.append(on)
        shorter.append((letters & low) | ((letters >> np.uint64(8)) & ~low) | ((between[on] >> np.uint64(56)) - np.uint64(1)) << np.uint64(56))
    row = np.concatenate([np.arange(len(cell)), *rows])
    value, cells = np.concatenate([between, *shorter]), cell[row]
    whole = np.arange(len(row)) < len(cell)
    order = np.lexsort((~whole, value, cells))
    row, value, cells, whole = row[order], value[order], cells[order], whole[order]
    new = np.ones(len(row), bool)
    new[1:] = (value[1:] != value[:-1]) | (cells[1:] != cells[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
    found = np.flatnonzero(~whole & whole[first])
    return row[found], row[first[found]]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a cell with near words there: how many, and the most frequent one."""
    for table in whole_cells(batches):
        cell, side, ids, n = (table[c].to_numpy() for c in ("cell", "side", "id", "n"))
        between, places = table["between"].to_numpy().view(np.uint64), table["places"].to_numpy()
        left, right = map(np.concatenate, zip(*_exchanged(cell, between, places), _left_out(cell, between, places)))
        begins = np.flatnonzero(np.diff(cell, prepend=cell[0] ^ 1))
        one_block = np.minimum.reduceat(side, begins) == np.maximum.reduceat(side, begins)
        counted = (side[left] != side[right]) | one_block[np.searchsorted(begins, left, "right") - 1]
        left, right = np.concatenate([left[counted], right[counted]]), np.concatenate([right[counted], left[counted]])
        order = np.lexsort((ids[right], -n[right], left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.diff(left, prepend=-1))
        columns = [ids[left[first]], np.diff(first, append=len(left)), n[right[first]], ids[right[first]]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "near", "form_n", "form_id"])


def _last_forms(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms, as ``id`` and ``root_id``.

    Chains only lead to more frequent words, so they end; each round halves what is left of them.
    """
    ends = cut_lineage(forms.select("id", F.col("form_id").alias("root_id")))
    while True:
        onward = ends.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        moved = ends.join(onward, "root_id", "left")
        if moved.where("next_id is not null").isEmpty():
            return ends
        ends = cut_lineage(moved.select("id", F.coalesce("next_id", "root_id").alias("root_id")))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every word of the texts with the more frequent word that it seems to be a variant of.

    Words are those of :func:`word_counts` that occur ``min_count`` times.  Two
    are near if one letter was added, left out or exchanged.  Returns ``word``,
    ``n``, ``n_near`` (how many words are near), ``form`` (its most frequent near
    word, the first in code-point order of equals, if that is ``times`` as
    frequent as the word, or null), ``form_n`` and ``root``, the last form
    reached by following forms, or the word itself.  Null and empty texts have no
    words, repeated rows count again, and other columns are ignored.
    """
    counts = word_counts(docs, text_col, min_letters).where(F.col("n") >= min_count)
    ordered = counts.repartitionByRange("word").sortWithinPartitions("word")
    words = stored(ordered.withColumn("id", F.monotonically_increasing_id()), "words")  # ids in code-point order
    frequent = frequent_grams(words)
    rows = words.mapInArrow(lambda batches: _surrounded(batches, frequent), "bucket long, id long, n long, between long, places int")
    cells = block_pairs(stored(rows, "surroundings"), "bucket", "id", BLOCK_ROWS)
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_near_words, "id long, near long, form_n long, form_id long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form_id"))
    near = found.groupBy("id").agg(F.sum("near").alias("n_near"), best.alias("best"))
    near = cut_lineage(near.select("id", "n_near", (-F.col("best.less")).alias("form_n"), "best.form_id"))

    known = words.join(near, "id", "left").withColumn("varies", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    forms = cut_lineage(known.where("varies").select("id", "form_id", "form_n"))
    name = lambda as_id, as_name: words.select(F.col("id").alias(as_id), F.col("word").alias(as_name))
    named = forms.join(_last_forms(forms), "id").join(name("form_id", "form"), "form_id").join(name("root_id", "root"), "root_id")
    return words.join(near.select("id", "n_near"), "id", "left").join(named, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
