"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Fingerprints within the allowed distance are found without comparing all of
them.  Each bit position gets a non-zero vector of ``distance + 1`` bits, and
each non-zero vector of that length makes a table that keeps the bits whose
vectors have an odd product with it.  The positions in which two fingerprints
differ, at most ``distance`` of them, always leave a vector orthogonal to them
all, so the pair agrees on every bit that this vector's table keeps: no pair
is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.buckets import block_pairs, whole_cells
from orderlake.llm.linked import components, smallest_reachable
from orderlake.llm.text_slices import add_from_text
from orderlake.session import cut_lineage

LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
BLOCK_ROWS = 8192


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles; zero for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit is
    set if more than half of the shingle hashes, repeats included, have it set.
    """
    words = text.translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    begins = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins, ends[size - 1 :].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[k : k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text_col: str, shingle_words: int) -> DataFrame:
    """Add the column ``fingerprint`` as a signed long; null texts count as empty."""

    def printer() -> Callable[[list[bytes]], pa.Array]:
        return lambda texts: pa.array(np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64))

    return add_from_text(docs, text_col, "fingerprint", "long", printer)


def covering_masks(distance: int, bits: int = 64) -> list[int]:
    """Bit masks such that any two values at most ``distance`` bits apart agree under one of them."""
    vectors = (1 << (distance + 1)) - 1
    position = [1 + i % vectors for i in range(bits)]
    return [
        sum(1 << i for i, p in enumerate(position) if (p & table).bit_count() % 2)
        for table in range(1, vectors + 1)
    ]


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that join up what lies within ``distance`` in each cell; at most one for each row."""
    for table in whole_cells(batches):
        cell, prints = table["cell"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        labels, rows, step = np.arange(len(cell)), np.arange(len(cell)), 1
        while True:
            rows = rows[rows + step < len(cell)]
            rows = rows[cell[rows] == cell[rows + step]]
            if not len(rows):
                break
            near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
            labels = smallest_reachable(len(cell), near, near + step, labels)
            step += 1
        linked = np.flatnonzero(labels != np.arange(len(cell)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[linked].view(np.int64)), pa.array(prints[labels[linked]].view(np.int64))], ["a", "b"]
        )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, max_distance: int = 3
) -> DataFrame:
    """Every document with its fingerprint and the smallest id in its group of near copies.

    Returns one row for each input row, repeated rows included: ``id_col``,
    ``fingerprint`` (long) and ``component_id``.  Fingerprints at most
    ``max_distance`` bits apart are linked, and links join up groups.  Texts
    without words, null ones too, share the fingerprint zero.  Null ids are
    grouped but never name a group that has other ids.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = cut_lineage(add_fingerprints(rows, "text", shingle_words).select("id", "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    keys = F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for i, m in enumerate(covering_masks(max_distance))
    ])
    tables = distinct.select("fingerprint", F.explode(keys).alias("bucket"))
    cells = block_pairs(tables, "bucket", "fingerprint", BLOCK_ROWS).select("cell", "fingerprint")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _links(batches, max_distance), "a long, b long"
    )
    # all of these grow with the documents; the hints keep them from being broadcast through the driver
    linked = components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    groups = distinct.join(linked.hint("merge"), "fingerprint", "left")
    groups = groups.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(least.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
