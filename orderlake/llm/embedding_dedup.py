"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Cells come from k-means on the unit sphere.  A vector lives in the cell of its
nearest centre and also visits every cell whose border is at most half as far
as near-duplicates can be from each other.  Of two near-duplicates on different
sides of a border, one is that close to it, so they always meet in a cell where
one of them lives.  Vectors are compared there, by matrix products in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.buckets import whole_cells
from orderlake.llm.linked import components, smallest_reachable
from orderlake.session import cut_lineage

BLOCK_ROWS = 2048
VECTORS_PER_CELL = 500
MAX_CELLS = 4096
#: Allowance for the last digits of cosines with centres.
ROUNDING = 1e-7


def spherical_centres(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Unit centres of k-means by cosine over unit vectors; empty cells keep their centre."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]].copy()
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme components finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = pc.list_value_length(batch.column("vector"))
    for length in pc.unique(lengths).to_pylist():
        yield length, batch.filter(pc.equal(lengths, length))


def _visits(batches: Iterator[pa.RecordBatch], fitted: dict[int, np.ndarray], margin: float) -> Iterator[pa.RecordBatch]:
    """A row for each cell that a vector lives in or visits, among those for its length.

    ``home`` is the cell it lives in, and ``visits`` has a bit for each cell, given
    only there.  Lengths without ``fitted`` centres have a single cell.
    """
    for length, batch in (part for batch in batches for part in _by_length(batch)):
        centres = fitted.get(length, np.eye(1, length))
        for k in range(0, batch.num_rows, 1024):
            part = batch.slice(k, 1024)
            near = _unit(part.column("vector")) @ centres.T
            home = near.argmax(axis=1)
            best = near[np.arange(len(near)), home]
            apart = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
            visits = best[:, None] - near <= margin * apart + ROUNDING
            row, cell = np.nonzero(visits)
            lives = home[row] == cell
            bits = pa.array([bits.tobytes() for bits in np.packbits(visits, axis=1)], pa.binary())
            bits = bits.take(pa.array(row, mask=~lives))
            taken = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), length)), pa.array(cell), pa.array(home[row]), bits, *taken.columns],
                ["length", "bucket", "home", "visits", *taken.schema.names],
            )


def _deal(placed: DataFrame, block_rows: int) -> DataFrame:
    """Give rows a column ``cell`` so that each vector meets all others of the cell it lives in, in blocks.

    Those who live in a bucket and its visitors are dealt into blocks of about
    ``block_rows`` each.  Every two blocks, or a block with itself, are a cell,
    but visitors don't meet each other.  ``side`` is a row's block, negative for visitors.
    """
    lives = F.col("home") == F.col("bucket")
    sizes = placed.groupBy("length", "bucket").agg(F.count_if(lives).alias("living"), F.count_if(~lives).alias("visiting"))
    sizes = sizes.where("living > 0 and living + visiting > 1").select(
        "length", "bucket", *[F.ceil(F.col(n) / block_rows).cast("int").alias(n) for n in ("living", "visiting")]
    )
    dealt = placed.join(sizes, ["length", "bucket"])
    block = lambda n: F.pmod(F.xxhash64("first_id"), F.col(n)).cast("int")
    dealt = dealt.withColumn("side", F.when(lives, block("living")).otherwise(-1 - block("visiting")))
    others = F.when(lives, F.sequence(-F.col("visiting"), F.col("living") - 1)).otherwise(F.sequence(F.lit(0), F.col("living") - 1))
    paired = dealt.withColumn("other", F.explode(others))
    return paired.withColumn("cell", F.xxhash64("length", "bucket", F.least("side", "other"), F.greatest("side", "other")))


def _counted_here(group: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of a living vector and any other count in this cell.

    Two that visit each other's cells meet twice, and count in the lower cell.
    """
    home, bucket = group["home"].to_numpy()[right], group["bucket"][0].as_py()
    counted = home >= bucket
    lower = np.flatnonzero(~counted)
    if len(lower):
        there, where = np.unique(left[lower], return_inverse=True)
        bits = np.frombuffer(b"".join(group["visits"].take(pa.array(there)).to_pylist()), np.uint8).reshape(len(there), -1)
        counted[lower] = bits[where, home[lower] >> 3] >> (7 - (home[lower] & 7)) & 1 == 0
    return counted


def _compare(batches: Iterator[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """For each vector of a cell with links: those that count there, and a vector it is joined to."""
    for table in whole_cells(batches):
        cells = table["cell"].to_numpy()
        edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        for begin, end in zip(edges, edges[1:]):
            group = table.slice(begin, end - begin)
            vectors, side = _unit(group["vector"]), group["side"].to_numpy()
            copies, first = group["copies"].to_numpy(), group["first_id"]
            links, labels = np.zeros(len(side), np.int64), np.arange(len(side))
            # a block meets itself, or the one on the higher side, where vectors live, meets the other
            one_block = side.min() == side.max()
            living = np.flatnonzero(side == side.max())
            others = living if one_block else np.flatnonzero(side != side.max())
            if side.max() < 0:
                continue
            for k in range(0, len(living), 1024):
                left, right = np.nonzero(vectors[living[k : k + 1024]] @ vectors[others].T >= least_cosine)
                left, right = living[left + k], others[right]
                if one_block:
                    left, right = left[left < right], right[left < right]
                labels = smallest_reachable(len(side), left, right, labels)
                counted = _counted_here(group, left, right)
                np.add.at(links, left[counted], copies[right[counted]])
                np.add.at(links, right[counted], copies[left[counted]])
            sizes = np.bincount(labels, minlength=len(side))
            kept = np.flatnonzero(sizes[labels] > 1)
            yield pa.RecordBatch.from_arrays(
                [first.take(pa.array(kept)).combine_chunks(), first.take(pa.array(labels[kept])).combine_chunks(), pa.array(links[kept])],
                ["first_id", "joined_id", "links"],
            )


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_cosine: float = 0.95,
    max_sample: int = 20_000,
) -> DataFrame:
    """Every vector with its number of links and the smallest id in its group.

    Returns ``id_col``, ``n_links``, ``component_id`` and ``kept``, which marks one
    representative for each group, for every input row.  Vectors whose cosine is
    at least ``least_cosine`` are linked, and links join up groups.  Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, and others only with those of their length.  Rows that repeat a
    vector are linked.  Null ids are linked like others but never name a group
    that has other ids.  Other columns are ignored.

    Centres are fitted on at most ``max_sample`` distinct vectors of a length, those with the
    smallest hashes; they only decide how much work there is, as every link is
    found with any centres.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable)
    distinct = rows.where("usable").groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    # ids may be null, which come last, or repeated, so a hash of the vector tells distinct ones apart
    distinct = cut_lineage(distinct.withColumn("first_id", F.struct(F.isnull("first_id").alias("no_id"), "first_id", F.xxhash64("vector").alias("hash"))))

    fitted = {}
    lengths = distinct.groupBy(F.size("vector").alias("length")).count()
    for length, total in lengths.where(F.col("count") >= 2 * VECTORS_PER_CELL).collect():
        same = distinct.where(F.size("vector") == length)
        sample = same.orderBy(F.col("first_id.hash")).limit(max_sample).select("vector").toArrow()["vector"]
        fitted[length] = spherical_centres(_unit(sample), min(MAX_CELLS, len(sample), total // VECTORS_PER_CELL))
    margin = float(np.sqrt(2 - 2 * least_cosine)) / 2
    id_type, item_type = distinct.schema["first_id"].dataType.simpleString(), distinct.schema["vector"].dataType.simpleString()
    placed = distinct.mapInArrow(
        lambda batches: _visits(batches, fitted, margin),
        f"length long, bucket long, home long, visits binary, vector {item_type}, first_id {id_type}, copies long",
    )
    cells = _deal(placed, BLOCK_ROWS).drop("other", "living", "visiting")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _compare(batches, least_cosine), f"first_id {id_type}, joined_id {id_type}, links long"
    )
    found = cut_lineage(found)
    groups = components(found, "first_id", "joined_id").withColumnRenamed("node", "first_id")
    counted = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    named = distinct.join(counted, "first_id", "left").join(groups, "first_id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id")["first_id"].alias("component_id"),
    )
    linked = rows.where("usable").join(named, "vector").select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
