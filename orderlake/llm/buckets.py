"""Comparing the rows of a bucket in blocks, so that no bucket has to fit one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, bucket: str, item: str, block_rows: int) -> DataFrame:
    """Drop buckets of one row and give the others a column ``cell`` whose rows are to be compared.

    A bucket of up to ``block_rows`` rows is one cell.  A larger one is dealt
    into blocks by a hash of ``item``, and every two blocks, or a block with
    itself, are a cell.  So any two rows of a bucket share a cell, and no cell
    holds much more than ``2 * block_rows`` rows.  ``side`` is a row's block: in a
    cell of two blocks, only rows with different sides are new to each other.

    Spark takes rows that come from exploded arrays for far fewer than they are, and
    would send them all through the driver to broadcast them; the hint rules that out.
    """
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("size")).where("size > 1")
    dealt = rows.join(sizes.hint("merge"), bucket).withColumn("blocks", F.ceil(F.col("size") / block_rows).cast("int"))
    dealt = dealt.withColumn("side", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64(bucket, F.least("side", "other"), F.greatest("side", "other"))
    return paired.withColumn("cell", cell).drop("size", "blocks", "other")


def whole_cells(batches: Iterable[pa.RecordBatch], key: str = "cell") -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column(key)[-1]
        same = pc.equal(batch.column(key), last)
        cut = pc.index(same, True).as_py()
        if cut or (held and held[-1].column(key)[-1] != last):
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
