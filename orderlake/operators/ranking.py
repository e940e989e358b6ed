"""Global ranks without a single-task window.

``Window.orderBy`` with no partition sends every row to one task.  Here the
distinct values are range-partitioned, each partition is ranked on its own,
and the per-partition totals (one row per partition, so bounded by the
partition count) are broadcast back as offsets.  The partitioned rows are
written once and read for both steps: range partitioning samples its input, so
doing it twice could deal the rows differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.session import cut_lineage


def _range_parted(df: DataFrame, *order) -> DataFrame:
    """``df`` range-partitioned on ``order`` and kept so, with the partition's number as ``_pid``."""
    return cut_lineage(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))


def count_strictly_below(
    df: DataFrame, value: str, out: str, descending: bool = False, join_back: bool = True
) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` sorts strictly first.

    Ties share a count.  Null values are never counted below anything and
    get a null count.  With ``descending`` larger values sort first.  With
    ``join_back=False`` the result is one row per distinct non-null value
    (``value, out``) instead of ``df`` with a new column.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    parted = _range_parted(counts, order)
    within = parted.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    totals = parted.groupBy("_pid").agg(F.sum("_n").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    ranks = within.join(F.broadcast(offsets), "_pid").select(
        value, (F.col("_before") + F.col("_offset")).cast("bigint").alias(out)
    )
    return df.join(ranks, value, "left") if join_back else ranks


def running_max_before(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows that sort strictly before each row.

    Rows are range-partitioned on ``order``; each partition takes its own
    running maximum, and the maxima of earlier partitions (one row per
    partition) are broadcast back.  ``order`` must be unique per row.
    """
    parted = _range_parted(df, *order)
    within = parted.withColumn(
        "_before", F.max(value).over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    )
    maxima = parted.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    earlier = maxima.withColumn(
        "_prev", F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", "_prev")
    joined = within.join(F.broadcast(earlier), "_pid")
    best = F.when(F.col("_before").isNull(), F.col("_prev")).when(F.col("_prev").isNull(), F.col("_before")).otherwise(
        F.greatest("_before", "_prev")
    )
    return joined.withColumn(out, best).drop("_pid", "_before", "_prev")


def previous_in_group(df: DataFrame, group: str, order: str, values: list[str], prefix: str = "previous_") -> DataFrame:
    """Add the values of the row before each one in its group, by ``order``; null for a group's first row.

    ``order`` must be unique within a group.  The rows are range-partitioned on
    group and order, so a group of any size is spread over several partitions.
    Only the first row that a partition has of a group looks further back: the
    partitions' last rows of each group, one row per partition and group that
    crosses a border, tell it what came before.
    """
    parted = _range_parted(df, group, order)
    named = [F.col(v).alias(f"{prefix}{v}") for v in values]
    here = Window.partitionBy("_pid", group).orderBy(order)
    before = F.lag(F.struct(*named)).over(here)
    within = parted.withColumn("_before", before)
    ends = parted.groupBy("_pid", group).agg(F.max_by(F.struct(*named), order).alias("_end"))
    # only the first and last group of a partition can go on in another one
    border = ends.withColumn("_parts", F.count("*").over(Window.partitionBy(group))).where("_parts > 1")
    earlier = border.select("_pid", group, F.lag("_end").over(Window.partitionBy(group).orderBy("_pid")).alias("_earlier"))
    joined = within.join(earlier, ["_pid", group], "left")
    found = F.coalesce("_before", "_earlier")
    return joined.select(*df.columns, *[found[f"{prefix}{v}"].alias(f"{prefix}{v}") for v in values])


def cumulative_counts(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per distinct ``(group, value)``: ``n`` rows in the group, ``below`` rows with a smaller
    value and ``upto`` rows with a value at most this one.

    The distinct pairs are range-partitioned on ``(group, value)``, so a group
    with many distinct values spreads over several partitions; running counts
    are taken per partition and offset by the totals of the group's earlier
    partitions (at most one row per partition and group).
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    parted = _range_parted(counts, *group, value)
    w = Window.partitionBy("_pid", *group).orderBy(value)
    within = parted.withColumn("_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    totals = parted.groupBy("_pid", *group).agg(F.sum("_n").alias("_t"))
    offsets = totals.select(
        "_pid", *group,
        F.coalesce(F.sum("_t").over(Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*group)).alias("n"),
    )
    out = within.join(offsets, ["_pid", *group])
    return out.select(
        *group, value, "n",
        (F.col("_before") + F.col("_off")).alias("below"),
        (F.col("_before") + F.col("_off") + F.col("_n")).alias("upto"),
    )
