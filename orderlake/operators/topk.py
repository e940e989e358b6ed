"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(
    df: DataFrame, group: str | Iterable[str], order: Iterable[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k.

    ``order`` must make rows unique within a group (end it with a key) so the
    result is deterministic.  Spark plans ``row_number() <= k`` with a
    partial window-group limit before the shuffle, so each map task forwards
    at most ``k`` rows per group and a hot group never reaches one task whole.
    """
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
