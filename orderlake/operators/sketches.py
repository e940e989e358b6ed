"""Approximate distinct counts that merge before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str | Iterable[str], value: str, out: str, log_entries: int = 15) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per group, as a double.

    Each task keeps a theta sketch of at most ``2 ** log_entries`` hashes per
    group, and only sketches are shuffled.  Groups with fewer distinct values
    are counted exactly; the standard error of larger ones is about
    ``2 ** (-log_entries / 2)``, half a percent by default.
    """
    keys = [group] if isinstance(group, str) else list(group)
    sketches = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.theta_sketch_agg(value, log_entries).alias("_sketch"))
    return sketches.select(*keys, F.theta_sketch_estimate("_sketch").cast("double").alias(out))
