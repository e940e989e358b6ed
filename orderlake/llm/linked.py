"""Groups of linked items: union inside a task, connected components across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import cut_lineage


def smallest_reachable(n: int, left: np.ndarray, right: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Labels of ``n`` items after joining the pairs: the smallest index reachable by links.

    ``labels`` continues from the result of an earlier call.
    """
    labels = np.arange(n) if labels is None else labels
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked item, as columns ``node`` and ``component``.

    ``component`` is the smallest item reachable.  Links may repeat, point
    either way or join an item to itself.  Rounds of two joins hang every item
    below smaller neighbours until only stars are left; their number grows with
    the logarithm of the longest chain.  Each round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.  The joins are
    shuffled, since links grow with the input and a broadcast passes through the driver.
    """
    edges = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    edges = cut_lineage(edges.where("high <> low").distinct())
    seen = None
    while True:
        # every item's larger neighbours move to the smallest item around it
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(least.hint("merge"), "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = large.where("high <> low").distinct()
        # then its smaller ones, and the item itself
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least.hint("merge"), "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = cut_lineage(small.where("high <> low").union(least.select("high", "least")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
