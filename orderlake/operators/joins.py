"""Equi-joins on same-named keys, as the sales table is built from them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(on: str | Iterable[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Iterable[str],
    how: str = "left",
    null_safe: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join ``right`` onto ``left`` by equal key column(s), each key kept once.

    ``how`` is ``left`` (unmatched left rows stay with nulls) or ``inner``.
    With ``null_safe`` a null key matches a null key.  Other clashing column
    names get ``suffixes``.  No strategy is forced: Catalyst broadcasts the
    right side when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise sorts and merges,
    and adaptive execution can still switch or split skewed partitions.
    """
    keys = _keys(on)
    for k in keys:
        if k not in left.columns or k not in right.columns:
            raise ValueError(f"lookup_join: key {k!r} must be in both tables")
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lcols = {c: (c + suffixes[0] if c in clash else c) for c in left.columns}
    rtmp = {c: (f"__right_{c}" if c in keys else (c + suffixes[1] if c in clash else c)) for c in right.columns}
    lft = left.withColumnsRenamed({k: v for k, v in lcols.items() if k != v}) if clash else left
    rgt = right.withColumnsRenamed(rtmp)
    conds = [
        (F.col(k).eqNullSafe(F.col(f"__right_{k}")) if null_safe else F.col(k) == F.col(f"__right_{k}"))
        for k in keys
    ]
    joined = lft.join(rgt, reduce(lambda a, b: a & b, conds), how)
    return joined.drop(*[f"__right_{k}" for k in keys])


def chain_join(frames: Sequence[DataFrame], on: str | Iterable[str], how: str = "inner") -> DataFrame:
    """Fold ``frames`` left to right with the same equi-join on ``on``.

    All joins share one key, so each input is shuffled once on it and every
    later join reuses that partitioning.
    """
    keys = _keys(on)
    return reduce(lambda a, b: a.join(b, keys, how), frames)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it really holds at most ``max_rows`` rows.

    The bound is checked by counting at most ``max_rows + 1`` rows, so the
    check is cheap; a larger table is returned unmarked and joins by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
