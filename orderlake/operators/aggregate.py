"""The generic keyed aggregate behind the per-order roll-ups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FUNCTIONS = ("sum", "mean", "max", "min", "count")


def _value(df: DataFrame, col: str) -> Column:
    # Floating-point NaN is a missing value here, never a number.
    if dict(df.dtypes)[col] in ("double", "float"):
        return F.nanvl(F.col(col), F.lit(None))
    return F.col(col)


def aggregate(
    df: DataFrame, keys: str | Iterable[str], spec: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Group by ``keys`` and compute ``{output: (column, function)}``.

    Functions: ``sum`` (0 when every input is null), ``mean``, ``max``,
    ``min`` (null when every input is null) and ``count`` of non-null values.
    Nulls are ignored and rows with a null key are dropped, so a missing key
    never forms a group.  Spark runs it as a partial aggregate before the
    shuffle, so a hot key costs one row per map task, not one row per input.
    """
    key_list = [keys] if isinstance(keys, str) else list(keys)
    missing = [c for c in [*key_list, *(c for c, _ in spec.values())] if c not in df.columns]
    if missing:
        raise ValueError(f"aggregate: column(s) {missing} not found in {df.columns}")
    exprs = []
    for out, (col, fn) in spec.items():
        if fn not in _FUNCTIONS:
            raise ValueError(f"aggregate: unknown function {fn!r}; use one of {_FUNCTIONS}")
        v = _value(df, col)
        if fn == "sum":
            e = F.coalesce(F.sum(v), F.lit(0).cast(df.schema[col].dataType))
        elif fn == "mean":
            e = F.avg(v)
        elif fn == "count":
            e = F.count(v)
        else:
            e = getattr(F, fn)(v)
        exprs.append(e.alias(out))
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_list])
    return df.where(present).groupBy(*key_list).agg(*exprs)
