"""Column operators: parse timestamps, mark categories, title-case, drop, rename, select.

Each takes one DataFrame and column names and returns a new DataFrame with a
single projection, so Catalyst folds them into the scan's codegen stage.  The
``*_columns`` helpers that work on several tables take a ``{table: columns}``
mapping over a catalog dict.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import parse_timestamp
from orderlake.functions.text import title_case
from orderlake.operators.ranking import count_strictly_below

CATEGORICAL = "categorical"


def _names(cols: str | Iterable[str]) -> list[str]:
    # A bare string is one column name, never a sequence of letters.
    return [cols] if isinstance(cols, str) else list(dict.fromkeys(cols))


def _require(df: DataFrame, cols: list[str], what: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: column(s) {missing} not found in {df.columns}")


def to_timestamps(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Parse text columns to ``timestamp_ntz``; a missing column raises.

    Columns that already hold a zone-free timestamp are left alone and dates
    become midnight, so applying it twice changes nothing.
    """
    names = _names(cols)
    _require(df, names, "to_timestamps")
    types = dict(df.dtypes)
    out = {}
    for c in names:
        if types[c] == "timestamp_ntz":
            continue
        if types[c] == "date":
            out[c] = F.col(c).cast("timestamp_ntz")
        elif types[c] == "string":
            out[c] = parse_timestamp(c)
        else:
            raise ValueError(f"to_timestamps: column {c} has type {types[c]}, expected text")
    return df.withColumns(out) if out else df


def categorize(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Mark columns as unordered categories; values do not change.

    The marker is column metadata, which Parquet keeps; the category set is
    :func:`category_domain`.  Unknown columns are skipped.
    """
    names = [c for c in _names(cols) if c in df.columns]
    for c in names:
        meta = dict(df.schema[c].metadata)
        meta[CATEGORICAL] = True
        df = df.withMetadata(c, meta)
    return df


def is_categorical(df: DataFrame, col: str) -> bool:
    return bool(df.schema[col].metadata.get(CATEGORICAL))


def category_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with their 1-based ascending position.

    Values compare by Unicode code point (Spark's binary string order).  The
    distinct runs as a partial aggregate before its shuffle; the ordinal comes
    from a global sort, which Spark range-partitions, never one task's memory.
    """
    _require(df, [col], "category_domain")
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = count_strictly_below(values, col, "ordinal", join_back=False)
    return ranked.withColumn("ordinal", (F.col("ordinal") + 1).cast(T.IntegerType()))


def title_case_columns(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Title-case text columns in place (see :func:`orderlake.functions.title_case`)."""
    names = _names(cols)
    _require(df, names, "title_case_columns")
    return df.withColumns({c: title_case(c) for c in names})


def drop_columns(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Drop columns by exact, case-sensitive name; an unknown name raises."""
    names = _names(cols)
    _require(df, names, "drop_columns")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in set(names)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by mapping; names not in the table are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the listed columns in the listed order."""
    names = list(cols)
    _require(df, names, "select_columns")
    return df.select(*[F.col(f"`{c}`") for c in names])


def apply_per_table(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Iterable[str] | str], op
) -> dict[str, DataFrame]:
    """Apply a column operator to several catalog tables from a ``{table: columns}`` rule.

    A rule naming a table that is not in the catalog raises.
    """
    unknown = [t for t in rules if t not in tables]
    if unknown:
        raise ValueError(f"rules name unknown tables {unknown}; catalog has {sorted(tables)}")
    out = dict(tables)
    for name, cols in rules.items():
        out[name] = op(out[name], cols)
    return out
