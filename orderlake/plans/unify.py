"""Map exports of other countries onto the shared raw schema before the build.

Each country's export is described by a mapping: for every shared table,
the source table it comes from and a SQL expression per shared column over
that source's columns (a rename, a unit change, a timestamp reformat).  The
mapped tables are cast to the shared schema, tagged with ``country`` and
unioned by name, so the same bronze/silver/gold build runs on all countries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans import retail


@dataclass
class ExportMapping:
    """How one country's export maps onto the shared raw tables.

    ``tables`` maps a shared table name to ``(source table, {shared column:
    SQL expression})``; a shared column without an expression is read from
    the source column of the same name.
    """

    country: str
    tables: dict[str, tuple[str, dict[str, str]]] = field(default_factory=dict)

    def source_of(self, shared: str) -> tuple[str, dict[str, str]]:
        return self.tables.get(shared, (shared, {}))


def map_table(shared: str, source: DataFrame, exprs: Mapping[str, str], country: str) -> DataFrame:
    """One source table expressed in the shared schema of ``shared``, plus ``country``."""
    schema = retail.RAW_SCHEMAS[shared]
    missing = [f.name for f in schema.fields if f.name not in exprs and f.name not in source.columns]
    if missing:
        raise ValueError(f"{country}: no source for {shared} columns {missing}")
    cols = [
        F.expr(exprs[f.name]).cast(f.dataType).alias(f.name) if f.name in exprs
        else F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return source.select(F.lit(country).alias("country"), *cols)


def unify_exports(exports: Mapping[str, tuple[ExportMapping, Mapping[str, DataFrame]]],
                  tables: tuple[str, ...] = retail.RAW_TABLES) -> dict[str, DataFrame]:
    """``{shared table: union over countries}``; ``exports`` maps a country to its mapping and source tables."""
    out: dict[str, DataFrame] = {}
    for _, (mapping, sources) in exports.items():
        for shared in tables:
            src_name, exprs = mapping.source_of(shared)
            if src_name not in sources:
                raise ValueError(f"{mapping.country}: export lacks table {src_name} for {shared}")
            mapped = map_table(shared, sources[src_name], exprs, mapping.country)
            out[shared] = mapped if shared not in out else out[shared].unionByName(mapped)
    return out
