"""Reading raw tables and loading a list of files into a named catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.sources.csv import read_csv


class TableLoadError(RuntimeError):
    """A table could not be loaded; the message names the table and its path."""


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (one file or a folder of part files).

    With a declared ``schema`` columns bind by name and no footer sampling is
    needed to infer one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """Read the Parquet files at ``path``, or return None if nothing was ever written there.

    Every other error is raised: a table that can't be read isn't an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def catalog_key(file_name: str, prefix: str = "", strip: Iterable[str] = (".csv", ".parquet")) -> str:
    """Catalog name of a file: ``prefix`` plus its base name with every ``strip`` text removed.

    ``catalog_key("shop_orders_dataset.csv", "data_", (".csv", "shop_", "_dataset"))``
    gives ``data_orders``.
    """
    base = file_name.rstrip("/").split("/")[-1]
    for affix in strip:
        base = base.replace(affix, "")
    return f"{prefix}{base}"


def load_catalog(
    spark: SparkSession,
    folder: str,
    files: Iterable[str],
    fmt: str = "parquet",
    schemas: Mapping[str, StructType] | None = None,
    prefix: str = "",
    strip: Iterable[str] = (".csv", ".parquet"),
    csv_options: Mapping[str, object] | None = None,
    multiline_tables: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Load each file of ``files`` under ``folder`` as a named table.

    Names come from :func:`catalog_key`; a repeated name keeps the last
    file.  ``schemas`` maps names to declared schemas (required for CSV).
    Reading is lazy, but the path and schema are resolved now, so a missing
    file or an unreadable header raises :class:`TableLoadError` naming the
    table and path before any layer is written.  With ``multiline_tables``,
    only those tables are parsed in multi-line CSV mode (which makes each
    file one task); the others are split across tasks.
    """
    strip = tuple(strip)
    schemas = schemas or {}
    catalog: dict[str, DataFrame] = {}
    for file_name in files:
        key = catalog_key(file_name, prefix, strip)
        path = f"{folder.rstrip('/')}/{file_name}"
        plain = catalog_key(file_name, "", strip)
        schema = schemas.get(key) or schemas.get(plain)
        try:
            if fmt == "csv":
                if schema is None:
                    raise ValueError("CSV tables need a declared schema")
                options = dict(csv_options or {})
                if multiline_tables is not None:
                    options["multi_line"] = plain in set(multiline_tables) or key in set(multiline_tables)
                df = read_csv(spark, path, schema, **options)
            elif fmt == "parquet":
                reader = spark.read.schema(schema) if schema is not None else spark.read
                df = reader.parquet(path)
            else:
                raise ValueError(f"unknown input format {fmt!r}")
            df.schema  # resolve the path now
        except Exception as exc:
            raise TableLoadError(f"failed to load table {key} from {path}: {exc}") from exc
        catalog[key] = df
    return catalog
