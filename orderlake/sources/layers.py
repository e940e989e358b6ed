"""Layer writers: one Parquet table per catalog entry, and the partitioned sales table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class LayerWriteError(RuntimeError):
    """A table could not be written; the message names the table and its path."""


def layer_path(folder: str, key: str, suffix: str) -> str:
    return f"{folder.rstrip('/')}/{key}_{suffix}.parquet"


def write_layer(
    tables: Mapping[str, DataFrame], folder: str, suffix: str, parallel: int = 8
) -> dict[str, str]:
    """Write each table to ``<folder>/<key>_<suffix>.parquet``, replacing earlier copies.

    The writes are independent jobs and up to ``parallel`` of them are
    submitted at once, so small tables do not wait behind large ones.
    Returns the written paths by table.  A failed write raises
    :class:`LayerWriteError` naming only the table and path.
    """
    paths = {key: layer_path(folder, key, suffix) for key in tables}

    def write(key: str) -> None:
        tables[key].write.mode("overwrite").parquet(paths[key])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {key: pool.submit(write, key) for key in tables}
    for key, future in futures.items():
        if future.exception() is not None:
            raise LayerWriteError(f"failed to write table {key} to {paths[key]}") from future.exception()
    return paths


def read_layer_table(spark: SparkSession, folder: str, key: str, suffix: str) -> DataFrame:
    return spark.read.parquet(layer_path(folder, key, suffix))


def balanced(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``df`` rebalanced on partition columns if adaptive execution can split a large value over several tasks."""
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    return df.hint("rebalance", *cols) if adaptive else df


def write_partitioned(df: DataFrame, path: str, partition_on: Iterable[str], name: str = "table") -> str:
    """Write ``df`` to ``path`` partitioned by column values, replacing an earlier copy.

    A null value goes to Spark's default partition folder.  The rows are
    rebalanced on the partition columns first: adaptive execution splits a
    large category over several tasks and merges small ones, so files are
    evenly sized and no single task writes a whole hot category.  Without
    adaptive execution that hint would hash each category to one task, so
    then the rows are written from the partitions they are in (more files,
    no hot task).
    """
    cols = list(partition_on)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise LayerWriteError(f"failed to write {name} to {path}: no partition column(s) {missing}")
    try:
        balanced(df, cols).write.mode("overwrite").partitionBy(*cols).parquet(path)
    except Exception as exc:
        raise LayerWriteError(f"failed to write table {name} to {path}") from exc
    return path


def read_partition(
    spark: SparkSession, path: str, schema: StructType, column: str, value: str | None
) -> DataFrame:
    """Read the rows of a partitioned table whose ``column`` equals ``value``.

    The declared ``schema`` keeps partition values as written (no type
    guessing), and the equality filter on the partition column prunes every
    other partition folder before any file is opened.  A null ``value``
    selects the default (null) partition.
    """
    df = spark.read.schema(schema).parquet(path)
    cond = F.col(column).isNull() if value is None else F.col(column) == F.lit(value)
    return df.where(cond)
