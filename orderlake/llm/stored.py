"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from orderlake.session import run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the copy.

    A lost executor then costs work since this step only, and the shuffle files
    of the step are deleted once it is written, so steps don't add up on disk.
    """
    spark = df.sparkSession
    path, before = run_dir(spark, job), spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    copy = spark.read.schema(df.schema).parquet(path)
    _folders[copy] = path
    return copy


def discard(table: DataFrame) -> None:
    """Delete the folder behind a table that :func:`stored` returned, once nothing reads it any more."""
    spark, path = table.sparkSession, table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
