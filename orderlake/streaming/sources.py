"""Streaming reads of the export's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.plans import retail


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream the files of table ``name``: the folder ``<folder>/<name>`` or
    ``<folder>/<name>.parquet`` if it is one, else the file ``<name>.parquet`` in ``folder``.

    New files added later are picked up by the next trigger; the schema is
    declared, never inferred from the first files.  The folder's own file system
    is asked, so any storage that Spark reads will do; an absent table raises.
    """
    reader = spark.readStream.schema(schema or retail.RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = folder.rstrip("/")
    for candidate in (f"{base}/{name}", f"{base}/{name}.parquet"):
        path = spark._jvm.org.apache.hadoop.fs.Path(candidate)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path) and files.getFileStatus(path).isDirectory():
            return reader.parquet(candidate)
    if not files.exists(path):
        raise FileNotFoundError(f"no table {name} in {folder}")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
