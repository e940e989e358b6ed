"""Tables whose files hold consecutive ranges of a column, so that one value is read from few files.

Beside the files lies a list of their ranges, one row per file.  A reader looks
a value up there and opens only the files whose range includes it, not even the
footers of the others.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.layers import LayerWriteError

#: The folder name that Spark gives to null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
RANGES = "_ranges"  # readers of the table skip names that begin with an underscore


def write_clustered(df: DataFrame, path: str, partition: str, cluster: str, max_rows: int, name: str = "table") -> str:
    """Write ``df`` partitioned by ``partition``, in files of at most ``max_rows`` with consecutive ranges of ``cluster``.

    An earlier copy is replaced.  Rows are range-partitioned by all columns, so
    one value with very many rows is shared out over tasks and files; only such a
    value, or one at the border of two files, lies in more than one file.  Null
    partition values have a partition of their own.
    """
    rest = [c for c in df.columns if c not in (partition, cluster)]
    # a column that is never null is written in the order given here, without another sort
    filed = df.withColumn(partition, F.coalesce(F.col(partition).cast("string"), F.lit(NULL_PARTITION)))
    ordered = filed.repartitionByRange(partition, cluster, *rest).sortWithinPartitions(partition, cluster)
    try:
        ordered.write.mode("overwrite").option("maxRecordsPerFile", max_rows).partitionBy(partition).parquet(path)
        written = df.sparkSession.read.schema(df.schema).parquet(path)
        ranges = written.groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.first(partition).alias("partition"), F.min(cluster).alias("least"), F.max(cluster).alias("greatest"), F.count("*").alias("rows")
        )
        ranges.coalesce(1).write.mode("overwrite").parquet(f"{path}/{RANGES}")
    except Exception as exc:
        raise LayerWriteError(f"failed to write table {name} to {path}") from exc
    return path


def file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """``file, partition, least, greatest, rows`` of every file of a clustered table."""
    return spark.read.parquet(f"{path}/{RANGES}")


def files_with(spark: SparkSession, path: str, value: str, partition: str | None) -> list[str]:
    """The files of one partition whose range includes ``value``."""
    inside = F.col("partition").eqNullSafe(F.lit(partition)) & F.lit(value).between(F.col("least"), F.col("greatest"))
    return sorted(unquote(r["file"]) for r in file_ranges(spark, path).where(inside).select("file").collect())


def read_clustered(spark: SparkSession, path: str, schema: StructType, cluster: str, value: str, partition: str | None) -> DataFrame:
    """The rows of one partition in which ``cluster`` is ``value``, from only the files that can hold them."""
    files = files_with(spark, path, value, partition)
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*files).where(F.col(cluster) == value)
