"""Running aggregates kept as idempotent per-batch partials.

Batch ``n`` writes each part to ``<sink>/<part>/batch_id=n`` (replacing only
that batch's folder, so a replay after a restart rewrites the same files)
and then a marker ``<sink>/_batches/batch_id=n``.  Readers take only marked
batches.  :func:`compact_partials` folds the marked batches of a part into one
copy in a folder of its own, recorded in ``<sink>/_compactions``; readers then
take the latest compaction plus the marked batches after it, so a read does
not grow with the number of micro-batches.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.tables import read_if_present

Partials = Callable[[DataFrame], Mapping[str, DataFrame]]
COMPACTIONS_SCHEMA = "part string, upto bigint, folder string"


def unique_name(name: str) -> str:
    """A query name that cannot collide with another active run of the same job."""
    return f"{name}-{uuid.uuid4().hex[:8]}"


def start_partials(
    stream: DataFrame, partials: Partials, sink: str, checkpoint: str,
    available_now: bool = True, name: str | None = None,
) -> StreamingQuery:
    """Start a query that writes ``partials(batch)`` to ``<sink>/<part>/batch_id=<n>``.

    ``partials`` maps part names to DataFrames derived from one micro-batch.
    With ``available_now`` the query processes everything present and
    stops; otherwise it keeps running.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for part, df in partials(batch).items():
            df.write.mode("overwrite").parquet(f"{sink}/{part}/batch_id={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("overwrite").parquet(
            f"{sink}/_batches/batch_id={batch_id}"
        )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(unique_name(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _marked(spark: SparkSession, sink: str) -> DataFrame:
    marks = read_if_present(spark, f"{sink}/_batches", "batch bigint, batch_id bigint")
    if marks is None:
        return spark.createDataFrame([], "batch_id bigint")
    return marks.select("batch_id").distinct()


def _latest_compaction(spark: SparkSession, sink: str, part: str) -> tuple[int, str] | None:
    done = read_if_present(spark, f"{sink}/_compactions", COMPACTIONS_SCHEMA)
    if done is None:
        return None
    rows = done.where(F.col("part") == part).orderBy(F.col("upto").desc()).limit(1).collect()
    return (rows[0].upto, rows[0].folder) if rows else None


def read_partials(
    spark: SparkSession, sink: str, part: str, schema: str, upto: int | None = None
) -> DataFrame:
    """Rows of one part: the latest compaction plus every marked batch after it
    (and, with ``upto``, not after that batch).

    ``schema`` includes the ``batch_id`` partition column, so an empty sink
    reads as no rows.
    """
    compacted = _latest_compaction(spark, sink, part)
    after = compacted[0] if compacted else -1
    batches = spark.read.schema(schema).parquet(f"{sink}/{part}").where(F.col("batch_id") > after)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    rows = batches.join(F.broadcast(_marked(spark, sink)), "batch_id", "left_semi").drop("batch_id")
    if compacted:
        rows = spark.read.schema(schema).parquet(f"{sink}/{compacted[1]}").drop("batch_id").unionByName(rows)
    return rows


def compact_partials(
    spark: SparkSession, sink: str, part: str, schema: str, merge: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Fold the part's marked batches into one copy with ``merge``; returns the last batch folded.

    ``merge`` must return rows of the part's own schema (without
    ``batch_id``) that read back the same as the rows it was given.  Batches
    marked while the compaction runs are left for the next one.
    """
    upto = _marked(spark, sink).agg(F.max("batch_id")).collect()[0][0]
    if upto is None:
        return None
    folder = f"{part}_compacted/upto={upto}-{uuid.uuid4().hex}"
    merged = merge(read_partials(spark, sink, part, schema, upto))
    merged.withColumn("batch_id", F.lit(upto).cast("bigint")).write.mode("errorifexists").parquet(f"{sink}/{folder}")
    spark.createDataFrame([(part, upto, folder)], COMPACTIONS_SCHEMA).write.mode("append").parquet(
        f"{sink}/_compactions"
    )
    return upto


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
