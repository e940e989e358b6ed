"""Keep the sales table current from the streamed order export.

The four order-keyed tables stream as one union (each row tagged with its
table); every micro-batch is applied to the incremental sales table as one
batch, with its micro-batch id as batch number, so a micro-batch replayed
after a restart replaces its own rows (see :mod:`orderlake.plans.incremental`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans import incremental, retail
from orderlake.plans.sales import table
from orderlake.session import run_dir
from orderlake.streaming.rollups import run_to_end, unique_name
from orderlake.streaming.sources import table_stream


def fact_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of the four order-keyed tables: ``_table`` plus one struct column per table."""
    tagged = [
        table_stream(spark, folder, n, max_files_per_trigger).select(
            F.lit(n).alias("_table"), F.struct(*retail.RAW_SCHEMAS[n].names).alias(n)
        )
        for n in incremental.FACT_TABLES
    ]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def start_gold_append(
    stream: DataFrame, dimensions: dict[str, DataFrame], root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read from the stream once, not once for each table
        try:
            facts = {n: batch.where(F.col("_table") == n).select(f"{n}.*") for n in incremental.FACT_TABLES}
            incremental.apply_batch(spark, root, batch_id, facts, dimensions)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(unique_name("gold_append")).start()


def stream_gold_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export into the incremental sales table and return the current table."""
    base = run_dir(spark, "stream_gold_append")
    dims = incremental.prepare_dimensions(
        spark, f"{base}/table", {n: table(spark, folder, n) for n in incremental.DIMENSION_TABLES}
    )
    run_to_end(start_gold_append(fact_stream(spark, folder), dims, f"{base}/table", f"{base}/checkpoint"))
    return incremental.read_current(spark, f"{base}/table")
