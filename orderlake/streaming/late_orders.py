"""Flag order rows that arrive well after newer purchases were already seen.

Arrival order is the micro-batch, then the file (by modification time and
path), then the row's position in the file.  A row is late when its
purchase time lies more than ``lateness`` before the latest purchase time of
every row that arrived before it.  The latest time of earlier batches is
kept as one row per batch in the sink, so each batch needs only its own
rows plus those maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import parse_timestamp
from orderlake.operators.ranking import running_max_before
from orderlake.session import run_dir
from orderlake.sources.tables import read_if_present
from orderlake.streaming.rollups import run_to_end, unique_name
from orderlake.streaming.sources import table_stream

LATENESS_DAYS = 7
LATE_SCHEMA = (
    "order_id string, order_status string, purchased_at timestamp_ntz, latest_seen_before timestamp_ntz, "
    "days_behind double, batch_id bigint"
)


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add the file and position of each streamed row."""
    return stream.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def flag_late(batch: DataFrame, earlier_latest, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Late rows of one batch; ``earlier_latest`` is the latest purchase time of earlier batches (or None)."""
    rows = batch.withColumn("purchased_at", parse_timestamp("order_purchase_timestamp"))
    ranked = running_max_before(rows, ["_file_time", "_file", "_row"], "purchased_at", "_seen")
    seen = F.col("_seen") if earlier_latest is None else F.greatest(F.coalesce("_seen", F.lit(earlier_latest)), F.lit(earlier_latest))
    behind = F.timestamp_diff("SECOND", F.col("purchased_at"), F.col("latest_seen_before")) / F.lit(86400.0)
    return (
        ranked.withColumn("latest_seen_before", seen)
        .withColumn("days_behind", behind)
        .where(F.col("days_behind") > lateness_days)
        .select("order_id", "order_status", "purchased_at", "latest_seen_before", "days_behind")
    )


def start_late_orders(
    orders: DataFrame, sink: str, checkpoint: str, lateness_days: int = LATENESS_DAYS, available_now: bool = True
) -> StreamingQuery:
    spark = orders.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_if_present(spark, f"{sink}/latest", "latest timestamp_ntz, batch_id bigint")
        latest = earlier.where(F.col("batch_id") < batch_id).agg(F.max("latest")).collect()[0][0] if earlier else None
        flag_late(batch, latest, lateness_days).write.mode("overwrite").parquet(f"{sink}/late/batch_id={batch_id}")
        batch.agg(F.max(parse_timestamp("order_purchase_timestamp")).alias("latest")).write.mode("overwrite").parquet(
            f"{sink}/latest/batch_id={batch_id}"
        )

    writer = with_arrival(orders).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName(unique_name("late_orders")).start()


def read_late_orders(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(LATE_SCHEMA).parquet(f"{sink}/late")


def stream_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows of the streamed export that arrive more than a week behind purchases already seen."""
    base = run_dir(spark, "stream_late_orders")
    run_to_end(start_late_orders(table_stream(spark, folder, "shop_orders"), f"{base}/sink", f"{base}/checkpoint"))
    return read_late_orders(spark, f"{base}/sink")
