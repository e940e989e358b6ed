"""Keep the sales table current as the export arrives in batches.

Each batch carries new rows of the four order-keyed tables (orders, lines,
payments, reviews); the dimension tables are the current ones.  Applying
batch ``k``:

1. writes the batch's rows under ``facts/<table>/attempt=<id>``;
2. recomputes the sales-table rows of every order the batch touches from all
   committed rows plus the batch (a batch can add a late line to an order of
   an earlier month; only attempts holding a touched order are read), writing them to ``gold`` partitioned by English
   category and then attempt, and the touched order ids to ``touched``;
3. commits by appending ``(batch, attempt)`` to ``log``.

Readers use only committed attempts, and for each order only the rows of
the last commit that touched it, so a batch that failed half-way is never
seen, re-applying a batch replaces its orders' rows instead of adding to
them, and a restart resumes after the last committed batch.  The work per
batch is the touched orders, a scan of the touched-id index and the fact
partitions of the attempts that hold them.

Every ``compact_every`` batches the current rows are written as a snapshot, and
later batches go to folders of a new generation.  A reader opens the latest
snapshot and the batches since, so neither its files nor its time grow with the
number of batches.  Nothing is ever deleted or rewritten in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans import retail
from orderlake.session import shuffled_joins
from orderlake.sources.layers import balanced, write_partitioned
from orderlake.sources.tables import read_if_present

FACT_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")
DIMENSION_TABLES = ("customers", "sellers", "products", "category_translation")
LOG_SCHEMA = "batch bigint, attempt string, committed_at timestamp, generation bigint"
SNAPSHOT_LOG = "generation bigint, folder string"
TOUCHED = "order_id string, generation bigint, attempt string"
COMPACT_EVERY = 16


def committed(spark: SparkSession, root: str) -> DataFrame:
    """``batch, committed_at, attempt, generation`` of every committed batch (the last commit of a batch wins)."""
    log = read_if_present(spark, f"{root}/log", LOG_SCHEMA)
    if log is None:
        log = spark.createDataFrame([], LOG_SCHEMA)
    last = F.max(F.struct("committed_at", "attempt", "generation")).alias("last")
    return log.groupBy("batch").agg(last).select("batch", "last.*")


def _generation(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """The number of snapshots so far, and the path of the latest."""
    log = read_if_present(spark, f"{root}/snapshot_log", SNAPSHOT_LOG)
    last = log.orderBy(F.col("generation").desc()).first() if log else None
    return (last.generation, f"{root}/{last.folder}") if last else (0, None)


def last_committed_batch(spark: SparkSession, root: str) -> int | None:
    """The highest committed batch number, or None before the first commit."""
    return committed(spark, root).agg(F.max("batch")).collect()[0][0]


def _committed_facts(spark: SparkSession, root: str, name: str, attempts: DataFrame) -> DataFrame:
    schema = T.StructType([*retail.RAW_SCHEMAS[name].fields, T.StructField("attempt", T.StringType())])
    rows = read_if_present(spark, f"{root}/facts/{name}", schema)
    if rows is None:
        return spark.createDataFrame([], retail.RAW_SCHEMAS[name])
    return rows.join(F.broadcast(attempts.select("attempt")), "attempt", "left_semi").drop("attempt")


def _attempts_holding(spark: SparkSession, root: str, done: DataFrame, touched: DataFrame) -> DataFrame:
    """Committed attempts that hold rows of any ``touched`` order, from the touched-id index."""
    index = read_if_present(spark, f"{root}/touched", TOUCHED)
    if index is None:
        return spark.createDataFrame([], "attempt string")
    committed_index = index.join(F.broadcast(done.select("attempt")), "attempt", "left_semi")
    return committed_index.join(touched, "order_id", "left_semi").select("attempt").distinct()


def prepare_dimensions(spark: SparkSession, root: str, dimensions: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean the dimension tables once and write them under ``root/dimensions``.

    Returns silver customers and sellers and the translated products, read
    back from the written copy, to pass to every :func:`apply_batch` of a run
    instead of re-cleaning whole dimension tables for each batch.
    """
    folder = f"{root}/dimensions/{uuid.uuid4().hex}"
    silver = {n: retail.silver_table(n, retail.bronze_table(n, dimensions[n])) for n in DIMENSION_TABLES}
    prepared = {
        "customers": silver["customers"],
        "sellers": silver["sellers"],
        "translated_products": retail.translate_categories(silver["products"], silver["category_translation"]),
    }
    for name, df in prepared.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in prepared}


PREPARED_TABLES = ("customers", "sellers", "translated_products")


def apply_batch(
    spark: SparkSession, root: str, batch: int, facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame],
    compact_every: int = COMPACT_EVERY,
) -> str:
    """Apply one batch of raw fact rows to the incremental sales table at ``root``; returns its attempt id.

    ``dimensions`` are the raw dimension tables or, better, the output of
    :func:`prepare_dimensions`.  Re-applying a batch must carry the same orders.
    After ``compact_every`` batches since the last one, a snapshot is taken.
    """
    prepared = all(t in dimensions for t in PREPARED_TABLES)
    needed = FACT_TABLES if prepared else (*FACT_TABLES, *DIMENSION_TABLES)
    missing = [t for t in needed if t not in {**facts, **dimensions}]
    if missing:
        raise ValueError(f"batch {batch} lacks tables {missing}")
    with shuffled_joins(spark):
        return _apply(spark, root, batch, facts, dimensions, compact_every, prepared)


def _apply(
    spark: SparkSession, root: str, batch: int, facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame],
    compact_every: int, prepared: bool,
) -> str:
    attempt = uuid.uuid4().hex
    generation, _ = _generation(spark, root)
    done = committed(spark, root).where(F.col("batch") != batch)
    fact_paths = {n: f"{root}/facts/{n}/attempt={attempt}" for n in FACT_TABLES}
    touched_path = f"{root}/touched/generation={generation}/attempt={attempt}"
    touched_ids = None
    for name in FACT_TABLES:
        ids = facts[name].where(F.col("order_id").isNotNull()).select("order_id")
        touched_ids = ids if touched_ids is None else touched_ids.unionByName(ids)
    writes = [
        (facts[n].select(*retail.RAW_SCHEMAS[n].names), fact_paths[n]) for n in FACT_TABLES
    ] + [(touched_ids.distinct(), touched_path)]
    # The five writes are independent jobs; submitting them together lets
    # Spark schedule their tasks side by side.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(lambda d, p: d.write.mode("overwrite").parquet(p), df, path) for df, path in writes]:
            f.result()
    new = {n: spark.read.schema(retail.RAW_SCHEMAS[n]).parquet(fact_paths[n]) for n in FACT_TABLES}
    touched = spark.read.schema("order_id string").parquet(touched_path)

    # Earlier rows of the touched orders live only in attempts whose touched
    # ids include them; the facts are partitioned by attempt, so only those
    # partitions are read.
    holding = _attempts_holding(spark, root, done, touched)
    raw = {}
    for name in FACT_TABLES:
        rows = _committed_facts(spark, root, name, holding).unionByName(new[name])
        raw[name] = rows.join(touched, "order_id", "left_semi")
    if not prepared:
        for name in DIMENSION_TABLES:
            raw[name] = dimensions[name]
    silver = {n: retail.silver_table(n, retail.bronze_table(n, df)) for n, df in raw.items()}
    if prepared:
        silver.update({n: dimensions[n] for n in PREPARED_TABLES})
    gold = retail.stage_gold(silver).withColumn("attempt", F.lit(attempt))
    balanced(gold, ["english_category_name"]).write.mode("append").partitionBy("english_category_name", "attempt").parquet(f"{root}/gold/{generation}")
    entry = spark.createDataFrame([(batch, attempt, generation)], "batch bigint, attempt string, generation bigint")
    entry.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/log")
    if committed(spark, root).where(F.col("generation") == generation).count() >= compact_every:
        compact(spark, root)
    return attempt


def compact(spark: SparkSession, root: str) -> None:
    """Write the current rows as a snapshot, from which later reads start.

    A snapshot that fails half-way has no entry in the log and is never read.
    """
    generation, _ = _generation(spark, root)
    folder = f"snapshots/{generation + 1}-{uuid.uuid4().hex}"
    write_partitioned(read_current(spark, root), f"{root}/{folder}", ["english_category_name"], "snapshot")
    entry = spark.createDataFrame([(generation + 1, folder)], SNAPSHOT_LOG)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/snapshot_log")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current sales table: per order, the rows of the last commit that touched it."""
    generation, snapshot = _generation(spark, root)
    schema = T.StructType([*retail.GOLD_SCHEMA.fields, T.StructField("attempt", T.StringType())])
    gold = read_if_present(spark, f"{root}/gold/{generation}", schema)
    touched = read_if_present(spark, f"{root}/touched/generation={generation}", "order_id string, attempt string")
    before = spark.read.schema(retail.GOLD_SCHEMA).parquet(snapshot) if snapshot else spark.createDataFrame([], retail.GOLD_SCHEMA)
    before = before.select(*retail.GOLD_COLUMNS)
    if gold is None or touched is None:
        return before
    latest = (
        touched.join(F.broadcast(committed(spark, root)), "attempt")
        .groupBy("order_id").agg(F.max_by("attempt", F.col("committed_at")).alias("attempt"))
    )
    recent = gold.join(latest, ["order_id", "attempt"]).select(*retail.GOLD_COLUMNS)
    return before.join(latest, "order_id", "left_anti").select(*retail.GOLD_COLUMNS).unionByName(recent) if snapshot else recent
