"""Where jobs keep the tables they write for themselves.

Jobs that cut lineage or keep streaming progress write under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a folder of its own, so nothing is ever
written to a machine-local folder of a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one only in local mode."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="orderlake-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/orderlake/{job}-{uuid.uuid4().hex}"


MB = 1 << 20
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of raw data on ``total_cores``.

    * shuffle partitions: enough for ~``target_partition_bytes`` per reduce
      task (at least two waves of the cores); adaptive execution then merges
      small ones and splits skewed ones;
    * skew join: a partition five times the median and above 256 MB is split;
    * scan splits of 256 MB keep scan tasks few but spill-free;
    * the RocksDB state store keeps streaming de-duplication state off-heap.

    Apply them when building the session: ``SparkSession.builder.config(map=...)``.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MB),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
        STATE_STORE: ROCKSDB,
    }


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB on the executors' disks, not on the heap."""
    return _setting(spark, STATE_STORE, ROCKSDB)


def shuffled_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Joins run inside are shuffled unless they ask for a broadcast.

    A broadcast passes through the driver.  One is cheap, but those of a job that
    repeats its joins for every batch add up.
    """
    return _setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return it with a fresh lineage.

    Used before iterative work (model training) that reads the same rows many
    times: a lost executor then recomputes from the checkpoint, not from the
    whole plan that built the rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
