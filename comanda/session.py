"""Session construction and the shared work folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Rows of a table that one task takes where it has to hold them all in memory.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None,
    app_name: str = "comanda",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for these jobs.

    Adaptive execution re-plans joins and partition counts from runtime sizes
    (broadcasting a side only when its measured size is under the threshold)
    and splits skewed shuffle partitions, which matters because one
    restaurant or state can hold a large share of all orders.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged tables and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session that
    has none gets a fresh private folder, so a cluster job never writes to a
    machine-local path that other executors cannot see.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage for this cluster"
            )
        root = tempfile.mkdtemp(prefix="comanda-work-")
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:
            # Core settings may be read-only at runtime; the checkpoint dir
            # set below is what later calls find.
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the work root and read back, which cuts its lineage."""
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` into parts of ``ROWS_PER_TASK``.

    Spark sizes the parts of its own shuffles by their compressed bytes, which say
    little about the hash tables made from them.  Aggregates by ``keys`` (and more
    columns) that follow run within a part, so their memory doesn't grow with the table.
    """
    parts = -(-rows // ROWS_PER_TASK)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)


def cluster_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    * Scan splits of ``target_partition_bytes`` (128 MB to 256 MB keeps a
      task's decoded rows well inside executor memory).
    * Shuffles start with enough partitions for the whole input at the
      target size (never fewer than two waves of tasks) and adaptive
      execution coalesces what turns out smaller, so aggregates over a
      100 TB order table start near 400,000 partitions and small ones shrink.
    * Skewed shuffle partitions (one restaurant or state holding a large
      share of rows) are split for sort-merge joins, and broadcasts stay
      behind Spark's measured-size threshold.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
