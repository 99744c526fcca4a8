"""Session helpers: building a session for scripts and finding shared work folders.

Jobs that write intermediate tables, checkpoints, saved models or sink output put them
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting points at
shared storage that every executor can reach, so a lost executor never loses a written
table. Each run takes its own sub-folder, so concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). Only when
    neither is set does it fall back to a sub-folder of the warehouse, which a cluster
    also keeps on shared storage; that fallback is then registered as the checkpoint
    folder so ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tributary/{purpose}-{uuid.uuid4().hex[:12]}"


def build_session(master: str = "local[*]", app: str = "tributary", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE and Arrow on.

    ``checkpoint_dir`` is applied only when the environment has not already set
    ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Streaming state (replay dedupe keys, counts) in RocksDB: off-heap, spills to
        # local disk and is checkpointed incrementally, so large key sets do not
        # pressure the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpointed(df):
    """``df`` written to the session's shared checkpoint folder (resolved first, see
    ``shared_root``) and read back with its lineage cut."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
