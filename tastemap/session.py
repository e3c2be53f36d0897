"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the rating jobs at any scale: adaptive execution
# re-plans joins and coalesces partitions from runtime sizes, and splits
# skewed join partitions (one item may hold a tenth of all ratings).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows already dealt by user are joined and ranked by (user, item) where they are.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per user-item pair for current ratings, one
    # per id for distinct counts) grows with the data: keep it in RocksDB on
    # local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tastemap",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` as configured for the cluster. Only a local
    session without that setting gets a fresh private folder, since a
    machine-local folder is meaningless to executors on other hosts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors before running jobs that checkpoint")
        root = tempfile.mkdtemp(prefix="tastemap-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def tasks_for(rows, rows_per_task: int) -> int:
    """Tasks that deal ``rows`` into shares of about ``rows_per_task``, and at least one per core.

    The session's number of shuffle partitions is fixed, so what one task holds would grow with the rows.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a fresh folder under the checkpoint root
    and return it read back.

    This cuts lineage like a reliable checkpoint, but computes the data once
    (an eager ``checkpoint()`` of an uncached DataFrame computes it twice:
    once to count, once to write). The table lives on the shared storage
    named by ``spark.checkpoint.dir``, so it survives the loss of executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
