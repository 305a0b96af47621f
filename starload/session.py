"""Session defaults and the shared working folder.

Jobs that write files (sinks, table loads, exports, streaming checkpoints)
need a folder every executor can reach. On a cluster that is the shared
folder named by ``spark.checkpoint.dir``; the same folder holds RDD/Dataset
checkpoints that cut long lineages. Only a local-mode session with no
checkpoint folder gets a private temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcast when a side proves small, splitting skewed partitions otherwise)
# and coalesces small shuffle partitions; timestamps are compared in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Merge shuffle partitions up to the size below, not only down to one per core.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # Saved lineage cuts go when nothing reads them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.bucketing.enabled": "true",
    # Shuffle partitions are coalesced at run time towards this size, and a
    # partition several times larger is treated as skewed and split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (join buffers, seen keys, window totals) can outgrow
    # memory; RocksDB keeps it on local disk with incremental checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "starload", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a private temporary folder,
    registered as its checkpoint folder. A cluster session without it is an
    error, since a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write files need a "
            "folder shared by all executors")
    root = tempfile.mkdtemp(prefix="starload-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, with its lineage
    cut: later steps read the saved rows instead of recomputing them, and a
    lost executor costs a re-read, not a re-run of the whole plan."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        root = shared_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/starload-runs/{name}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, name: str) -> str:
    """Create a new catalog database stored under a fresh run folder."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, db)
    spark.sql(f"CREATE DATABASE `{db}` LOCATION '{location}'")
    return db
