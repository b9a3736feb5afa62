"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Order-level tables (one row per order) should not be broadcast; small lookups still are.
    "spark.sql.autoBroadcastJoinThreshold": str(2 * 1024 * 1024),
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "procura") -> SparkSession:
    """A local session with the settings the library is tuned and tested for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = 200 * 1024**2, minimum: int = 8) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``.

    Aims at about ``target_partition_bytes`` per shuffle partition so that each
    task's share fits in executor memory; adaptive execution then coalesces
    partitions that turn out small and splits skewed ones.  For 100 TB of
    orders this gives about half a million partitions."""
    return max(minimum, -(-int(input_bytes) // int(target_partition_bytes)))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for state, checkpoints and intermediate tables.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``), read from
    the session, so that every executor sees it.  A job never falls back to a
    machine-local folder: without the setting it stops with an error.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
            "spark.checkpoint.dir", None
        )
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work folder for one job run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def list_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Numbers n of the sub-folders ``<root>/<name>=<n>`` that hold a completed write (_SUCCESS)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        leaf = status.getPath().getName()
        if status.isDirectory() and leaf.startswith(f"{name}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(leaf.split("=", 1)[1]))
    return sorted(found)
