"""Session construction and shared-storage helpers.

Jobs that cut lineage (k-means passes, linkage rounds, connected
components, ALS) write intermediate tables under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; it is read from the session and only filled in here when it is
missing and the session runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it up if needed.

    The folder comes from ``spark.checkpoint.dir`` (or an already set
    SparkContext checkpoint directory).  Only a local-mode session without
    either gets a fresh private folder, since a machine-local path would be
    invisible to executors on a cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root:
        if current is None:
            sc.setCheckpointDir(root)
        return root
    if current is not None:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so that jobs can cut lineage and resume after a stop")
    root = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder path under the checkpoint root for one run of a job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tessera/{job}/{run_id or uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


STATE_ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_state(df, path: str) -> None:
    """Write an intermediate table with small row groups.

    Iterative jobs read their state back every round; small row groups
    keep each reading task's decode buffer small, so many concurrent
    tasks fit in a modest heap.
    """
    (df.write.mode("overwrite").option("parquet.block.size", STATE_ROW_GROUP_BYTES)
       .parquet(path))


def saved_stage(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that an earlier run completed under ``folder``, or else the result of ``build``, written there.

    Every attempt has a folder of its own, so what a stopped run left is neither read nor deleted.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    root = jvm_path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    attempts = [status.getPath() for status in files.listStatus(root)] if files.exists(root) else []
    for attempt in attempts:
        if files.exists(jvm_path(attempt, "_SUCCESS")):
            return spark.read.parquet(attempt.toString())
    path = f"{folder}/{uuid.uuid4().hex}"
    build().write.parquet(path)
    return spark.read.parquet(path)
