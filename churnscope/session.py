"""Session settings and the shared working folder.

Jobs that store tables or stream checkpoints need a folder that every
executor and the driver can reach.  On a cluster that folder is the one named
in ``spark.checkpoint.dir``; this module reads it from the running session and
never invents a machine-local one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every analysis here is written for: adaptive execution (runtime
#: coalescing of small shuffle partitions, skew-join splitting, and
#: size-checked broadcast of small join sides) and a fixed time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "churnscope", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir`` and
    then to the session's warehouse folder.  A warehouse on the local disk is
    accepted only if the session runs in one process, as executors of a
    cluster would each write to a disk of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.sql.warehouse.dir", None)
    local = not root or root.startswith("file:") or "://" not in root
    one_process = spark.sparkContext.master.partition("[")[0] == "local"
    if not root or local and not one_process:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path under :func:`checkpoint_root`.

    The path is only named here; Spark creates it on first write.
    """
    return os.path.join(checkpoint_root(spark), f"churnscope-{purpose}-{uuid.uuid4().hex[:12]}")


def stored_copy(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under :func:`checkpoint_root` and
    return it read back.

    For results that several branches of one plan read: they then share one
    computation instead of each repeating it (with its shuffles), and the
    lineage is cut, so a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
