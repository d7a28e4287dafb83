"""Session helpers: time zone, shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shoplens", driver_memory: str = "16g") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI).

    In local mode the driver JVM runs every task, so its heap is the
    executors' memory; on a cluster the deployment sets executor sizes.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC instants; dates and hours are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only when that is unset
    (a local session, as in tests) a fresh folder under the system temporary
    directory is created and registered.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.removeprefix("file:")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().removeprefix("file:")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder inside the shared folder, one per job run."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
