"""Spark session settings and the shared working folder for stored results.

Every job that stores frames or cuts lineage needs a folder that all executors
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``
(or ``spark.crashlens.work.dir``).  Only a local-mode session without either setting
gets a fresh temporary folder, which then also becomes its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.crashlens.work.dir"

# Settings that suit the crash jobs: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and timestamps are read in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crashlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the crash-job defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored results and checkpoints.

    Read from the session: ``spark.crashlens.work.dir``, else ``spark.checkpoint.dir``
    or the context's checkpoint folder.  A local session with neither gets a new
    temporary folder, set as its checkpoint folder too.  A cluster session with
    neither is an error, since a machine-local folder is not shared.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.crashlens.work.dir) to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="crashlens-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work folder for one run of a job."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    spark.sparkContext.setCheckpointDir(work_dir(spark).rstrip("/") + "/checkpoints")
