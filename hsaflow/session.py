"""Spark session settings and the shared work folder used by writing jobs.

Every job in this package is a plain DataFrame function; the session only
needs settings that make those plans scale: adaptive execution (runtime
re-planning, partition coalescing and skew-join splitting), a broadcast
threshold that Spark checks against measured sizes, and UTC session time.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Broadcast a join side only when its size, measured at runtime from the
# finished shuffle stage that produced it, is below this bound; larger sides
# use a sort-merge join. Planning-time broadcasts, which rest on estimated
# sizes, are switched off.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def scaled_settings(cores: int) -> dict[str, str]:
    """Settings for a session with `cores` task slots.

    The shuffle partition count is a starting point: adaptive execution
    coalesces small partitions to about the advisory size and splits skewed
    ones, so it only needs to be large enough for the biggest shuffle.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(8, cores * 2)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str | None = None, app_name: str = "hsaflow",
                  cores: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    local = (master or "local").startswith("local")
    conf = scaled_settings(cores or (os.cpu_count() if local else 0) or 8)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.master.startswith("local") and "spark.sql.shuffle.partitions" not in (extra or {}):
        # On a cluster, start from a few partitions per task slot; adaptive execution coalesces.
        slots = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(max(200, 3 * slots)))
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs, taken from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path named by the
    cluster's configuration. Only a local-mode session without the setting
    gets a fresh private folder, which is then also used for checkpoints.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="hsaflow-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str) -> str:
    """Folder under the shared work folder where one job keeps its outputs."""
    return f"{work_dir(spark)}/hsaflow/{job}"
