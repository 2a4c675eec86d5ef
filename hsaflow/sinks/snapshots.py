"""Versioned output folders.

A job never deletes or overwrites the folder it is given. Each write goes to
a new version folder inside it, named so that versions sort by time, and a
version counts as committed once Spark's output committer has written its
``_SUCCESS`` marker. Readers take the newest committed version, so a
replacing write becomes visible all at once, a failed or stopped write is
simply ignored, and a job may read the current version of a table while
writing the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v-"
COMMIT_MARKER = "_SUCCESS"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, the path object and the JVM view."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Committed version folders under ``base``, oldest first."""
    fs, p, jvm = filesystem(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
                out.append(name)
    return [f"{base.rstrip('/')}/{n}" for n in sorted(out)]


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version folder under ``base``, or None."""
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def new_version(base: str) -> str:
    """A fresh version folder name under ``base``, sorting after earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def mark_committed(spark: SparkSession, path: str) -> None:
    """Commit a version folder written by something other than a DataFrame writer."""
    fs, _, jvm = filesystem(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, COMMIT_MARKER), False).close()


def write_version(df: DataFrame, base: str, fmt: str, options: dict | None = None,
                  partition_by: list[str] | None = None, replace: bool = True) -> str:
    """Write ``df`` as the next version of ``base`` and return the version folder.

    With ``replace=False`` the write is refused when ``base`` already holds a
    committed version, leaving it untouched.
    """
    spark = df.sparkSession
    if not replace and current_version(spark, base) is not None:
        raise FileExistsError(f"output already exists at {base}")
    path = new_version(base)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_current(spark: SparkSession, base: str, fmt: str = "parquet", schema=None,
                 options: dict | None = None) -> DataFrame:
    """The newest committed version of ``base``."""
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed output at {base}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
