"""Versioned snapshots: publish a complete table, read the newest complete one.

A snapshot is written into a new version folder below a root, never over the
previous one, so readers keep working while a rebuild runs.  The output
committer writes ``_SUCCESS`` only after every task has committed; readers
take the newest version that has it, so a half-written version is never
seen and a failed write simply leaves an incomplete folder behind that
nobody reads.  Listing uses the Hadoop file system of the root path, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def list_versions(spark: SparkSession, root: str, complete_only: bool = True) -> list[str]:
    """Version folder names below ``root``, oldest first."""
    fs, hroot = _fs_and_path(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        if not name.startswith(VERSION_PREFIX):
            continue
        if complete_only and not fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
            continue
        names.append(name)
    return sorted(names)


def next_version_name(spark: SparkSession, root: str) -> str:
    """A version name that sorts after every existing one."""
    existing = list_versions(spark, root, complete_only=False)
    stamp = time.time_ns()
    if existing:
        last = int(existing[-1][len(VERSION_PREFIX):])
        stamp = max(stamp, last + 1)
    return f"{VERSION_PREFIX}{stamp:020d}"


def publish(df: DataFrame, root: str, sort_by: str | None = None) -> str:
    """Write ``df`` as a new complete version below ``root``; return its path.

    ``sort_by`` sorts rows within each output file so Parquet min/max
    statistics let lookups on that column skip row groups.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{next_version_name(spark, root)}"
    out = df.sortWithinPartitions(sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return path


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version, or None when there is none."""
    versions = list_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version as a DataFrame."""
    path = latest_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot below {root}")
    return spark.read.parquet(path)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of the data below ``path``: every file's path, size and
    modification time.  A derived snapshot stored under this digest is reused
    while the input is unchanged and rebuilt as soon as a file is added,
    removed or replaced."""
    fs, hpath = _fs_and_path(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:20]
