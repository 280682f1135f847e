"""Versioned table snapshots.

A job never overwrites the folder it reads.  Each run writes the next
version to ``<root>/version=<n>``; Spark's committer writes ``_SUCCESS``
only when every task has committed, so a version becomes visible as one
unit.  Readers take the highest committed version.  A version number can
carry a position (for example the last applied extract), which makes a
restarted job skip work already recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_numbers(spark: SparkSession, root: str, prefix: str, marker: str | None = "_SUCCESS") -> list[int]:
    """Numbers of the folders ``<prefix><number>`` under ``root`` that hold ``marker``, ascending."""
    fs, p, jvm = hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    folders = [status.getPath() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(
        int(folder.getName()[len(prefix):]) for folder in folders
        if folder.getName().startswith(prefix)
        and (marker is None or fs.exists(jvm.org.apache.hadoop.fs.Path(folder, marker)))
    )


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write has committed, ascending."""
    return committed_numbers(spark, root, VERSION_PREFIX)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version}"


def write_snapshot(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of the table at ``root``.

    Without a version number the next one after the latest is used.  An
    existing uncommitted folder of the same version (a crashed attempt) is
    replaced; a committed one is replaced with identical content, so a
    retried write is idempotent.
    """
    spark = df.sparkSession
    if version is None:
        last = latest_version(spark, root)
        version = 0 if last is None else last + 1
    df.write.mode("overwrite").parquet(version_path(root, version))
    return version


def read_snapshot(
    spark: SparkSession, root: str, version: int | None = None
) -> DataFrame | None:
    """The given or latest committed version, or None when there is none."""
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            return None
    return spark.read.parquet(version_path(root, version))
