"""Small file-system operations through Hadoop's FileSystem API, so commit
markers and version folders work the same on local disk, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one left by an earlier attempt)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers with a commit marker under ``root/_committed``, ascending."""
    names = list_names(spark, f"{root}/_committed")
    return sorted(int(n) for n in names if n.isdigit())


def commit(spark: SparkSession, root: str, version: int) -> None:
    touch(spark, f"{root}/_committed/{version}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder with all it holds. Only for folders that the caller wrote in the same run."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)
