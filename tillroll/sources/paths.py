"""Path checks and moves through the cluster's file system (local, HDFS or object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder that the caller made to a new place; false when there is no such folder."""
    jvm = spark.sparkContext._jvm
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(old):
        return False
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise FileExistsError(f"{source} cannot be moved to {target}")
    return True
