"""File-system operations through Hadoop's FileSystem API.

Paths may live on any file system Spark can reach (HDFS, a shared mount,
an object store), so metadata operations go through the JVM's Hadoop client
rather than Python's local ``os`` module. Only small control files (progress
markers) are written from the driver; data is always written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder, or raise; a folder move is one atomic step on HDFS and local disks, not on object stores."""
    fs, p = _path(spark, src)
    _, q = _path(spark, dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(p, q):
        raise OSError(f"could not move {src} to {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty if it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    fs, p = _path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file (a marker)."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker), replacing any earlier one."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging space); never call it on input paths."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
