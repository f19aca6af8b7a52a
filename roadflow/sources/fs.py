"""Hadoop-filesystem helpers, so folder handling works on HDFS, S3 and local
paths alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath, _ = _fs_and_path(spark, path)
    fs.create(jpath, True).close()


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the data files directly in ``folder`` (hidden files skipped)."""
    fs, jpath, _ = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")) and n.endswith(suffix))


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders directly in ``folder`` (hidden ones skipped)."""
    fs, jpath, _ = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def move(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` unless ``dst`` already exists (idempotent);
    raises when the rename fails and ``dst`` is still missing."""
    fs, jsrc, jvm = _fs_and_path(spark, src)
    jdst = jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(jdst):
        return False
    fs.mkdirs(jdst.getParent())
    renamed = bool(fs.rename(jsrc, jdst))
    if not renamed and not fs.exists(jdst):
        raise OSError(f"could not move {src} to {dst}")
    return renamed


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath, _ = _fs_and_path(spark, path)
    fs.mkdirs(jpath)
