"""Small file-system queries through Hadoop's FileSystem API, so they work on any storage
Spark can write to (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def last_batch(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The newest committed ``batch_id=<n>`` folder below ``path``, with n less than ``before``."""
    if before is not None and exists(spark, f"{path}/batch_id={before - 1}/_SUCCESS"):
        return f"{path}/batch_id={before - 1}"
    ids = sorted((int(d[9:]) for d in child_dirs(spark, path) if d.startswith("batch_id=")), reverse=True)
    for i in ids:
        if (before is None or i < before) and exists(spark, f"{path}/batch_id={i}/_SUCCESS"):
            return f"{path}/batch_id={i}"
    return None


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder to its place.

    Where storage moves folders file by file, an interrupted move is taken up again: files
    keep their names, and the mark of success comes last.
    """
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if not fs.exists(dst):
        fs.mkdirs(dst.getParent())
        if fs.rename(src, dst):
            return
    files, top = fs.listFiles(src, True), fs.makeQualified(src).toString()
    names = []
    while files.hasNext():
        names.append(files.next().getPath().toString()[len(top) + 1:])
    for name in sorted(names, key=lambda n: n == "_SUCCESS"):
        _, old = _fs(spark, f"{source}/{name}")
        _, new = _fs(spark, f"{target}/{name}")
        if not fs.exists(new):
            fs.mkdirs(new.getParent())
            if not fs.rename(old, new):
                raise OSError(f"could not move {source}/{name}")
