"""Table writers: partitioned folders, per-batch changelog folders and keyed merges.

Output goes to folders on shared storage. A merge writes a new version folder and never
rewrites a committed one, so readers always see a complete version.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.session import materialize
from logloom.sinks import fs


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      mode: str = "append") -> None:
    """Write ``df`` as Parquet folders per value of ``partition_by`` (e.g. one per route)."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_text(df: DataFrame, column: str, path: str) -> None:
    """One line per row of the string ``column``."""
    df.select(column).write.mode("append").text(path)


def _committed(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/_SUCCESS")


def batch_log_sink(path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/batch_id=<id>``.

    A replayed batch whose folder is already committed is skipped, so a restart does not
    write the batch twice; what an interrupted try has left is overwritten.
    """
    def write(batch_df: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch_id={batch_id}"
        if _committed(batch_df.sparkSession, target):
            return
        batch_df.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(target)
    return write


def latest_per_key(log: DataFrame, keys: Sequence[str], version_col: str = "batch_id") -> DataFrame:
    """The newest row of every key in a change log."""
    newest = F.max_by(F.struct(*[c for c in log.columns if c not in keys]), F.col(version_col))
    return log.groupBy(*keys).agg(newest.alias("_r")).select(*keys, "_r.*")


def changelog_from_updates(log: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                           version_col: str = "batch_id") -> DataFrame:
    """Retract-and-add rows from a log of updated aggregate rows.

    For every key and version where the row changed: a retraction (``is_add`` false) of the
    previous row, when there was one, then an addition of the new row.
    """
    w = Window.partitionBy(*keys).orderBy(version_col)
    prev = [F.lag(c).over(w).alias(f"_old_{c}") for c in value_cols]
    staged = log.select(*keys, version_col, *value_cols, *prev,
                        F.lag(version_col).over(w).alias("_had"))
    old = F.struct(F.lit(False).alias("is_add"), *[F.col(f"_old_{c}").alias(c) for c in value_cols])
    new = F.struct(F.lit(True).alias("is_add"), *[F.col(c).alias(c) for c in value_cols])
    changes = F.when(F.col("_had").isNotNull(), F.array(old, new)).otherwise(F.array(new))
    return staged.select(*keys, version_col, F.explode(changes).alias("_c")) \
        .select(*keys, version_col, "_c.*")


_VERSION = re.compile(r"^merge_version=(\d+)$")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all version folders, committed or left by an interrupted merge."""
    return sorted(int(m.group(1)) for m in map(_VERSION.match, fs.child_dirs(spark, path)) if m)


def _day_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The newest committed folder of every day of a merged table."""
    latest = {}
    for v in _versions(spark, path):
        if _committed(spark, f"{path}/merge_version={v}"):
            for name in fs.child_dirs(spark, f"{path}/merge_version={v}"):
                latest[name.removeprefix("day_part=")] = f"{path}/merge_version={v}/{name}"
    return latest


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a merged table, or None before the first merge."""
    folders = _day_folders(spark, path)
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders.values()).drop("merge_version", "day_part")


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 day: Column) -> DataFrame:
    """Insert new keys and overwrite existing ones with the incoming rows.

    ``day`` is a date that all rows of one key share, such as the day of a message's
    timestamp. A merge rewrites only the days its rows touch, as a new committed version
    folder; other days keep their files, and no committed folder is ever changed. Incoming
    copies of one key are identical, so any of them stands for the key; merging the same rows
    again yields the same table, and merging no rows writes nothing.
    """
    # computed once: it feeds both the list of touched days and the rewrite
    incoming = materialize(updates.withColumn("day_part", F.coalesce(day.cast("string"), F.lit("none")))
                           .dropDuplicates(list(keys)))
    # calendar days, so a short list however many rows come in
    touched = sorted(r["day_part"] for r in incoming.select("day_part").distinct().collect())
    current = _day_folders(spark, path)
    if not touched:
        return updates if not current else read_merged(spark, path)
    merged = incoming
    old_paths = [current[d] for d in touched if d in current]
    if old_paths:
        old = (spark.read.option("basePath", path).parquet(*old_paths).drop("merge_version")
               .withColumn("day_part", F.col("day_part").cast("string")))
        same = reduce(and_, [old[k].eqNullSafe(incoming[k]) for k in keys])
        merged = old.join(incoming, same, "left_anti").unionByName(incoming)
    version = max(_versions(spark, path), default=0) + 1
    # rebalancing splits the files of a large day and joins those of small ones
    (merged.hint("rebalance", F.col("day_part")).write.mode("errorifexists").partitionBy("day_part")
     .parquet(f"{path}/merge_version={version}"))
    return read_merged(spark, path)
