"""Intermediate tables and row keys shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.session import new_work_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, whatever executor is lost.
    The folder belongs to this run; it may be cleared once the job's results are stored.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_keys(*cols: Column) -> list[Column]:
    """Two 64-bit hashes that name a row by content, also where its id is null or repeated."""
    return [F.xxhash64(*cols).alias("_k1"),
            F.xxhash64(F.lit("row"), *reversed(cols)).alias("_k2")]


def with_columns(docs: DataFrame, row: str, new: dict[str, Column]) -> list[Column]:
    """Columns of ``docs`` packed in struct ``row``, with ``new`` ones replacing their namesakes."""
    kept = [c for c in docs.columns if c.lower() not in {n.lower() for n in new}]
    return [F.col(row)[c].alias(c) for c in kept] + [v.alias(k) for k, v in new.items()]
