"""Top-N, overall and per group, with explicit tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order``.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps its own top
    ``n`` and only those reach the final merge, so no full sort or single-task shuffle.
    """
    top = df.orderBy(*order).limit(n)
    if rank_col is None:
        return top
    # The ``n`` survivors are ranked in one small window; n is bounded by the caller.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, n: int, group: Sequence[str], order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group by ``order``, numbered from 1.

    Spark plans ``row_number() <= n`` with a per-partition group limit before the shuffle,
    so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))
