"""Joins: event-time window joins and dimension lookups.

A dimension is broadcast only when the optimizer's size estimate of the (already
projected and filtered) dimension is below a byte bound; otherwise an ordinary shuffle
join is planned, and adaptive execution may still switch to a broadcast at run time
using measured sizes, or split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def maybe_broadcast(dim: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast only when its estimated size is known to be small."""
    size = estimated_bytes(dim)
    if size is not None and size <= max_bytes:
        return F.broadcast(dim)
    return dim


def one_row_per_key(dim: DataFrame, key: str, latest_by: str | None = None) -> DataFrame:
    """Reduce a dimension to one row per key (the latest by ``latest_by`` when given)."""
    others = [c for c in dim.columns if c != key]
    if latest_by is None:
        return dim.groupBy(key).agg(*[F.first(c).alias(c) for c in others])
    picked = F.max_by(F.struct(*others), F.col(latest_by))
    return dim.groupBy(key).agg(picked.alias("_row")).select(key, "_row.*")


def lookup_join(facts: DataFrame, dim: DataFrame, fact_key: Column | str, dim_key: str,
                how: str = "inner", found_col: str | None = None,
                max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Attach dimension columns to every fact row by key.

    ``how`` is ``inner`` (facts without a dimension row are dropped) or ``left`` (kept, with
    nulls). With ``found_col``, a boolean column tells a miss from a dimension row whose
    attributes are themselves null.
    """
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    d = dim.select(F.col(dim_key).alias("_dim_key"), *[c for c in dim.columns if c != dim_key])
    if found_col:
        d = d.withColumn(found_col, F.lit(True))
    d = maybe_broadcast(d, max_broadcast_bytes)
    joined = facts.join(d, fk == d["_dim_key"], how).drop("_dim_key")
    if found_col:
        joined = joined.withColumn(found_col, F.coalesce(F.col(found_col), F.lit(False)))
    return joined


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], time_ms_col: str,
                window_ms: int, left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Inner equi-join of rows with equal ``keys`` in the same tumbling event-time window.

    Windows are ``[k * window_ms, (k + 1) * window_ms)`` of the epoch-millisecond column.
    The window index becomes part of the join key, so a hot key is spread over as many
    join partitions as it has windows.
    """
    def prep(df: DataFrame, cols: Sequence[str], side: str) -> DataFrame:
        win = (F.col(time_ms_col) - F.pmod(F.col(time_ms_col), F.lit(window_ms))).alias("_w")
        return df.select(*keys, win, *[F.col(c).alias(f"{side}_{c}") for c in cols])

    lhs, rhs = prep(left, left_cols, "left"), prep(right, right_cols, "right")
    return lhs.join(rhs, [*keys, "_w"], "inner") \
        .withColumn("window_start", F.timestamp_millis(F.col("_w"))).drop("_w")
