"""Ordered per-key operators that stay balanced when one key holds much of the data.

Sequence matching and sessionisation need each key's rows in time order. Partitioning
by the key alone would send a hot device (a third of all rows, say) to one task. Here
rows are partitioned by ``(key, time bucket)`` instead, every bucket is ordered
independently, and the little information that crosses bucket borders (the first rows of
the following buckets, or the row counts of the preceding ones) flows through a per-bucket summary that is tiny compared with the rows. The results are exact
for any bucket width; the width only trades task size against summary size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import materialize

DEFAULT_BUCKET_SECONDS = 600


def bucket_index(ts: Column, seconds: int) -> Column:
    """Index of the UTC-aligned bucket of ``seconds`` holding ``ts``."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(step))) / step).cast("bigint")


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c)
                             for c in right.columns])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def next_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], time_col: str,
              payload: Sequence[str], k: int,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS, out: str = "next") -> DataFrame:
    """Attach the next ``k`` rows of the same key, in order, as ``array<struct<payload>>``.

    ``order`` must start with ``time_col`` (later columns break ties). A row with fewer than
    ``k`` successors gets a shorter array. Equivalent to ``lead(…, 1..k)`` over
    ``partitionBy(keys).orderBy(order)``, without funnelling a hot key into one task.
    """
    keys = list(keys)
    part = [*keys, "_bucket"]
    item = F.struct(*[F.col(c) for c in payload])
    w = Window.partitionBy(*part).orderBy(*order)
    # The rows feed the per-bucket heads and the rows themselves; computing them once
    # keeps the upstream parsing and shuffles from running twice.
    df = materialize(df)
    win = (df.withColumn("_bucket", bucket_index(F.col(time_col), bucket_seconds))
           .withColumn("_pos", F.row_number().over(w))
           .withColumn("_within", F.collect_list(item).over(w.rowsBetween(1, k))))

    heads = (win.where(F.col("_pos") <= k)
             .groupBy(*part)
             .agg(F.sort_array(F.collect_list(F.struct(F.col("_pos"), item.alias("_item"))))
                  .alias("_h"))
             .select(*part, F.transform("_h", lambda x: x["_item"]).alias("_head")))
    following_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(1, k)
    following = heads.select(
        *part, F.slice(F.flatten(F.collect_list("_head").over(following_w)), 1, k)
        .alias("_following"))

    joined = _null_safe_join(win, following, part, "left")
    empty = F.array().cast(joined.schema["_within"].dataType)
    nxt = F.when(F.size("_within") >= k, F.col("_within")).otherwise(
        F.slice(F.concat(F.col("_within"), F.coalesce(F.col("_following"), empty)), 1, k))
    return joined.withColumn(out, nxt).drop("_bucket", "_pos", "_within", "_following")


def next_rows_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], time_col: str,
                     payload: Sequence[str], k: int, within_seconds: float,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS, out: str = "next") -> DataFrame:
    """Like :func:`next_rows`, but sure to hold only successors less than ``within_seconds`` later.

    Each bucket also gets the following bucket's rows of that span, so one shuffle and one
    window suffice. Successors further away may be missing, never those before them.
    """
    bucket_seconds = max(bucket_seconds, math.ceil(within_seconds))
    own = bucket_index(F.col(time_col), bucket_seconds)
    into = F.pmod(F.unix_micros(time_col), F.lit(bucket_seconds * 1_000_000))
    buckets = F.when(into < int(within_seconds * 1_000_000), F.array(own, own - 1)).otherwise(F.array(own))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(1, k)
    return (df.withColumn("_own", own).withColumn("_bucket", F.explode(buckets))
            .withColumn(out, F.collect_list(F.struct(*payload)).over(w))
            .where(F.col("_own") == F.col("_bucket")).drop("_own", "_bucket"))


def gap_sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: float,
                 counts: dict[str, Column], bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per gap session: keys, ``session_start``, ``last_time`` and summed ``counts``.

    Rows of one key, in time order, belong to one session while each follows the previous
    one by at most ``gap_seconds``. Sessions are first built within each bucket, where at most
    ``bucket_seconds / gap_seconds`` of them fit; those few are then merged per key.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    t = F.col(time_col)
    parts = (df.groupBy(*keys, bucket_index(t, bucket_seconds).alias("_bucket"),
                        F.session_window(t, f"{gap_us} microseconds").alias("_span"))
             .agg(F.min(t).alias("_first"), F.max(t).alias("last_time"),
                  *[F.count(F.when(c, 1)).alias(n) for n, c in counts.items()]))
    w = Window.partitionBy(*keys).orderBy("_first")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("last_time").over(w))
    opened = F.max(F.when(F.col("_opens"), F.col("_first"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (parts.withColumn("_opens", F.coalesce(pause > gap_us, F.lit(True)))
            .withColumn("session_start", opened)
            .groupBy(*keys, "session_start")
            .agg(F.max("last_time").alias("last_time"), *[F.sum(n).alias(n) for n in counts]))


def global_row_numbers(df: DataFrame, order_col: str, out: str = "row_no",
                       block: int = 1 << 20) -> DataFrame:
    """Number rows from 0 in ``order_col`` order (unique, non-null, integral) without a
    single-task sort.

    Rows are grouped into blocks of ``order_col`` values; block sizes are counted with a
    partial aggregate, turned into starting offsets over the small per-block table, and
    each block numbers its own rows in parallel.
    """
    with_block = materialize(df).withColumn(
        "_block", F.floor(F.col(order_col) / block).cast("bigint"))
    counts = with_block.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_block",
        (F.sum("_n").over(Window.orderBy("_block")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    w = Window.partitionBy("_block").orderBy(order_col)
    return (with_block.join(offsets, "_block")
            .withColumn(out, F.col("_offset") + F.row_number().over(w) - 1)
            .drop("_block", "_offset"))


def _number_in_parts(rows: DataFrame, keys: Sequence[str], part: str, order: Sequence[Column], out: str,
                     start: int = 1) -> DataFrame:
    """Number each key's rows from ``start``, where ``part`` cuts them into consecutive ranges.

    Key and range form one struct, which is never null even if a key is: rows are joined to
    their range's first number and then ordered within the same shuffle.
    """
    ranged = rows.withColumn("_part", F.struct(*keys, part)).drop(part)
    before = Window.partitionBy(*[F.col(f"_part.{k}") for k in keys]).orderBy(F.col(f"_part.{part}")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ranged.join(starts, "_part").withColumn(out, F.col("_start") + place + (start - 1))
            .drop("_part", "_start"))


def number_per_key(df: DataFrame, keys: Sequence[str], time_col: str,
                   tie_breaks: Sequence[str] = (), out: str = "point_no",
                   bucket_seconds: int = 86_400) -> DataFrame:
    """Number each key's rows from 1 in ``(time_col, *tie_breaks)`` order, in parallel.

    Rows are counted per ``(key, time bucket)``; a running sum over the small per-bucket
    table gives every bucket its starting number, and each bucket numbers its own rows.
    The input is computed once, as it feeds both the counts and the numbering.
    """
    base = materialize(df).withColumn("_bucket", bucket_index(F.col(time_col), bucket_seconds))
    order = [F.col(time_col), *[F.col(c) for c in tie_breaks]]
    return _number_in_parts(base, keys, "_bucket", order, out)


def blocked(df: DataFrame, number_col: str, before: int, after: int,
            block: int = 1 << 16) -> DataFrame:
    """Copy rows so that a frame of ``before`` rows back and ``after`` rows ahead can be
    evaluated per ``(key, _blk)`` partition instead of per key.

    ``number_col`` numbers each key's rows consecutively. Every row is emitted for its own
    block (``_own`` true) and, as read-only context, for the neighbouring block whose frames
    reach it. Window functions partitioned by ``(*keys, "_blk")`` and ordered by
    ``number_col`` then give exact results on the ``_own`` rows.
    """
    block = max(block, before, after, 1)
    n = F.col(number_col) - 1
    blk = (n / block).cast("bigint")
    off = F.pmod(n, F.lit(block))
    copies = F.array(F.struct(blk.alias("b"), F.lit(True).alias("own")))
    if before > 0:
        copies = F.when(off >= block - before,
                        F.concat(copies, F.array(F.struct((blk + 1).alias("b"),
                                                          F.lit(False).alias("own"))))
                        ).otherwise(copies)
    if after > 0:
        copies = F.when((off < after) & (blk > 0),
                        F.concat(copies, F.array(F.struct((blk - 1).alias("b"),
                                                          F.lit(False).alias("own"))))
                        ).otherwise(copies)
    return (df.withColumn("_c", F.explode(copies))
            .withColumn("_blk", F.col("_c.b")).withColumn("_own", F.col("_c.own")).drop("_c"))


def number_by_order(df: DataFrame, keys: Sequence[str], order_col: str, out: str = "row_no",
                    block: int = 1 << 20, start: int = 0) -> DataFrame:
    """Number each key's rows consecutively from ``start`` in ``order_col`` order, where
    ``order_col`` is integral and unique within a key.

    Like :func:`global_row_numbers` but per key: counts per ``(key, block of order
    values)``, starting offsets from a running sum over that small table, and per-block
    numbering in parallel.
    """
    base = materialize(df).withColumn("_block", F.floor(F.col(order_col) / block).cast("bigint"))
    return _number_in_parts(base, keys, "_block", [F.col(order_col)], out, start)
