"""Order-dependent windows over one ordered feed.

Count-or-time windows are sequential by definition: a window opens at the first row not
yet in a window, takes following rows while they are less than ``seconds`` after the
opening row, and closes early right after its ``max_rows``-th row; the next window opens
at the next row. Where a window opens therefore depends on every earlier window.

It is still computed in parallel, exactly. Rows are numbered in feed order and cut into
chunks of ``chunk_rows``. A window reaches at most ``max_rows - 1`` rows past its opening
row, so a chunk can only be entered at one of its first ``max_rows`` rows. Every chunk
works out, for each possible entry row, where its chain of windows leaves the chunk. The
small table of these transitions (``max_rows`` rows per chunk) is walked once to find each
chunk's true entry row, and every chunk then emits its windows independently.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.keyed import global_row_numbers, number_by_order
from logloom.session import materialize


def _next_start(t: np.ndarray, s: int, span_us: int, max_rows: int) -> int:
    limit = t[s] + span_us
    j, end = s + 1, min(len(t), s + max_rows)
    while j < end and t[j] < limit:
        j += 1
    return j


def _starts(t: np.ndarray, entry: int, n_own: int, span_us: int, max_rows: int,
            stop_at: set | None = None):
    s, seen = entry, []
    while s < n_own:
        if stop_at is not None and s in stop_at:
            return seen, None
        seen.append(s)
        s = _next_start(t, s, span_us, max_rows)
    return seen, s - n_own


def count_or_time_windows(df: DataFrame, order_col: str, time_col: str, value_col: str,
                          seconds: float, max_rows: int, chunk_rows: int = 1 << 18,
                          keys: Sequence[str] = ()) -> DataFrame:
    """One row per window: [keys,] first_seq, opened_at, n and total of ``value_col``.

    With ``keys``, every key's rows form their own feed (ordered by ``order_col``, which
    must then be unique within a key).
    """
    keys = list(keys)
    span_us = int(round(seconds * 1_000_000))
    # A window must not reach past the next chunk.
    chunk_rows = max(chunk_rows, max_rows)
    picked = df.select(*keys, F.col(order_col).alias("_o"), F.unix_micros(time_col).alias("_t"),
                       F.col(value_col).alias("_v"))
    if keys:
        numbered = number_by_order(picked, keys, "_o", out="_r")
    else:
        numbered = global_row_numbers(picked, "_o", out="_r")
    base = numbered.select(
        *keys, "_o", "_t", "_v", "_r", (F.col("_r") / chunk_rows).cast("bigint").alias("_own"),
        F.pmod(F.col("_r"), F.lit(chunk_rows)).alias("_off"))
    # Rows near a chunk start are also handed to the previous chunk, which may need them
    # to finish its last window.
    chunks = F.when((F.col("_off") < max_rows) & (F.col("_own") > 0),
                    F.array(F.col("_own"), F.col("_own") - 1)).otherwise(F.array(F.col("_own")))
    # computed once: the rows feed both the transition table and the final pass
    rows = materialize(base.select(*keys, "_o", "_t", "_v", "_r", "_own",
                                   F.explode(chunks).alias("_chunk")))
    key_schema = "".join(f"{f.name} {f.dataType.simpleString()}, "
                         for f in rows.schema.fields if f.name in keys)

    def key_values(pdf: pd.DataFrame) -> list:
        return [pdf[k].iloc[0] for k in keys]

    def transitions(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_r")
        chunk = int(pdf["_chunk"].iloc[0])
        t = pdf["_t"].to_numpy(dtype=np.int64)
        n_own = int((pdf["_own"] == chunk).sum())
        first, exit0 = _starts(t, 0, n_own, span_us, max_rows)
        merged = set(first)
        out = [(chunk, 0, exit0)]
        for e in range(1, min(max_rows, n_own)):
            _, ex = _starts(t, e, n_own, span_us, max_rows, stop_at=merged)
            out.append((chunk, e, exit0 if ex is None else ex))
        res = pd.DataFrame(out, columns=["chunk", "entry", "exit"])
        for k, v in zip(keys, key_values(pdf)):
            res[k] = v
        return res[[*keys, "chunk", "entry", "exit"]]

    trans = rows.groupBy(*keys, "_chunk").applyInPandas(
        transitions, f"{key_schema}chunk long, entry long, exit long")

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        table = {(int(c), int(e)): int(x) for c, e, x in
                 zip(pdf["chunk"], pdf["entry"], pdf["exit"])}
        entry, out = 0, []
        for c in sorted({c for c, _ in table}):
            out.append((c, entry))
            entry = table.get((c, entry), 0)
        res = pd.DataFrame(out, columns=["chunk", "entry"])
        for k, v in zip(keys, key_values(pdf)):
            res[k] = v
        return res[[*keys, "chunk", "entry"]]

    # The transition table has at most ``max_rows`` rows per chunk of ``chunk_rows`` rows.
    group = [F.col(k) for k in keys] or [F.lit(0).alias("_all")]
    entries = trans.groupBy(*group).applyInPandas(walk, f"{key_schema}chunk long, entry long")

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_r")
        chunk = int(pdf["_chunk"].iloc[0])
        entry = int(pdf["_entry"].iloc[0])
        t = pdf["_t"].to_numpy(dtype=np.int64)
        v = pdf["_v"].to_numpy(dtype=np.int64)
        o = pdf["_o"].to_numpy(dtype=np.int64)
        n_own = int((pdf["_own"] == chunk).sum())
        starts, _ = _starts(t, entry, n_own, span_us, max_rows)
        out = []
        for s_ in starts:
            j = _next_start(t, s_, span_us, max_rows)
            out.append((int(o[s_]), int(t[s_]), j - s_, int(v[s_:j].sum())))
        res = pd.DataFrame(out, columns=["first_seq", "opened_us", "n", "total"])
        for k, val in zip(keys, key_values(pdf)):
            res[k] = val
        return res[[*keys, "first_seq", "opened_us", "n", "total"]]

    ent = entries.select(*keys, F.col("chunk").alias("_chunk"), F.col("entry").alias("_entry"))
    with_entry = _null_safe_join_on(rows, ent, [*keys, "_chunk"])
    windows = with_entry.groupBy(*keys, "_chunk").applyInPandas(
        emit, f"{key_schema}first_seq long, opened_us long, n long, total long")
    return windows.select(*keys, "first_seq", F.timestamp_micros("opened_us").alias("opened_at"),
                          "n", "total")


def _null_safe_join_on(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    cond = None
    r = right.select(*[F.col(c).alias(f"_r{c}") if c in on else F.col(c) for c in right.columns])
    for c in on:
        term = left[c].eqNullSafe(r[f"_r{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond).drop(*[f"_r{c}" for c in on])


def ordered_values(df: DataFrame, group: Sequence[Column | str], order_col: str,
                   value_col: str, out: str = "values") -> DataFrame:
    """Per group, the list of values in ``order_col`` order.

    For order-dependent window work: the whole window is the unit (its list is the result,
    or a fold over it), so each window's rows are gathered once.
    """
    vals = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                F.col(value_col).alias("v"))))
    return df.groupBy(*group).agg(F.transform(vals, lambda x: x["v"]).alias(out))


def fold_values(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Left fold of an ordered list: start with the first value, then ``acc = step(acc, x)``."""
    return F.aggregate(F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))),
                       F.element_at(values, 1), step)


def apply_per_window(df: DataFrame, group: Sequence[str], fn: Callable, schema: str) -> DataFrame:
    """Hand all rows of each window (or group) to ``fn(pandas.DataFrame) -> DataFrame``."""
    return df.groupBy(*group).applyInPandas(fn, schema)


def sum_min_max(df: DataFrame, group: Sequence[Column | str], value_col: str) -> DataFrame:
    """Count, sum, minimum and maximum per window, with partial aggregation."""
    v = F.col(value_col)
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum(v).alias("total"),
                                  F.min(v).alias("min_v"), F.max(v).alias("max_v"))


def count_windows(df: DataFrame, keys: Sequence[str], order_col: str, size: int) -> DataFrame:
    """Tag rows with ``window_no``: every ``size`` consecutive rows of a key in
    ``order_col`` order (integral, unique per key) form one window."""
    if keys:
        numbered = number_by_order(df, keys, order_col, out="_n")
    else:
        numbered = global_row_numbers(df, order_col, out="_n")
    return numbered.withColumn("window_no", (F.col("_n") / size).cast("bigint")).drop("_n")
