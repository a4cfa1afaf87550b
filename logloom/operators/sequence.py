"""Strict-contiguity sequence matching over ordered per-key rows.

A pattern is a list of step predicates (here: step codes) that must hold on consecutive
rows of one key, with the last row strictly less than ``within`` after the first. Each
row is tested as a possible first step against the rows that follow it, so matches are
found in one pass over rows that already carry their successors (see
:func:`logloom.operators.keyed.next_rows`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.keyed import DEFAULT_BUCKET_SECONDS, next_rows


def micros_between(a: Column, b: Column) -> Column:
    return F.unix_micros(b) - F.unix_micros(a)


def with_successors(rows: DataFrame, keys: Sequence[str], time_col: str,
                    tie_breaks: Sequence[str], payload: Sequence[str], n_steps: int,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rows with ``next``: up to ``n_steps - 1`` following rows of the same key."""
    return next_rows(rows, keys, [F.col(time_col), *[F.col(c) for c in tie_breaks]], time_col,
                     payload, n_steps - 1, bucket_seconds)


def step_codes_match(first_code: Column, nxt: Column, code_col: str,
                     codes: Sequence[int]) -> Column:
    """The first row and its successors carry ``codes`` in order."""
    cond = (first_code == codes[0]) & (F.size(nxt) == len(codes) - 1)
    for i, code in enumerate(codes[1:]):
        cond = cond & (nxt[i][code_col] == code)
    return F.coalesce(cond, F.lit(False))


def within_bound(first_time: Column, nxt: Column, time_col: str, within_us: int) -> Column:
    """The last successor is strictly less than ``within_us`` after the first row."""
    last = F.element_at(nxt, -1)[time_col]
    return micros_between(first_time, last) < within_us


def match_sequence(rows_with_next: DataFrame, code_col: str, time_col: str,
                   codes: Sequence[int], within_seconds: float) -> DataFrame:
    """Rows that start a match of ``codes`` on consecutive rows within ``within_seconds``."""
    within_us = int(round(within_seconds * 1_000_000))
    nxt = F.col("next")
    ok = step_codes_match(F.col(code_col), nxt, code_col, codes) & \
        within_bound(F.col(time_col), nxt, time_col, within_us)
    return rows_with_next.where(ok)
