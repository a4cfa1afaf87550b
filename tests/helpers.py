"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(ts) -> int | None:
    """Epoch microseconds of a timezone-aware datetime or pandas Timestamp."""
    if ts is None or (isinstance(ts, float) and math.isnan(ts)):
        return None
    if hasattr(ts, "to_pydatetime"):
        ts = ts.to_pydatetime()
    delta = ts - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def spark_rows(df: DataFrame, cols: list[str]) -> list[tuple]:
    """Rows of ``cols`` with timestamps as epoch microseconds, so no time zone applies."""
    sel = []
    for c in cols:
        if isinstance(df.schema[c].dataType, T.TimestampType):
            sel.append(F.unix_micros(c).alias(c))
        else:
            sel.append(F.col(c))
    return [tuple(r) for r in df.select(*sel).collect()]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows) -> dict:
    out = {}
    for r in rows:
        k = tuple(norm(v) for v in r)
        out[k] = out.get(k, 0) + 1
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_close(got, want, key_len: int) -> None:
    """Equal row sets, matched on the first ``key_len`` columns, floats compared closely."""
    def key(r):
        return tuple((v is None, v) for v in r[:key_len])
    g, w = sorted(got, key=key), sorted(want, key=key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert _close(tuple(a), tuple(b)), (a, b)
