"""Sequence matching and count-or-time windows on live streams.

Rows arrive out of event-time order, within and across micro-batches. Sequence matching
keeps each device's step rows in overlapping spans of time until the watermark has passed
them, so a busy device is many small groups and no row is too late within the delay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

SPAN_SECONDS = 600


def detect_sequences_stream(rows: DataFrame, codes: Sequence[int], within_seconds: int,
                            delay: str = "48 hours") -> DataFrame:
    """Streaming matches of ``codes`` on consecutive ``ok`` rows of each device.

    ``rows`` needs: device, event_time, partition, offset, rowNum, logContent and a boolean
    ``ok`` telling which rows take part (accepted marker lines). Others only
    move the watermark.

    A span reaches ``within_seconds`` into the next one, so it holds every match that starts
    in it. Its rows are matched once, when the watermark, ``delay`` behind the newest row,
    has passed it: each match is emitted exactly once, whatever order its rows came in.
    Redelivered copies of a row are equal and count once.
    """
    # other rows are nulls, which the set leaves out: a filter would parse every line twice
    step = F.when(F.col("ok"), F.struct(
        F.unix_micros("event_time").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o"),
        F.col("rowNum").alias("code"), F.when(F.col("rowNum") == codes[0], F.col("logContent")).alias("content")))
    span = F.window("event_time", f"{SPAN_SECONDS + within_seconds} seconds", f"{SPAN_SECONDS} seconds")
    spans = (rows.withWatermark("event_time", delay).groupBy("device", span.alias("span"))
             .agg(F.array_sort(F.collect_set(step)).alias("steps")))
    span_end = F.unix_micros("span.start") + SPAN_SECONDS * 1_000_000

    def match(first, i):
        last = F.get("steps", i + len(codes) - 1)
        fits = reduce(and_, [F.get("steps", i + k)["code"] == code for k, code in enumerate(codes)])
        fits &= (last["t"] - first["t"] < within_seconds * 1_000_000) & (first["t"] < span_end)
        return F.when(fits, F.struct(first.alias("first"), last["t"].alias("end")))

    found = spans.select("device", F.explode(F.array_compact(F.transform("steps", match))).alias("m"))
    return found.select(
        "device", F.col("m.first.p").alias("start_partition"), F.col("m.first.o").alias("start_offset"),
        F.timestamp_micros("m.first.t").alias("start_time"), F.timestamp_micros("m.end").alias("end_time"),
        F.floor((F.col("m.end") - F.col("m.first.t")) / 1000).cast("bigint").alias("duration_ms"),
        F.col("m.first.content").alias("start_content"))


WINDOW_STATE = "t0 long, first_seq long, n long, total long"
WINDOW_OUT = "source string, first_seq bigint, opened_at timestamp, n bigint, total bigint"


def count_or_time_step(span_us: int, max_rows: int):
    """State function of :func:`count_or_time_stream`: one open window per key."""
    def emit(key, t0, first_seq, n, total):
        return (key, first_seq, pd.Timestamp(t0, unit="us", tz="UTC"), n, total)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = [pdf for pdf in batches if not pdf.empty and "seq" in pdf.columns]
        window = tuple(state.get) if state.exists else None
        out = []
        if rows:
            pdf = pd.concat(rows).sort_values("seq")
            for seq, t, v in zip(pdf["seq"], pdf["t"], pdf["v"]):
                seq, t, v = int(seq), int(t), int(v)
                if window is not None and (t >= window[0] + span_us or window[2] >= max_rows):
                    out.append(emit(key[0], *window))
                    window = None
                if window is None:
                    window = (t, seq, 1, v)
                else:
                    window = (window[0], window[1], window[2] + 1, window[3] + v)
                if window[2] >= max_rows:
                    out.append(emit(key[0], *window))
                    window = None
        elif window is not None and state.hasTimedOut:
            out.append(emit(key[0], *window))
            window = None
        if window is None:
            if state.exists:
                state.remove()
        else:
            state.update(window)
            state.setTimeoutTimestamp(max((window[0] + span_us) // 1000,
                                          state.getCurrentWatermarkMs()))
        if out:
            yield pd.DataFrame(out, columns=["source", "first_seq", "opened_at", "n", "total"])

    return step


def count_or_time_stream(numbers: DataFrame, seconds: float = 5.0, max_rows: int = 11,
                         key: str = "source") -> DataFrame:
    """Count-or-time windows on a stream, per ``key``: a window closes after ``seconds`` of
    arrival time or right after its ``max_rows``-th row, and is emitted once closed (a
    time-closed window when the arrival-time watermark passes its end).

    ``numbers`` needs ``key``, seq, received_at and v; rows of a key arrive in seq order.
    """
    prepared = numbers.select(F.col(key).alias("source"), "seq", "received_at",
                              F.unix_micros("received_at").alias("t"), "v")
    return (prepared.withWatermark("received_at", "0 seconds")
            .groupBy("source")
            .applyInPandasWithState(count_or_time_step(int(seconds * 1_000_000), max_rows),
                                    WINDOW_OUT, WINDOW_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))
