"""Runs of a live job over a finite input, up to its very last result.

A watermark trails the newest row, so the last results of an input that has ended would
wait forever. Heartbeats help: messages of partition -1 that hold no data, only a time.
A silent topic can use them too, to let its windows close.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.plans.common import TRADE_TOPIC, TRANS_TOPIC
from logloom.streaming.sources import file_stream

HEARTBEAT_PARTITION = -1
FAR_AHEAD = dt.datetime(2100, 1, 1, 12, tzinfo=dt.timezone.utc)


def heartbeats(at: dt.datetime) -> list[tuple]:
    """One message for each parsed topic that says: all before ``at`` has been sent."""
    line = at.strftime("%H:%M:%S:000 INFO heartbeat 0 | heartbeat").encode()
    return [(b"heartbeat", line, topic, HEARTBEAT_PARTITION, 0, at, 0) for topic in (TRADE_TOPIC, TRANS_TOPIC)]


def drain(query: StreamingQuery) -> None:
    """Wait until a query that ends by itself is done; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_to_end(rows: DataFrame, start: Callable[[DataFrame], StreamingQuery], work: str,
               beats: list[tuple] | None = None) -> None:
    """Run the job ``start`` on all of the stream ``rows``, then restart it once with heartbeats.

    ``start`` takes a stream and starts a query that drains it, always with the same
    checkpoint. ``work`` is a new folder for the heartbeats; ``beats`` are their rows if the
    stream holds no broker messages.
    """
    spark, folder, schema = rows.sparkSession, f"{work}/heartbeats", rows.schema
    spark.createDataFrame([], schema).write.parquet(folder)
    stream = rows.unionByName(file_stream(spark, folder, schema, folder))
    drain(start(stream))
    spark.createDataFrame(beats or heartbeats(FAR_AHEAD), schema).write.mode("append").parquet(folder)
    drain(start(stream))
