"""Delivery of alerts that remembers what the receiver has acknowledged.

A failed delivery leaves some batches acknowledged and others not. The keys of the former
are stored, so the next try sends the others only.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sinks import fs
from logloom.sinks.alerts import Sender


class DeliveryError(RuntimeError):
    """Some alerts were not acknowledged; those that were are recorded."""


def deliver_once(payloads: DataFrame, sender: Sender, acknowledged: str, batch_size: int = 1000) -> None:
    """Send (rule, key, payload) rows whose key is not yet in the table ``acknowledged``.

    Every task goes on after a failed batch, so one bad alert holds up few others. Raises
    DeliveryError at the end if any batch failed; calling again sends just those. Only a
    task that dies between an answer and its record can make the receiver see a key twice.
    """
    spark = payloads.sparkSession
    if fs.exists(spark, acknowledged):
        known = spark.read.schema("key string, error string").parquet(acknowledged).where("error IS NULL")
        payloads = payloads.join(known.select("key"), "key", "left_anti").select("rule", "key", "payload")

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i in range(0, len(part), batch_size):
                rows, error = part.iloc[i:i + batch_size], None
                try:
                    sender([{"rule": r.rule, "key": r.key, "payload": json.loads(r.payload)}
                            for r in rows.itertuples()])
                except Exception as e:  # whatever the sender raises: the alert was not acknowledged
                    error = f"{type(e).__name__}: {e}"
                yield pd.DataFrame({"key": rows["key"], "error": pd.Series(error, rows.index, dtype=object)})

    outcome = f"{acknowledged}/try={uuid.uuid4().hex}"
    payloads.mapInPandas(send, "key string, error string").write.parquet(outcome)
    failed = spark.read.schema("key string, error string").parquet(outcome).where("error IS NOT NULL")
    first = failed.agg(F.count("*").alias("n"), F.first("error").alias("error")).first()
    if first["n"]:
        raise DeliveryError(f"{first['n']} alerts were not acknowledged; {first['error']}")
