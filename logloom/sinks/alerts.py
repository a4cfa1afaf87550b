"""Alert delivery: rows become JSON payloads sent in batches to an endpoint.

Delivery from a micro-batch is at-least-once, so every payload carries a key built from
the rule, the micro-batch id and the row's position; a receiver drops repeats by key.
Senders are plain callables, so the same job can post over HTTP in production and hand its
batches to a stand-in in a test.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sinks.tables import batch_log_sink

Sender = Callable[[list[dict]], None]


def http_sender(url: str, timeout: float = 20.0, headers: dict | None = None) -> Sender:
    """POST a JSON array of alerts; raises on a non-2xx answer so the batch is retried."""
    def send(batch: list[dict]) -> None:
        body = json.dumps(batch, ensure_ascii=False).encode("utf-8")
        req = urllib.request.Request(url, data=body, method="POST",
                                     headers={"Content-Type": "application/json", **(headers or {})})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            if resp.status // 100 != 2:
                raise RuntimeError(f"alert endpoint answered {resp.status}")
    return send


def alert_payloads(rows: DataFrame, rule: str, batch_id: int, key_cols: list[str] | None = None
                   ) -> DataFrame:
    """(rule, key, payload) per row; the key identifies the row for deduplication."""
    payload = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    if key_cols:
        key = F.concat_ws(":", F.lit(rule), *[F.col(c).cast("string") for c in key_cols])
    else:
        key = F.concat_ws(":", F.lit(rule), F.lit(str(batch_id)),
                          F.sha2(payload, 256))
    return rows.select(F.lit(rule).alias("rule"), key.alias("key"), payload.alias("payload"))


def deliver(payloads: DataFrame, sender: Sender, batch_size: int = 1000) -> None:
    """Send payload rows from every partition in batches of ``batch_size``."""
    def send_partition(rows: Iterable) -> None:
        batch = []
        for r in rows:
            batch.append({"rule": r["rule"], "key": r["key"], "payload": json.loads(r["payload"])})
            if len(batch) >= batch_size:
                sender(batch)
                batch = []
        if batch:
            sender(batch)

    payloads.foreachPartition(send_partition)


def alert_sink(rule: str, sender: Sender, key_cols: list[str] | None = None,
               batch_size: int = 1000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function delivering a rule's rows."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        deliver(alert_payloads(batch_df, rule, batch_id, key_cols), sender, batch_size)
    return write


def alert_table_sink(rule: str, path: str, key_cols: list[str] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function landing a rule's alerts as JSON rows in shared storage,
    one folder per micro-batch; a replayed batch whose folder is committed is skipped."""
    folders = batch_log_sink(f"{path}/rule={rule}", fmt="json")

    def write(batch_df: DataFrame, batch_id: int) -> None:
        folders(alert_payloads(batch_df, rule, batch_id, key_cols), batch_id)
    return write
