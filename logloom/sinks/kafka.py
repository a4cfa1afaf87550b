"""Publishing rows to a broker topic (needs the Spark Kafka connector)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, bootstrap_servers: str, topic: str | None = None,
            options: dict | None = None) -> None:
    """Write rows with ``value`` (and optional ``key``/``topic``) columns as messages."""
    cols = [c for c in ("key", "value", "topic") if c in messages.columns]
    writer = messages.select(*[F.col(c) for c in cols]).write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
