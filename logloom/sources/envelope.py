"""Broker message envelopes: decoding, redelivery removal and offset audits.

A message is identified by ``(topic, partition, offset)``; a null topic is its own
value. Redelivered copies are identical rows, so any copy stands for the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import is_valid_utf8, strip_trailing_cr, utf8_text

IDENTITY = ["topic", "partition", "offset"]


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Decode key and value bytes to text, keeping nulls and the envelope fields.

    ``bad_utf8`` tells whether the value bytes were invalid UTF-8 (null for a null value);
    invalid sequences are replaced by U+FFFD in ``value_text``.
    """
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
        (~is_valid_utf8("value")).alias("bad_utf8"),
    )


def distinct_messages(messages: DataFrame, *, count_copies: bool = False) -> DataFrame:
    """One row per message identity.

    Copies of a message are identical rows, so rows derived from them are identical too
    and a plain ``distinct`` keeps one per identity. It plans as a hash aggregate that
    combines copies map-side, before the shuffle, so even a message redelivered very many
    times costs one row per task.
    """
    if not count_copies:
        return messages.distinct()
    others = [c for c in messages.columns if c not in IDENTITY]
    aggs = [F.first(c).alias(c) for c in others] + [F.count(F.lit(1)).alias("copies")]
    return messages.groupBy(*IDENTITY).agg(*aggs)


def distinct_where(rows: DataFrame, flag: str) -> DataFrame:
    """One row per message identity among rows whose boolean ``flag`` holds, without it.

    The identity is the only grouping key; every other column is an aggregate output.
    Filters that later jobs apply to those columns therefore stay above the aggregate
    instead of being pushed into (and repeating) the parsing below it, and copies of a
    message are still combined map-side before the shuffle.
    """
    others = [c for c in rows.columns if c not in IDENTITY and c != flag]
    return (rows.groupBy(*IDENTITY)
            .agg(*[F.first(c).alias(c) for c in others], F.max(flag).alias(flag))
            .where(F.col(flag)).drop(flag))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Remove redelivered messages and count the copies of each identity."""
    return distinct_messages(messages.select(*IDENTITY, "timestamp"), count_copies=True) \
        .select(*IDENTITY, "timestamp", "copies")


def offset_gap_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages, offset range and the number of missing offsets."""
    distinct = messages.select(*IDENTITY).distinct()
    return (distinct.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"))
            .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")))


def explode_message_lines(messages: DataFrame) -> DataFrame:
    """One row per line of each distinct message with a value.

    Lines end at each newline; a carriage return directly before a newline or at the very
    end is dropped, a final newline does not start an empty line, and an empty value is
    one empty line.
    """
    distinct = distinct_messages(
        messages.where(F.col("value").isNotNull()).select(*IDENTITY, "value"))
    text = utf8_text("value")
    parts = F.split(text, r"\r?\n", -1)
    exploded = (distinct
                .select(*IDENTITY, parts.alias("_parts"), text.endswith("\n").alias("_nl"))
                .select(*IDENTITY, "_nl", F.size("_parts").alias("_n"),
                        F.posexplode("_parts").alias("line_no", "line")))
    ends_with_nl = F.col("_nl")
    is_last = F.col("line_no") == F.col("_n") - 1
    return (exploded
            .where(~(is_last & ends_with_nl))
            .select(*IDENTITY, F.col("line_no").cast("int").alias("line_no"),
                    F.when(is_last, strip_trailing_cr(F.col("line"))).otherwise(F.col("line"))
                    .alias("line")))
