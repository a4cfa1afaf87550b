"""Parsed log tables shared by the analytics jobs.

Both parsers read only the topics they need (the topic predicate reaches the Parquet
scan) and decode and parse with native expressions before redelivered copies are
removed, so the one shuffle moves compact parsed rows, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import utf8_text
from logloom.operators.parsing import (
    TRADE_RULE, TRANS_RULE, ParseRule, message_line, parse_trade_frame, parse_trans_frame,
)
from logloom.session import materialize, new_work_dir, use_utc
from logloom.sinks.alerts import alert_payloads
from logloom.sources.envelope import IDENTITY, distinct_where
from logloom.sources.tables import log_messages

TRANS_TOPIC = "trans_log"
TRADE_TOPIC = "trade_log"

TRANS_FIELDS = list(TRANS_RULE.fields)
TRADE_FIELDS = list(TRADE_RULE.fields)

# Step codes of one trade in order, and the names used when a trade is rendered.
TRADE_STEPS = [234, 190, 406, 204, 423]
TRADE_STEP_NAMES = ["start", "request", "call", "response", "end"]
# Classes that log trade steps.
TRADE_CLASSES = ["svc.core.ledger.TradeFlow", "svc.core.ledger.msg.TradeMsg"]
# Return code of a successful transaction.
SUCCESS_CODE = "000000"


def is_trans_topic(topic: Column) -> Column:
    """Transaction messages: the trans topic, or untagged lines in its layout."""
    return (topic == TRANS_TOPIC) | topic.isNull()


def is_error(return_code: Column) -> Column:
    """A transaction failed when its return code is not success, empty or null."""
    return F.coalesce((return_code != SUCCESS_CODE) & (return_code != ""), F.lit(False))


def trans_records(messages: DataFrame, rule: ParseRule = TRANS_RULE,
                  keep_topic: bool = False) -> DataFrame:
    """Accepted transaction records, one per distinct message.

    Columns: [topic,] partition, offset, timestamp, branch (decoded key), then the rule's
    fields typed.
    """
    raw = messages.where(is_trans_topic(F.col("topic")))
    msgs = raw.select(*IDENTITY, "timestamp", utf8_text("key").alias("branch"),
                      message_line(utf8_text("value")).alias("_line"))
    parsed = parse_trans_frame(msgs, "_line", rule).drop("_line")
    accepted = distinct_where(parsed, "_accepted")
    cols = (["topic"] if keep_topic else []) + ["partition", "offset", "timestamp", "branch",
                                                *rule.fields]
    return accepted.select(*cols)


def trade_records(messages: DataFrame, rule: ParseRule = TRADE_RULE,
                  with_line: bool = False) -> DataFrame:
    """Accepted trade records with device and event time, one per distinct message."""
    raw = messages.where((F.col("topic") == TRADE_TOPIC) & F.col("key").isNotNull())
    msgs = raw.select(*IDENTITY, "timestamp", utf8_text("key").alias("device"),
                      message_line(utf8_text("value")).alias("line"))
    rows = parse_trade_frame(msgs, "line", "timestamp", rule)
    if not with_line:
        rows = rows.drop("line")
    accepted = distinct_where(rows, "_accepted")
    return accepted.select("partition", "offset", "timestamp", "device", "event_time",
                           *rule.fields, *(["line"] if with_line else []))


def trans_table(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return trans_records(log_messages(spark, data_dir))


def trade_table(spark: SparkSession, data_dir: str, with_line: bool = False) -> DataFrame:
    use_utc(spark)
    return trade_records(log_messages(spark, data_dir), with_line=with_line)


def is_marker(class_name: Column, row_num: Column) -> Column:
    """Trade marker lines: a trade class with one of the step codes."""
    return F.coalesce(class_name.isin(TRADE_CLASSES) & row_num.isin(TRADE_STEPS), F.lit(False))


def emit_alerts(spark: SparkSession, rows: DataFrame, rule: str, key_cols: list[str],
                job: str) -> DataFrame:
    """Land ``rows`` as keyed alerts for the alert endpoint and return them.

    The rows are computed once (they feed both the alert output and the caller); the
    alerts are JSON rows below the checkpoint root, one folder per job run.
    """
    rows = materialize(rows)
    alert_payloads(rows, rule, 0, key_cols).write.json(f"{new_work_dir(spark, job)}/alerts")
    return rows
