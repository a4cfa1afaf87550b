"""Transactions whose messages a corrected parse rule can read after all.

Loaded and quarantined messages share one table keyed by message identity, with a
``load_status``. Recovering a message rewrites its row there, so it leaves the quarantine and
enters the transactions in the same commit.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.time import utc_date
from logloom.operators.parsing import ParseRule, message_line, parse_trans_frame
from logloom.plans.common import TRANS_TOPIC
from logloom.session import new_work_dir, use_utc
from logloom.sinks.tables import merge_by_key, read_merged
from logloom.sources.envelope import IDENTITY
from logloom.sources.rules import load_rules, rule_table
from logloom.sources.tables import log_messages
from logloom.streaming.continuous import trans_load_rows


def lenient_rule(rule: ParseRule) -> ParseRule:
    """``rule`` without the need for a customer time, and with decimal commas in its times."""
    return replace(rule, rule_id=f"{rule.rule_id}_lenient",
                   required=tuple(f for f in rule.required if f != "trans_cust_time"),
                   blank_as_null=("trans_cust_time",),
                   decimal_comma=("trans_start_datetime", "trans_end_datetime"))


def store_outcomes(spark: SparkSession, path: str, messages: DataFrame, rule: ParseRule) -> DataFrame:
    """Merge every transaction message, loaded or quarantined, into the table at ``path``."""
    rows = trans_load_rows(messages, rule).withColumn(
        "parsed_by", F.when(F.col("load_status") == "loaded", F.lit(rule.rule_id)))
    return merge_by_key(spark, path, rows, IDENTITY, utc_date(F.col("timestamp")))


def reparse_quarantined(spark: SparkSession, path: str, rule: ParseRule) -> None:
    """Parse the rejected messages of the table at ``path`` by ``rule`` and turn those that pass
    into loaded rows. Nothing is written when none passes, as in a second run."""
    table = read_merged(spark, path)
    if table is None:
        return
    rejected = table.where((F.col("load_status") == "quarantined") & (F.col("reason") == "rejected"))
    lines = rejected.select(*IDENTITY, "timestamp", "branch", message_line(F.col("value_text")).alias("_line"))
    passed = parse_trans_frame(lines, "_line", rule).where("_accepted").withColumns({
        "load_status": F.lit("loaded"), "parsed_by": F.lit(rule.rule_id),
        "reason": F.lit(None).cast("string"), "value_text": F.lit(None).cast("string")})
    merge_by_key(spark, path, passed.select(*table.columns), IDENTITY, utc_date(F.col("timestamp")))


def reparse_quarantined_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all transaction messages, parse the rejected ones again by the lenient rule, and
    return the transactions recovered that way."""
    use_utc(spark)
    rule = load_rules(rule_table(spark, data_dir))[TRANS_TOPIC]
    lenient = lenient_rule(rule)
    path = f"{new_work_dir(spark, 'reparse_quarantined_trans')}/transactions"
    stored = store_outcomes(spark, path, log_messages(spark, data_dir), rule)
    reparse_quarantined(spark, path, lenient)
    table = read_merged(spark, path)
    return ((stored if table is None else table).where(F.col("parsed_by") == lenient.rule_id)
            .select(*IDENTITY, "branch", *rule.fields))
