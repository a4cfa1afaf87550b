"""Jobs over the typed transaction log: loads, branch summaries and alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.time import floor_to_seconds
from logloom.plans.common import TRANS_FIELDS, emit_alerts, is_error, trans_records, trans_table
from logloom.plans.monitor_rules import (
    BRANCH_ERROR_RATE_RULE, ERROR_ROWS_RULE, register_log_table, run_rule,
)
from logloom.session import use_utc
from logloom.sources.tables import log_messages


def parse_trans_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction-log messages (and untagged ones in the same layout) parsed by the
    pipe-split rule into typed records; rejected and redelivered messages removed."""
    return trans_table(spark, data_dir).select("partition", "offset", "branch", *TRANS_FIELDS)


def branch_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and day: transactions, failures, distinct clerks, mean customer time."""
    t = trans_table(spark, data_dir)
    clerk = F.when(F.col("trans_clerk") != "", F.col("trans_clerk"))
    return (t.groupBy("branch", "trans_date")
            .agg(F.count(F.lit(1)).alias("n_trans"),
                 F.count(F.when(is_error(F.col("trans_return_code")), 1)).alias("n_errors"),
                 F.count_distinct(clerk).alias("n_clerks"),
                 F.avg("trans_cust_time").alias("avg_cust_time")))


def _windowed_counts(t: DataFrame, size: str, slide: str | None) -> DataFrame:
    win = F.window("trans_start_datetime", size, slide) if slide else \
        F.window("trans_start_datetime", size)
    return (t.where(F.col("branch").isNotNull())
            .groupBy("branch", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("n_trans"),
                 F.count(F.when(is_error(F.col("trans_return_code")), 1)).alias("n_errors")))


def branch_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, transactions and failures in 30-minute windows sliding every 10 minutes."""
    c = _windowed_counts(trans_table(spark, data_dir), "30 minutes", "10 minutes")
    return c.select("branch", F.col("w.start").alias("window_start"), "n_trans", "n_errors")


def monitor_branch_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alert rule: 10-minute windows of a branch with at least two failures, run
    as the monitoring rule's SQL over the registered table and delivered as alerts."""
    register_log_table(trans_table(spark, data_dir))
    rows = run_rule(spark, BRANCH_ERROR_RATE_RULE)
    return emit_alerts(spark, rows, BRANCH_ERROR_RATE_RULE.name,
                       list(BRANCH_ERROR_RATE_RULE.keys), "monitor_branch_error_rate")


def branch_error_rate(t: DataFrame, min_errors: int = 2) -> DataFrame:
    c = _windowed_counts(t, "10 minutes", None)
    return (c.where(F.col("n_errors") >= min_errors)
            .select("branch", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n_trans", "n_errors",
                    (F.col("n_errors") / F.col("n_trans")).alias("error_rate")))


def with_payload(rows: DataFrame) -> DataFrame:
    """Alert rows of failed transactions with their JSON payload (nulls kept as JSON null)."""
    payload = F.to_json(
        F.struct(F.col("branch"), F.date_format("trans_date", "yyyy-MM-dd").alias("trans_date"),
                 "trans_code", "trans_return_code", "trans_err_msg"),
        {"ignoreNullFields": "false"})
    return rows.select("topic", "partition", "offset", "branch", "trans_date", "trans_code",
                       "trans_return_code", "trans_err_msg", payload.alias("payload"))


def error_alert_rows(t: DataFrame) -> DataFrame:
    """Failed transactions as alert rows with a JSON payload."""
    return with_payload(t.where(is_error(F.col("trans_return_code"))))


def monitor_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row alert rule: every failed transaction, selected by the monitoring rule's SQL over
    the registered table and delivered as alerts."""
    use_utc(spark)
    register_log_table(trans_records(log_messages(spark, data_dir), keep_topic=True))
    rows = with_payload(run_rule(spark, ERROR_ROWS_RULE))
    return emit_alerts(spark, rows, ERROR_ROWS_RULE.name, list(ERROR_ROWS_RULE.keys),
                       "monitor_error_rows").drop("topic")


def running_counts(t: DataFrame) -> DataFrame:
    """Per branch: transactions and failures so far, and the latest start time."""
    return (t.groupBy("branch")
            .agg(F.count(F.lit(1)).alias("n_trans"),
                 F.count(F.when(is_error(F.col("trans_return_code")), 1)).alias("n_errors"),
                 F.max("trans_start_datetime").alias("last_start")))


def running_error_counts_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the running per-branch transaction and failure counts."""
    return running_counts(trans_table(spark, data_dir))


def error_changelog(t: DataFrame) -> DataFrame:
    """Changelog of the running per-branch failure count, batched by envelope hour.

    For each branch and hour where the count grows, a retraction of the old row (when it
    was positive) and an addition of the new one; replaying additions in order leaves the
    final count.
    """
    per_hour = (t.where(F.col("branch").isNotNull() & is_error(F.col("trans_return_code")))
                .groupBy("branch", floor_to_seconds(F.col("timestamp"), 3600).alias("batch_hour"))
                .agg(F.count(F.lit(1)).alias("_delta")))
    w = Window.partitionBy("branch").orderBy("batch_hour") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_hour.withColumn("_new", F.sum("_delta").over(w)) \
        .withColumn("_old", F.col("_new") - F.col("_delta"))
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("_old").alias("n_errors")),
        F.struct(F.lit(True).alias("is_add"), F.col("_new").alias("n_errors")))
    return (totals.select("branch", "batch_hour", "_old", F.explode(changes).alias("c"))
            .where(F.col("c.is_add") | (F.col("_old") > 0))
            .select("branch", "batch_hour", F.col("c.is_add").alias("is_add"),
                    F.col("c.n_errors").cast("bigint").alias("n_errors")))


def branch_error_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract-and-add changelog of the running per-branch failure count, per hour."""
    return error_changelog(trans_table(spark, data_dir))


def trans_cust_time_quantiles(spark: SparkSession, data_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Per transaction code: count, and approximate median and 99th percentile of customer time."""
    q = F.percentile_approx("trans_cust_time", [0.5, 0.99], accuracy)
    return (trans_table(spark, data_dir).groupBy("trans_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("trans_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def trans_duration_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and UTC hour of transaction start: transactions, mean and longest
    duration (end minus start, in milliseconds), and how many end before they start."""
    t = trans_table(spark, data_dir)
    ms = (F.unix_micros("trans_end_datetime") - F.unix_micros("trans_start_datetime")) / 1000.0
    return (t.groupBy("trans_channel_id",
                      floor_to_seconds(F.col("trans_start_datetime"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_trans"), F.avg(ms).alias("avg_ms"),
                 F.max(ms).alias("max_ms"), F.count(F.when(ms < 0, 1)).alias("n_end_before_start")))
