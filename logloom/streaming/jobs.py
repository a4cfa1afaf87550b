"""The continuous jobs run over a folder of raw tables, each to completion.

Every function replays the raw table as a stream, drains it through the job's
checkpointed query into a fresh folder below the session's checkpoint root, and returns
what the job wrote, read back as a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.time import utc_date
from logloom.plans.common import TRANS_TOPIC, is_trans_topic, trans_records
from logloom.plans.monitor_rules import ERROR_ROWS_RULE
from logloom.plans.transactions import error_alert_rows
from logloom.session import new_work_dir, use_utc
from logloom.sinks import fs
from logloom.sinks.alerts import Sender, alert_payloads, http_sender
from logloom.sinks.outbox import deliver_once
from logloom.sinks.raw_table import RawTable
from logloom.sinks.tables import batch_log_sink, latest_per_key, merge_by_key
from logloom.sources.envelope import IDENTITY
from logloom.sources.rules import load_rules, rule_table
from logloom.sources.tables import log_messages
from logloom.streaming import continuous, database, kpi_store, live_alarms
from logloom.streaming.kpi_model import LiveModel
from logloom.streaming.replay import FAR_AHEAD, drain, run_to_end
from logloom.streaming.sources import MESSAGE_SCHEMA, table_stream
from logloom.streaming.windows import (
    AGGREGATE_RULES, LiveWindows, WindowRule, alerts_of, send_windows, watch_windows,
)

RAW_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType",
               "ingest_date"]
TRANS_TABLE_COLUMNS = [
    "partition", "offset", "trans_date", "trans_code", "trans_channel_id", "trans_start_datetime",
    "trans_end_datetime", "trans_cust_time", "trans_org_id", "trans_clerk", "trans_return_code",
    "trans_err_msg", "trans_tuexdo_name"]
UPSERT_COLUMNS = [*IDENTITY, "trans_date", "trans_code", "trans_start_datetime",
                  "trans_end_datetime", "trans_cust_time", "trans_return_code", "trans_err_msg"]


def _land(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Land the message table below ``work`` and return it as a stream of distinct messages."""
    return _land_stream(spark, table_stream(spark, data_dir, "log_messages"), work)


def _land_stream(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    drain(continuous.land_raw_messages(messages, f"{work}/raw", f"{work}/landing"))
    return continuous.landed_messages(spark, f"{work}/raw", messages.schema)


def ingest_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the message stream once per message in a table partitioned by topic and day."""
    use_utc(spark)
    work = new_work_dir(spark, "ingest_raw_messages")
    drain(continuous.land_raw_messages(table_stream(spark, data_dir, "log_messages"),
                                       f"{work}/raw", f"{work}/checkpoint"))
    return RawTable(spark, f"{work}/raw", MESSAGE_SCHEMA).read().select(*RAW_COLUMNS)


def compact_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed message table; per topic and day, what it holds and in how many files."""
    use_utc(spark)
    work = new_work_dir(spark, "compact_raw_messages")
    drain(continuous.land_raw_messages(table_stream(spark, data_dir, "log_messages", max_files_per_trigger=1),
                                       f"{work}/raw", f"{work}/checkpoint"))
    table = RawTable(spark, f"{work}/raw", MESSAGE_SCHEMA)
    table.compact()
    return table.read().withColumn("file", F.input_file_name()).groupBy("topic", "ingest_date").agg(
        F.count("*").alias("n_messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("file").alias("n_files"))


def load_trans_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transaction messages through the stored transaction rule into the typed
    table (quarantining failures) and return the table."""
    use_utc(spark)
    rule = load_rules(rule_table(spark, data_dir))[TRANS_TOPIC]
    work = new_work_dir(spark, "load_trans_log")
    drain(continuous.load_transactions(_land(spark, data_dir, work),
                                       f"{work}/loaded", f"{work}/checkpoint", rule))
    table = spark.read.parquet(f"{work}/loaded").where(F.col("load_status") == "loaded")
    return table.select(*TRANS_TABLE_COLUMNS)


def load_trans_log_to_database(spark: SparkSession, data_dir: str,
                               insert: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Insert every accepted transaction into a database table and return the rows inserted.

    Without ``insert`` (see ``sources.jdbc.jdbc_batch_sink``) the table is a Parquet folder.
    """
    use_utc(spark)
    work = new_work_dir(spark, "load_trans_log_to_database")
    keep = batch_log_sink(f"{work}/table")

    def write(batch_df: DataFrame, batch_id: int) -> None:
        keep(batch_df, batch_id)
        if insert is not None:
            insert(spark.read.parquet(f"{work}/table/batch_id={batch_id}"), batch_id)

    drain(database.load_into_database(_land(spark, data_dir, work), write, f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table").select(*database.TRANS_COLUMNS)


def upsert_trans_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parsed transaction rows, untagged ones included, into a table keyed by message identity."""
    use_utc(spark)
    work = new_work_dir(spark, "upsert_trans_log")
    rows = trans_records(log_messages(spark, data_dir), keep_topic=True).select(*UPSERT_COLUMNS, "timestamp")
    table = merge_by_key(spark, f"{work}/table", rows, IDENTITY, utc_date(F.col("timestamp")))
    return table.select(*UPSERT_COLUMNS)


def stream_trade_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trades found by the continuous detector, each written once."""
    use_utc(spark)
    work = new_work_dir(spark, "stream_trade_sequences")
    run_to_end(table_stream(spark, data_dir, "log_messages"),
               lambda m: continuous.detect_trades(m, f"{work}/matches", f"{work}/checkpoint"), work)
    return spark.read.parquet(f"{work}/matches")


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device activity sessions of the live trade log, each written once it is over."""
    use_utc(spark)
    work = new_work_dir(spark, "stream_device_sessions")
    run_to_end(_land(spark, data_dir, work), lambda m: continuous.write_append(
        continuous.device_sessions(m), f"{work}/sessions", f"{work}/checkpoint"), work)
    return spark.read.parquet(f"{work}/sessions")


def _topic_partitions(spark: SparkSession, data_dir: str) -> list[tuple[str | None, int]]:
    """The topic partitions that hold transactions; a broker client lists them directly."""
    trans = log_messages(spark, data_dir).where(is_trans_topic(F.col("topic")))
    return [tuple(r) for r in trans.select("topic", "partition").distinct().collect()]


def _watch_windows(spark: SparkSession, data_dir: str, job: str, rules: Sequence[WindowRule],
                   sender: Sender | None = None) -> DataFrame:
    """Alerts of window rules over the whole message stream, the last windows included."""
    use_utc(spark)
    work = new_work_dir(spark, job)
    live = LiveWindows(f"{work}/windows", rules, _topic_partitions(spark, data_dir))
    parsed = continuous.parsed_transactions(_land(spark, data_dir, work))
    drain(watch_windows(parsed, live, f"{work}/checkpoint", continuous.DRAIN, sender))
    rest = alerts_of(live.rest(spark), rules)
    send_windows(rest, live, sender)
    return spark.read.parquet(f"{live.path}/alerts").drop("batch_id").unionByName(rest)


def monitor_aggregate_rules(spark: SparkSession, data_dir: str, rules: Sequence[WindowRule] = AGGREGATE_RULES,
                            sender: Sender | None = None) -> DataFrame:
    """Every window that breaks one of the configured aggregate rules, delivered when final."""
    return _watch_windows(spark, data_dir, "monitor_aggregate_rules", rules, sender)


def stream_branch_errors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and failures per branch and minute, each minute written once it is final."""
    rule = WindowRule("errors_per_minute", "branch", 60, keep_empty=True)
    return _watch_windows(spark, data_dir, "stream_branch_errors_per_minute", [rule]).select(
        F.col("group_value").alias("branch"), "window_start", "window_end", "n_trans", "n_errors")


def stream_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second windows of every live number feed, each written once its time is over."""
    use_utc(spark)
    work = new_work_dir(spark, "stream_feed_windows")
    lines = table_stream(spark, data_dir, "burst_lines").select("seq", "source", "line", "received_at")
    run_to_end(lines, lambda rows: continuous.write_append(
        continuous.feed_windows(rows), f"{work}/windows", f"{work}/checkpoint"), work,
        beats=[(-1, "heartbeat", "", FAR_AHEAD)])
    return spark.read.parquet(f"{work}/windows")


def stream_join_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-second window join of the left and right feeds, run as a stream."""
    use_utc(spark)
    work = new_work_dir(spark, "stream_join_5s")
    joined = continuous.join_feeds(table_stream(spark, data_dir, "stream_lines")
                                  .where(F.col("source").isin("left", "right")))
    drain(continuous.write_append(joined, f"{work}/pairs", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/pairs")


def running_error_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-branch counts kept as streaming state; the final state after the stream."""
    use_utc(spark)
    work = new_work_dir(spark, "running_error_counts")
    counts = continuous.running_branch_counts(_land(spark, data_dir, work))
    drain(continuous.log_updates(counts, f"{work}/updates", f"{work}/checkpoint"))
    final = latest_per_key(spark.read.parquet(f"{work}/updates"), ["branch"])
    return final.where(F.col("n_trans") > 0).select("branch", "n_trans", "n_errors", "last_start")


def monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run row and window rules over the transaction stream from one parse, and return the
    alerts they raised, landed per rule and micro-batch in shared storage."""
    use_utc(spark)
    work = new_work_dir(spark, "monitor_job")
    rules = [ERROR_ROWS_RULE, *AGGREGATE_RULES]
    for query in continuous.run_monitor(spark, _land(spark, data_dir, work), rules, f"{work}/checkpoint",
                                        alerts_path=f"{work}/alerts", partitions=_topic_partitions(spark, data_dir)):
        drain(query)
    continuous.finish_monitor(spark, rules, f"{work}/checkpoint", alerts_path=f"{work}/alerts")
    return _read_alerts(spark, f"{work}/alerts")


def monitor_live_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow transactions, and every change to the list of branches that fail too often."""
    use_utc(spark)
    work = new_work_dir(spark, "monitor_live_alarms")
    alarms = live_alarms.Alarms(work, partitions=_topic_partitions(spark, data_dir))
    drain(alarms.watch(continuous.parsed_transactions(_land(spark, data_dir, work)), f"{work}/checkpoint"))
    alerts = spark.read.parquet(f"{work}/alerts").unionByName(alarms.last_changes(spark), allowMissingColumns=True)
    return alerts.select("rule", "batch_hour", "is_add", "branch", "topic", "partition", "offset", "trans_code",
                         "trans_cust_time", "n_trans", "n_errors")


def stream_kpi_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly features of the live KPI series, corrected as late points arrive."""
    use_utc(spark)
    work = new_work_dir(spark, "stream_kpi_feature_store")
    drain(kpi_store.keep_features(table_stream(spark, data_dir, "metric_points"), work, f"{work}/checkpoint"))
    return kpi_store.read_features(spark, work)


def stream_kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per anomaly of the live KPI series, from its first flagged point to its last."""
    use_utc(spark)
    work = new_work_dir(spark, "stream_kpi_alerts")
    drain(kpi_store.keep_alerts(table_stream(spark, data_dir, "metric_points"), work, f"{work}/checkpoint"))
    return kpi_store.read_alerts(spark, work)


def stream_kpi_model_scores(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2026, 3, 5)) -> DataFrame:
    """Anomaly scores of the live KPI points, each day by a model of all labelled days before it."""
    use_utc(spark)
    work = new_work_dir(spark, "stream_kpi_model_scores")
    model = LiveModel(spark, work, first_day)
    drain(model.watch(table_stream(spark, data_dir, "metric_points"), f"{work}/checkpoint"))
    return model.scores()


def _read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], "rule string, key string, payload string")
    return spark.read.schema("rule string, key string, payload string").json(folder) \
        .select("rule", "key", "payload")


def deliver_alerts_http(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Deliver the failed-transaction alerts in keyed batches of 1,000 to ``url``; without an
    endpoint the batches land in shared storage instead. Returns the alerts sent."""
    use_utc(spark)
    work = new_work_dir(spark, "deliver_alerts_http")
    rows = error_alert_rows(trans_records(log_messages(spark, data_dir), keep_topic=True)).drop("payload")
    alert_payloads(rows, "error_rows", 0, ["topic", "partition", "offset"]).write.json(f"{work}/alerts")
    payloads = _read_alerts(spark, f"{work}/alerts")
    if url is not None:
        deliver_once(payloads, http_sender(url), f"{work}/acknowledged")
    return payloads
