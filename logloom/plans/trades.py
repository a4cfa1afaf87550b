"""Jobs over device trade logs: parsing, trade detection and device activity.

A trade is five marker lines of one device with step codes 234, 190, 406, 204, 423 on
consecutive marker lines, the last strictly less than 90 seconds after the first. Marker
lines are filtered first, so unrelated lines never break a match, while a repeated or
misplaced marker does. Each device's markers are ordered by (event_time, partition,
offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.time import floor_to_seconds, utc_date
from logloom.operators.keyed import gap_sessions, next_rows_within
from logloom.operators.ranking import top_n
from logloom.operators.sequence import (
    match_sequence, micros_between, step_codes_match, with_successors,
)
from logloom.plans.common import (
    TRADE_FIELDS, TRADE_STEP_NAMES, TRADE_STEPS, emit_alerts, is_marker, trade_table,
)
from logloom.session import new_work_dir
from logloom.sinks.tables import write_partitioned

TRADE_WITHIN_SECONDS = 90
MARKER_ORDER = ["partition", "offset"]


def parse_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-log messages parsed into typed records with device and event time."""
    return trade_table(spark, data_dir).select(
        "device", "partition", "offset", "event_time", *TRADE_FIELDS)


def markers(trades: DataFrame) -> DataFrame:
    return trades.where(is_marker(F.col("className"), F.col("rowNum")))


def trade_marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the trade marker lines: a trade class with one of the five step codes."""
    return markers(trade_table(spark, data_dir)).select(
        "partition", "offset", "device", "event_time", "className", "rowNum")


def markers_with_successors(trades: DataFrame) -> DataFrame:
    """Marker rows, each with its next four marker rows of the same device."""
    return with_successors(markers(trades), ["device"], "event_time", MARKER_ORDER,
                           ["rowNum", "event_time", "partition", "offset"], len(TRADE_STEPS))


def trade_matches(trades: DataFrame, with_line: bool = False) -> DataFrame:
    """First marker row of every completed trade, with ``next`` holding the other four."""
    payload = ["rowNum", "event_time", "partition", "offset"] + (["line"] if with_line else [])
    rows = next_rows_within(markers(trades), ["device"], ["event_time", *MARKER_ORDER], "event_time", payload,
                            len(TRADE_STEPS) - 1, TRADE_WITHIN_SECONDS)
    return match_sequence(rows, "rowNum", "event_time", TRADE_STEPS, TRADE_WITHIN_SECONDS)


def _match_columns(m: DataFrame) -> DataFrame:
    end = F.element_at(F.col("next"), -1)["event_time"]
    return m.select(
        "device", F.col("partition").alias("start_partition"),
        F.col("offset").alias("start_offset"), F.col("event_time").alias("start_time"),
        end.alias("end_time"),
        F.floor(micros_between(F.col("event_time"), end) / 1000).cast("bigint").alias("duration_ms"),
        F.col("logContent").alias("start_content"))


def detect_trade_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed five-step trades per device (start, end, duration, start content),
    emitted to the alert output."""
    matches = _match_columns(trade_matches(trade_table(spark, data_dir)))
    return emit_alerts(spark, matches, "trade_completed", ["start_partition", "start_offset"],
                       "detect_trade_sequences")


def trade_match_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed trade as alert text: step name, comma and raw line, in step order."""
    m = trade_matches(trade_table(spark, data_dir, with_line=True), with_line=True)
    parts = [F.concat(F.lit(TRADE_STEP_NAMES[0] + ","), F.col("line"))]
    for i, name in enumerate(TRADE_STEP_NAMES[1:]):
        parts.append(F.concat(F.lit(name + ","), F.col("next")[i]["line"]))
    return m.select(F.col("partition").alias("start_partition"),
                    F.col("offset").alias("start_offset"), "device",
                    F.concat(*parts).alias("match_text"))


def incomplete_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start markers (code 234) that do not begin a completed trade, with a diagnosis."""
    rows = markers_with_successors(trade_table(spark, data_dir))
    nxt = F.col("next")
    codes_ok = step_codes_match(F.col("rowNum"), nxt, "rowNum", TRADE_STEPS)
    span_us = micros_between(F.col("event_time"), F.element_at(nxt, -1)["event_time"])
    fast = F.coalesce(span_us < TRADE_WITHIN_SECONDS * 1_000_000, F.lit(False))
    return (rows.where((F.col("rowNum") == TRADE_STEPS[0]) & ~(codes_ok & fast))
            .select("device", "partition", "offset", F.col("event_time").alias("start_time"),
                    F.transform(nxt, lambda x: x["rowNum"]).alias("next_codes"),
                    F.when(codes_ok, F.lit("too_slow")).otherwise(F.lit("broken")).alias("reason")))


def trade_outcomes(rows: DataFrame) -> DataFrame:
    """Every trade of a device by the id in its marker lines, with its step codes and outcome.

    Lines of other trades may lie between. Lines without an id are left out.
    """
    lines = markers(rows).select(
        "device", F.regexp_extract("logContent", r"txn=\[([^\]]*)\]", 1).alias("trade_id"),
        F.struct("event_time", "partition", "offset", F.col("rowNum").cast("int").alias("code")).alias("_step"))
    trades = (lines.where(F.col("trade_id") != "").groupBy("device", "trade_id")
              .agg(F.array_sort(F.collect_list("_step")).alias("_steps")))
    codes = F.transform("_steps", lambda s: s["code"])
    start, end = F.col("_steps")[0]["event_time"], F.element_at("_steps", -1)["event_time"]
    outcome = (F.when(F.size(F.array_distinct(codes)) < len(TRADE_STEPS), "incomplete")
               .when(F.size(codes) > len(TRADE_STEPS), "repeated")
               .when(codes != F.array(*map(F.lit, TRADE_STEPS)), "disordered")
               .when(micros_between(start, end) >= TRADE_WITHIN_SECONDS * 1_000_000, "slow")
               .otherwise("completed"))
    return trades.select("device", "trade_id", start.alias("start_time"), end.alias("end_time"),
                         codes.alias("codes"), outcome.alias("outcome"))


def trade_outcomes_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every trade, rebuilt from the transaction id in its log lines."""
    return trade_outcomes(trade_table(spark, data_dir))


def trade_latency_by_device(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Per device and day: completed trades, mean and approximate p50/p95 duration."""
    m = _match_columns(trade_matches(trade_table(spark, data_dir)))
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    return (m.groupBy("device", utc_date(F.col("start_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_trades"), F.avg("duration_ms").alias("avg_ms"),
                 q.alias("_q"))
            .select("device", "day", "n_trades", "avg_ms",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms")))


def trade_step_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: completed trades and the mean time between consecutive steps."""
    m = trade_matches(trade_table(spark, data_dir))
    times = [F.col("event_time")] + [F.col("next")[i]["event_time"] for i in range(4)]
    gaps = [(micros_between(times[i], times[i + 1]) / 1000.0) for i in range(4)]
    names = ["gap_request_ms", "gap_call_ms", "gap_response_ms", "gap_end_ms"]
    return (m.select("device", *[g.alias(n) for g, n in zip(gaps, names)])
            .groupBy("device")
            .agg(F.count(F.lit(1)).alias("n_trades"), *[F.avg(n).alias(n) for n in names]))


def device_activity_sessions(spark: SparkSession, data_dir: str,
                             gap_seconds: int = 60) -> DataFrame:
    """Per device, activity sessions: lines less than a minute apart (touching spans of
    ``[event_time, event_time + 60 s)``) merge into one session."""
    counts = {"n_lines": F.lit(True), "n_markers": is_marker(F.col("className"), F.col("rowNum"))}
    s = gap_sessions(trade_table(spark, data_dir), ["device"], "event_time", gap_seconds, counts)
    end = F.col("last_time") + F.expr(f"INTERVAL {gap_seconds} SECONDS")
    return s.select("device", "session_start", end.alias("session_end"), *counts)


def late_arrivals_by_topic(spark: SparkSession, data_dir: str,
                           late_ms: int = 60_000) -> DataFrame:
    """Per device and day: trade lines, largest delivery lag and lines more than a minute late."""
    t = trade_table(spark, data_dir)
    lag_ms = F.floor(micros_between(F.col("event_time"), F.col("timestamp")) / 1000).cast("bigint")
    return (t.select("device", utc_date(F.col("event_time")).alias("day"), lag_ms.alias("lag_ms"))
            .groupBy("device", "day")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.max("lag_ms").alias("max_lag_ms"),
                 F.count(F.when(F.col("lag_ms") > late_ms, 1)).alias("n_late")))


def approx_active_devices_hourly(spark: SparkSession, data_dir: str,
                                 rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices logging trade lines per hour (HyperLogLog++)."""
    t = trade_table(spark, data_dir)
    return (t.groupBy(floor_to_seconds(F.col("event_time"), 3600).alias("hour"))
            .agg(F.approx_count_distinct("device", rsd).cast("bigint").alias("n_devices")))


def route_lines(trades: DataFrame, watch_list: list[str]) -> DataFrame:
    """Tag each line with its device when the device is in ``watch_list``, else null."""
    device = F.col("device")
    return trades.withColumn("route", F.when(device.isin(watch_list), device))


def busiest_devices(trades: DataFrame, n: int) -> list[str]:
    """The ``n`` devices with most lines (ties by smaller address): a short parameter list."""
    counts = trades.groupBy("device").agg(F.count(F.lit(1)).alias("n"))
    return [r["device"] for r in
            top_n(counts, n, [F.col("n").desc(), F.col("device").asc()]).collect()]


def routed_trade_lines(spark: SparkSession, data_dir: str, n_watched: int = 3) -> DataFrame:
    """Trade lines tagged with a route when their device is one of the ``n_watched``
    busiest devices (not written)."""
    t = trade_table(spark, data_dir).select("partition", "offset", "device")
    return route_lines(t, busiest_devices(t, n_watched)).select(
        "partition", "offset", "device", "route")


def route_trade_lines_by_device(spark: SparkSession, data_dir: str,
                                n_watched: int = 3) -> DataFrame:
    """Tag trade lines by watched device and write each route to its own folder; returns
    the rows as written."""
    path = f"{new_work_dir(spark, 'route_trade_lines')}/routes"
    write_partitioned(routed_trade_lines(spark, data_dir, n_watched), path, ["route"],
                      mode="errorifexists")
    return spark.read.parquet(path).select("partition", "offset", "device", "route")


def trade_error_lines_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC hour of event time: trade lines, ERROR-level lines and their share."""
    t = trade_table(spark, data_dir)
    err = F.btrim(F.col("logLevel")) == "ERROR"
    return (t.groupBy("device", floor_to_seconds(F.col("event_time"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count(F.when(err, 1)).alias("n_errors"))
            .withColumn("error_share", F.col("n_errors") / F.col("n_lines")))
