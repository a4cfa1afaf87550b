"""Continuous jobs: raw landing, transaction loading, trade detection, window join,
running error counts, and the rule monitor.

Each function takes a streaming DataFrame and returns a started ``StreamingQuery`` (or
the streaming DataFrame to start), so the same job runs from a broker topic in
production and from replayed files in tests. Every query writes through a checkpoint
folder: offsets, state and sink commits recover together after a stop or a lost executor.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logloom.functions.text import int32_text, utf8_text
from logloom.operators.parsing import (
    TRADE_RULE, TRANS_RULE, ParseRule, message_line, parse_trade_frame, parse_trans_frame,
)
from logloom.plans.common import TRADE_STEPS, TRADE_TOPIC, is_error, is_marker, is_trans_topic
from logloom.plans.monitor_rules import MonitorRule, register_log_table, run_rule
from logloom.operators.joins import lookup_join
from logloom.operators.windows import fold_values
from logloom.plans.feeds import JOIN_WINDOW_MS, halve_sum, parse_ids, tokenize_keyed
from logloom.sinks.alerts import Sender, alert_sink, alert_table_sink
from logloom.sinks.raw_table import RawTable
from logloom.sinks.tables import batch_log_sink
from logloom.sources.envelope import IDENTITY
from logloom.streaming.sequences import detect_sequences_stream
from logloom.streaming.windows import LiveWindows, WindowRule, alerts_of

#: Number of the batch that holds what was open at the end of a stream; no real batch gets there.
LAST_BATCH = 1 << 62


@dataclass(frozen=True)
class Trigger:
    """How a query is driven: ``available_now`` drains what is there and stops;
    otherwise it runs micro-batches every ``interval``."""

    available_now: bool = True
    interval: str = "5 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


DRAIN = Trigger()


def land_raw_messages(messages: DataFrame, path: str, checkpoint: str,
                      trigger: Trigger = DRAIN) -> StreamingQuery:
    """Land every message once, unchanged, in the raw table at ``path``; none is too late."""
    table = RawTable(messages.sparkSession, path, messages.schema)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.add)
    return trigger.apply(writer).start()


def landed_messages(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The raw table at ``path`` as a stream that holds each message once."""
    return RawTable(spark, path, schema).stream()


def trans_load_rows(messages: DataFrame, rule: ParseRule = TRANS_RULE) -> DataFrame:
    """Landed transaction messages parsed by ``rule``, each with a ``load_status``:
    ``loaded`` rows go to the transaction table, ``quarantined`` ones (with their text and
    the reason) to quarantine."""
    msgs = messages.where(is_trans_topic(F.col("topic")))
    staged = msgs.select(*IDENTITY, "timestamp", utf8_text("key").alias("branch"),
                         utf8_text("value").alias("value_text"),
                         message_line(utf8_text("value")).alias("_line"))
    parsed = parse_trans_frame(staged, "_line", rule)
    ok = F.col("_accepted")
    reason = F.when(F.col("value_text").isNull(), F.lit("null_value")) \
        .otherwise(F.lit("rejected"))
    return parsed.select(
        *IDENTITY, "timestamp", "branch", *rule.fields,
        F.when(ok, F.lit("loaded")).otherwise(F.lit("quarantined")).alias("load_status"),
        F.when(~ok, reason).alias("reason"),
        F.when(~ok, F.col("value_text")).alias("value_text"))


def load_transactions(messages: DataFrame, path: str, checkpoint: str,
                      rule: ParseRule = TRANS_RULE, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Stream transaction messages into the typed table and the quarantine, exactly once.

    Both outcomes are written by one file sink partitioned by ``load_status``: the sink's
    commit log makes every micro-batch land once, also when it is replayed after a restart.
    """
    writer = (trans_load_rows(messages, rule).writeStream.format("parquet")
              .outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy("load_status"))
    return trigger.apply(writer).start()


def trade_rows_stream(messages: DataFrame, rule: ParseRule = TRADE_RULE) -> DataFrame:
    """Trade messages parsed on the stream, with ``ok`` marking accepted marker lines."""
    msgs = messages.where((F.col("topic") == TRADE_TOPIC) & F.col("key").isNotNull())
    staged = msgs.select(*IDENTITY, "timestamp", utf8_text("key").alias("device"),
                         message_line(utf8_text("value")).alias("line"))
    parsed = parse_trade_frame(staged, "line", "timestamp", rule)
    ok = F.col("_accepted") & is_marker(F.col("className"), F.col("rowNum"))
    return parsed.select("device", "partition", "offset", "event_time", "rowNum", "logContent",
                         ok.alias("ok"))


def detect_trades(messages: DataFrame, path: str, checkpoint: str,
                  within_seconds: int = 90, delay: str = "48 hours",
                  trigger: Trigger = DRAIN) -> StreamingQuery:
    """Emit each completed trade once, when no step within ``delay`` of the newest row can
    change it any more. A line's date is guessed from its message's time, which can be half a
    day before it or a day after it; the delay covers both."""
    matches = detect_sequences_stream(trade_rows_stream(messages), TRADE_STEPS, within_seconds,
                                      delay)
    writer = (matches.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


def device_sessions(messages: DataFrame, gap: str = "60 seconds",
                    delay: str = "48 hours") -> DataFrame:
    """Per device, activity sessions of landed trade lines: lines less than ``gap`` apart
    merge, and a late line can join two sessions. Each session is emitted once the watermark
    has passed its end, so ``delay`` must cover the disorder of the lines' own times."""
    rows = (trade_rows_stream(messages).where(F.col("event_time").isNotNull())
            .withWatermark("event_time", delay))
    return (rows.groupBy("device", F.session_window("event_time", gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("ok"), 1)).alias("n_markers"))
            .select("device", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_end"), "n_lines", "n_markers"))


def join_feeds(lines: DataFrame, window_ms: int = JOIN_WINDOW_MS,
               delay: str = "5 seconds", ahead: str = "1 minute") -> DataFrame:
    """Stream-stream inner join of the left and right feeds within tumbling windows.

    Both sides carry a watermark; a row whose window has closed when it arrives is
    dropped, and join state is purged once a window has closed. A line dated more than
    ``ahead`` after its arrival comes from a wrong clock; it is left out, or it would close
    the windows of all lines until then.
    """
    rows = tokenize_keyed(lines, keep=["received_at"]) \
        .where(F.col("event_time") <= F.col("received_at") + F.expr(f"INTERVAL {ahead}"))
    win = F.window("event_time", f"{window_ms // 1000} seconds")

    def side(name: str) -> DataFrame:
        return (rows.where(F.col("source") == name).withWatermark("event_time", delay)
                .select("key", win.alias("w"), "event_time",
                        *[F.col(c).alias(f"{name}_{c}") for c in ("seq", "value", "ts_ms")]))

    left, right = side("left"), side("right")
    j = left.join(right, (left["key"] == right["key"]) & (left["w"] == right["w"]))
    return j.select(left["key"], "left_seq", "right_seq", "left_value", "right_value",
                    "left_ts_ms", "right_ts_ms", left["w"]["start"].alias("window_start"))


def feed_windows(lines: DataFrame, size: str = "10 seconds", delay: str = "0 seconds") -> DataFrame:
    """Number feeds in windows of arrival time: count, sum, bounds, values in order, and fold.

    A window is emitted once any feed has a line after its end; a line that is no number, such
    as a heartbeat, will do. ``delay`` is how much later than its neighbours a line may be read.
    """
    number = int32_text(F.col("line")).cast("bigint")
    # lines that are no numbers stay in as nulls, because they too show how late it is
    row = F.when(number.isNotNull(), F.struct("received_at", "seq", number.alias("v")))
    windows = (lines.withWatermark("received_at", delay).groupBy("source", F.window("received_at", size).alias("w"))
               .agg(F.array_sort(F.collect_list(row)).alias("_rows")).where(F.size("_rows") > 0)
               .withColumn("values", F.transform("_rows", lambda r: r["v"])))
    total = F.aggregate("values", F.lit(0).cast("bigint"), lambda a, x: a + x)
    return windows.select("source", F.col("w.start").alias("window_start"), F.size("values").cast("bigint").alias("n"),
                          total.alias("total"), F.array_min("values").alias("min_v"), F.array_max("values").alias("max_v"),
                          "values", fold_values(F.col("values"), halve_sum).cast("bigint").alias("folded"))


def print_stream(df: DataFrame, checkpoint: str, mode: str = "append",
                 trigger: Trigger = DRAIN) -> StreamingQuery:
    """Print every micro-batch to the driver's console (for development)."""
    writer = (df.writeStream.format("console").outputMode(mode)
              .option("checkpointLocation", checkpoint).option("truncate", "false"))
    return trigger.apply(writer).start()


def enrich_ids(lines: DataFrame, load_dimension: Callable[[SparkSession], DataFrame], path: str,
               checkpoint: str, how: str = "inner", trigger: Trigger = DRAIN) -> StreamingQuery:
    """Attach user names to the id feed on a stream, reading the dimension afresh for every
    micro-batch so that changes to it reach the next batch; each batch lands once."""
    ids = parse_ids(lines.where(F.col("source") == "ids"))
    land = batch_log_sink(path)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        dim = load_dimension(batch_df.sparkSession)
        found = "found" if how == "left" else None
        out = lookup_join(batch_df, dim, F.col("id").cast("bigint"), "id", how=how,
                          found_col=found)
        land(out.select("seq", "id", *(["found"] if found else []), "user_name"), batch_id)

    writer = ids.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def write_append(df: DataFrame, path: str, checkpoint: str,
                 trigger: Trigger = DRAIN) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


def parsed_transactions(messages: DataFrame, rule: ParseRule = TRANS_RULE,
                        delay: str | None = None) -> DataFrame:
    """Landed transaction messages with typed fields and an ``_accepted`` flag.

    With ``delay``, ``trans_start_datetime`` carries a watermark, so windows of transaction
    start can be finalised; rejected messages, which have no start time, take their envelope
    time there. Rules without windows see every row, however late.
    """
    msgs = messages.where(is_trans_topic(F.col("topic")))
    staged = msgs.select(*IDENTITY, "timestamp", utf8_text("key").alias("branch"),
                         message_line(utf8_text("value")).alias("_line"))
    parsed = parse_trans_frame(staged, "_line", rule).drop("_line")
    if delay is None:
        return parsed
    start = F.coalesce(F.col("trans_start_datetime"), F.col("timestamp"))
    return parsed.withColumn("trans_start_datetime", start).withWatermark("trans_start_datetime", delay)


def running_branch_counts(messages: DataFrame) -> DataFrame:
    """Unwindowed running counts per branch (null branch is a group), updated every batch."""
    t = parsed_transactions(messages)
    acc = F.col("_accepted")
    return (t.groupBy("branch")
            .agg(F.count(F.when(acc, 1)).alias("n_trans"),
                 F.count(F.when(acc & is_error(F.col("trans_return_code")), 1)).alias("n_errors"),
                 F.max(F.when(acc, F.col("trans_start_datetime"))).alias("last_start")))


def log_updates(df: DataFrame, path: str, checkpoint: str,
                trigger: Trigger = DRAIN) -> StreamingQuery:
    """Write the rows an aggregate updates in each micro-batch to a per-batch log."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_log_sink(path)))
    return trigger.apply(writer).start()


def register_log_stream(spark: SparkSession, messages: DataFrame, name: str = "trans_log",
                       delay: str = "10 minutes") -> DataFrame:
    """Parse the transaction stream and expose it to SQL under ``name``, with a watermark
    on transaction start so windowed rules can finalise their windows."""
    view = parsed_transactions(messages, delay=delay)
    view.createOrReplaceTempView(f"_{name}_all")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM _{name}_all WHERE _accepted")
    return view


def run_monitor(spark: SparkSession, messages: DataFrame, rules: Sequence[MonitorRule | WindowRule],
                checkpoint_root: str, sender: Sender | None = None, alerts_path: str | None = None,
                partitions: Sequence[tuple[str | None, int]] = (), trigger: Trigger = DRAIN) -> list[StreamingQuery]:
    """Run every rule on the parsed stream, delivering to the alert endpoint (``sender``) or
    landing alerts in ``alerts_path``.

    Rules that judge single rows and window rules share one query, so they scan and parse
    once; ``finish_monitor`` delivers the last windows of a stream that has ended. An
    aggregate in SQL keeps state of its own and is a query of its own.
    """
    sinks = _alert_sinks(rules, sender, alerts_path)
    windows = _live_windows(rules, checkpoint_root, partitions)
    row_rules = [r for r in rules if isinstance(r, MonitorRule) and r.per_row]
    aggregates = [r for r in rules if isinstance(r, MonitorRule) and not r.per_row]
    if aggregates:
        register_log_stream(spark, messages)
    queries = [_start_rule(spark, rule, sinks[rule.name], f"{checkpoint_root}/{rule.name}", trigger)
               for rule in aggregates]

    def judge(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        register_log_table(batch_df.where("_accepted"))
        for rule in row_rules:
            sinks[rule.name](run_rule(batch_df.sparkSession, rule), batch_id)
        if windows.rules:
            _send_windows(windows.add(batch_df, batch_id), windows.rules, sinks, batch_id)
        batch_df.unpersist()

    if row_rules or windows.rules:
        queries.append(trigger.apply(parsed_transactions(messages).writeStream.queryName("monitor_rows")
                                     .foreachBatch(judge).option("checkpointLocation", f"{checkpoint_root}/rows")).start())
    return queries


def finish_monitor(spark: SparkSession, rules: Sequence[MonitorRule | WindowRule], checkpoint_root: str,
                   sender: Sender | None = None, alerts_path: str | None = None) -> None:
    """Deliver the windows that were still open when the stream ended."""
    windows = _live_windows(rules, checkpoint_root, ())
    rest = windows.rest(spark) if windows.rules else None
    if rest is not None:
        _send_windows(rest, windows.rules, _alert_sinks(rules, sender, alerts_path), LAST_BATCH)


def _alert_sinks(rules, sender: Sender | None, alerts_path: str | None) -> dict[str, Callable[[DataFrame, int], None]]:
    def keys(rule):
        return [rule.group, "window_start"] if isinstance(rule, WindowRule) else list(rule.keys) or None
    return {r.name: alert_sink(r.name, sender, keys(r)) if sender is not None
            else alert_table_sink(r.name, alerts_path, keys(r)) for r in rules}


def _live_windows(rules, checkpoint_root: str, partitions: Sequence[tuple[str | None, int]]) -> LiveWindows:
    return LiveWindows(f"{checkpoint_root}/windows", [r for r in rules if isinstance(r, WindowRule)], partitions)


def _send_windows(final: DataFrame, rules: Sequence[WindowRule], sinks: dict, batch_id: int) -> None:
    alerts = alerts_of(final, rules)
    for rule in rules:
        rows = alerts.where(F.col("rule") == rule.name).drop("rule")
        sinks[rule.name](rows.withColumnRenamed("group_value", rule.group), batch_id)


def _start_rule(spark: SparkSession, rule: MonitorRule, sink, checkpoint: str,
                trigger: Trigger) -> StreamingQuery:
    def start(mode: str) -> StreamingQuery:
        writer = (run_rule(spark, rule).writeStream.outputMode(mode)
                  .option("checkpointLocation", checkpoint)
                  .queryName(f"monitor_{rule.name}").foreachBatch(sink))
        return trigger.apply(writer).start()

    if rule.mode is not None:
        return start(rule.mode)
    try:
        return start("append")
    except AnalysisException as err:
        # an aggregate without a watermarked window keeps changing: emit its updates
        if "output mode" not in str(err).lower() and "OUTPUT_MODE" not in str(err):
            raise
        return start("update")
