"""Windows of a live stream that end when the slowest topic partition has passed them.

Partitions of a topic are read at different speeds; after an outage one may be a day behind.
A watermark taken from the newest row would drop its rows. Here every batch notes how far
each partition has come, and the slowest one decides which windows are final. Counts of
open windows are a small table, written anew by each micro-batch, so many rules can share
one parse of the stream, and a batch that is run again gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from logloom.functions.time import floor_to_seconds
from logloom.plans.common import SUCCESS_CODE
from logloom.sinks import fs
from logloom.sinks.alerts import Sender, alert_payloads
from logloom.sinks.outbox import deliver_once
from logloom.sinks.tables import batch_log_sink

#: What is counted for every rule: SQL aggregates over rows, which can be added up.
COUNTS = {
    "n_trans": "count(*)",
    "n_errors": f"count_if(trans_return_code <> '{SUCCESS_CODE}' AND trans_return_code <> '')",
    "n_slow": "count_if(trans_cust_time > 1)",
}
KEYS = ["rule", "group_value", "window_start", "window_end"]
#: A producer's clock may step back this far between two messages of a partition.
CLOCK_STEP_US = 1_000_000
DAY_SECONDS = 86_400


@dataclass(frozen=True)
class WindowRule:
    """Counts per value of column ``group`` and window of ``size`` seconds of column ``time``.

    ``having`` is an SQL condition on the counts that makes a window an alert. Rows whose
    group value is null, or empty unless ``keep_empty``, count nowhere.
    """

    name: str
    group: str
    size: int
    having: str = "true"
    time: str = "trans_start_datetime"
    keep_empty: bool = False


AGGREGATE_RULES = (
    WindowRule("branch_errors", "branch", 600, "n_errors >= 2"),
    WindowRule("clerk_errors", "trans_clerk", DAY_SECONDS, "n_errors >= 2"),
    WindowRule("slow_codes", "trans_code", 3600, "n_slow >= 5"),
)


def window_counts(rows: DataFrame, rules: Sequence[WindowRule]) -> DataFrame:
    """Counts of ``rows`` for all rules from one pass: a row enters one window of each rule."""
    entries = []
    for rule in rules:
        start = floor_to_seconds(F.col(rule.time), rule.size)
        group = F.col(rule.group).cast("string")
        entries.append(F.when(F.lit(rule.keep_empty) | (group != ""), F.struct(
            F.lit(rule.name).alias("rule"), group.alias("group_value"), start.alias("window_start"),
            F.timestamp_micros(F.unix_micros(start) + rule.size * 1_000_000).alias("window_end"))))
    entered = rows.withColumn("_entry", F.explode(F.array_compact(F.array(*entries))))
    return (entered.where("_entry.group_value IS NOT NULL AND _entry.window_start IS NOT NULL")
            .groupBy(*[F.col(f"_entry.{k}").alias(k) for k in KEYS])
            .agg(*[F.expr(sql).alias(name) for name, sql in COUNTS.items()]))


@dataclass(frozen=True)
class LiveWindows:
    """Open windows of ``rules``, kept below ``path``.

    A window is final once every partition has passed its end by ``lateness`` seconds, the
    longest time from a row's own time to that of its message. A transaction's start may be
    a mere date, so a day is needed there. ``partitions`` (topic, partition) names those to
    wait for, besides those seen so far.
    """

    path: str
    rules: Sequence[WindowRule]
    partitions: Sequence[tuple[str | None, int]] = ()
    lateness: int = DAY_SECONDS

    def _passed(self, batch: DataFrame, batch_id: int) -> int | None:
        """The time, in epoch microseconds, that all partitions have passed with this batch;
        None while one of them has not delivered anything."""
        spark, path = batch.sparkSession, f"{self.path}/progress"
        seen = batch.groupBy("topic", "partition").agg(F.max("timestamp").alias("reached"))
        earlier = fs.last_batch(spark, path, batch_id)
        if earlier:
            seen = seen.unionByName(spark.read.schema(seen.schema).parquet(earlier)) \
                .groupBy("topic", "partition").agg(F.max("reached").alias("reached"))
        batch_log_sink(path)(seen.coalesce(1), batch_id)
        # one row for each topic partition
        reached = {(r[0], r[1]): r[2] for r in spark.read.schema(seen.schema).parquet(f"{path}/batch_id={batch_id}")
                   .select("topic", "partition", F.unix_micros("reached")).collect()}
        if not reached or any(tuple(p) not in reached for p in self.partitions):
            return None
        return min(reached.values()) - CLOCK_STEP_US

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Count a batch of parsed messages, and return the windows that are final now.

        ``batch`` holds rejected messages too (``_accepted`` false): they show progress.
        """
        spark, path = batch.sparkSession, f"{self.path}/open"
        passed = self._passed(batch, batch_id)
        counts = window_counts(batch.where("_accepted"), self.rules)
        earlier = fs.last_batch(spark, path, batch_id)
        if earlier:
            counts = counts.unionByName(self._read(spark, earlier, counts, final=False)) \
                .groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in COUNTS])
        final = F.lit(False) if passed is None else \
            F.unix_micros("window_end") + self.lateness * 1_000_000 <= F.lit(passed)
        batch_log_sink(path)(counts.withColumn("final", final), batch_id)
        return self._read(spark, f"{path}/batch_id={batch_id}", counts, final=True)

    @staticmethod
    def _read(spark: SparkSession, folder: str, like: DataFrame, final: bool) -> DataFrame:
        table = spark.read.schema(StructType([*like.schema, StructField("final", BooleanType())])).parquet(folder)
        return table.where(F.col("final") == final).drop("final")

    def rest(self, spark: SparkSession) -> DataFrame | None:
        """Windows that are still open: final too, once the stream has ended."""
        folder = fs.last_batch(spark, f"{self.path}/open")
        return spark.read.parquet(folder).where("NOT final").drop("final") if folder else None


def alerts_of(windows: DataFrame, rules: Sequence[WindowRule]) -> DataFrame:
    """The windows that meet their rule's condition."""
    condition = F.lit(False)
    for rule in rules:
        condition |= (F.col("rule") == rule.name) & F.expr(rule.having)
    return windows.where(condition)


def watch_windows(parsed: DataFrame, live: LiveWindows, checkpoint: str, trigger, sender: Sender | None = None
                  ) -> StreamingQuery:
    """Store every final window that breaks a rule below ``<path>/alerts``, and send it once.

    ``parsed`` is a stream of parsed messages, see ``continuous.parsed_transactions``.
    """
    land = batch_log_sink(f"{live.path}/alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        land(alerts_of(live.add(batch, batch_id), live.rules), batch_id)
        batch.unpersist()
        send_windows(spark.read.parquet(f"{live.path}/alerts/batch_id={batch_id}"), live, sender)

    return trigger.apply(parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)).start()


def send_windows(alerts: DataFrame, live: LiveWindows, sender: Sender | None) -> None:
    """Send alerts that the endpoint has not acknowledged yet; nothing without a sender."""
    if sender is not None:
        deliver_once(alert_payloads(alerts, "window", 0, KEYS[:3]), sender, f"{live.path}/acknowledged")
