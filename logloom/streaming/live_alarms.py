"""Alarm rules on one parsed transaction stream, with every change of an alarm delivered.

Row rules raise an alert for each row they select. List rules keep a list of keys (say,
branches that fail too often) from running counts: when a key's entry appears, changes or
vanishes, the old entry is withdrawn and the new one added.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.time import floor_to_seconds
from logloom.plans.monitor_rules import MonitorRule, register_log_table, run_rule
from logloom.sinks import fs
from logloom.sinks.alerts import Sender, alert_payloads
from logloom.sinks.outbox import deliver_once
from logloom.sinks.tables import batch_log_sink
from logloom.streaming.continuous import DRAIN, Trigger
from logloom.streaming.windows import LiveWindows, WindowRule

HOUR = 3600  # seconds


@dataclass(frozen=True)
class ListRule:
    """Keys listed while ``where`` holds on their running counts (see ``windows.COUNTS``)."""

    name: str
    key: str
    where: str
    counts: tuple[str, ...] = ("n_trans", "n_errors")

    def hourly(self) -> WindowRule:
        """The counts per key and hour of message time that the list is made from."""
        return WindowRule(self.name, self.key, HOUR, time="timestamp", keep_empty=True)


SLOW_TRANSACTION = MonitorRule(
    name="slow_transaction", per_row=True, keys=("topic", "partition", "offset"),
    sql="""SELECT batch_hour, branch, topic, `partition`, `offset`, trans_code, trans_cust_time
           FROM trans_log WHERE trans_cust_time > 2""",
    schema="batch_hour timestamp, branch string, topic string, partition int, offset bigint, "
           "trans_code string, trans_cust_time double")

BRANCH_ALARM = ListRule("branch_alarm", "branch", "n_trans >= 20 AND n_errors * 20 > n_trans")


def list_changes(counted: DataFrame, totals: DataFrame | None, rule: ListRule) -> tuple[DataFrame, DataFrame]:
    """Changes of the rule's list caused by complete hours, hour by hour, and the new totals.

    ``counted`` has the key, batch_hour and counts; ``totals`` the same with the sums so far
    and the last hour that changed them.
    """
    key, names = rule.key, list(rule.counts)
    history = counted.select(key, "batch_hour", *names, F.lit(True).alias("_new"))
    if totals is not None:
        history = history.unionByName(totals.withColumn("_new", F.lit(False)))
    order = Window.partitionBy(key).orderBy("batch_hour")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = history.withColumns({n: F.sum(n).over(so_far) for n in names})
    listed = running.withColumn("_entry", F.when(F.expr(rule.where), F.struct(key, *names))) \
        .withColumn("_old", F.lag("_entry").over(order))
    change = F.array(F.struct(F.lit(False).alias("is_add"), F.col("_old").alias("entry")),
                     F.struct(F.lit(True).alias("is_add"), F.col("_entry").alias("entry")))
    changes = (listed.where(F.col("_new") & ~F.col("_old").eqNullSafe(F.col("_entry")))
               .select("batch_hour", F.explode(change).alias("_c")).where(F.col("_c.entry").isNotNull()))
    new_totals = history.groupBy(key).agg(F.max("batch_hour").alias("batch_hour"),
                                          *[F.sum(n).alias(n) for n in names])
    return changes.select(F.lit(rule.name).alias("rule"), "batch_hour", "_c.is_add", "_c.entry.*"), new_totals


@dataclass(frozen=True)
class Alarms:
    """Row and list rules on one parsed stream, with their state and alerts below ``path``.

    A list changes by whole hours of message time. An hour waits until all partitions, those
    in ``partitions`` included, have passed it, so changes don't depend on micro-batches.
    """

    path: str
    row_rules: Sequence[MonitorRule] = (SLOW_TRANSACTION,)
    list_rules: Sequence[ListRule] = (BRANCH_ALARM,)
    partitions: Sequence[tuple[str | None, int]] = ()

    def _hours(self) -> LiveWindows:
        return LiveWindows(f"{self.path}/hours", [r.hourly() for r in self.list_rules], self.partitions, lateness=0)

    def _changes(self, hours: DataFrame, batch_id: int | None) -> list[DataFrame]:
        """List changes caused by complete hours; the new totals are stored for a batch."""
        spark, alerts = hours.sparkSession, []
        for rule in self.list_rules:
            folder = f"{self.path}/totals/{rule.name}"
            counted = hours.where(F.col("rule") == rule.name).select(
                F.col("group_value").alias(rule.key), F.col("window_start").alias("batch_hour"), *rule.counts)
            earlier = fs.last_batch(spark, folder, batch_id)
            changes, totals = list_changes(counted, spark.read.parquet(earlier) if earlier else None, rule)
            if batch_id is not None:
                batch_log_sink(folder)(totals, batch_id)
            alerts.append(changes)
        return alerts

    def watch(self, parsed: DataFrame, checkpoint: str, sender: Sender | None = None,
              trigger: Trigger = DRAIN) -> StreamingQuery:
        """Judge a stream of parsed messages; alerts go to ``<path>/alerts``, then to ``sender``."""
        land, hours = batch_log_sink(f"{self.path}/alerts"), self._hours()

        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            rows = batch.withColumn("batch_hour", floor_to_seconds(F.col("timestamp"), HOUR)).persist()
            register_log_table(rows.where("_accepted"))
            alerts = [run_rule(spark, r).withColumns({"rule": F.lit(r.name), "is_add": F.lit(True)})
                      for r in self.row_rules]
            alerts += self._changes(hours.add(rows, batch_id), batch_id)
            land(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), alerts), batch_id)
            rows.unpersist()
            self.send(spark.read.parquet(f"{self.path}/alerts/batch_id={batch_id}"), sender)

        return trigger.apply(parsed.writeStream.option("checkpointLocation", checkpoint)
                             .foreachBatch(write)).start()

    def send(self, alerts: DataFrame, sender: Sender | None) -> None:
        if sender is not None:
            deliver_once(alert_payloads(alerts, "alarms", 0), sender, f"{self.path}/acknowledged")

    def last_changes(self, spark: SparkSession) -> DataFrame | None:
        """Changes by the hours that were still waiting when the stream ended."""
        hours = self._hours().rest(spark)
        return None if hours is None else reduce(DataFrame.unionByName, self._changes(hours, None))
