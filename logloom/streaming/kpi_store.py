"""Live KPI series: an hourly feature table and a list of anomalies, both kept up to date.

Points may come late, repeated and in any order. Every micro-batch is landed first; then the
hours, and the stretch of each series, that its points bear on are computed anew from all
points landed so far. Both tables therefore depend on the points alone, not on their arrival.
A micro-batch that is run again after a stop finds its own results and repeats none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.time import floor_to_seconds, utc_date
from logloom.plans.kpi import (
    KEY, anomaly_spans, clean_points, forecast_flags, hour_features, hour_summaries, with_next_time,
)
from logloom.operators.keyed import number_per_key
from logloom.session import materialize
from logloom.sinks import fs
from logloom.sinks.alerts import Sender, alert_payloads, deliver
from logloom.sinks.tables import batch_log_sink, merge_by_key, read_merged
from logloom.streaming.continuous import DRAIN, Trigger

HISTORY = 30  # points that a forecast looks back
SPAN = ["end_time", "n_points", "peak_residual", "next_time"]


def _landed(spark: SparkSession, path: str, like: DataFrame, batch_id: int, days: Column) -> DataFrame:
    """Points of the chosen days in all micro-batches up to ``batch_id``."""
    folders = [d for d in fs.child_dirs(spark, f"{path}/points") if int(d[9:]) <= batch_id]
    schema = like.withColumn("day", utc_date(F.col("time"))).schema
    return (spark.read.option("basePath", f"{path}/points").schema(schema)
            .parquet(*[f"{path}/points/{d}" for d in folders]).where(days).select(*like.columns))


def _update_hours(batch_df: DataFrame, batch_id: int, path: str) -> None:
    """Land a micro-batch and bring the summaries of its hours up to date."""
    spark = batch_df.sparkSession
    batch_log_sink(f"{path}/points", partition_by=("day",))(
        batch_df.withColumn("day", utc_date(F.col("time"))), batch_id)
    hour = floor_to_seconds(F.col("time"), 3600)
    touched = batch_df.select(KEY, hour.alias("_hour")).distinct()
    # calendar days, so a short list however many points come in
    days = [r[0] for r in batch_df.select(utc_date(F.col("time"))).distinct().collect()]
    points = _landed(spark, path, batch_df, batch_id, F.col("day").isin(days)) \
        .withColumn("_hour", hour).join(touched, [KEY, "_hour"], "left_semi")
    merge_by_key(spark, f"{path}/hours", hour_summaries(clean_points(points)), [KEY, "window_start"],
                 utc_date(F.col("window_start")))


def keep_features(points: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Keep the hourly features of a stream of KPI points; read them with ``read_features``."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        _update_hours(batch_df, batch_id, path)
    return _start(points, write, checkpoint, trigger)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table kept at ``path``; empty before the first point."""
    hours = read_merged(spark, f"{path}/hours")
    if hours is None:
        hours = hour_summaries(spark.createDataFrame([], f"{KEY} string, time timestamp, value double, label int"))
    return hour_features(hours)


def _start(points: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: Trigger) -> StreamingQuery:
    rows = points.select(KEY, "time", "value", "label").where(F.col("value").isNotNull() & ~F.isnan("value"))
    return trigger.apply(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)).start()


def _recompute_from(batch_df: DataFrame, hours: DataFrame, known: DataFrame | None) -> DataFrame:
    """Per KPI of the batch: ``redo``, the time from which anomalies may have changed, and
    ``read_from``, the start of an hour with at least ``HISTORY`` points between it and ``redo``.

    An anomaly that began before the batch's earliest point is redone if that point comes
    before the one which ended it.
    """
    redo = batch_df.groupBy(KEY).agg(F.min("time").alias("redo"))
    if known is not None:
        reach = known.join(redo, KEY).where((F.col("start_time") < F.col("redo")) & (
            F.col("next_time").isNull() | (F.col("next_time") >= F.col("redo"))))
        begun = reach.groupBy(KEY).agg(F.min("start_time").alias("_begun"))
        redo = redo.join(begun, KEY, "left").select(KEY, F.least("redo", "_begun").alias("redo"))
    before = hours.select(KEY, "window_start", "n").join(redo, KEY) \
        .where(F.col("window_start") <= F.col("redo"))
    back = Window.partitionBy(KEY).orderBy(F.col("window_start").desc())
    # the hour of ``redo`` itself does not count: its points may all come later
    held = F.sum(F.when(F.col("_back") > 1, F.col("n")).otherwise(0)).over(
        back.rowsBetween(Window.unboundedPreceding, -1))
    return (before.withColumn("_back", F.row_number().over(back))
            .withColumn("_held", F.coalesce(held, F.lit(0))).where(F.col("_held") < HISTORY)
            .groupBy(KEY, "redo").agg(F.min("window_start").alias("read_from")))


def _alert_changes(batch_df: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Anomalies that the micro-batch starts, changes or removes (``removed``)."""
    spark = batch_df.sparkSession
    hours = read_merged(spark, f"{path}/hours")
    stored = read_merged(spark, f"{path}/anomalies")
    known = None if stored is None else stored.where(~F.col("removed")).drop("removed")
    redo = materialize(_recompute_from(batch_df, hours, known))
    first_day = redo.agg(utc_date(F.min("read_from"))).first()[0]
    points = _landed(spark, path, batch_df, batch_id, F.col("day") >= F.lit(first_day)) \
        .join(redo, KEY).where(F.col("time") >= F.col("read_from")).select(*batch_df.columns)
    series = with_next_time(number_per_key(clean_points(points), [KEY], "time"))
    flags = forecast_flags(series, HISTORY).join(redo, KEY).where(F.col("time") >= F.col("redo"))
    found = anomaly_spans(flags).select(KEY, "start_time", *SPAN, F.lit(False).alias("removed"))
    if known is None:
        return found
    old = known.join(redo, KEY).where(F.col("start_time") >= F.col("redo")).select(KEY, "start_time", *SPAN)
    gone = old.join(found, [KEY, "start_time"], "left_anti").withColumn("removed", F.lit(True))
    same = old.select(KEY, "start_time", F.struct(*SPAN).alias("_old"))
    changed = found.join(same, [KEY, "start_time"], "left").where(~F.struct(*SPAN).eqNullSafe(F.col("_old")))
    return changed.drop("_old").unionByName(gone)


def keep_alerts(points: DataFrame, path: str, checkpoint: str, sender: Sender | None = None,
                trigger: Trigger = DRAIN) -> StreamingQuery:
    """Keep one alert per anomaly of the live series; read them with ``read_alerts``.

    Each micro-batch logs the anomalies that start, grow, end or are corrected below
    ``<path>/changes``, then brings the list up to date and sends the changes to ``sender``.
    """
    def write(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        _update_hours(batch_df, batch_id, path)
        log = f"{path}/changes/batch_id={batch_id}"
        if batch_df.isEmpty():
            return
        if not fs.exists(spark, f"{log}/_SUCCESS"):
            batch_log_sink(f"{path}/changes")(_alert_changes(batch_df, batch_id, path), batch_id)
        changes = spark.read.parquet(log)
        merge_by_key(spark, f"{path}/anomalies", changes, [KEY, "start_time"], utc_date(F.col("start_time")))
        if sender is not None:
            deliver(alert_payloads(changes, "kpi_anomaly", batch_id), sender)
    return _start(points, write, checkpoint, trigger)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The anomalies known at ``path``; empty before the first one."""
    stored = read_merged(spark, f"{path}/anomalies")
    if stored is None:
        stored = spark.createDataFrame([], f"{KEY} string, start_time timestamp, end_time timestamp, n_points long, "
                                           "peak_residual double, next_time timestamp, removed boolean")
    return stored.where(~F.col("removed")).select(
        KEY, "start_time", "end_time", "n_points", "peak_residual", F.col("next_time").isNull().alias("is_open"))
