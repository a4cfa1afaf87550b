"""A KPI anomaly model that is refitted as labelled days arrive and scores live points.

Every day has a model version of its own, fitted on the labelled points of all days before
it. A version is stored with the days it learned from. When points of an earlier day come
late, or get labels, the versions of later days are fitted anew and their points scored
again. So scores depend on the points alone, not on their arrival.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.time import utc_date
from logloom.plans.kpi import KEY, clean_series
from logloom.plans.kpi_models import PointModel, fit_points, point_features
from logloom.session import materialize
from logloom.sinks import fs
from logloom.sinks.tables import batch_log_sink, latest_per_key, merge_by_key, read_merged
from logloom.streaming.continuous import DRAIN, Trigger

SCORES = f"{KEY} string, time timestamp, model_day date, score double, predicted int"
VERSIONS = "model_day date, folder string, threshold double, training_days array<date>, batch_id long"
UNUSUAL = 3.0  # deviations from the last hour's mean that count as an anomaly before any is labelled


class LiveModel:
    """Versions, points and scores below ``path``; points from ``first_day`` on are scored."""

    def __init__(self, spark: SparkSession, path: str, first_day: dt.date):
        self.spark, self.path, self.first_day = spark, path, first_day

    def watch(self, points: DataFrame, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
        """Learn from and score a stream of points; micro-batches of minutes or more suit it."""
        rows = points.select(KEY, "time", "value", "label")
        return trigger.apply(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.add)).start()

    def add(self, batch: DataFrame, batch_id: int) -> None:
        landed = f"{self.path}/points"
        batch_log_sink(landed, partition_by=("day",))(batch.withColumn("day", utc_date(F.col("time"))), batch_id)
        # calendar days, so a short list however many points come in
        new = [r[0] for r in batch.select(utc_date(F.col("time"))).distinct().collect()]
        if not new:
            return
        points = self.spark.read.option("basePath", landed).parquet(
            *[f"{landed}/{d}" for d in fs.child_dirs(self.spark, landed) if int(d[9:]) <= batch_id])
        days = sorted(r[0] for r in points.where(F.col("day") >= max(self.first_day, min(new)))
                      .select("day").distinct().collect())
        if not days:
            return
        features = materialize(point_features(clean_series(points.where(F.col("day") <= days[-1])))
                               .withColumn("model_day", utc_date(F.col("time"))))
        scores = [self._version(day, features, min(new) < day, batch_id) for day in days]
        for day, score in zip(days, scores):
            merge_by_key(self.spark, f"{self.path}/scores", score(features.where(F.col("model_day") == day))
                         .withColumn("model_day", F.lit(day)), [KEY, "time"], F.col("model_day"))

    def versions(self) -> DataFrame:
        """The newest version of every day's model: its folder (null without a labelled
        anomaly to learn from), threshold and training days."""
        if not fs.exists(self.spark, f"{self.path}/versions"):
            return self.spark.createDataFrame([], VERSIONS)
        return latest_per_key(self.all_versions(), ["model_day"])

    def all_versions(self) -> DataFrame:
        return self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")

    def _version(self, day: dt.date, features: DataFrame, refit: bool, batch_id: int):
        """The scoring function of a day's model, fitted first if there is none or it is out of date."""
        known = self.versions().where(F.col("model_day") == day).first()
        if known is None or refit and known["batch_id"] < batch_id:
            train = features.where((F.col("model_day") < day) & F.col("label").isNotNull())
            about = train.agg(F.max("label").alias("worst"), F.collect_set("model_day").alias("days")).first()
            folder, threshold = None, None
            if about["worst"] == 1:
                model = fit_points(train, max_iter=20)
                folder, threshold = f"{self.path}/models/{day}-{uuid.uuid4().hex}", model.threshold
                model.model.save(folder)
            known = {"folder": folder, "threshold": threshold}
            self.spark.createDataFrame([(day, folder, threshold, sorted(about["days"]), batch_id)], VERSIONS) \
                .write.mode("append").parquet(f"{self.path}/versions")
        if known["folder"] is None:
            score = F.col("abs_r60") / (F.col("abs_r60") + UNUSUAL)
            return lambda rows: rows.select(KEY, "time", score.alias("score"), (score > 0.5).cast("int").alias("predicted"))
        return PointModel(PipelineModel.load(known["folder"]), known["threshold"]).score

    def scores(self) -> DataFrame:
        """The score of every clean point so far, and the day whose model gave it."""
        table = read_merged(self.spark, f"{self.path}/scores")
        return self.spark.createDataFrame([], SCORES) if table is None else \
            table.select(KEY, "time", "model_day", "score", "predicted")
