"""Learned KPI anomaly detection with MLlib: window clustering and a point classifier."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.plans.kpi import (
    KEY, _series, clean_points, kpi_points, multi_width_stats, point_differences, window_stats,
)
from logloom.session import materialize

# Scored period of the anomaly model: points from this instant on are never trained on.
SCORE_FROM = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)


def window_features(series: DataFrame) -> DataFrame:
    """Hourly window statistics compared with what is usual for the KPI.

    ``f_spread`` and ``f_range`` compare the window's deviation and range with the KPI's
    average window; ``f_level`` compares the window mean with the means of the same hour of
    day on other days. Spikes and drops raise the first two, level shifts the third.
    """
    ws = materialize(window_stats(series)).withColumn("_hod", F.hour("window_start")) \
        .withColumn("_range", F.col("max_v") - F.col("min_v")) \
        .withColumn("_sd", F.coalesce(F.col("stddev"), F.lit(0.0)))
    per_kpi = ws.groupBy(KEY).agg(F.avg("_sd").alias("_kpi_sd"), F.avg("_range").alias("_kpi_range"),
                                  F.stddev_samp("mean").alias("_kpi_level_sd"))
    per_hour = ws.groupBy(KEY, "_hod").agg(F.avg("mean").alias("_hod_mean"),
                                           F.stddev_samp("mean").alias("_hod_sd"))
    j = ws.join(per_kpi, KEY).join(per_hour, [KEY, "_hod"])

    def ratio(num, den):
        return F.log1p(F.abs(num) / F.when(den > 0, den).otherwise(F.lit(1.0)))

    level_scale = F.coalesce(F.when(F.col("_hod_sd") > 0, F.col("_hod_sd")), F.col("_kpi_level_sd"))
    return j.select(
        KEY, "window_start", "n", "mean", "stddev", "max_v", "min_v",
        ratio(F.col("_sd"), F.col("_kpi_sd")).alias("f_spread"),
        ratio(F.col("_range"), F.col("_kpi_range")).alias("f_range"),
        ratio(F.col("mean") - F.col("_hod_mean"), level_scale).alias("f_level"))


def cluster_windows(series: DataFrame, k: int = 2, starts: int = 8) -> DataFrame:
    """Cluster hourly windows with k-means on scaled statistics.

    k-means finds a local optimum that depends on its start, so the tightest clustering of
    ``starts`` runs is taken. The largest cluster is taken as normal behaviour; windows in the
    other clusters are marked abnormal.
    """
    feats = window_features(series)
    cols = ["f_level", "f_spread", "f_range"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
    ])
    scaled = materialize(pipe.fit(feats).transform(feats))
    models = [KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, initSteps=10).fit(scaled)
              for seed in range(starts)]
    scored = min(models, key=lambda m: m.summary.trainingCost).transform(scaled)
    # The model's cluster sizes (k numbers) decide which cluster is normal.
    sizes = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    normal = sizes.orderBy(F.col("_size").desc(), F.col("cluster")).first()["cluster"]
    return scored.select(KEY, "window_start", "n", "mean", "stddev", "max_v", "min_v",
                         F.col("cluster").cast("int").alias("cluster"),
                         (F.col("cluster") != F.lit(normal)).alias("abnormal"))


def kpi_window_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly KPI windows clustered into normal and abnormal groups."""
    return cluster_windows(clean_points(kpi_points(spark, data_dir)))


FEATURES = ["r5", "r15", "r60", "dprev", "pprev", "v5", "v15", "abs_r5", "abs_r60"]


def point_features(series: DataFrame) -> DataFrame:
    """Trailing features of every point (nothing from later points is used)."""
    series = materialize(series)
    mw = multi_width_stats(series)
    diffs = point_differences(series).select(KEY, "time", "diff_prev", "pct_prev")
    j = mw.join(diffs, [KEY, "time"])
    base = F.when(F.col("sd_60") > 0, F.col("sd_60")).otherwise(F.lit(1.0))
    v = F.col("value")
    feats = {
        "r5": (v - F.col("mean_5")) / base,
        "r15": (v - F.col("mean_15")) / base,
        "r60": (v - F.col("mean_60")) / base,
        "dprev": F.col("diff_prev") / base,
        "pprev": F.col("pct_prev"),
        "v5": F.col("sd_5") / base,
        "v15": F.col("sd_15") / base,
    }
    out = j.select(KEY, "time", "value", "label", *[F.coalesce(c, F.lit(0.0)).alias(n)
                                                     for n, c in feats.items()])
    return out.withColumn("abs_r5", F.abs("r5")).withColumn("abs_r60", F.abs("r60"))


@dataclass(frozen=True)
class PointModel:
    """A fitted classifier of points, and the score from which a point counts as anomalous."""

    model: PipelineModel
    threshold: float

    def score(self, features: DataFrame) -> DataFrame:
        """(kpi_id, time, score, predicted) for every row of ``features``."""
        return _with_score(self.model, features).select(
            KEY, "time", "score", (F.col("score") >= F.lit(self.threshold)).cast("int").alias("predicted"))


def _with_score(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn("score", vector_to_array("probability")[1])


def fit_points(train: DataFrame, seed: int = 11, max_iter: int = 40) -> PointModel:
    """Fit on the labelled rows of ``train``, some of which must have label 1.

    The decision threshold is the one with the best F1 on the training points, but never
    below 0.5: a point is flagged only when the model finds it at least as likely
    anomalous as not.
    """
    train = train.where(F.col("label").isNotNull()).withColumn("_y", F.col("label").cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_x"),
        GBTClassifier(featuresCol="_x", labelCol="_y", maxIter=max_iter, maxDepth=4, seed=seed),
    ]).fit(train)
    grid = [i / 40 for i in range(1, 40)]
    stats = _with_score(model, train).select(F.explode(F.array(*[F.lit(t) for t in grid])).alias("_t"), "score", "_y") \
        .groupBy("_t").agg(
            F.sum(((F.col("score") >= F.col("_t")) & (F.col("_y") == 1)).cast("long")).alias("tp"),
            F.sum(((F.col("score") >= F.col("_t")) & (F.col("_y") == 0)).cast("long")).alias("fp"),
            F.sum(((F.col("score") < F.col("_t")) & (F.col("_y") == 1)).cast("long")).alias("fn"))
    best = stats.select("_t", (2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn")))
                        .alias("_f1")).orderBy(F.col("_f1").desc_nulls_last(), "_t").first()
    return PointModel(model, max(best["_t"], 0.5) if best is not None else 0.5)


def fit_and_score(features: DataFrame, score_from: dt.datetime) -> DataFrame:
    """Fit on labelled points before ``score_from``; score every point from then on."""
    features = materialize(features)  # read for fitting, for the threshold and for scoring
    cutoff = F.lit(score_from).cast("timestamp")
    return fit_points(features.where(F.col("time") < cutoff)).score(features.where(F.col("time") >= cutoff))


def kpi_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly scores and predictions for the last two days, learned from earlier days."""
    return fit_and_score(point_features(_series(spark, data_dir)), SCORE_FROM)
