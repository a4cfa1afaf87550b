"""KPI time-series features and anomaly detection.

Every feature starts from the clean series: one point per KPI and time. Windows of time need
no more; for features over rows the points are numbered per KPI in time order (``point_no``).
Row-based frames (the last n points, a centred span) are
evaluated on blocks of consecutive points with a halo copied from the neighbouring block,
so a long series is spread over many tasks and each result is still exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from logloom.functions.time import floor_to_seconds
from logloom.operators.keyed import blocked, number_per_key
from logloom.session import materialize, use_utc
from logloom.sources.tables import read_table

KEY = "kpi_id"
# Points per block when evaluating row frames; a block and its halo form one partition.
FRAME_BLOCK = 1 << 16


def clean_points(points: DataFrame) -> DataFrame:
    """One point per KPI and time: mean value of the distinct rows there, largest label.

    Rows with a null or NaN value are dropped; exact repeated rows count once.
    """
    valid = points.where(F.col("value").isNotNull() & ~F.isnan("value")) \
        .select(KEY, "time", "value", "label")
    return (valid.distinct()
            .groupBy(KEY, "time")
            .agg(F.avg("value").alias("value"), F.max("label").alias("label")))


def clean_series(points: DataFrame) -> DataFrame:
    """The clean points, numbered per KPI in time order, for features over rows."""
    return number_per_key(clean_points(points), [KEY], "time")


def kpi_points(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "metric_points")


def kpi_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, numbered series of every KPI."""
    return clean_series(kpi_points(spark, data_dir)).select(
        KEY, "time", "value", "label", "point_no")


def framed(series: DataFrame, before: int, after: int,
           features: dict[str, Callable[[WindowSpec], Column]]) -> DataFrame:
    """Add window features whose frames reach ``before`` points back and ``after`` ahead."""
    b = blocked(series, "point_no", before, after, FRAME_BLOCK)
    w = Window.partitionBy(KEY, "_blk").orderBy("point_no")
    out = b.select(*series.columns, "_own", *[fn(w).alias(n) for n, fn in features.items()])
    return out.where("_own").drop("_own")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_series(kpi_points(spark, data_dir))


def _hour_stats() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.max("time").alias("time"),
            F.max_by("value", "time").alias("last_value"), F.avg("value").alias("mean"),
            F.max("value").alias("max_v"), F.min("value").alias("min_v"),
            F.stddev_samp("value").alias("stddev")]


def window_stats(series: DataFrame) -> DataFrame:
    """Per KPI and UTC hour: n, last value, mean, max, min and sample deviation."""
    return (series.groupBy(KEY, floor_to_seconds(F.col("time"), 3600).alias("window_start"))
            .agg(*_hour_stats())
            .select(KEY, "time", "window_start", "n", "last_value", "mean", "max_v", "min_v", "stddev"))


def hour_summaries(points: DataFrame, width: int = 5) -> DataFrame:
    """All features of a KPI's hour that need that hour's clean points only, and its last
    ``width`` values, newest first, for those that look further back."""
    newest = Window.partitionBy(KEY, "window_start").orderBy(F.col("time").desc())
    numbered = points.withColumn("window_start", floor_to_seconds(F.col("time"), 3600)) \
        .withColumn("_back", F.row_number().over(newest))
    tail = F.sort_array(F.collect_list(F.when(F.col("_back") <= width, F.struct("_back", "value"))))
    return (numbered.groupBy(KEY, "window_start")
            .agg(*_hour_stats(), hour_slope().alias("slope"), F.max("label").alias("label"),
                 F.transform(tail, lambda p: p["value"]).alias("tail")))


def hour_features(summaries: DataFrame, width: int = 5) -> DataFrame:
    """The feature table: summaries with the weighted average of the KPI's last ``width``
    points at the hour's end and the change of the mean since its previous non-empty hour."""
    w = Window.partitionBy(KEY).orderBy("window_start")
    empty = F.array().cast("array<double>")
    tails = F.flatten(F.array("tail", *[F.coalesce(F.lag("tail", i).over(w), empty) for i in range(1, width)]))
    weighted = F.transform(F.slice("_last", 1, width), lambda v, i: F.struct(
        (v * (width - i)).alias("v"), (width - i).cast("double").alias("w")))
    total = {k: F.aggregate(F.transform(weighted, lambda p: p[k]), F.lit(0.0), lambda a, b: a + b)
             for k in ("v", "w")}
    return (summaries.withColumn("_last", tails)
            .withColumn("mean_change", F.col("mean") - F.lag("mean").over(w))
            .select(KEY, "window_start", "n", "last_value", "mean", "max_v", "min_v", "stddev",
                    (total["v"] / total["w"]).alias("wma_5"), "slope", "mean_change", "label"))


def kpi_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KPI and hour: the last value (and its time), mean, max, min, deviation."""
    return window_stats(clean_points(kpi_points(spark, data_dir)))


def kpi_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KPI, count, mean and max over one-hour windows sliding every 15 minutes."""
    s = clean_points(kpi_points(spark, data_dir))
    return (s.groupBy(KEY, F.window("time", "1 hour", "15 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                 F.max("value").alias("max_v"))
            .select(KEY, F.col("w.start").alias("window_start"), "n", "mean", "max_v"))


def moving_averages(series: DataFrame, width: int = 5) -> DataFrame:
    """Simple and linearly weighted moving averages of the last ``width`` points."""
    def wma(w: WindowSpec) -> Column:
        num, den = F.lit(0.0), F.lit(0.0)
        for lag in range(width):
            v = F.col("value") if lag == 0 else F.lag("value", lag).over(w)
            weight = float(width - lag)
            num = num + F.coalesce(v * weight, F.lit(0.0))
            den = den + F.when(v.isNotNull(), F.lit(weight)).otherwise(F.lit(0.0))
        return num / den

    return framed(series, width - 1, 0, {
        f"sma_{width}": lambda w: F.avg("value").over(w.rowsBetween(1 - width, 0)),
        f"wma_{width}": wma,
    })


def kpi_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point, the simple and weighted moving averages of the last five points."""
    return moving_averages(_series(spark, data_dir)).select(
        KEY, "time", "value", "sma_5", "wma_5")


def kpi_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KPI and hour: points and the least-squares slope of value on seconds since
    the hour began."""
    s = clean_points(kpi_points(spark, data_dir))
    return (s.groupBy(KEY, floor_to_seconds(F.col("time"), 3600).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), hour_slope().alias("slope")))


def hour_slope() -> Column:
    """Aggregate: least-squares slope of value on seconds since the UTC hour began."""
    secs = F.pmod(F.unix_micros("time"), F.lit(3_600_000_000)) / 1e6
    return F.regr_slope(F.col("value"), secs)


def point_differences(series: DataFrame) -> DataFrame:
    """Change against the previous and next points, absolute and relative."""
    def prev(w: WindowSpec) -> Column:
        return F.lag("value").over(w)

    d = framed(series, 1, 1, {
        "_prev": prev,
        "_next": lambda w: F.lead("value").over(w),
    })
    diff_prev = F.col("value") - F.col("_prev")
    return d.select(*series.columns, diff_prev.alias("diff_prev"),
                    F.when(F.col("_prev") != 0, diff_prev / F.col("_prev")).alias("pct_prev"),
                    (F.col("_next") - F.col("value")).alias("diff_next"))


def kpi_point_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point: difference to the previous and next points, and relative change."""
    return point_differences(_series(spark, data_dir)).select(
        KEY, "time", "value", "diff_prev", "pct_prev", "diff_next")


WIDTHS = (5, 15, 60)


def multi_width_stats(series: DataFrame, widths=WIDTHS) -> DataFrame:
    """Trailing mean and sample deviation over the last ``w`` points for each width."""
    feats = {}
    for width in widths:
        feats[f"mean_{width}"] = (lambda n: lambda w: F.avg("value").over(w.rowsBetween(1 - n, 0)))(width)
        feats[f"sd_{width}"] = (lambda n: lambda w: F.stddev_samp("value")
                                .over(w.rowsBetween(1 - n, 0)))(width)
    return framed(series, max(widths) - 1, 0, feats)


def kpi_multi_width_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point: mean and deviation over the last 5, 15 and 60 points."""
    cols = [c for w in WIDTHS for c in (f"mean_{w}", f"sd_{w}")]
    return multi_width_stats(_series(spark, data_dir)).select(KEY, "time", *cols)


def decomposition(series: DataFrame, half: int = 30) -> DataFrame:
    """log1p, z-score, centred trend, hour-of-day season and residual per point."""
    series = materialize(series)
    stats = series.groupBy(KEY).agg(F.avg("value").alias("_mu"), F.stddev_samp("value").alias("_sd"),
                                    F.count(F.lit(1)).alias("_n"))
    with_trend = framed(series, half, half, {
        "_trend": lambda w: F.avg("value").over(w.rowsBetween(-half, half)),
    }).join(stats, KEY)
    trend = F.when((F.col("point_no") > half) & (F.col("point_no") <= F.col("_n") - half),
                   F.col("_trend"))
    t = with_trend.withColumn("trend", trend).withColumn("_hod", F.hour("time"))
    season = (t.where(F.col("trend").isNotNull())
              .groupBy(KEY, "_hod").agg(F.avg(F.col("value") - F.col("trend")).alias("season")))
    out = t.join(season, [KEY, "_hod"], "left")
    z = F.when(F.col("_sd") != 0, (F.col("value") - F.col("_mu")) / F.col("_sd"))
    return out.select(
        *series.columns,
        F.when(F.col("value") > -1, F.log1p("value")).alias("log1p_value"), z.alias("z"),
        "trend", "season",
        F.when(F.col("trend").isNotNull(),
               F.col("value") - F.col("trend") - F.col("season")).alias("residual"))


def kpi_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point: log value, z-score, centred 61-point trend, hourly season, residual."""
    return decomposition(_series(spark, data_dir)).select(
        KEY, "time", "log1p_value", "z", "trend", "season", "residual")


def forecast_flags(series: DataFrame, history: int = 30, k_sigma: float = 3.0) -> DataFrame:
    """Moving-average forecast from the previous ``history`` points and a k-sigma flag."""
    f = framed(series, history, 0, {
        "_mean": lambda w: F.avg("value").over(w.rowsBetween(-history, -1)),
        "_sd": lambda w: F.stddev_samp("value").over(w.rowsBetween(-history, -1)),
    })
    enough = F.col("point_no") > history
    forecast = F.when(enough, F.col("_mean"))
    sd = F.when(enough, F.col("_sd"))
    residual = F.col("value") - forecast
    flagged = F.coalesce(F.abs(residual) > k_sigma * sd, F.lit(False))
    return f.select(*series.columns, forecast.alias("forecast"), sd.alias("sd"),
                    residual.alias("residual"), flagged.alias("flagged"))


def kpi_forecast_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point: 30-point moving-average forecast, deviation, residual and 3-sigma flag."""
    return forecast_flags(_series(spark, data_dir)).select(
        KEY, "time", "value", "forecast", "sd", "residual", "flagged")


def anomaly_onsets(flags: DataFrame) -> DataFrame:
    """First point of every run of consecutive flagged points, with the run length.

    Flagged points are numbered among themselves; within a run, point number minus that
    number is constant, which identifies the run without looking at neighbours.
    """
    f = number_per_key(flags.where("flagged"), [KEY], "time", out="_flag_no")
    first = F.min_by(F.struct("time", "value"), "point_no")
    return (f.groupBy(KEY, (F.col("point_no") - F.col("_flag_no")).alias("_run"))
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("stretch_len"))
            .select(KEY, F.col("_first.time").alias("time"), F.col("_first.value").alias("value"),
                    "stretch_len"))


def anomaly_spans(flags: DataFrame) -> DataFrame:
    """Every run of consecutive flagged points: first and last time, length and greatest
    residual. ``flags`` also holds ``next_time``, the time of the KPI's next point; that of
    the run's last point is kept, and is null while the run may still go on."""
    f = number_per_key(flags.where("flagged"), [KEY], "time", out="_flag_no")
    size = F.struct(F.abs("residual"), -F.col("point_no"))
    return (f.groupBy(KEY, (F.col("point_no") - F.col("_flag_no")).alias("_run"))
            .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"),
                 F.count(F.lit(1)).alias("n_points"), F.max_by("residual", size).alias("peak_residual"),
                 F.max_by("next_time", "time").alias("next_time"))
            .drop("_run"))


def with_next_time(series: DataFrame) -> DataFrame:
    return framed(series, 0, 1, {"next_time": lambda w: F.lead("time").over(w)})


def kpi_anomaly_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first point of each stretch of flagged points, and the stretch's length."""
    return anomaly_onsets(forecast_flags(_series(spark, data_dir)))


def detector_evaluation(flags: DataFrame) -> DataFrame:
    """Point-wise hits, false alarms and misses of the flags against the labels, per KPI."""
    labelled = flags.where(F.col("label").isNotNull())
    pos = F.col("label") == 1
    agg = labelled.groupBy(KEY).agg(
        F.count(F.when(F.col("flagged") & pos, 1)).alias("tp"),
        F.count(F.when(F.col("flagged") & ~pos, 1)).alias("fp"),
        F.count(F.when(~F.col("flagged") & pos, 1)).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(KEY, "tp", "fp", "fn",
                      F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                      F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"))


def kpi_detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KPI: true positives, false positives, misses, precision and recall of the
    three-sigma detector."""
    return detector_evaluation(forecast_flags(_series(spark, data_dir)))


TUNING_UNTIL = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)


def tuned_detectors(series: DataFrame, until: dt.datetime, widths=(30, 60, 120, 240, 480),
                    factors=(2, 3, 4, 5)) -> DataFrame:
    """Per KPI the forecast width and threshold factor with the best F1 on points before
    ``until``, and how that choice does on the points from then on.

    Ties go to the greater factor, then to the smaller width. Points without a label enter
    forecasts but aren't judged.
    """
    frames = {}
    for width in widths:
        frames[f"_mean_{width}"] = (lambda n: lambda w: F.avg("value").over(w.rowsBetween(-n, -1)))(width)
        frames[f"_sd_{width}"] = (lambda n: lambda w: F.stddev_samp("value").over(w.rowsBetween(-n, -1)))(width)
    rows = framed(series, max(widths), 0, frames)
    settings = [(width, factor) for width in widths for factor in factors]
    flags = [F.coalesce((F.col("point_no") > width)
                        & (F.abs(F.col("value") - F.col(f"_mean_{width}")) > factor * F.col(f"_sd_{width}")),
                        F.lit(False)) for width, factor in settings]
    # Few combinations of flags occur: points that share one are counted before each setting gets its row.
    alike = materialize(rows.groupBy(
        KEY, (F.col("time") < F.lit(until)).alias("early"), (F.col("label") == 1).alias("real"),
        F.array(*flags).alias("flags")).agg(F.count(F.lit(1)).alias("n")))
    judged = alike.where(F.col("real").isNotNull()).select(KEY, "early", "real", "n", F.explode(F.array(*[
        F.struct(F.lit(width).alias("width"), F.lit(factor).alias("factor"), F.col("flags")[i].alias("flagged"))
        for i, (width, factor) in enumerate(settings)])).alias("s"))

    def count(early: bool, flagged: bool, real: bool) -> Column:
        counted = (F.col("early") == early) & (F.col("s.flagged") == flagged) & (F.col("real") == real)
        return F.sum(F.when(counted, F.col("n")).otherwise(0))
    counts = judged.groupBy(KEY, F.col("s.width").alias("width"), F.col("s.factor").alias("factor")).agg(
        count(True, True, True).alias("_tp"), count(True, True, False).alias("_fp"), count(True, False, True).alias("_fn"),
        count(False, True, True).alias("tp"), count(False, True, False).alias("fp"), count(False, False, True).alias("fn"))
    wrong = F.col("_fp") + F.col("_fn")
    f1 = F.when(F.col("_tp") + wrong > 0, 2 * F.col("_tp") / (2 * F.col("_tp") + wrong)).otherwise(0.0)
    best = F.max_by(F.struct("width", "factor", f1.alias("train_f1"), "tp", "fp", "fn"),
                    F.struct(f1, "factor", -F.col("width")))
    chosen = counts.groupBy(KEY).agg(best.alias("_b")).select(KEY, "_b.*")
    # a series without any label has nothing to tell the settings apart
    unlabelled = alike.select(KEY).distinct().join(chosen, KEY, "left_anti").select(
        KEY, F.lit(min(widths)).alias("width"), F.lit(max(factors)).alias("factor"), F.lit(0.0).alias("train_f1"),
        *[F.lit(0).cast("long").alias(c) for c in ("tp", "fp", "fn")])
    return chosen.unionByName(unlabelled)


def kpi_detector_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast detector's best setting for each KPI, chosen on early and tested on later days."""
    return tuned_detectors(_series(spark, data_dir), TUNING_UNTIL)
