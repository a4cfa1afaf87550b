import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logloom.plans import kpi
from tests.helpers import as_multiset, assert_rows_close, micros, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    pts = pd.read_parquet(f"{d}/metric_points.parquet")
    pts = pts[pts["value"].notna() & ~np.isnan(pts["value"].astype(float))]
    pts = pts.drop_duplicates(["kpi_id", "time", "value", "label"])
    g = pts.groupby(["kpi_id", "time"]).agg(value=("value", "mean"), label=("label", "max")).reset_index()
    g = g.sort_values(["kpi_id", "time"]).reset_index(drop=True)
    g["point_no"] = g.groupby("kpi_id").cumcount() + 1
    g["t"] = g["time"].map(micros)
    return d, g


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    # Small blocks make every frame cross block borders.
    monkeypatch.setattr(kpi, "FRAME_BLOCK", 64)


def label(v):
    return None if pd.isna(v) else int(v)


def test_clean_series(spark, case):
    d, g = case
    want = [(r.kpi_id, r.t, r.value, label(r.label), r.point_no) for r in g.itertuples()]
    got = spark_rows(kpi.kpi_clean_series(spark, d), ["kpi_id", "time", "value", "label", "point_no"])
    assert as_multiset(got) == as_multiset(want)


def per_kpi(g):
    for _, s in g.groupby("kpi_id"):
        yield s.reset_index(drop=True)


def test_moving_averages_and_differences(spark, case):
    d, g = case
    want_ma, want_diff = [], []
    for s in per_kpi(g):
        v = s["value"].tolist()
        for i in range(len(v)):
            frame = v[max(0, i - 4):i + 1]
            weights = list(range(5 - len(frame) + 1, 6))
            wma = sum(w * x for w, x in zip(weights, frame)) / sum(weights)
            want_ma.append((s.kpi_id[i], s.t[i], v[i], sum(frame) / len(frame), wma))
            prev = v[i - 1] if i > 0 else None
            nxt = v[i + 1] if i + 1 < len(v) else None
            dp = None if prev is None else v[i] - prev
            want_diff.append((s.kpi_id[i], s.t[i], v[i], dp,
                              None if prev in (None, 0) else dp / prev,
                              None if nxt is None else nxt - v[i]))
    got = spark_rows(kpi.kpi_moving_averages(spark, d), ["kpi_id", "time", "value", "sma_5", "wma_5"])
    assert_rows_close(got, want_ma, 2)
    got = spark_rows(kpi.kpi_point_differences(spark, d),
                     ["kpi_id", "time", "value", "diff_prev", "pct_prev", "diff_next"])
    assert_rows_close(got, want_diff, 2)


def sd(xs):
    return None if len(xs) < 2 else float(np.std(xs, ddof=1))


def test_multi_width_and_forecast(spark, case):
    d, g = case
    want_mw, want_ff = [], []
    for s in per_kpi(g):
        v = s["value"].tolist()
        for i in range(len(v)):
            row = [s.kpi_id[i], s.t[i]]
            for w in (5, 15, 60):
                fr = v[max(0, i - w + 1):i + 1]
                row += [sum(fr) / len(fr), sd(fr)]
            want_mw.append(tuple(row))
            hist = v[i - 30:i] if i >= 30 else None
            fc = None if hist is None else sum(hist) / 30
            s_d = None if hist is None else sd(hist)
            res = None if fc is None else v[i] - fc
            flag = bool(res is not None and abs(res) > 3 * s_d)
            want_ff.append((s.kpi_id[i], s.t[i], v[i], fc, s_d, res, flag))
    got = spark_rows(kpi.kpi_multi_width_stats(spark, d),
                     ["kpi_id", "time", "mean_5", "sd_5", "mean_15", "sd_15", "mean_60", "sd_60"])
    assert_rows_close(got, want_mw, 2)
    got = spark_rows(kpi.kpi_forecast_flags(spark, d),
                     ["kpi_id", "time", "value", "forecast", "sd", "residual", "flagged"])
    assert_rows_close(got, want_ff, 2)
    # onsets and evaluation from the same flags
    ff = pd.DataFrame(want_ff, columns=["kpi_id", "t", "value", "f", "sd", "r", "flagged"])
    onsets = []
    for k, s in ff.groupby("kpi_id"):
        fl = s["flagged"].tolist()
        for i, f in enumerate(fl):
            if f and (i == 0 or not fl[i - 1]):
                n = 0
                while i + n < len(fl) and fl[i + n]:
                    n += 1
                onsets.append((k, s["t"].iloc[i], s["value"].iloc[i], n))
    got = spark_rows(kpi.kpi_anomaly_onsets(spark, d), ["kpi_id", "time", "value", "stretch_len"])
    assert as_multiset(got) == as_multiset(onsets)


def test_decomposition(spark, case):
    d, g = case
    rows = []
    for s in per_kpi(g):
        v = np.array(s["value"].tolist())
        n, mu, sdv = len(v), v.mean(), (v.std(ddof=1) if len(v) > 1 else float("nan"))
        trend = [v[i - 30:i + 31].mean() if 30 <= i < n - 30 else None for i in range(n)]
        hod = s["time"].dt.hour.tolist()
        season = {}
        for i in range(n):
            if trend[i] is not None:
                season.setdefault(hod[i], []).append(v[i] - trend[i])
        for i in range(n):
            se = np.mean(season[hod[i]]) if hod[i] in season else None
            z = None if not sdv or np.isnan(sdv) else (v[i] - mu) / sdv
            rows.append((s.kpi_id[i], s.t[i], float(np.log1p(v[i])) if v[i] > -1 else None, z,
                         trend[i], se, None if trend[i] is None else v[i] - trend[i] - se))
    got = spark_rows(kpi.kpi_decomposition(spark, d),
                     ["kpi_id", "time", "log1p_value", "z", "trend", "season", "residual"])
    assert_rows_close(got, rows, 2)


def test_window_stats_and_trend(spark, case):
    d, g = case
    g = g.assign(h=g["t"] - g["t"] % 3_600_000_000)
    want, want_tr = [], []
    for (k, h), s in g.groupby(["kpi_id", "h"]):
        s = s.sort_values("t")
        v = s["value"].tolist()
        want.append((k, s["t"].iloc[-1], h, len(v), v[-1], float(np.mean(v)), max(v), min(v), sd(v)))
        x = ((s["t"] - h) / 1e6).to_numpy()
        slope = None
        if len(v) >= 2 and x.var() > 0:
            slope = float(((x - x.mean()) * (np.array(v) - np.mean(v))).sum() / ((x - x.mean()) ** 2).sum())
        want_tr.append((k, h, len(v), slope))
    got = spark_rows(kpi.kpi_window_stats(spark, d),
                     ["kpi_id", "time", "window_start", "n", "last_value", "mean", "max_v", "min_v", "stddev"])
    assert_rows_close(got, want, 3)
    got = spark_rows(kpi.kpi_hourly_trend(spark, d), ["kpi_id", "window_start", "n", "slope"])
    assert_rows_close(got, want_tr, 2)


def test_window_clusters_find_planted_anomalies(spark, small_dir):
    from logloom.plans import kpi_models
    c = kpi_models.kpi_window_clusters(spark, small_dir)
    s = kpi.kpi_clean_series(spark, small_dir) \
        .withColumn("window_start", F.date_trunc("hour", "time"))
    j = s.join(c.select("kpi_id", "window_start", "abnormal"), ["kpi_id", "window_start"])
    share = {r.abnormal: r.share for r in
             j.groupBy("abnormal").agg(F.avg(F.col("label").cast("double")).alias("share")).collect()}
    assert share[True] > 10 * share[False]


def test_tuning_evaluates_frames_once_and_covers_unlabelled_series(spark):
    # made-up points: a peak is labelled on each side of the cut, other series have no label
    cut = pd.Timestamp("2026-03-07", tz="UTC")
    rows = []
    for i in range(200):
        time, peak = cut + pd.Timedelta(minutes=i - 100), i in (80, 160)
        rows += [("peaks", time.to_pydatetime(), 50.0 if peak else float(i % 3), int(peak), i + 1),
                 ("unlabelled", time.to_pydatetime(), float(i % 3), None, i + 1),
                 (None, time.to_pydatetime(), float(i % 3), None, i + 1)]
    series = spark.createDataFrame(rows, "kpi_id string, time timestamp, value double, label int, point_no long")
    tuned = kpi.tuned_detectors(series, cut.to_pydatetime(), (30, 60))
    # the costly frames have been evaluated once, neither choice nor defaults do it again
    assert "Window" not in tuned._jdf.queryExecution().optimizedPlan().toString()
    got = {r["kpi_id"]: tuple(r)[1:] for r in tuned.collect()}
    assert got == {"peaks": (30, 5, 1.0, 1, 0, 0), "unlabelled": (30, 5, 0.0, 0, 0, 0), None: (30, 5, 0.0, 0, 0, 0)}
