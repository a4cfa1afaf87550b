"""The live anomaly model: versions, training days and quality; the batch model's quality."""

import datetime as dt

from pyspark.sql import functions as F

from logloom.functions.time import utc_date
from logloom.plans.kpi import clean_points
from logloom.plans.kpi_models import SCORE_FROM, kpi_anomaly_model
from logloom.sources.tables import read_table
from logloom.streaming.kpi_model import LiveModel
from tests.helpers import as_multiset, spark_rows

DAYS = [dt.date(2026, 3, d) for d in range(2, 9)]


def recall_and_precision(scores, labels):
    n = scores.join(labels, ["kpi_id", "time"]).where("label IS NOT NULL").agg(
        F.count_if((F.col("predicted") == 1) & (F.col("label") == 1)),
        F.count_if(F.col("label") == 1), F.count_if(F.col("predicted") == 1)).first()
    return n[0] / n[1], n[0] / n[2], n[1]


def test_batch_model(spark, data_root):
    d = f"{data_root}/sf0.1"
    points = clean_points(read_table(spark, d, "metric_points"))
    scores = kpi_anomaly_model(spark, d)
    assert scores.count() == points.where(F.col("time") >= SCORE_FROM).count()
    recall, precision, n = recall_and_precision(scores, points)
    assert n >= 50 and recall >= 0.5 and precision >= 0.3


def test_live_model_refits_when_a_labelled_day_arrives(spark, data_root, scratch):
    points = read_table(spark, f"{data_root}/sf0.1", "metric_points").withColumn("day", utc_date(F.col("time")))
    model = LiveModel(spark, scratch, DAYS[3])

    def day(*days):
        return points.where(F.col("day").isin(*days)).drop("day")
    model.add(day(*DAYS[:5]), 0)
    before = {r["model_day"]: (r["folder"], r["training_days"]) for r in model.versions().collect()}
    assert {d: days for d, (_, days) in before.items()} == {DAYS[3]: DAYS[:3], DAYS[4]: DAYS[:4]}
    first = as_multiset(spark_rows(model.scores(), ["kpi_id", "time", "score", "predicted"]))
    model.add(day(*DAYS[5:]), 1)
    model.add(day(*DAYS[5:]), 1)  # run again after a restart
    after = {r["model_day"]: (r["folder"], r["training_days"]) for r in model.versions().collect()}
    assert after[DAYS[4]] == before[DAYS[4]] and after[DAYS[6]][1] == DAYS[:6]
    assert model.all_versions().count() == 4
    scores = model.scores()
    old = scores.where(F.col("model_day") <= DAYS[4])
    assert as_multiset(spark_rows(old, ["kpi_id", "time", "score", "predicted"])) == first
    clean = clean_points(points)
    want = clean.where(F.col("time") >= dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc))
    assert scores.count() == scores.select("kpi_id", "time").distinct().count() == want.count()
    recall, precision, n = recall_and_precision(scores, clean)
    assert n >= 50 and recall >= 0.5 and precision >= 0.3
    # labels that come later for an early day renew the versions after it
    model.add(day(DAYS[3]).where("label = 1").limit(1), 2)
    renewed = {r["model_day"]: r["folder"] for r in model.versions().collect()}
    assert renewed[DAYS[3]] == after[DAYS[3]][0] and renewed[DAYS[4]] != after[DAYS[4]][0]


def test_days_before_any_labelled_anomaly(spark, scratch):
    """A made-up series with one spike and no label 1."""
    start = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("k", start + dt.timedelta(minutes=20 * i), 100.0 if i == 130 else float(i % 3), 0 if i < 72 else None)
            for i in range(140)]
    model = LiveModel(spark, scratch, DAYS[3])
    model.add(spark.createDataFrame(rows, "kpi_id string, time timestamp, value double, label int"), 0)
    assert model.scores().count() == 68
    assert [r["time"].hour for r in model.scores().where("predicted = 1").collect()] == [(130 - 72) // 3]
