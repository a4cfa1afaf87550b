"""Live jobs whose tables must not depend on arrival order, micro-batches or restarts."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from logloom.plans import kpi
from logloom.plans.common import TRANS_TOPIC
from logloom.plans.monitor_rules import MonitorRule, register_log_table, run_rule
from logloom.sinks.tables import batch_log_sink, merge_by_key, read_merged
from logloom.sources.jdbc import commit_statements
from logloom.sources.tables import log_messages, read_table
from logloom.streaming import database, kpi_store, live_alarms
from logloom.streaming.sources import file_stream
from tests.helpers import as_multiset, assert_rows_close, spark_rows

UTC = dt.timezone.utc


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def mixed_points(spark, small_dir, tmp_path_factory):
    """KPI series cut at random into files: most points come late for some file."""
    root = str(tmp_path_factory.mktemp("points"))
    points = read_table(spark, small_dir, "metric_points")
    part = F.pmod(F.xxhash64("kpi_id", "time"), F.lit(10))
    cuts = [part < 7, part == 7, part > 7, part == 0]  # the last file repeats rows of the first
    for i, cut in enumerate(cuts):
        points.where(cut).coalesce(1).write.parquet(f"{root}/{i:03d}")
    return root, points


def run_twice(spark, root, schema, start, path):
    """Two files, a stop, then the rest from the same checkpoint."""
    for files in ("{000,001}", "*"):
        stream = file_stream(spark, f"{root}/{files}/*.parquet", schema, root, max_files_per_trigger=1)
        drain(start(stream, path, f"{path}/checkpoint"))


def test_kpi_features_do_not_depend_on_arrival(spark, mixed_points, scratch):
    root, points = mixed_points
    run_twice(spark, root, points.schema, kpi_store.keep_features, scratch)
    got = kpi_store.read_features(spark, scratch)
    want = kpi.hour_features(kpi.hour_summaries(kpi.clean_points(points)))
    assert_rows_close(spark_rows(got, got.columns), spark_rows(want, got.columns), 2)


def test_kpi_alerts_do_not_depend_on_arrival(spark, mixed_points, scratch):
    root, points = mixed_points
    run_twice(spark, root, points.schema, kpi_store.keep_alerts, scratch)
    got = kpi_store.read_alerts(spark, scratch)
    series = kpi.with_next_time(kpi.clean_series(points))
    want = kpi.anomaly_spans(kpi.forecast_flags(series)).withColumn("is_open", F.col("next_time").isNull())
    assert want.count() > 5
    assert_rows_close(spark_rows(got, got.columns), spark_rows(want, got.columns), 2)
    changes = spark.read.parquet(f"{scratch}/changes")
    assert changes.where("removed").count() > 0  # late points withdrew some alerts


def test_calm_series_have_features_but_no_alerts(spark, scratch):
    """Made-up constant series, one of them without any valid value."""
    start = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [("calm", start + dt.timedelta(minutes=i), 1.0, None) for i in range(70)] + \
        [("broken", start, None, 1), ("broken", start, float("nan"), 1)]
    points = spark.createDataFrame(rows, "kpi_id string, time timestamp, value double, label int")
    assert kpi_store.read_features(spark, scratch).count() == kpi_store.read_alerts(spark, scratch).count() == 0
    points.coalesce(1).write.parquet(f"{scratch}/in/000")
    stream = file_stream(spark, f"{scratch}/in/*/*.parquet", points.schema, f"{scratch}/in")
    drain(kpi_store.keep_alerts(stream, scratch, f"{scratch}/checkpoint"))
    assert kpi_store.read_alerts(spark, scratch).count() == 0
    assert spark_rows(kpi_store.read_features(spark, scratch).orderBy("window_start"),
                      ["kpi_id", "n", "wma_5", "mean_change"]) == [("calm", 60, 1.0, None), ("calm", 10, 1.0, 0.0)]


def test_list_rule_sends_every_change(spark):
    def hours(*rows):
        """Made-up counts: hour, branch, transactions and failures."""
        return spark.createDataFrame([(dt.datetime(2026, 1, 1, h, tzinfo=UTC), *r) for h, *r in rows],
                                     "batch_hour timestamp, branch string, n_trans long, n_errors long")
    cols = ["branch", "is_add", "n_trans", "n_errors"]
    changes, totals = live_alarms.list_changes(hours((0, "a", 20, 2), (0, "", 30, 30)), None, live_alarms.BRANCH_ALARM)
    assert sorted(spark_rows(changes, cols)) == [("", True, 30, 30), ("a", True, 20, 2)]
    changes, totals = live_alarms.list_changes(
        hours((1, "a", 1, 0), (2, "a", 20, 0), (1, "b", 20, 20)), totals, live_alarms.BRANCH_ALARM)
    assert sorted(spark_rows(changes, cols)) == [
        ("a", False, 20, 2), ("a", False, 21, 2), ("a", True, 21, 2), ("b", True, 20, 20)]
    assert sorted(spark_rows(totals, ["branch", "n_trans", "n_errors"])) == [("", 30, 30), ("a", 41, 2), ("b", 20, 20)]


def test_rule_result_must_have_its_declared_schema(spark):
    register_log_table(spark.createDataFrame([("a",)], "branch string"))
    rule = MonitorRule("r", "SELECT branch FROM trans_log", schema="branch string")
    assert run_rule(spark, rule).count() == 1
    with pytest.raises(ValueError, match="declares"):
        run_rule(spark, MonitorRule("r", "SELECT branch FROM trans_log", schema="branch int"))


def test_merge_leaves_other_days_alone(spark, scratch):
    def rows(*items):
        return spark.createDataFrame(items, "k string, v int, day date")
    one, two = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    merge_by_key(spark, scratch, rows(("a", 1, one), (None, 1, one), ("b", 1, two)), ["k"], F.col("day"))
    merge_by_key(spark, scratch, rows(("a", 2, one), (None, 2, one), ("c", 2, one)), ["k"], F.col("day"))
    merge_by_key(spark, scratch, rows(("x", 9, one)).limit(0), ["k"], F.col("day"))
    assert as_multiset(spark_rows(read_merged(spark, scratch), ["k", "v"])) == as_multiset(
        [("a", 2), (None, 2), ("c", 2), ("b", 1)])
    assert sorted(os.listdir(f"{scratch}/merge_version=2"))[-1] == "day_part=2026-01-01"
    assert not os.path.exists(f"{scratch}/merge_version=2/day_part=2026-01-02") and not os.path.exists(f"{scratch}/merge_version=3")


def test_database_load_needs_columns_and_fills_missing_ones(spark, small_dir, scratch):
    messages = log_messages(spark, small_dir).where(F.col("topic") == TRANS_TOPIC).distinct()
    messages.coalesce(1).write.parquet(f"{scratch}/in/000")
    stream = file_stream(spark, f"{scratch}/in/*/*.parquet", messages.schema, f"{scratch}/in")
    with pytest.raises(ValueError):
        database.load_into_database(stream, batch_log_sink(f"{scratch}/t"), f"{scratch}/c", columns={})
    drain(database.load_into_database(stream, batch_log_sink(f"{scratch}/t"), f"{scratch}/c",
                                      columns={"trans_code": 12, "batch_no": 4}))
    table = spark.read.parquet(f"{scratch}/t")
    assert dict(table.dtypes)["batch_no"] == "int"
    assert table.where("trans_code IS NOT NULL AND batch_no IS NULL").count() == table.count() > 0


def test_staged_batch_enters_the_table_once():
    con = duckdb.connect()
    con.execute("CREATE TABLE t (a INT)")
    con.execute("CREATE TABLE t_batches (batch_id BIGINT PRIMARY KEY)")
    con.execute("CREATE TABLE t_staging (message_offset BIGINT, a INT, batch_id BIGINT)")
    # offset 1 staged twice by a task that ran again; offset 2 is another, equal transaction
    con.execute("INSERT INTO t_staging VALUES (1, 5, 7), (1, 5, 7), (2, 5, 7), (3, 6, 8)")
    for sql in commit_statements("t", ["a"], 7):
        con.execute(sql)
    assert con.execute("SELECT a FROM t").fetchall() == [(5,), (5,)]
    assert con.execute("SELECT count(*) FROM t_staging").fetchone() == (1,)
    with pytest.raises(duckdb.ConstraintException):
        con.execute(commit_statements("t", ["a"], 7)[0])


def test_replay_sends_what_it_returns(spark, tiny_dir):
    from logloom.plans.posts import replay_lines_to_topic
    sent = []
    returned = replay_lines_to_topic(spark, tiny_dir, send=lambda m: sent.append(m.count()))
    assert sent == [returned.count()] and sent[0] > 0
