"""Live windows and alarms: the result must not depend on batches, restarts or slow partitions."""

import pytest
from pyspark.sql import functions as F

from logloom.plans.common import is_trans_topic
from logloom.sources.tables import log_messages
from logloom.streaming import continuous, jobs
from logloom.streaming.live_alarms import Alarms
from logloom.streaming.replay import drain
from logloom.streaming.sources import MESSAGE_SCHEMA, file_stream
from logloom.streaming.windows import AGGREGATE_RULES, LiveWindows, alerts_of, watch_windows
from tests.helpers import as_multiset, spark_rows

PARTS = 8


@pytest.fixture(scope="module")
def behind(spark, small_dir, tmp_path_factory):
    """Transaction messages in eight files; two partitions are read more than a day late."""
    root = str(tmp_path_factory.mktemp("behind"))
    rows = log_messages(spark, small_dir).where(is_trans_topic(F.col("topic"))).distinct()
    edges = rows.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [i / PARTS for i in range(1, PARTS)], 0.0)
    place = sum((F.unix_micros("timestamp") >= e).cast("int") for e in edges)
    place = F.when(F.col("partition") < 2, F.least(place + 2, F.lit(PARTS - 1))).otherwise(place)
    rows = rows.withColumn("_place", place).persist()
    for i in range(PARTS):
        rows.where(F.col("_place") == i).drop("_place").coalesce(1).write.parquet(f"{root}/{i:03d}")
    partitions = [tuple(r) for r in rows.select("topic", "partition").distinct().collect()]
    rows.unpersist()
    return root, partitions


def batches(spark, root, upto):
    names = ",".join(f"{i:03d}" for i in range(upto))
    stream = file_stream(spark, f"{root}/{{{names}}}/*.parquet", MESSAGE_SCHEMA, root, max_files_per_trigger=1)
    return continuous.parsed_transactions(stream)


def test_window_rules_over_eight_batches(spark, small_dir, behind, scratch):
    root, partitions = behind
    sent, live = [], LiveWindows(f"{scratch}/windows", AGGREGATE_RULES, partitions)
    for upto in (6, PARTS):
        drain(watch_windows(batches(spark, root, upto), live, f"{scratch}/checkpoint", continuous.DRAIN))
        sent.append(spark.read.parquet(f"{live.path}/alerts").count())
    got = spark.read.parquet(f"{live.path}/alerts").drop("batch_id").unionByName(alerts_of(live.rest(spark), AGGREGATE_RULES))
    want = jobs.monitor_aggregate_rules(spark, small_dir)
    assert as_multiset(spark_rows(got, want.columns)) == as_multiset(spark_rows(want, want.columns))
    assert 0 < sent[0] < sent[1] < got.count()  # final windows don't wait for the end


def test_alarms_do_not_depend_on_batches(spark, small_dir, behind, scratch):
    root, partitions = behind
    alarms = Alarms(scratch, partitions=partitions)
    for upto in (5, PARTS):
        drain(alarms.watch(batches(spark, root, upto), f"{scratch}/checkpoint"))
    got = spark.read.parquet(f"{scratch}/alerts").unionByName(alarms.last_changes(spark), allowMissingColumns=True)
    want = jobs.monitor_live_alarms(spark, small_dir)
    assert as_multiset(spark_rows(got, want.columns)) == as_multiset(spark_rows(want, want.columns))
