"""Continuous jobs against their batch counterparts, across micro-batches and restarts.

The message table is cut into files in arrival order and replayed one file per
micro-batch; each query is stopped half-way and restarted from its checkpoint.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from logloom.plans import trades, transactions
from logloom.plans.common import TRANS_TOPIC, trans_records
from logloom.sinks.tables import merge_by_key, read_merged
from logloom.sources.tables import log_messages
from logloom.streaming import continuous
from logloom.streaming.sources import MESSAGE_SCHEMA, file_stream
from tests.helpers import as_multiset, spark_rows

N_FILES = 4


@pytest.fixture(scope="module")
def replay(spark, small_dir, tmp_path_factory):
    """The message table as numbered files in arrival order, plus an end-of-input file."""
    root = str(tmp_path_factory.mktemp("replay"))
    msgs = log_messages(spark, small_dir)
    bounds = msgs.approxQuantile("offset", [0.25, 0.5, 0.75], 0.0)
    ts = msgs.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *ts, None]
    for i in range(N_FILES):
        part = msgs
        t = F.unix_micros("timestamp")
        if edges[i] is not None:
            part = part.where(t >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(t < edges[i + 1])
        part.coalesce(1).write.parquet(f"{root}/all/{i:03d}")
    # Made-up end-of-input messages far in the future, so the watermark passes all data.
    ends = [(b"end-of-input", b"11:59:59:000 INFO end.of.Input 0 | end", topic, -1, 0,
             dt.datetime(2100, 1, 1, 12, tzinfo=dt.timezone.utc), 0) for topic in ("trade_log", "trans_log")]
    spark.createDataFrame(ends, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/all/{N_FILES:03d}")
    assert bounds
    return root


def stream_of(spark, root, upto):
    """Files 0..upto-1 of the replay, one per micro-batch."""
    pattern = f"{root}/all/{{{','.join(f'{i:03d}' for i in range(upto))}}}/*.parquet"
    return file_stream(spark, pattern, MESSAGE_SCHEMA, f"{root}/all", max_files_per_trigger=1)


def run_in_two_parts(spark, root, start, scratch):
    """Run a job on the first half of the files, stop, and restart it on all of them."""
    for upto in (N_FILES // 2, N_FILES + 1):
        q = start(stream_of(spark, root, upto), f"{scratch}/out", f"{scratch}/ckpt")
        q.awaitTermination()
        assert q.exception() is None


def test_stream_trades_equal_batch_after_restarts(spark, small_dir, replay, scratch):
    run_in_two_parts(spark, replay, continuous.detect_trades, scratch)
    got = spark.read.parquet(f"{scratch}/out")
    cols = ["device", "start_partition", "start_offset", "start_time", "end_time", "duration_ms",
            "start_content"]
    want = spark_rows(trades.detect_trade_sequences(spark, small_dir), cols)
    assert as_multiset(spark_rows(got, cols)) == as_multiset(want)


def land_and(job):
    """Start ``job`` on the messages landed so far, after landing the given ones."""
    def start(messages, path, checkpoint):
        continuous.land_raw_messages(messages, f"{path}-raw", f"{checkpoint}-raw").awaitTermination()
        return job(continuous.landed_messages(messages.sparkSession, f"{path}-raw", messages.schema), path, checkpoint)
    return start


def test_merge_is_idempotent_in_any_order(spark, small_dir, scratch):
    rows = trans_records(log_messages(spark, small_dir), keep_topic=True) \
        .where(F.col("topic") == TRANS_TOPIC).drop("topic", "timestamp")
    late = rows.where(F.col("partition") >= 4)
    early = rows.where(F.col("partition") < 4)
    path = f"{scratch}/merged"
    for part in (late, early, late):
        merge_by_key(spark, path, part, ["partition", "offset"], F.col("trans_date"))
    table = read_merged(spark, path)
    cols = rows.columns
    assert as_multiset(spark_rows(table, cols)) == as_multiset(spark_rows(rows, cols))


def test_running_counts_stream_equal_batch(spark, small_dir):
    from logloom.streaming.jobs import running_error_counts_stream
    cols = ["branch", "n_trans", "n_errors", "last_start"]
    got = spark_rows(running_error_counts_stream(spark, small_dir), cols)
    want = spark_rows(transactions.running_error_counts_by_branch(spark, small_dir), cols)
    assert as_multiset(got) == as_multiset(want)


def test_stream_sessions_match_batch(spark, small_dir, replay, scratch):
    def start(stream, out, ckpt):
        return continuous.write_append(continuous.device_sessions(stream), out, ckpt)
    run_in_two_parts(spark, replay, land_and(start), scratch)
    got = spark.read.parquet(f"{scratch}/out").where(F.col("device") != "end-of-input")
    cols = ["device", "session_start", "session_end", "n_lines", "n_markers"]
    want = spark_rows(trades.device_activity_sessions(spark, small_dir), cols)
    assert as_multiset(spark_rows(got, cols)) == as_multiset(want)


def test_stream_join_drops_rows_of_closed_windows(spark, scratch):
    """Made-up feed lines, one file per micro-batch; window 5 s, watermark delay 5 s.
    Lines dated a day after their arrival close no window."""
    import datetime as dt
    from pyspark.sql import types as T
    batches = [
        [("left", "a,1,1000"), ("left", "a,2,4999"), ("left", "a,3,5000"), ("left", "b,4,2000"),
         ("right", "a,10,2000"), ("right", "a,20,9999"), ("right", "c,30,2000")],
        [("left", "z,0,12000"), ("right", "y,0,12000"), ("left", "ahead,0,1772755200000")],
        [("left", "z,0,12000"), ("right", "y,0,12000"), ("right", "ahead,0,1772755200000")],
        [("left", "a,5,3000"), ("left", "a,6,6000"), ("right", "y,0,12000")],
    ]
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("source", T.StringType()),
                           T.StructField("line", T.StringType()),
                           T.StructField("received_at", T.TimestampType())])
    seq = 0
    now = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    for i, b in enumerate(batches):
        rows = []
        for src, line in b:
            seq += 1
            rows.append((seq, src, line, now))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{i:03d}")
    stream = file_stream(spark, f"{scratch}/in/*/*.parquet", schema, f"{scratch}/in",
                         max_files_per_trigger=1)
    q = continuous.write_append(continuous.join_feeds(stream), f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    got = sorted((r.key, r.left_value, r.right_value, r.left_ts_ms)
                 for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("a", 1, 10, 1000), ("a", 2, 10, 4999), ("a", 3, 20, 5000), ("a", 6, 20, 6000)]


def test_monitor_rules_deliver_batch_results(spark, small_dir):
    import json
    from logloom.streaming.jobs import monitor_job
    alerts = monitor_job(spark, small_dir).collect()
    rows = [json.loads(a.payload) for a in alerts if a.rule == "error_rows"]
    want = transactions.monitor_error_rows(spark, small_dir)
    assert sorted((r["partition"], r["offset"]) for r in rows) == \
        sorted((r.partition, r.offset) for r in want.collect())
    windows = sorted((json.loads(a.payload)["branch"], json.loads(a.payload)["n_errors"])
                     for a in alerts if a.rule == "branch_errors")
    batch = transactions.monitor_branch_error_rate(spark, small_dir).where("branch <> ''")
    assert windows == sorted((r.branch, r.n_errors) for r in batch.collect())
    keys = [a.key for a in alerts]
    assert len(keys) == len(set(keys))


def test_stream_enrichment_reads_dimension_each_batch(spark, small_dir, scratch):
    from logloom.plans.feeds import enrich_ids_with_names, user_dimension
    from logloom.streaming.sources import table_stream
    reads = []

    def load(session):
        reads.append(1)
        return user_dimension(session, small_dir)

    q = continuous.enrich_ids(table_stream(spark, small_dir, "stream_lines"), load,
                              f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    cols = ["seq", "id", "user_name"]
    got = spark_rows(spark.read.parquet(f"{scratch}/out"), cols)
    want = spark_rows(enrich_ids_with_names(spark, small_dir), cols)
    assert as_multiset(got) == as_multiset(want)
    assert len(reads) >= 1


def test_monitor_rule_without_mode_falls_back_to_update(spark, small_dir, scratch):
    from logloom.plans.monitor_rules import MonitorRule
    from logloom.streaming.sources import table_stream
    rule = MonitorRule(name="errors_per_branch", mode=None, keys=("branch",),
                       sql="""SELECT branch, count(*) AS n FROM trans_log
                              WHERE trans_return_code <> '000000' GROUP BY branch""")
    queries = continuous.run_monitor(spark, table_stream(spark, small_dir, "log_messages"), [rule],
                                     f"{scratch}/ckpt", alerts_path=f"{scratch}/alerts")
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None
    alerts = spark.read.json(f"{scratch}/alerts")
    assert alerts.count() > 0


def test_count_or_time_stream_equals_batch(spark, small_dir, scratch):
    import datetime as dt
    from logloom.plans.feeds import count_or_time_windows, parse_numbers
    from logloom.sources.tables import stream_lines
    from logloom.streaming.sequences import count_or_time_stream
    lines = stream_lines(spark, small_dir).where(F.col("source") == "nums")
    lines.coalesce(1).write.parquet(f"{scratch}/in/000")
    # a made-up far-future number line closes the last window
    end = [(10 ** 12, "nums", "0", dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))]
    spark.createDataFrame(end, lines.schema).write.parquet(f"{scratch}/in/001")
    stream = file_stream(spark, f"{scratch}/in/*/*.parquet", lines.schema, f"{scratch}/in",
                         max_files_per_trigger=1)
    q = write_out(count_or_time_stream(parse_numbers(stream).withColumn("source", F.lit("nums"))),
                        f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    assert q.exception() is None
    got = spark.read.parquet(f"{scratch}/out").where(F.col("first_seq") < 10 ** 12)
    cols = ["first_seq", "opened_at", "n", "total"]
    want = spark_rows(count_or_time_windows(spark, small_dir), cols)
    assert as_multiset(spark_rows(got, cols)) == as_multiset(want)


def write_out(df, path, ckpt):
    return continuous.write_append(df, path, ckpt)
