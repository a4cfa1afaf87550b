"""Approximate quantile jobs against exact ranks, and small helpers of live jobs."""

from collections import defaultdict

from logloom.operators.records import text_lines
from logloom.plans import trades, transactions
from logloom.streaming.continuous import print_stream


def near_rank(value, values, share, slack=2):
    """``value`` lies within ``slack`` places of the exact quantile of the sorted ``values``."""
    place = share * (len(values) - 1)
    low, high = max(0, int(place) - slack), min(len(values) - 1, int(place) + slack)
    return values[low] <= value <= values[high]


def test_customer_time_quantiles(spark, small_dir):
    times = defaultdict(list)
    for r in transactions.parse_trans_lines(spark, small_dir).select("trans_code", "trans_cust_time").collect():
        times[r[0]].append(r[1])
    rows = transactions.trans_cust_time_quantiles(spark, small_dir).collect()
    assert {r["trans_code"]: r["n"] for r in rows} == {code: len(v) for code, v in times.items()}
    for r in rows:
        values = sorted(times[r["trans_code"]])
        assert near_rank(r["p50"], values, 0.5) and near_rank(r["p99"], values, 0.99)


def test_trade_latency(spark, small_dir):
    spans = defaultdict(list)
    for r in trades.detect_trade_sequences(spark, small_dir).selectExpr("device", "date(start_time) AS day", "duration_ms").collect():
        spans[r["device"], r["day"]].append(r["duration_ms"])
    rows = trades.trade_latency_by_device(spark, small_dir).collect()
    assert {(r["device"], r["day"]): r["n_trades"] for r in rows} == {k: len(v) for k, v in spans.items()}
    for r in rows:
        values = sorted(spans[r["device"], r["day"]])
        assert abs(r["avg_ms"] - sum(values) / len(values)) < 1e-6
        assert near_rank(r["p50_ms"], values, 0.5) and near_rank(r["p95_ms"], values, 0.95)


def test_text_files_and_console(spark, scratch):
    spark.createDataFrame([("one",), ("two",)], "value string").coalesce(1).write.text(f"{scratch}/lines")
    assert sorted(r[0] for r in text_lines(spark, f"{scratch}/lines").collect()) == ["one", "two"]
    stream = spark.readStream.text(f"{scratch}/lines")
    query = print_stream(stream, f"{scratch}/checkpoint")
    query.awaitTermination()
    assert query.exception() is None
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2
