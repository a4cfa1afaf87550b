"""Property tests: sequence matching, the pairwise fold and count-or-time windows against
short Python models, on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.operators.windows import count_or_time_windows, fold_values
from logloom.plans.feeds import halve_sum
from logloom.plans.trades import trade_matches

STEPS = [234, 190, 406, 204, 423]
T0 = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

marker_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 400),
                                 st.sampled_from(STEPS + [234, 190])), min_size=1, max_size=40)


def match_model(rows):
    by = {}
    for i, (dev, secs, code) in enumerate(rows):
        by.setdefault(dev, []).append((secs, i, code))
    out = set()
    for dev, rs in by.items():
        rs.sort()
        for j in range(len(rs) - 4):
            window = rs[j:j + 5]
            if [r[2] for r in window] == STEPS and window[-1][0] - window[0][0] < 90:
                out.add((dev, window[0][1]))
    return out


@SETTINGS
@given(marker_rows)
def test_matching_equals_model(spark, rows):
    data = [(dev, 0, i, T0 + dt.timedelta(seconds=secs), "svc.core.ledger.TradeFlow", code, "")
            for i, (dev, secs, code) in enumerate(rows)]
    df = spark.createDataFrame(data, "device string, partition int, offset long, "
                                     "event_time timestamp, className string, rowNum int, "
                                     "logContent string")
    got = {(r.device, r.offset) for r in trade_matches(df).collect()}
    assert got == match_model(rows)


def fold_model(values):
    acc = values[0]
    for x in values[1:]:
        s = acc + x
        acc = abs(s) // 2 * (1 if s >= 0 else -1)
    return acc


@SETTINGS
@given(st.lists(st.integers(-2 ** 31, 2 ** 31 - 1), min_size=1, max_size=30))
def test_fold_equals_model(spark, values):
    df = spark.createDataFrame([(values,)], "values array<bigint>")
    got = df.select(fold_values(F.col("values"), halve_sum).alias("f")).first().f
    assert got == fold_model(values)


def cot_model(ts, vals, span_us=5_000_000, max_rows=11):
    out, i = [], 0
    while i < len(ts):
        j = i + 1
        while j < len(ts) and j - i < max_rows and ts[j] < ts[i] + span_us:
            j += 1
        out.append((i, j - i, sum(vals[i:j])))
        i = j
    return out


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3_000_000), st.integers(-5, 5)), min_size=1, max_size=60),
       st.integers(11, 30))
def test_count_or_time_equals_model(spark, steps, chunk):
    ts, t = [], 0
    for gap, _ in steps:
        t += gap
        ts.append(t)
    vals = [v for _, v in steps]
    df = spark.createDataFrame([(i, t_, v) for i, (t_, v) in enumerate(zip(ts, vals))],
                               "seq long, t long, v long") \
        .selectExpr("seq", "timestamp_micros(t) AS received_at", "v")
    got = sorted((r.first_seq, r.n, r.total) for r in
                 count_or_time_windows(df, "seq", "received_at", "v", 5.0, 11, chunk_rows=chunk)
                 .collect())
    assert got == sorted(cot_model(ts, vals))
