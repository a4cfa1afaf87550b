"""Ordered per-key operators against brute force on made-up rows, with tiny buckets so that
rows, gaps and empty buckets cross bucket borders in every way."""

import random

import pytest
from pyspark.sql import functions as F

from logloom.operators.keyed import (
    blocked, gap_sessions, global_row_numbers, next_rows, next_rows_within, number_by_order, number_per_key,
)
from tests.helpers import as_multiset, spark_rows


def made_up_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c", None])
        t = rnd.choice([0, 1, 2, 5, 30, 31, 90, 400]) * 1_000_000 + rnd.randint(0, 3) * 1_000_000 * 60
        rows.append((key, 1_700_000_000_000_000 + t + rnd.randint(0, 2) * 500_000, i % 7, i, rnd.randint(0, 5)))
    return rows


def df_of(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, p int, o long, v int") \
        .withColumn("ts", F.timestamp_micros("t"))


def ordered(rows):
    by = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        by.setdefault(r[0], []).append(r)
    return by


@pytest.mark.parametrize("seed,bucket", [(1, 1), (2, 7), (3, 60), (4, 3600)])
def test_next_rows_equals_lead(spark, seed, bucket):
    rows = made_up_rows(seed)
    got = next_rows(df_of(spark, rows), ["k"], [F.col("ts"), F.col("p"), F.col("o")], "ts",
                    ["o", "v"], 3, bucket_seconds=bucket)
    got = [(r.o, tuple((x.o, x.v) for x in r.next)) for r in got.select("o", "next").collect()]
    want = []
    for key, rs in ordered(rows).items():
        for i, r in enumerate(rs):
            want.append((r[3], tuple((x[3], x[4]) for x in rs[i + 1:i + 4])))
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("seed,bucket", [(1, 1), (2, 7), (3, 60), (4, 3600)])
def test_next_rows_within_a_span_equal_lead(spark, seed, bucket):
    rows, span = made_up_rows(seed), 20
    got = next_rows_within(df_of(spark, rows), ["k"], ["ts", "p", "o"], "ts", ["o", "ts"], 3, span,
                           bucket_seconds=bucket)
    got = got.select("o", F.transform("next", lambda x: F.struct(x["o"], F.unix_micros(x["ts"]))).alias("next"))
    near = {r.o: [x[0] for x in r.next if x[1] < dict((q[3], q[1]) for q in rows)[r.o] + span * 1_000_000]
            for r in got.collect()}
    want = {r[3]: [x[3] for x in rs[i + 1:i + 4] if x[1] < r[1] + span * 1_000_000]
            for rs in ordered(rows).values() for i, r in enumerate(rs)}
    assert near == want


@pytest.mark.parametrize("seed,bucket,gap", [(5, 1, 1.0), (6, 7, 30.0), (7, 60, 60.0), (8, 3600, 45.0)])
def test_gap_sessions_equal_sequential_scan(spark, seed, bucket, gap):
    rows = made_up_rows(seed)
    got = gap_sessions(df_of(spark, rows), ["k"], "ts", gap, {"n": F.lit(True), "odd": F.col("v") % 2 == 1},
                       bucket_seconds=bucket)
    want = {}
    for key, rs in ordered(rows).items():
        start, prev = None, None
        for r in rs:
            if prev is None or r[1] - prev > gap * 1_000_000:
                start = r[1]
            _, n, odd = want.get((key, start), (0, 0, 0))
            want[key, start] = (r[1], n + 1, odd + r[4] % 2)
            prev = r[1]
    assert {r[:2]: r[2:] for r in spark_rows(got, ["k", "session_start", "last_time", "n", "odd"])} == want


@pytest.mark.parametrize("seed,bucket", [(9, 1), (10, 3600)])
def test_numbering(spark, seed, bucket):
    rows = made_up_rows(seed)
    df = df_of(spark, rows)
    got = {r.o: r.n for r in number_per_key(df, ["k"], "ts", ["p", "o"], "n", bucket).collect()}
    want = {}
    for key, rs in ordered(rows).items():
        for i, r in enumerate(rs):
            want[r[3]] = i + 1
    assert got == want
    g = {r.o: r.n for r in global_row_numbers(df, "o", "n", block=16).collect()}
    assert g == {r[3]: r[3] for r in rows}
    per = {r.o: r.n for r in number_by_order(df, ["k"], "o", "n", block=8).collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: r[3]):
        by_key.setdefault(r[0], []).append(r[3])
    assert per == {o: i for os_ in by_key.values() for i, o in enumerate(os_)}


def test_blocked_frames_are_exact(spark):
    rows = made_up_rows(11, 300)
    df = number_per_key(df_of(spark, rows), ["k"], "ts", ["p", "o"], "n")
    from pyspark.sql import Window
    b = blocked(df, "n", 4, 2, block=5)
    w = Window.partitionBy("k", "_blk").orderBy("n")
    got = (b.select("o", "_own", F.sum("v").over(w.rowsBetween(-4, 2)).alias("s"))
           .where("_own").collect())
    want = {}
    for key, rs in ordered(rows).items():
        for i, r in enumerate(rs):
            want[r[3]] = sum(x[4] for x in rs[max(0, i - 4):i + 3])
    assert {r.o: r.s for r in got} == want
