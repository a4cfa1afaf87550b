"""Parsing rules on hand-made lines, including the edge cases of each layout."""

import datetime as dt
import random
import re

from logloom.operators.parsing import (
    TRADE_RULE, ParseRule, extract_regex, parse_trade_frame, parse_trans_frame,
)

UTC = dt.timezone.utc


def parse_trans(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return parse_trans_frame(df, "line").collect()


def test_split_rule_keeps_empty_fields_and_leading_zeros(spark):
    # a made-up transaction line in the documented layout
    line = ("2024-01-05|700101|07|2024-01-05 09:30:00.100200|2024-01-05 09:30:00.104900|0.25|"
            "0000012|000345|999996|查询失败[A17],请重试|")
    r = parse_trans(spark, [line])[0]
    assert r._accepted
    assert r.trans_tuexdo_name == "" and r.trans_clerk == "000345"
    assert r.trans_date == dt.date(2024, 1, 5) and r.trans_cust_time == 0.25
    assert r.trans_err_msg == "查询失败[A17],请重试"


def test_split_rule_limit_keeps_rest(spark):
    rule = ParseRule.from_dict({"id": "t", "split": {"separator": "|", "limit": 3,
                                                     "fields": ["a", "b", "c"]}})
    df = spark.createDataFrame([("a|b|c|d",), ("x",)], "line string")
    rows = parse_trans_frame(df, "line", rule).collect()
    assert (rows[0].a, rows[0].b, rows[0].c) == ("a", "b", "c|d")
    assert (rows[1].a, rows[1].b, rows[1].c) == ("x", None, None)


def test_split_rule_rejects(spark):
    rows = parse_trans(spark, [
        "2024-01-05|1|2",                                                   # too short
        "2024-02-30|1|2|2024-01-05 09:30:00|2024-01-05 09:30:01|1.0|||||",  # no such date
        "2024-01-05|1|2|2024-01-05 09:30:00|2024-01-05 09:30:01|N/A|||||",  # not a number
        "2024-01-05|1|2|2024-01-05 09:30:00,5|2024-01-05 09:30:01|1|||||",  # comma fraction
        " 2024-01-05 |1|2|2024-01-05 09:30:00.123456789|2024-01-05 09:30:01|\t1.5 |||||",
    ])
    assert [r._accepted for r in rows] == [False, False, False, False, True]
    assert rows[4].trans_start_datetime.microsecond == 123456


def parse_trade(spark, lines, env):
    df = spark.createDataFrame([(line, env) for line in lines], "line string, ts timestamp")
    return parse_trade_frame(df, "line", "ts").collect()


def test_extract_rule_greedy_captures(spark):
    env = dt.datetime(2026, 3, 5, 9, 31, tzinfo=UTC)
    a, b = parse_trade(spark, ["09:30:00:125 INFO  app.Trade 234 | send code=[700101]",
                               "09:30:00:125 INFO  a.B 234 | retry 3 | ok"], env)
    assert (a.logLevel, a.className, a.rowNum, a.logContent) == \
        ("INFO ", "app.Trade", 234, "send code=[700101]")
    assert (b.logLevel, b.className, b.rowNum, b.logContent) == \
        ("INFO  a.B 234 |", "retry", 3, "ok")
    assert a.event_time == dt.datetime(2026, 3, 5, 9, 30, 0, 125000)


def test_event_time_crosses_midnight(spark):
    env = dt.datetime(2026, 3, 5, 0, 0, 5, tzinfo=UTC)
    late, same = parse_trade(spark, ["23:59:58.5 INFO x.Y 1 | a", "00:00:01,25 INFO x.Y 1 | a"], env)
    assert late.event_time == dt.datetime(2026, 3, 4, 23, 59, 58, 500000)
    assert same.event_time == dt.datetime(2026, 3, 5, 0, 0, 1, 250000)
    bad = parse_trade(spark, ["09:30:00 INFO x.Y 99999999999 | a", "25:00:00 INFO x.Y 1 | a",
                              "09:30 INFO x.Y 1 | a"], env)
    assert [r._accepted for r in bad] == [False, False, False]


def test_no_space_slot_gives_the_same_captures():
    naive = re.compile(r"^([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[:.,][0-9]+)?) (.*) (.*) ([+-]?[0-9]+) \| (.*)$", re.S)
    ours = re.compile(extract_regex(TRADE_RULE.pattern)[0].replace("(?s)", ""), re.S)
    rnd = random.Random(3)
    words = ["INFO", "", "a.B", "1", "-2", "|", "x|", "| y", "7 |", "  ", "z"]
    for _ in range(3000):
        line = "09:30:00:1 " + " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 9)))
        m1, m2 = naive.match(line), ours.match(line)
        assert (m1 is None) == (m2 is None), line
        if m1:
            assert m1.groups() == m2.groups(), line


def test_integers_allow_no_line_break_and_times_no_overflow(spark):
    from logloom.functions.text import int32_text
    from logloom.plans.feeds import tokenize_keyed
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("+7",)], "t string")
    assert [r[0] for r in rows.select(int32_text(rows["t"])).collect()] == [12, None, None, 7]
    line = spark.createDataFrame([(1, "left", "k,1,9223372036854775807")], "seq long, source string, line string")
    assert [(r.ts_ms, r.event_time) for r in tokenize_keyed(line).collect()] == [(2 ** 63 - 1, None)]


def test_slots_of_lines_that_hold_the_mark(spark):
    """Made-up trade lines, some with the control character that joins slots."""
    from logloom.operators.parsing import MARK, parse_trade_frame
    lines = [f"10:00:00:001 INFO a.b 234 | x{MARK}y", f"10:00:00:001 IN{MARK}FO a.b 234 | x", f"{MARK}", f"{MARK}a | b",
             "10:00:00:001 INFO a.b 234 | x | y", "10:00:00:001 INFO a.b 234 | ", "10:00:00:001 INFO a.b x | y", None]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string") \
        .selectExpr("*", "timestamp '2026-03-02 12:00:00' AS ts")
    got = parse_trade_frame(rows, "line", "ts").orderBy("i").select("_accepted", "logLevel", "rowNum", "logContent")
    assert [tuple(r) for r in got.collect() if r[0]] == [
        (True, "INFO", 234, f"x{MARK}y"), (True, f"IN{MARK}FO", 234, "x"), (True, "INFO", 234, "x | y"),
        (True, "INFO", 234, "")]


def test_a_final_line_break_is_no_part_of_a_value(spark):
    from pyspark.sql import functions as F

    from logloom.operators.parsing import convert
    texts = spark.createDataFrame([("12\r", "2026-03-02\n", "2026-03-02 10:00:00\r\n")], "n string, d string, t string")
    row = texts.select(convert(F.col("n"), "double"), convert(F.col("n"), "bigint"), convert(F.col("d"), "date"),
                       convert(F.col("t"), "timestamp")).first()
    assert list(row) == [None] * 4
