import pandas as pd
import pytest

from logloom.plans import trades
from tests import models
from tests.helpers import as_multiset, micros, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    msgs = pd.read_parquet(f"{d}/log_messages.parquet")
    parsed = models.parse_trade(msgs)
    return d, parsed


def test_parse_trade_lines_matches_model(spark, case):
    d, parsed = case
    got = spark_rows(trades.parse_trade_lines(spark, d),
                     ["device", "partition", "offset", "event_time", "transTime", "logLevel",
                      "className", "rowNum", "logContent"])
    want = [(r.device, r.partition, r.offset, micros(r.event_time), r.transTime, r.logLevel,
             r.className, r.rowNum, r.logContent) for r in parsed.itertuples()]
    assert as_multiset(got) == as_multiset(want)


def test_detect_trade_sequences_matches_model(spark, case):
    d, parsed = case
    matches, _ = models.trade_matches(parsed)
    want = [(s["device"], s["partition"], s["offset"], micros(s["event_time"]),
             micros(n[-1]["event_time"]),
             (micros(n[-1]["event_time"]) - micros(s["event_time"])) // 1000, s["logContent"])
            for s, n in matches]
    got = spark_rows(trades.detect_trade_sequences(spark, d),
                     ["device", "start_partition", "start_offset", "start_time", "end_time",
                      "duration_ms", "start_content"])
    assert len(want) > 0
    assert as_multiset(got) == as_multiset(want)


def test_trade_match_text_matches_model(spark, case):
    d, parsed = case
    matches, _ = models.trade_matches(parsed)
    names = ["start", "request", "call", "response", "end"]
    want = [(s["partition"], s["offset"], s["device"],
             "".join(f"{nm},{r['line']}" for nm, r in zip(names, [s, *n]))) for s, n in matches]
    got = spark_rows(trades.trade_match_text(spark, d),
                     ["start_partition", "start_offset", "device", "match_text"])
    assert as_multiset(got) == as_multiset(want)


def test_incomplete_trades_matches_model(spark, case):
    d, parsed = case
    matches, following = models.trade_matches(parsed)
    starts = {(s["partition"], s["offset"]) for s, _ in matches}
    want = []
    for key, (r, nxt) in following.items():
        if r["rowNum"] != 234 or key in starts:
            continue
        codes = [x["rowNum"] for x in nxt]
        reason = "too_slow" if len(nxt) == 4 and [234] + codes == models.STEPS else "broken"
        want.append((r["device"], r["partition"], r["offset"], micros(r["event_time"]),
                     tuple(codes), reason))
    got = spark_rows(trades.incomplete_trades(spark, d),
                     ["device", "partition", "offset", "start_time", "next_codes", "reason"])
    assert as_multiset(got) == as_multiset(want)


def test_device_activity_sessions_matches_model(spark, case):
    d, parsed = case
    s = models.sessions(parsed)
    want = [(r.device, micros(r.session_start), micros(r.session_end), r.n_lines, r.n_markers)
            for r in s.itertuples()]
    got = spark_rows(trades.device_activity_sessions(spark, d),
                     ["device", "session_start", "session_end", "n_lines", "n_markers"])
    assert as_multiset(got) == as_multiset(want)
