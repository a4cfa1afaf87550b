"""Trade matching on hand-made marker lines (made up for the tests)."""

import datetime as dt

import pytest

from logloom.plans.trades import trade_matches

FLOW = "svc.core.ledger.TradeFlow"
MSG = "svc.core.ledger.msg.TradeMsg"
T0 = dt.datetime(2026, 3, 5, 9, 0, tzinfo=dt.timezone.utc)


def trades_df(spark, rows):
    """rows: (device, seconds after T0, code[, class]) in arrival order."""
    data = []
    for i, r in enumerate(rows):
        device, secs, code = r[:3]
        cls = r[3] if len(r) > 3 else (FLOW if i % 2 == 0 else MSG)
        data.append((device, 0, i, T0 + dt.timedelta(seconds=secs), cls, code, f"line {i}"))
    return spark.createDataFrame(
        data, "device string, partition int, offset long, event_time timestamp, "
              "className string, rowNum int, logContent string")


def starts(spark, rows):
    return sorted((r.device, r.offset) for r in trade_matches(trades_df(spark, rows)).collect())


STEPS = [234, 190, 406, 204, 423]


@pytest.mark.parametrize("last,expected", [(89.999, 1), (90.0, 0)])
def test_time_bound_is_strict(spark, last, expected):
    secs = [0, 10, 20, 30, last]
    assert len(starts(spark, [("d", s, c) for s, c in zip(secs, STEPS)])) == expected


def test_repeated_start_matches_from_the_second(spark):
    codes = [234, 234, 190, 406, 204, 423]
    assert starts(spark, [("d", i, c) for i, c in enumerate(codes)]) == [("d", 1)]


def test_repeated_middle_step_breaks(spark):
    codes = [234, 190, 190, 406, 204, 423]
    assert starts(spark, [("d", i, c) for i, c in enumerate(codes)]) == []


def test_unrelated_lines_do_not_break(spark):
    rows = [("d", 0, 234), ("d", 1, 190), ("d", 2, 999), ("d", 3, 406, "svc.other.Pool"),
            ("d", 4, 406), ("d", 5, 204), ("d", 6, 423)]
    assert starts(spark, rows) == [("d", 0)]


def test_devices_interleaved_match_separately(spark):
    rows = []
    for i, c in enumerate(STEPS):
        rows += [("a", i, c), ("b", i + 0.5, c)]
    assert starts(spark, rows) == [("a", 0), ("b", 1)]


def test_order_is_event_time_then_offset(spark):
    # arrival order differs from event-time order; equal times fall back to the offset
    # 406 and 204 share a time and 406 has the smaller offset: 234, 190, 406, 204, 423
    rows = [("d", 3, 406), ("d", 0, 234), ("d", 1, 190), ("d", 4, 423), ("d", 3, 204)]
    assert starts(spark, rows) == [("d", 1)]
    rows = [("d", 3, 204), ("d", 0, 234), ("d", 1, 190), ("d", 3, 406), ("d", 4, 423)]
    assert starts(spark, rows) == []
    rows = [("d", 2, 406), ("d", 0, 234), ("d", 1, 190), ("d", 3, 204), ("d", 4, 423)]
    assert starts(spark, rows) == [("d", 1)]
