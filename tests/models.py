"""Straightforward single-process models of the jobs, used as test oracles.

They follow the job definitions line by line in plain Python over pandas frames, with
no attempt at speed, so the Spark versions can be checked against them on small tables.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

UTC = dt.timezone.utc
JAVA_WS = "".join(chr(c) for c in range(0x21))
TRADE_RX = re.compile(
    r"^([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[:.,][0-9]+)?) (.*) (.*) ([+-]?[0-9]+) \| (.*)$", re.S)
STEPS = [234, 190, 406, 204, 423]
CLASSES = {"svc.core.ledger.TradeFlow", "svc.core.ledger.msg.TradeMsg"}


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def first_line(text):
    line = text.split("\n", 1)[0]
    return line[:-1] if line.endswith("\r") else line


def distinct(df: pd.DataFrame) -> pd.DataFrame:
    key = df["topic"].fillna("\0null")
    return df.assign(_k=key).drop_duplicates(["_k", "partition", "offset"]).drop(columns="_k")


def parse_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def parse_datetime(s):
    m = s is not None and re.fullmatch(
        r"([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?", s)
    if not m:
        return None
    try:
        d = dt.date.fromisoformat(m.group(1))
        frac = int((m.group(5) or "").ljust(6, "0")[:6])
        return dt.datetime(d.year, d.month, d.day, int(m.group(2)), int(m.group(3)),
                           int(m.group(4)), frac, tzinfo=UTC)
    except ValueError:
        return None


def parse_decimal(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return float(s)


TRANS_FIELDS = ["trans_date", "trans_code", "trans_channel_id", "trans_start_datetime",
                "trans_end_datetime", "trans_cust_time", "trans_org_id", "trans_clerk",
                "trans_return_code", "trans_err_msg", "trans_tuexdo_name"]


def parse_trans(messages: pd.DataFrame) -> pd.DataFrame:
    m = distinct(messages[(messages["topic"] == "trans_log") | messages["topic"].isna()])
    out = []
    for r in m.itertuples(index=False):
        if r.value is None:
            continue
        parts = first_line(decode(r.value)).split("|", 10)
        parts = [p.strip(JAVA_WS) for p in parts] + [None] * (11 - len(parts))
        rec = dict(zip(TRANS_FIELDS, parts))
        rec["trans_date"] = parse_date(rec["trans_date"])
        rec["trans_start_datetime"] = parse_datetime(rec["trans_start_datetime"])
        rec["trans_end_datetime"] = parse_datetime(rec["trans_end_datetime"])
        rec["trans_cust_time"] = parse_decimal(rec["trans_cust_time"])
        if None in (rec["trans_date"], rec["trans_start_datetime"], rec["trans_end_datetime"],
                    rec["trans_cust_time"]):
            continue
        out.append({"topic": r.topic, "partition": r.partition, "offset": r.offset,
                    "timestamp": r.timestamp, "branch": decode(r.key), **rec})
    return pd.DataFrame(out)


def trade_event_time(trans_time: str, envelope: pd.Timestamp):
    m = re.fullmatch(r"([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[:.,]([0-9]+))?", trans_time)
    hh, mm, ss = int(m.group(1)), int(m.group(2)), int(m.group(3))
    if hh > 23 or mm > 59 or ss > 59:
        return None
    frac = int((m.group(4) or "")[:6].ljust(6, "0"))
    env = envelope.to_pydatetime()
    day = dt.datetime(env.year, env.month, env.day, tzinfo=UTC)
    t = day + dt.timedelta(hours=hh, minutes=mm, seconds=ss, microseconds=frac)
    if t > env + dt.timedelta(hours=12):
        t -= dt.timedelta(days=1)
    return t


def parse_trade(messages: pd.DataFrame) -> pd.DataFrame:
    m = distinct(messages[(messages["topic"] == "trade_log") & messages["key"].notna()])
    out = []
    for r in m.itertuples(index=False):
        if r.value is None:
            continue
        line = first_line(decode(r.value))
        g = TRADE_RX.match(line)
        if not g:
            continue
        code = int(g.group(4))
        if not -2 ** 31 <= code < 2 ** 31:
            continue
        et = trade_event_time(g.group(1), r.timestamp)
        if et is None:
            continue
        out.append({"device": decode(r.key), "partition": r.partition, "offset": r.offset,
                    "timestamp": r.timestamp, "event_time": et, "transTime": g.group(1),
                    "logLevel": g.group(2), "className": g.group(3), "rowNum": code,
                    "logContent": g.group(5), "line": line})
    return pd.DataFrame(out)


def trade_markers(trades: pd.DataFrame) -> pd.DataFrame:
    return trades[trades["className"].isin(CLASSES) & trades["rowNum"].isin(STEPS)]


def trade_matches(trades: pd.DataFrame):
    """(start row, [next four rows]) for every match, and next rows for every marker."""
    mk = trade_markers(trades).sort_values(["device", "event_time", "partition", "offset"])
    matches, following = [], {}
    for _, g in mk.groupby("device", sort=False):
        rows = g.to_dict("records")
        for i, r in enumerate(rows):
            nxt = rows[i + 1:i + 5]
            following[(r["partition"], r["offset"])] = (r, nxt)
            if (len(nxt) == 4 and [r["rowNum"]] + [x["rowNum"] for x in nxt] == STEPS
                    and (nxt[-1]["event_time"] - r["event_time"]) < dt.timedelta(seconds=90)):
                matches.append((r, nxt))
    return matches, following


def sessions(trades: pd.DataFrame, gap_s: int = 60) -> pd.DataFrame:
    out = []
    srt = trades.sort_values(["device", "event_time", "partition", "offset"])
    for dev, g in srt.groupby("device", sort=False):
        cur = None
        for r in g.itertuples(index=False):
            marker = r.className in CLASSES and r.rowNum in STEPS
            if cur is not None and r.event_time - cur["last"] <= dt.timedelta(seconds=gap_s):
                cur["last"] = r.event_time
                cur["n_lines"] += 1
                cur["n_markers"] += int(marker)
            else:
                if cur is not None:
                    out.append(cur)
                cur = {"device": dev, "session_start": r.event_time, "last": r.event_time,
                       "n_lines": 1, "n_markers": int(marker)}
        if cur is not None:
            out.append(cur)
    df = pd.DataFrame(out)
    df["session_end"] = df["last"] + pd.Timedelta(seconds=gap_s)
    return df.drop(columns="last")
