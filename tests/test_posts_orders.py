import datetime as dt
import re

import pandas as pd
import pytest

from logloom.plans import orders, posts
from tests.helpers import as_multiset, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def posts_model(d):
    lines = pd.read_parquet(f"{d}/post_lines.parquet")
    out = []
    for r in lines.itertuples():
        v = r.value
        if v.startswith("\ufeff"):
            v = v[1:]
        if v.endswith("\r"):
            v = v[:-1]
        p = v.split("\t", 6)
        if len(p) < 7:
            continue
        cnt = [int(x) if re.fullmatch(r"[0-9]+", x) else None for x in p[3:6]]
        out.append((r.file_name, r.line_no, p[0], p[1], p[2], *cnt, p[6]))
    return pd.DataFrame(out, columns=["file_name", "line_no", "uid", "mid", "time",
                                      "forward_count", "comment_count", "like_count", "content"])


def test_load_posts_and_reports(spark, data):
    m = posts_model(data)
    cols = list(m.columns)
    want = [tuple(None if pd.isna(x) else x for x in r) for r in m.itertuples(index=False)]
    assert as_multiset(spark_rows(posts.load_posts(spark, data), cols)) == as_multiset(want)
    top = m.groupby("uid").agg(n=("uid", "size"), likes=("like_count", lambda s: s.dropna().sum() if s.notna().any() else None)).reset_index()
    top = top.sort_values(["n", "uid"], ascending=[False, True]).head(20)
    want_top = [(i + 1, r.uid, r.n, None if pd.isna(r.likes) else int(r.likes)) for i, r in enumerate(top.itertuples())]
    assert spark_rows(posts.top_posters(spark, data).orderBy("rank"), ["rank", "uid", "n_posts", "total_likes"]) == want_top
    days = []
    for r in m.itertuples():
        try:
            days.append(dt.datetime.strptime(r.time, "%Y-%m-%d %H:%M:%S").date()
                        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", r.time) else None)
        except ValueError:
            days.append(None)
    m = m.assign(day=days).dropna(subset=["day"])
    want_day = []
    for day, g in m.groupby("day"):
        def s(c):
            x = g[c].dropna()
            return int(x.sum()) if len(x) else None
        want_day.append((day, len(g), g["uid"].nunique(), s("forward_count"), s("comment_count"), s("like_count")))
    got = spark_rows(posts.post_daily_volume(spark, data), ["day", "n_posts", "n_users", "forwards", "comments", "likes"])
    assert as_multiset(got) == as_multiset(want_day)


def test_replay_numbers_lines_per_file(spark, data):
    lines = pd.read_parquet(f"{data}/post_lines.parquet").sort_values(["file_name", "line_no"])
    lines["msg_no"] = lines.groupby("file_name").cumcount()
    want = [(r.file_name, r.msg_no, "posts_replay", r.value.encode("utf-8")) for r in lines.itertuples()]
    got = [(a, b, c, bytes(v)) for a, b, c, v in
           spark_rows(posts.replay_lines_to_topic(spark, data), ["file_name", "msg_no", "topic", "value"])]
    assert as_multiset(got) == as_multiset(want)


def norm_pro(p):
    return None if p is None else p.strip("".join(chr(c) for c in range(33))).lower()


def test_order_rankings(spark, data):
    o = pd.read_parquet(f"{data}/product_orders.parquet")
    o["pro"] = o["pro_id"].map(norm_pro)
    ok = o[o["pro"].notna() & o["amount"].notna()]
    agg = ok.groupby("pro").agg(t=("amount", "sum"), n=("amount", "size")).reset_index()
    agg = agg.sort_values(["t", "pro"], ascending=[False, True]).head(10)
    want = [(i + 1, r.pro, int(r.t), r.n) for i, r in enumerate(agg.itertuples())]
    got = spark_rows(orders.top_products_by_amount(spark, data).orderBy("rank"),
                     ["rank", "pro_id", "total_amount", "n_lines"])
    assert got == want
    lines = o[o["amount"].notna()]
    got = spark_rows(orders.top_lines_per_order(spark, data), ["id", "rank", "pro_id", "amount"])
    want = []
    for oid, g in lines.groupby("id"):
        rows = sorted(((int(r.amount), r.pro) for r in g.itertuples()),
                      key=lambda x: (-x[0], x[1] is None, x[1] or ""))
        for i, (a, p) in enumerate(rows[:3]):
            want.append((oid, i + 1, p, a))
    assert as_multiset(got) == as_multiset(want)
