import re

import pandas as pd
import pytest

from logloom.plans import feeds
from tests.helpers import as_multiset, micros, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, pd.read_parquet(f"{d}/stream_lines.parquet")


def int_or_none(tok, bits):
    if re.fullmatch(r"[+-]?[0-9]+", tok or "") is None:
        return None
    v = int(tok)
    return v if -2 ** (bits - 1) <= v < 2 ** (bits - 1) else None


def keyed_model(lines):
    out = []
    for r in lines[lines["source"].isin(["left", "right"])].itertuples():
        toks = re.split(r"[^a-z0-9_]+", r.line.lower())
        if len(toks) < 3 or toks[0] == "":
            continue
        v, t = int_or_none(toks[1], 64), int_or_none(toks[2], 64)
        if v is None or t is None:
            continue
        out.append((r.seq, r.source, toks[0], v, t))
    return pd.DataFrame(out, columns=["seq", "source", "key", "value", "ts_ms"])


def numbers_model(lines):
    n = lines[lines["source"] == "nums"].sort_values("seq")
    n = n.assign(v=n["line"].map(lambda s: int_or_none(s, 32))).dropna(subset=["v"])
    return n.assign(v=n["v"].astype("int64"), t=n["received_at"].map(micros))


def test_tokenize_keyed_lines(spark, case):
    d, lines = case
    want = [tuple(r) for r in keyed_model(lines).itertuples(index=False)]
    got = spark_rows(feeds.tokenize_keyed_lines(spark, d), ["seq", "source", "key", "value", "ts_ms"])
    assert as_multiset(got) == as_multiset(want)


def test_join_and_hourly_pairs(spark, case):
    d, lines = case
    k = keyed_model(lines)
    k["w"] = k["ts_ms"] - k["ts_ms"] % 5000
    left, right = k[k["source"] == "left"], k[k["source"] == "right"]
    j = left.merge(right, on=["key", "w"], suffixes=("_l", "_r"))
    want = [(r.key, r.seq_l, r.seq_r, r.value_l, r.value_r, r.ts_ms_l, r.ts_ms_r, r.w * 1000)
            for r in j.itertuples()]
    got = spark_rows(feeds.join_streams_5s(spark, d),
                     ["key", "left_seq", "right_seq", "left_value", "right_value", "left_ts_ms",
                      "right_ts_ms", "window_start"])
    assert as_multiset(got) == as_multiset(want)
    j["hour"] = (j["w"] - j["w"] % 3_600_000) * 1000
    j["p"] = j["value_l"] * j["value_r"]
    agg = j.groupby(["key", "hour"]).agg(n=("p", "size"), s=("p", "sum")).reset_index()
    want_h = [(r.key, r.hour, r.n, r.s) for r in agg.itertuples()]
    got_h = spark_rows(feeds.join_pairs_per_key_hourly(spark, d),
                       ["key", "hour", "n_pairs", "value_product_sum"])
    assert as_multiset(got_h) == as_multiset(want_h)


def test_id_lookups(spark, case, data_root):
    d, lines = case
    users = pd.read_parquet(f"{d}/user_directory.parquet").set_index("id")["user_name"].to_dict()
    ids = lines[lines["source"] == "ids"]
    acc = [(r.seq, int_or_none(r.line, 32)) for r in ids.itertuples()]
    acc = [(s, i) for s, i in acc if i is not None]
    assert as_multiset(spark_rows(feeds.parse_id_lines(spark, d), ["seq", "id"])) == as_multiset(acc)
    inner = [(s, i, users[i]) for s, i in acc if i in users]
    assert as_multiset(spark_rows(feeds.enrich_ids_with_names(spark, d),
                                  ["seq", "id", "user_name"])) == as_multiset(inner)
    left = [(s, i, i in users, users.get(i)) for s, i in acc]
    assert as_multiset(spark_rows(feeds.enrich_ids_left(spark, d),
                                  ["seq", "id", "found", "user_name"])) == as_multiset(left)


def fold(vals):
    acc = vals[0]
    for x in vals[1:]:
        s = acc + x
        acc = abs(s) // 2 * (1 if s >= 0 else -1)
    return acc


def test_fold_vectors():
    assert fold([1, 2, 3, 10]) == 6
    assert fold([10, 3, 2, 1]) == 2
    assert fold([-1, -2]) == -1


def test_number_windows(spark, case):
    d, lines = case
    n = numbers_model(lines)
    n["w"] = n["t"] - n["t"] % 10_000_000
    want_fold, want_col, want_smm = [], [], []
    for w, g in n.groupby("w"):
        vals = list(g.sort_values("seq")["v"])
        want_fold.append((w, w + 10_000_000, len(vals), fold(vals)))
        want_col.append((w, w + 10_000_000, tuple(vals)))
        want_smm.append((w, len(vals), sum(vals), min(vals), max(vals)))
    assert as_multiset(spark_rows(feeds.fold_numbers_10s(spark, d),
                                  ["window_start", "window_end", "n", "folded"])) == as_multiset(want_fold)
    assert as_multiset(spark_rows(feeds.collect_numbers_10s(spark, d),
                                  ["window_start", "window_end", "values"])) == as_multiset(want_col)
    assert as_multiset(spark_rows(feeds.numbers_sum_min_max_10s(spark, d),
                                  ["window_start", "n", "total", "min_v", "max_v"])) == as_multiset(want_smm)


def count_or_time_model(seqs, ts, vals, span_us=5_000_000, max_rows=11):
    out, i = [], 0
    while i < len(seqs):
        j = i + 1
        while j < len(seqs) and j - i < max_rows and ts[j] < ts[i] + span_us:
            j += 1
        out.append((seqs[i], ts[i], j - i, sum(vals[i:j])))
        i = j
    return out


def test_count_windows(spark, case):
    d, lines = case
    n = numbers_model(lines)
    seqs, ts, vals = list(n["seq"]), list(n["t"]), list(n["v"])
    want = [(w, seqs[i], seqs[min(i + 99, len(seqs) - 1)], len(seqs[i:i + 100]), sum(vals[i:i + 100]))
            for w, i in enumerate(range(0, len(seqs), 100))]
    assert as_multiset(spark_rows(feeds.count_windows_numbers(spark, d),
                                  ["window_no", "first_seq", "last_seq", "n", "total"])) == as_multiset(want)
    want_ct = count_or_time_model(seqs, ts, vals)
    got = spark_rows(feeds.count_or_time_windows(spark, d), ["first_seq", "opened_at", "n", "total"])
    assert as_multiset(got) == as_multiset(want_ct)


def test_count_or_time_windows_across_chunks(spark):
    from logloom.operators.windows import count_or_time_windows
    import random
    rnd = random.Random(7)
    rows, t = [], 1_700_000_000_000_000
    for seq in range(1, 700):
        t += rnd.choice([0, 100_000, 400_000, 900_000, 2_000_000, 6_000_000])
        rows.append((seq * 3, t, rnd.randint(-50, 50)))
    df = spark.createDataFrame(rows, "seq long, t long, v long") \
        .selectExpr("seq", "timestamp_micros(t) as received_at", "v")
    want = count_or_time_model([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows])
    for chunk in (5, 11, 12, 64):
        got = spark_rows(count_or_time_windows(df, "seq", "received_at", "v", 5.0, 11,
                                               chunk_rows=chunk),
                         ["first_seq", "opened_at", "n", "total"])
        assert as_multiset(got) == as_multiset(want), chunk


def test_count_or_time_windows_per_key(spark):
    from logloom.operators.windows import count_or_time_windows
    import random
    rnd = random.Random(11)
    rows, want = [], []
    for key in ("a", "b", None):
        t, seqs, ts, vals = 1_700_000_000_000_000, [], [], []
        for i in range(150):
            t += rnd.choice([0, 300_000, 1_200_000, 4_000_000, 7_000_000])
            v = rnd.randint(-9, 9)
            rows.append((key, i * 5 + 1, t, v))
            seqs.append(i * 5 + 1)
            ts.append(t)
            vals.append(v)
        want += [(key, *w) for w in count_or_time_model(seqs, ts, vals)]
    df = spark.createDataFrame(rows, "k string, seq long, t long, v long") \
        .selectExpr("k", "seq", "timestamp_micros(t) as received_at", "v")
    got = spark_rows(count_or_time_windows(df, "seq", "received_at", "v", 5.0, 11, chunk_rows=16,
                                           keys=["k"]), ["k", "first_seq", "opened_at", "n", "total"])
    assert as_multiset(got) == as_multiset(want)
