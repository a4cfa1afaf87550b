import pandas as pd
import pytest

from logloom.plans import transactions
from logloom.streaming.jobs import upsert_trans_log
from tests import models
from tests.helpers import as_multiset, micros, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    msgs = pd.read_parquet(f"{d}/log_messages.parquet")
    return d, models.parse_trans(msgs)


def is_error(code):
    return code is not None and code not in ("000000", "")


def test_parse_trans_lines_matches_model(spark, case):
    d, parsed = case
    cols = ["partition", "offset", "branch", *models.TRANS_FIELDS]
    got = spark_rows(transactions.parse_trans_lines(spark, d), cols)
    want = []
    for r in parsed.to_dict("records"):
        row = [r[c] for c in cols]
        row[cols.index("trans_start_datetime")] = micros(r["trans_start_datetime"])
        row[cols.index("trans_end_datetime")] = micros(r["trans_end_datetime"])
        want.append(tuple(row))
    assert as_multiset(got) == as_multiset(want)


def test_branch_daily_summary_matches_model(spark, case):
    d, parsed = case
    want = []
    for (branch, day), g in parsed.groupby(["branch", "trans_date"], dropna=False):
        clerks = {c for c in g["trans_clerk"] if c not in (None, "")}
        want.append((None if pd.isna(branch) else branch, day, len(g),
                     sum(is_error(c) for c in g["trans_return_code"]), len(clerks),
                     g["trans_cust_time"].mean()))
    got = spark_rows(transactions.branch_daily_summary(spark, d),
                     ["branch", "trans_date", "n_trans", "n_errors", "n_clerks", "avg_cust_time"])
    assert as_multiset(got) == as_multiset(want)


def test_changelog_replays_to_final_counts(spark, case):
    d, parsed = case
    log = transactions.branch_error_changelog(spark, d).toPandas()
    errs = parsed[parsed["branch"].notna() & parsed["trans_return_code"].map(is_error)]
    final = errs.groupby("branch").size().to_dict()
    adds = log[log["is_add"]].sort_values("batch_hour").groupby("branch")["n_errors"].last()
    assert adds.to_dict() == final
    # every retraction carries the previous addition's count
    for branch, g in log.sort_values(["batch_hour", "is_add"]).groupby("branch"):
        last = 0
        for r in g.itertuples():
            if r.is_add:
                assert r.n_errors > last
                last = r.n_errors
            else:
                assert r.n_errors == last and last > 0


def test_error_rows_payload_keeps_nulls(spark, case):
    import json
    d, _ = case
    rows = transactions.monitor_error_rows(spark, d).limit(50).collect()
    assert rows
    for r in rows:
        payload = json.loads(r.payload)
        assert list(payload) == ["branch", "trans_date", "trans_code", "trans_return_code",
                                 "trans_err_msg"]
        assert payload["branch"] == r.branch
        assert payload["trans_date"] == r.trans_date.isoformat()


def test_merged_transactions_are_all_parsed_ones(spark, case):
    d, _ = case
    merged = upsert_trans_log(spark, d)
    assert merged.where("topic is null").count() > 0
    cols = [c for c in merged.columns if c != "topic"]
    assert as_multiset(spark_rows(merged, cols)) == as_multiset(spark_rows(transactions.parse_trans_lines(spark, d), cols))
