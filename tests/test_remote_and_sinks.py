import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from logloom.operators.remote import remote_lookup
from logloom.plans import feeds, trades
from logloom.sinks.alerts import alert_payloads, deliver, http_sender
from logloom.sinks.outbox import DeliveryError, deliver_once
from logloom.sinks.tables import write_partitioned
from tests.helpers import as_multiset, spark_rows


def test_remote_lookup_matches_join(spark, small_dir):
    import pandas as pd
    users = pd.read_parquet(f"{small_dir}/user_directory.parquet")
    table = {int(i): {"user_name": n} for i, n in zip(users["id"], users["user_name"])}

    def connect():
        # an in-process stand-in for the remote service
        return lambda keys: {k: table[k] for k in keys if k in table}

    ids = feeds.parse_id_lines(spark, small_dir)
    got = remote_lookup(ids, "id", connect, "seq long, id int, user_name string, found boolean",
                        ["user_name"], chunk=7)
    want = feeds.enrich_ids_left(spark, small_dir)
    cols = ["seq", "id", "found", "user_name"]
    assert as_multiset(spark_rows(got, cols)) == as_multiset(spark_rows(want, cols))


def test_remote_lookup_that_hangs_fails_in_time(spark):
    import time
    started = time.time()
    with pytest.raises(Exception, match="TimeoutError"):
        remote_lookup(spark.createDataFrame([(1,)], "id long"), "id", lambda: lambda keys: time.sleep(30),
                      "id long, name string, found boolean", ["name"], timeout=1).collect()
    assert time.time() - started < 20


def file_sender(folder):
    """Stands in for an endpoint: each batch becomes a file of JSON lines."""
    def send(batch):
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "w", encoding="utf-8") as f:
            f.writelines(json.dumps(a) + "\n" for a in batch)
    return send


def test_alerts_delivered_once_per_key(spark, small_dir, scratch):
    from logloom.plans.transactions import monitor_error_rows
    rows = monitor_error_rows(spark, small_dir).drop("payload")
    folder = os.path.join(scratch, "alerts")
    deliver(alert_payloads(rows, "error_rows", 0, ["partition", "offset"]), file_sender(folder),
            batch_size=50)
    sent = [json.loads(line) for name in os.listdir(folder)
            for line in open(os.path.join(folder, name), encoding="utf-8")]
    assert len(sent) == rows.count()
    assert {a["key"] for a in sent} == {r.key for r in alert_payloads(rows, "error_rows", 0, ["partition", "offset"]).collect()}
    assert all(a["rule"] == "error_rows" for a in sent)


def sent_keys(folder):
    return [json.loads(line)["key"] for name in sorted(os.listdir(folder))
            for line in open(os.path.join(folder, name), encoding="utf-8")]


def test_only_unacknowledged_alerts_are_sent_again(spark, scratch):
    """Made-up alerts; the endpoint refuses some batches until a file is gone."""
    alerts = spark.range(40).selectExpr("'r' AS rule", "cast(id AS string) AS key", "'{}' AS payload").repartition(4)
    accept, refusing = file_sender(f"{scratch}/sent"), f"{scratch}/refusing"
    open(refusing, "w").close()

    def sender(batch):
        if os.path.exists(refusing) and any(int(a["key"]) % 8 == 0 for a in batch):
            raise ConnectionError("refused")
        accept(batch)
    with pytest.raises(DeliveryError, match="refused"):
        deliver_once(alerts, sender, f"{scratch}/acknowledged", batch_size=2)
    first = sent_keys(f"{scratch}/sent")
    assert 0 < len(first) < 40
    os.remove(refusing)
    deliver_once(alerts, sender, f"{scratch}/acknowledged", batch_size=2)
    deliver_once(alerts, sender, f"{scratch}/acknowledged", batch_size=2)
    assert sorted(map(int, sent_keys(f"{scratch}/sent"))) == list(range(40))


def test_http_sender_posts_json_and_checks_the_answer(monkeypatch):
    requests = []

    class Answer:
        status = 204

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

    monkeypatch.setattr("urllib.request.urlopen", lambda request, timeout: requests.append((request, timeout)) or Answer())
    batch = [{"rule": "r", "key": "r:1", "payload": {"text": "é"}}]
    send = http_sender("http://alerts.example/in", timeout=3, headers={"X-Team": "ops"})
    send(batch)
    request, timeout = requests[0]
    assert (request.get_method(), request.full_url, timeout) == ("POST", "http://alerts.example/in", 3)
    assert json.loads(request.data) == batch and request.get_header("X-team") == "ops"
    Answer.status = 302
    with pytest.raises(RuntimeError, match="302"):
        send(batch)


def test_routes_written_per_folder(spark, small_dir, scratch):
    routed = trades.routed_trade_lines(spark, small_dir)
    write_partitioned(routed, f"{scratch}/routes", ["route"])
    back = spark.read.parquet(f"{scratch}/routes")
    assert back.count() == routed.count()
    assert back.where(F.col("route").isNotNull()).select("route").distinct().count() == 3


def test_post_load_writes_table_and_contents(spark, small_dir, scratch):
    from logloom.plans.posts import load_posts_into, posts_table
    table = load_posts_into(spark, small_dir, f"{scratch}/posts", f"{scratch}/contents")
    n = posts_table(spark, small_dir).count()
    assert table.count() == n
    lines = spark.read.text(f"{scratch}/contents")
    assert lines.count() == n
    first = lines.first()["value"].split("\t", 2)
    assert len(first) == 3 and first[1].isdigit()
