"""Plan checks: parsing stays in native expressions, filters and columns reach the scan,
and ordered per-device work is partitioned by device and time bucket."""

from logloom.plans import trades, transactions
from logloom.sources.tables import log_messages


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_runs_without_python(spark, small_dir):
    for df in (transactions.parse_trans_lines(spark, small_dir),
               trades.parse_trade_lines(spark, small_dir)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_topic_filter_and_columns_reach_the_scan(spark, small_dir):
    df = transactions.branch_daily_summary(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    formatted = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    full = df._jdf.queryExecution().explainString(formatted)
    assert "PushedFilters: [Or(EqualTo(topic,trans_log),IsNull(topic))]" in full
    # the scan reads only what the job needs: no envelope timestamp type column
    scan_schema = [line for line in full.splitlines() if line.startswith("ReadSchema")][0]
    assert "timestampType" not in scan_schema
    assert text


def test_trade_matching_partitions_by_device_and_bucket(spark, small_dir):
    from logloom.plans.common import trade_table
    matches = trades.trade_matches(trade_table(spark, small_dir))
    full = matches._jdf.queryExecution().toString()
    assert "_bucket" in full
    assert "hashpartitioning(device" in full.replace(" ", "") or "hashpartitioning(device#" in full
    assert log_messages(spark, small_dir).count() > 0
