"""Monitoring rules: SQL over the registered transaction table, delivered as alerts.

The same rules run over a stored table (batch) and over the live stream; a rule's output
mode says whether its rows are final when emitted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logloom.plans.common import SUCCESS_CODE

LOG_TABLE = "trans_log"


@dataclass(frozen=True)
class MonitorRule:
    """One monitoring rule: SQL over the registered log table, delivered as alerts.

    ``mode`` is ``append`` for rows that are final when emitted (filters, windows closed
    by the watermark), ``update`` for running aggregates, or None to try ``append`` first
    and fall back to ``update`` when the rule's rows can still change. ``keys`` name the
    columns that identify an alert for receivers that drop repeats. ``per_row`` says that the
    rule judges every row by itself; such rules share one query on the stream. ``schema``
    declares the columns and types of the result (DDL), checked before anything is sent.
    """

    name: str
    sql: str
    mode: str | None = "append"
    keys: tuple[str, ...] = ()
    per_row: bool = False
    schema: str | None = None


ERROR_ROWS_RULE = MonitorRule(
    name="error_rows",
    sql=f"""SELECT topic, `partition`, `offset`, branch, trans_date, trans_code, trans_return_code,
                   trans_err_msg
            FROM trans_log
            WHERE trans_return_code IS NOT NULL AND trans_return_code <> ''
              AND trans_return_code <> '{SUCCESS_CODE}'""",
    keys=("topic", "partition", "offset"), per_row=True)

BRANCH_ERROR_RATE_RULE = MonitorRule(
    name="branch_error_rate",
    sql=f"""SELECT branch, window.start AS window_start, window.end AS window_end,
                   count(*) AS n_trans,
                   count_if(trans_return_code IS NOT NULL AND trans_return_code <> ''
                            AND trans_return_code <> '{SUCCESS_CODE}') AS n_errors,
                   count_if(trans_return_code IS NOT NULL AND trans_return_code <> ''
                            AND trans_return_code <> '{SUCCESS_CODE}') / count(*) AS error_rate
            FROM trans_log
            WHERE branch IS NOT NULL
            GROUP BY branch, window(trans_start_datetime, '10 minutes')
            HAVING n_errors >= 2""",
    keys=("branch", "window_start"))

def register_log_table(t: DataFrame, name: str = LOG_TABLE) -> None:
    """Expose parsed transactions to SQL rules under ``name``."""
    t.createOrReplaceTempView(name)


def run_rule(spark: SparkSession, rule: MonitorRule) -> DataFrame:
    """The rows a rule raises over the registered table."""
    return checked(spark.sql(rule.sql), rule.name, rule.schema)


def checked(rows: DataFrame, rule: str, schema: str | None) -> DataFrame:
    """``rows`` if they have the columns and types that the rule declares, else an error."""
    if schema is not None:
        want = [(f.name, f.dataType) for f in StructType.fromDDL(schema)]
        got = [(f.name, f.dataType) for f in rows.schema]
        if got != want:
            raise ValueError(f"rule {rule!r} declares {want} but gives {got}")
    return rows
