"""The typed transaction stream loaded into a database table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.parsing import TRANS_RULE, ParseRule
from logloom.operators.records import coerce_sql_types, project_columns
from logloom.sources.envelope import IDENTITY
from logloom.streaming.continuous import DRAIN, Trigger, parsed_transactions

# Columns of the transaction table in order, with their java.sql.Types codes.
TRANS_COLUMNS = {
    "trans_date": 91, "trans_code": 12, "trans_channel_id": 12, "trans_start_datetime": 93,
    "trans_end_datetime": 93, "trans_cust_time": 8, "trans_org_id": 12, "trans_clerk": 12,
    "trans_return_code": 12, "trans_err_msg": 12, "trans_tuexdo_name": 12,
}


def load_into_database(messages: DataFrame, insert: Callable[[DataFrame, int], None], checkpoint: str,
                       columns: dict[str, int] | None = None, rule: ParseRule = TRANS_RULE,
                       trigger: Trigger = DRAIN) -> StreamingQuery:
    """Insert every accepted transaction of the landed ``messages`` with the configured columns.

    ``insert`` writes one micro-batch and must skip one that it has committed before, as
    ``sources.jdbc.jdbc_batch_sink`` and ``sinks.tables.batch_log_sink`` do. Rows carry their
    message identity in front of the columns, which tells repeated writes from equal transactions.
    """
    columns = TRANS_COLUMNS if columns is None else columns
    accepted = parsed_transactions(messages, rule).where("_accepted")
    if not columns:
        raise ValueError("no columns configured")
    identity = {f"message_{c}": F.col(c) for c in IDENTITY}
    typed = coerce_sql_types(project_columns(accepted.withColumns(identity), [*identity, *columns]), columns)
    return trigger.apply(typed.writeStream.option("checkpointLocation", checkpoint)
                         .foreachBatch(insert)).start()
