"""The raw tables of the log analytics system, read from Parquet.

Each table lives at ``<data_dir>/<name>.parquet``. Reads are lazy, so filters and
column selections made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "log_messages", "parse_rules", "user_directory", "stream_lines",
    "metric_points", "post_lines", "product_orders", "burst_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table."""
    return spark.read.parquet(table_path(data_dir, name))


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker messages as consumed: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, data_dir, "log_messages")


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socket feed lines: seq, source, line, received_at."""
    return read_table(spark, data_dir, "stream_lines")

