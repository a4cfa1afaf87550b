"""Database tables: read in parallel ranges of a numeric key, and appended to exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest key, asked of the database itself (one row comes back)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_range_scan(spark: SparkSession, url: str, table: str, column: str,
                    num_partitions: int, properties: dict | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table with ``num_partitions`` concurrent range queries on ``column``.

    Spark splits ``[lo, hi]`` into strides; the first and last ranges are open-ended, so
    every row is read exactly once whatever the number of ranges.
    """
    lo, hi = key_bounds(spark, url, table, column, properties)
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=props)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1_000) -> None:
    """Insert rows into a database table in batches of ``batch_size`` statements."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


def commit_statements(table: str, columns: Sequence[str], batch_id: int) -> list[str]:
    """SQL that moves a staged micro-batch into ``table``, to be run in one transaction.

    A task that ran twice has staged its rows twice; they are equal in every column, message
    identity included, so ``DISTINCT`` leaves one of each.
    """
    names = ", ".join(columns)
    return [f"INSERT INTO {table}_batches (batch_id) VALUES ({batch_id})",
            f"INSERT INTO {table} ({names}) SELECT {names} FROM "
            f"(SELECT DISTINCT * FROM {table}_staging WHERE batch_id = {batch_id}) staged",
            f"DELETE FROM {table}_staging WHERE batch_id = {batch_id}"]


def run_transaction(spark: SparkSession, url: str, statements: Sequence[str],
                    properties: dict | None = None) -> None:
    """Run SQL statements on the database, all or none."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    con = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        con.setAutoCommit(False)
        for sql in statements:
            con.createStatement().executeUpdate(sql)
        con.commit()
    finally:
        con.close()


def jdbc_batch_sink(url: str, table: str, columns: Sequence[str], properties: dict | None = None,
                    batch_size: int = 1_000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that inserts every micro-batch into ``table`` exactly once.

    The database also holds ``<table>_batches (batch_id BIGINT PRIMARY KEY)``, the batches
    committed so far, and ``<table>_staging``, with the columns of the stream and ``batch_id``.
    """
    def write(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        done = f"(SELECT batch_id FROM {table}_batches WHERE batch_id = {batch_id}) done"
        if spark.read.jdbc(url, done, properties=properties or {}).first() is None:
            staged = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            jdbc_append(staged, url, f"{table}_staging", properties, batch_size)
            run_transaction(spark, url, commit_statements(table, columns, batch_id), properties)
    return write
