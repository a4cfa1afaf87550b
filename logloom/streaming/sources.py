"""Streaming sources: broker topics, replayed table files and socket feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from logloom.sources.tables import table_path

# The columns a broker source delivers for every message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def file_stream(spark: SparkSession, pattern: str, schema: T.StructType, base_path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files matching ``pattern`` (below ``base_path``) read as a stream, oldest
    first, each file exactly once across restarts of a checkpointed query."""
    reader = spark.readStream.schema(schema).option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One raw table replayed as a stream."""
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    pattern = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return file_stream(spark, pattern, schema, data_dir, max_files_per_trigger)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest", options: dict | None = None,
                 value_decoder: Callable[[Column], Column] | None = None) -> DataFrame:
    """Broker topics from their earliest offsets, with the message envelope columns.

    ``value_decoder`` turns the value bytes into a typed column (for example
    ``lambda v: F.from_json(v.cast("string"), schema)``), added as ``decoded``.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    stream = reader.load().select(*[f.name for f in MESSAGE_SCHEMA.fields])
    if value_decoder is not None:
        stream = stream.withColumn("decoded", value_decoder(stream["value"]))
    return stream


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket, for development only: a socket cannot replay after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
