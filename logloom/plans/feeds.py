"""Jobs over socket feed lines: keyed streams, the window join, id lookups and the number feed.

Feed lines carry a ``seq`` (arrival order, unique) and ``received_at`` (arrival, i.e.
processing time). Processing-time windows are windows of ``received_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import int32_text, int64_text
from logloom.functions.time import floor_to_seconds
from logloom.operators.joins import lookup_join, window_join
from logloom.operators.keyed import number_per_key
from logloom.operators.windows import count_or_time_windows as cot_windows
from logloom.operators.windows import (
    count_windows, fold_values, ordered_values, sum_min_max,
)
from logloom.session import materialize, use_utc
from logloom.sources.tables import read_table, stream_lines

# Characters that are not letters, digits or underscore separate tokens of keyed lines.
TOKEN_SEPARATORS = r"[^a-z0-9_]+"
JOIN_WINDOW_MS = 5_000

MAX_MILLIS = (2 ** 63 - 1) // 1000  # timestamps count microseconds in 64 bits


def tokenize_keyed(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``key<sep>value<sep>epoch_millis`` lines to typed rows; malformed lines are dropped.

    Lines are lower-cased and split on runs of separators (a minus sign is one), so the
    key is the first token and value and time the next two, read as 64-bit integers. A time
    beyond what a timestamp can hold keeps its ts_ms and has no event_time. Columns
    named in ``keep`` stay as they are.
    """
    tokens = F.split(F.lower(F.col("line")), TOKEN_SEPARATORS, -1)
    staged = lines.select("seq", "source", *keep, tokens.alias("_tok"))
    key, value_t, ts_t = F.get("_tok", 0), F.get("_tok", 1), F.get("_tok", 2)
    parsed = staged.select("seq", "source", *keep, key.alias("key"),
                           int64_text(value_t).alias("value"), int64_text(ts_t).alias("ts_ms"))
    ok = (F.col("key") != "") & F.col("value").isNotNull() & F.col("ts_ms").isNotNull()
    return (parsed.where(F.coalesce(ok, F.lit(False)))
            .withColumn("event_time", F.when(F.col("ts_ms").between(-MAX_MILLIS, MAX_MILLIS),
                                             F.timestamp_millis("ts_ms"))))


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lines = stream_lines(spark, data_dir).where(F.col("source").isin("left", "right"))
    return tokenize_keyed(lines)


def tokenize_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left and right feed lines parsed into key, value, epoch-millisecond time."""
    return keyed_lines(spark, data_dir)


def join_keyed(rows: DataFrame, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    left = rows.where(F.col("source") == "left")
    right = rows.where(F.col("source") == "right")
    j = window_join(left, right, ["key"], "ts_ms", window_ms, ["seq", "value", "ts_ms"],
                    ["seq", "value", "ts_ms"])
    return j.select("key", "left_seq", "right_seq", "left_value", "right_value",
                    "left_ts_ms", "right_ts_ms", "window_start")


def join_streams_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every left-right pair with equal key in the same 5-second event-time window."""
    return join_keyed(keyed_lines(spark, data_dir))


def join_pairs_per_key_hourly(spark: SparkSession, data_dir: str,
                              window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Per key and hour of window start: joined pairs and the sum of value products.

    Computed without materialising the pairs: per key and window each side is reduced to
    a count and a sum; pairs = n_left * n_right and the product sum = sum_left * sum_right.
    """
    rows = keyed_lines(spark, data_dir)
    win = (F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(window_ms))).alias("_w")

    def side(name: str) -> DataFrame:
        return (rows.where(F.col("source") == name).groupBy("key", win)
                .agg(F.count(F.lit(1)).alias(f"n_{name}"),
                     F.sum(F.col("value").cast("decimal(38,0)")).alias(f"s_{name}")))

    j = side("left").join(side("right"), ["key", "_w"])
    hour = floor_to_seconds(F.timestamp_millis(F.col("_w")), 3600)
    return (j.groupBy("key", hour.alias("hour"))
            .agg(F.sum(F.col("n_left") * F.col("n_right")).alias("n_pairs"),
                 F.sum(F.col("s_left") * F.col("s_right")).alias("_sum"))
            .select("key", "hour", F.col("n_pairs").cast("bigint").alias("n_pairs"),
                    F.col("_sum").cast("bigint").alias("value_product_sum")))


def parse_ids(lines: DataFrame) -> DataFrame:
    """Id lines read strictly as 32-bit integers; everything else is rejected."""
    return (lines.select("seq", int32_text(F.col("line")).alias("id"))
            .where(F.col("id").isNotNull()))


def id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_lines(spark, data_dir).where(F.col("source") == "ids")


def parse_id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id feed as 32-bit integers, one per accepted line."""
    return parse_ids(id_lines(spark, data_dir))


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension, read fresh: id and user name."""
    return read_table(spark, data_dir, "user_directory").select("id", "user_name")


def enrich_ids_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids from the feed with their user name; ids without a user are dropped."""
    ids = parse_id_lines(spark, data_dir)
    j = lookup_join(ids, user_dimension(spark, data_dir), F.col("id").cast("bigint"), "id")
    return j.select("seq", "id", "user_name")


def enrich_ids_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted id, its user name when the user exists, and a found flag."""
    ids = parse_id_lines(spark, data_dir)
    j = lookup_join(ids, user_dimension(spark, data_dir), F.col("id").cast("bigint"), "id",
                    how="left", found_col="found")
    return j.select("seq", "id", "found", "user_name")


def lookup_miss_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: id lines, rejected lines, ids found and ids missing."""
    lines = id_lines(spark, data_dir).select(
        "seq", "received_at", int32_text(F.col("line")).alias("id"))
    j = lookup_join(lines, user_dimension(spark, data_dir).select("id"),
                    F.col("id").cast("bigint"), "id", how="left", found_col="found")
    accepted = F.col("id").isNotNull()
    return (j.groupBy(floor_to_seconds(F.col("received_at"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(~accepted, 1)).alias("n_rejected"),
                 F.count(F.when(accepted & F.col("found"), 1)).alias("n_found"),
                 F.count(F.when(accepted & ~F.col("found"), 1)).alias("n_missing")))


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Number lines: an optional sign and digits fitting 32 bits, as 64-bit ``v``."""
    return (lines.select("seq", "received_at", int32_text(F.col("line")).cast("bigint").alias("v"))
            .where(F.col("v").isNotNull()))


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_numbers(stream_lines(spark, data_dir).where(F.col("source") == "nums"))


def _ten_second(df: DataFrame) -> Column:
    return F.window("received_at", "10 seconds")


def numbers_sum_min_max_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, minimum and maximum of the number feed per 10-second arrival window."""
    n = number_rows(spark, data_dir)
    return sum_min_max(n, [_ten_second(n).alias("w")], "v").select(
        F.col("w.start").alias("window_start"), "n", "total", "min_v", "max_v")


def _ordered_values(n: DataFrame) -> DataFrame:
    return ordered_values(n, [_ten_second(n).alias("w")], "seq", "v")


def collect_numbers_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second arrival window, the list of values in arrival order."""
    w = _ordered_values(number_rows(spark, data_dir))
    return w.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "values")


def halve_sum(acc: Column, x: Column) -> Column:
    """(acc + x) / 2 truncated toward zero, in 64-bit integers."""
    s = acc + x
    return F.when(s >= 0, F.floor(s / 2)).otherwise(-F.floor(-s / 2)).cast("bigint")


def fold_numbers_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second arrival window, the order-dependent fold ``r = (r + next) / 2``
    (truncating toward zero), starting from the first value."""
    w = _ordered_values(number_rows(spark, data_dir))
    return w.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.size("values").cast("bigint").alias("n"),
                    fold_values(F.col("values"), halve_sum).cast("bigint").alias("folded"))


def count_windows_numbers(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Windows of ``size`` consecutive accepted numbers in arrival order, with bounds and sum."""
    n = count_windows(number_rows(spark, data_dir), [], "seq", size)
    return (n.groupBy("window_no")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("n"), F.sum("v").alias("total")))


def count_or_time_windows(spark: SparkSession, data_dir: str, seconds: float = 5.0,
                          max_rows: int = 11) -> DataFrame:
    """Windows that close after ``seconds`` or right after their ``max_rows``-th row."""
    return cot_windows(number_rows(spark, data_dir), "seq", "received_at", "v",
                       seconds, max_rows)


def count_or_time_windows_by_source(spark: SparkSession, data_dir: str, seconds: float = 5.0,
                                    max_rows: int = 11) -> DataFrame:
    """Windows of each feed's accepted numbers, apart from other feeds: one closes after
    ``seconds`` or right after its ``max_rows``-th row, in order of arrival."""
    use_utc(spark)
    accepted = read_table(spark, data_dir, "burst_lines").select(
        "source", "seq", "received_at", int32_text(F.col("line")).cast("bigint").alias("v")).where("v IS NOT NULL")
    rows = materialize(number_per_key(accepted, ["source"], "received_at", ["seq"], out="no"))
    windows = cot_windows(rows, "no", "received_at", "v", seconds, max_rows, keys=["source"])
    seq = rows.select("source", "no", "seq")
    return (windows.withColumnRenamed("first_seq", "no")
            .join(seq.withColumnRenamed("seq", "first_seq"), ["source", "no"])
            .withColumn("no", F.col("no") + F.col("n") - 1)
            .join(seq.withColumnRenamed("seq", "last_seq"), ["source", "no"])
            .select("source", "first_seq", "last_seq", "opened_at", "n", "total"))
