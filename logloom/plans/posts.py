"""Jobs over the tab-separated post export: loading, daily volume, top posters, replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import strip_trailing_cr
from logloom.operators.keyed import number_by_order
from logloom.operators.ranking import top_n
from logloom.session import new_work_dir, use_utc
from logloom.sinks.kafka import publish
from logloom.sources.tables import read_table

POST_FIELDS = ["uid", "mid", "time", "forward_count", "comment_count", "like_count", "content"]
COUNT_FIELDS = ["forward_count", "comment_count", "like_count"]
REPLAY_TOPIC = "posts_replay"


def parse_posts(lines: DataFrame) -> DataFrame:
    """Post lines split on tabs into at most seven untrimmed parts; shorter lines dropped.

    A leading byte-order mark and one trailing carriage return are removed first. Counts
    are whole non-negative numbers, null when not digits only.
    """
    text = strip_trailing_cr(F.regexp_replace("value", "^\uFEFF", ""))
    staged = lines.select("file_name", "line_no", F.split(text, "\t", 7).alias("_p"))
    cols = []
    for i, name in enumerate(POST_FIELDS):
        part = F.get("_p", i)
        if name in COUNT_FIELDS:
            part = F.when(part.rlike(r"^[0-9]+\z"), part.try_cast("bigint"))
        cols.append(part.alias(name))
    return staged.where(F.size("_p") >= 7).select("file_name", "line_no", *cols)


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "post_lines")


def posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post export as a typed post table (not written)."""
    return parse_posts(post_lines(spark, data_dir))


def load_posts_into(spark: SparkSession, data_dir: str, table_path: str,
                    contents_path: str) -> DataFrame:
    """Write the post table and, as a side output, every loaded post's content."""
    posts_table(spark, data_dir).write.mode("errorifexists").parquet(table_path)
    loaded = spark.read.parquet(table_path)
    write_post_contents(loaded, contents_path)
    return loaded


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the post export into a typed post table plus a side text output of contents,
    and return the table as written; short lines are rejected."""
    work = new_work_dir(spark, "load_posts")
    return load_posts_into(spark, data_dir, f"{work}/posts", f"{work}/contents")


def write_post_contents(posts: DataFrame, path: str) -> None:
    """Side output: every loaded post's content, one per line, with its file and line."""
    (posts.select(F.concat_ws("\t", "file_name", F.col("line_no").cast("string"), "content")
                  .alias("value"))
     .write.mode("errorifexists").text(path))


def post_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, distinct users and summed engagement counts per day of posting time."""
    p = posts_table(spark, data_dir)
    day = F.to_date(F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd HH:mm:ss")))
    return (p.select(day.alias("day"), "uid", *COUNT_FIELDS).where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("uid").alias("n_users"),
                 F.sum("forward_count").alias("forwards"), F.sum("comment_count").alias("comments"),
                 F.sum("like_count").alias("likes")))


def top_posters(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` users with most loaded posts (ties by smaller uid) and their total likes."""
    per_user = (posts_table(spark, data_dir).groupBy("uid")
                .agg(F.count(F.lit(1)).alias("n_posts"),
                     F.sum("like_count").alias("total_likes")))
    return top_n(per_user, n, [F.col("n_posts").desc(), F.col("uid").asc()], rank_col="rank") \
        .select("rank", "uid", "n_posts", "total_likes")


def replay_messages(lines: DataFrame, topic: str = REPLAY_TOPIC) -> DataFrame:
    """One broker message per export line, empty lines included, numbered per file."""
    numbered = number_by_order(lines, ["file_name"], "line_no", out="msg_no")
    return numbered.select("file_name", "msg_no", F.lit(topic).alias("topic"),
                           F.col("value").cast("binary").alias("value"))


def replay_lines_to_topic(spark: SparkSession, data_dir: str,
                          send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Publish the post export to the ``posts_replay`` topic and return the messages sent.

    ``send`` publishes a table of messages; :func:`broker_sender` makes one for a broker. The
    messages are stored first, so what is sent is what is returned, also after a retry.
    """
    path = f"{new_work_dir(spark, 'replay_lines_to_topic')}/messages"
    replay_messages(post_lines(spark, data_dir)).write.mode("errorifexists").parquet(path)
    messages = spark.read.parquet(path)
    if send is not None:
        send(messages)
    return messages


def broker_sender(bootstrap_servers: str) -> Callable[[DataFrame], None]:
    return lambda messages: publish(messages, bootstrap_servers)
