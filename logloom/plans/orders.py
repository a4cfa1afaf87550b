"""Ranking jobs over product order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import java_trim
from logloom.operators.ranking import top_n, top_n_per_group
from logloom.session import use_utc
from logloom.sources.tables import read_table


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the product code trimmed and lower-cased."""
    use_utc(spark)
    o = read_table(spark, data_dir, "product_orders")
    return o.withColumn("pro_id", F.lower(java_trim(F.col("pro_id"))))


def top_products_by_amount(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the greatest total amount (returns subtract), ties by code."""
    o = order_lines(spark, data_dir).where(F.col("pro_id").isNotNull() & F.col("amount").isNotNull())
    per_product = o.groupBy("pro_id").agg(F.sum("amount").cast("bigint").alias("total_amount"),
                                          F.count(F.lit(1)).alias("n_lines"))
    return top_n(per_product, n, [F.col("total_amount").desc(), F.col("pro_id").asc()],
                 rank_col="rank").select("rank", "pro_id", "total_amount", "n_lines")


def top_lines_per_order(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per order, its ``n`` largest lines by amount, ties by product code (nulls last)."""
    o = order_lines(spark, data_dir).where(F.col("amount").isNotNull())
    ranked = top_n_per_group(o, n, ["id"], [F.col("amount").desc(), F.col("pro_id").asc_nulls_last()])
    return ranked.select("id", "rank", "pro_id", "amount")
