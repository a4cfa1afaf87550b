"""KPI series of branches, made from their transaction logs, and their anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.time import floor_to_seconds
from logloom.operators.keyed import number_per_key
from logloom.plans.common import is_error, trans_table
from logloom.plans.kpi import KEY, forecast_flags
from logloom.session import materialize

WINDOW_SECONDS = 600
LONGEST_SILENCE = 86_400  # seconds


def branch_series(transactions: DataFrame) -> DataFrame:
    """(branch, kpi, window_start, value): load, failures and mean customer time per 10 minutes.

    A branch that falls silent for at most a day has zero load and failures meanwhile;
    longer gaps, such as a closed branch, stay empty.
    """
    start = floor_to_seconds(F.col("trans_start_datetime"), WINDOW_SECONDS)
    busy = (transactions.where(F.col("branch").isNotNull()).groupBy("branch", start.alias("window_start"))
            .agg(F.count("*").cast("double").alias("n_trans"),
                 F.count_if(is_error(F.col("trans_return_code"))).cast("double").alias("n_errors"),
                 F.avg("trans_cust_time").alias("cust_time")))
    # one row for each window of a branch, however many transactions it has
    following = F.lead("window_start").over(Window.partitionBy("branch").orderBy("window_start"))
    step = F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    gap = F.unix_seconds("_next") - F.unix_seconds("window_start")
    silent = (busy.select("branch", "window_start", following.alias("_next"))
              .where((gap > WINDOW_SECONDS) & (gap <= LONGEST_SILENCE))
              .select("branch", F.explode(F.sequence(F.col("window_start") + step, F.col("_next") - step, step))
                      .alias("window_start"), F.lit(0.0).alias("n_trans"), F.lit(0.0).alias("n_errors"),
                      F.lit(None).cast("double").alias("cust_time")))
    points = busy.unionByName(silent)
    kpis = F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).alias("value")) for k in ("n_trans", "n_errors", "cust_time")])
    return points.select("branch", "window_start", F.explode(kpis).alias("_k")) \
        .select("branch", "_k.kpi", "window_start", "_k.value").where("value IS NOT NULL")


def branch_kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of the branches' series with its forecast, flagged where it is unusual."""
    series = branch_series(materialize(trans_table(spark, data_dir)
                                       .select("branch", "trans_start_datetime", "trans_return_code", "trans_cust_time")))
    keyed = series.withColumn(KEY, F.concat_ws(":", "kpi", "branch")).withColumnRenamed("window_start", "time")
    flags = forecast_flags(materialize(number_per_key(keyed, [KEY], "time")))
    return flags.select("branch", "kpi", F.col("time").alias("window_start"), "value", "forecast", "flagged")
