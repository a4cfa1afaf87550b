"""Removal of lines that many documents share, such as menus and licence notes."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.store import row_keys, with_columns
from logloom.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The same result in plain SQL over a view ``documents``.
REPEATED_LINES_SQL = Path(__file__).with_name("repeated_lines.sql")


def _ascii_lower(text: Column) -> Column:
    """A-Z in lower case; ``lower`` does the same, faster, where all characters are ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, LOWER))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus n_lines and n_dropped.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z. A line of at least ``min_chars`` characters that at least ``min_docs`` documents
    hold stays only in the one with the largest doc_id. n_lines counts a document's lines
    before removal.

    Null text is one empty line. Rows that share a doc_id count as one document; a null
    doc_id counts as none, so such a row loses repeated lines but never makes a line
    repeated. Columns of ``docs`` named like a new one are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(*row_keys(F.col("doc_id"), F.col("text")), "doc_id",
                       F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    key = F.btrim("line", F.lit(WHITE_SPACE))
    lines = rows.where(F.length(key) >= min_chars).select(
        "_k1", "_k2", "doc_id", "pos",
        F.xxhash64(_ascii_lower(key)).alias("h1"),
        F.xxhash64(F.lit("line"), _ascii_lower(key)).alias("h2"))
    repeated = (lines.select("h1", "h2", "doc_id").distinct()
                .groupBy("h1", "h2").agg(F.count("doc_id").alias("n"), F.max("doc_id").alias("last"))
                .where(F.col("n") >= min_docs).drop("n"))
    dropped = (lines.join(repeated, ["h1", "h2"])
               .where(F.coalesce(F.col("doc_id") != F.col("last"), F.lit(True)))
               .groupBy("_k1", "_k2").agg(F.collect_set("pos").alias("_dropped")))
    whole = docs.select(F.struct("*").alias("_row"), *row_keys(F.col("doc_id"), F.col("text")))
    joined = whole.join(dropped.hint("shuffle_hash"), ["_k1", "_k2"], "left")
    line_list = F.split(F.coalesce(F.col("_row.text"), F.lit("")), "\n")
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped"),
        lambda i: F.col("_lines")[i])
    return joined.withColumn("_lines", line_list).select(*with_columns(docs, "_row", {
        "text": F.when(F.col("_dropped").isNull(), F.coalesce(F.col("_row.text"), F.lit("")))
                 .otherwise(F.array_join(kept, "\n")),
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long"),
    }))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before removal, lines removed, and the SHA-256 of what stays."""
    out = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
