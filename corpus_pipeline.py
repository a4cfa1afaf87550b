"""Preparation of a document table for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the columns
of ``documents``; the last one returns them encoded. ``run`` writes every stage's result
below the shared checkpoint folder and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.benchmark_overlap import benchmark_overlap
from logloom.llm.language import keep_known_languages
from logloom.llm.merge_dropout import encode_documents
from logloom.llm.near_documents import drop_near_copies
from logloom.llm.repeated_lines import drop_repeated_lines
from logloom.llm.store import written
from logloom.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled ones teach."""
    return keep_known_languages(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that three or more documents share; all documents stay."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Rows are told apart by a hash of id and text, so null and repeated ids do no harm; null
    texts stay.
    """
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = benchmark_overlap(named.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    hit = found.where("contaminated").select(F.col("doc_id").alias("_row")).distinct()
    return named.join(hit, "_row", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with seeded merge dropout."""
    return encode_documents(docs).select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids")


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
