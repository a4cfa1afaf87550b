"""Benchmark passages inside documents, found by a prefix-filtered join on shingles.

Benchmark items are cut into windows of consecutive words. Containment of a window means
that all its shingles occur, so its rarest shingle, counted over all documents, is the
one prefix token that has to be joined. A match fixes where the window would lie; the
window's length must fit there, and all of its words are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from logloom.llm.store import row_keys, written
from logloom.llm.words import ALPHANUMERIC, hashed_words, shingles
from logloom.sources.tables import read_table

SHINGLE = 3
FILTER_BITS = 1 << 23  # of the shingle filter sent to every task: 1 MB, however many items


@F.arrow_udf(ArrayType(LongType()))
def _word_hashes(texts: pa.Array) -> pa.Array:
    words, borders = hashed_words(texts, ALPHANUMERIC)
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(words.view(np.int64)))


@F.arrow_udf(LongType())
def _word_count(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(hashed_words(texts, ALPHANUMERIC)[1]))


@F.arrow_udf(ArrayType(LongType()))
def _window_shingles(windows: pa.Array) -> pa.Array:
    """Shingle hashes of each window by position; a shorter window is one shingle."""
    runs = [shingles(w, SHINGLE).view(np.int64)
            for w in (np.array(x, np.int64).view(np.uint64) for x in windows.to_pylist())]
    return pa.array(runs, pa.list_(pa.int64()))


def _filter_of(parts: DataFrame) -> np.ndarray:
    """A bitmap that holds every shingle of the table. Its size is fixed; the more shingles
    there are, the more others pass, which the later join drops."""
    def bitmap(batches):
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for b in batches:
            at = b.column(0).to_numpy().view(np.uint64) % np.uint64(FILTER_BITS)
            np.bitwise_or.at(bits, (at >> np.uint64(3)).astype(np.int64),
                             (np.uint64(1) << (at & np.uint64(7))).astype(np.uint8))
        full = np.flatnonzero(bits)
        yield pa.record_batch([pa.array(full), pa.array(bits[full].astype(np.int64))], ["at", "byte"])
    full = parts.select("s").mapInArrow(bitmap, "at long, byte long") \
        .groupBy("at").agg(F.bit_or("byte").alias("byte")).toPandas()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[full["at"].to_numpy(np.int64)] = full["byte"].to_numpy(np.uint8)
    return bits


def _occurrences(docs: DataFrame, parts: DataFrame, context: int) -> DataFrame:
    """Places where shingles of the table may occur: hash s, word position p, the document's
    word count and, if ``context`` is over 0, the words up to that far around the place."""
    sizes = [r[0] for r in parts.select(F.least(F.size("w"), F.lit(SHINGLE))).distinct().collect()]
    packed = docs.sparkSession.sparkContext.broadcast(_filter_of(parts))

    def find(batches):
        passes = np.unpackbits(packed.value, bitorder="little").view(bool)
        for b in batches:
            words, borders = hashed_words(b.column(2), ALPHANUMERIC)
            text_end = np.repeat(borders[1:], np.diff(borders))
            for n in sizes:
                runs = shingles(words, n)
                at = np.flatnonzero(passes[runs % np.uint64(FILTER_BITS)])
                at = at[at + n <= text_end[at]]
                for part in np.array_split(at, len(at) // 20_000 + 1):
                    doc = np.searchsorted(borders, part, "right") - 1
                    near = part[:, None] + np.arange(1 - context, context)[None, :] if context else \
                        np.zeros((len(part), 0), np.int64)
                    near = words[np.clip(near, 0, max(0, len(words) - 1))].view(np.int64)
                    yield pa.record_batch([
                        b.column(0).take(pa.array(doc)), b.column(1).take(pa.array(doc)),
                        pa.array(runs[part].view(np.int64)), pa.array(part - borders[doc]),
                        pa.array(borders[doc + 1] - borders[doc]),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(part) + 1) * near.shape[1], pa.int32()),
                            pa.array(near.ravel()))],
                        ["_k1", "_k2", "s", "p", "n_words", "near"])
    return docs.select("_k1", "_k2", "text").mapInArrow(
        find, "_k1 long, _k2 long, s long, p long, n_words long, near array<long>")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, w): the distinct runs of ``window`` words of each item, or all its words if
    it has fewer. Items without words have none."""
    words = items.select("item_id", _word_hashes("text").alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - window, F.lit(0)))
    return words.select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("all", i + 1, window))).alias("w")).distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, items (sorted item ids), contaminated.

    Words are runs of ASCII letters, digits and characters beyond ASCII, compared without
    regard to the case of A-Z. A word is hit when it lies inside an occurrence of a window
    of an item. Null and empty texts have no words; items without words or without item_id
    are never found. Repeated rows give equal results; repeated items count once.
    """
    docs = docs.select("doc_id", "text", *row_keys(F.col("doc_id"), F.col("text")))
    owners = item_windows(items.where(F.col("item_id").isNotNull()), window) \
        .withColumn("wid", F.xxhash64("w"))
    windows = written(owners.select("wid", "w").distinct(), "benchmark_overlap")
    parts = written(windows.select("wid", "w", F.posexplode(_window_shingles("w")).alias("j", "s")),
                       "benchmark_overlap")
    counts = _occurrences(docs, parts, 0).groupBy("s").count()
    prefixes = written(parts.join(counts, "s").groupBy("wid", "w").agg(
        F.min(F.struct("count", "j", "s")).alias("m"), F.count("*").alias("found"))
        .where(F.col("found") == F.greatest(F.size("w") - SHINGLE + 1, F.lit(1)))
        .select("wid", "w", "m.j", "m.s"), "benchmark_overlap")

    size = F.size("w")
    fits = (F.col("p") >= F.col("j")) & (F.col("p") - F.col("j") + size <= F.col("n_words"))
    hits = written(
        _occurrences(docs, prefixes, window).join(prefixes, "s").where(fits)
        .where(F.slice("near", F.lit(window) - F.col("j"), size) == F.col("w"))
        .select("_k1", "_k2", (F.col("p") - F.col("j")).alias("start"), size.alias("size"), "wid")
        .distinct(), "benchmark_overlap")

    # Words hit: windows by start, each counted from where the earlier ones end.
    spans = hits.groupBy("_k1", "_k2", "start").agg(F.max("size").alias("size")) \
        .groupBy("_k1", "_k2").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["start"] + x["size"] - F.greatest(a["end"], x["start"]))).alias("n"),
            F.greatest(a["end"], x["start"] + x["size"]).alias("end")), lambda a: a["n"])
    found = hits.select("_k1", "_k2", "wid").distinct().join(owners.select("wid", "item_id"), "wid") \
        .groupBy("_k1", "_k2").agg(F.collect_set("item_id").alias("items"))
    per_doc = spans.select("_k1", "_k2", covered.alias("n_hit")).join(found, ["_k1", "_k2"])
    counted = docs.select("doc_id", "_k1", "_k2", _word_count("text").alias("n_words"))
    return counted.join(per_doc, ["_k1", "_k2"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def benchmark_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in ten-word windows of benchmark items, and which."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), "contaminated")
