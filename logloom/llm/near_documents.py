"""Near-duplicate documents by MinHash bands, screened with odd sketches.

Bands of MinHash samples of a document's shingle set propose pairs. A larger set of
samples, one for each part of the hash range, is folded into an odd sketch, a bitmap of
parities: the number of bits in which two sketches differ tells how many samples differ.
Pairs that pass this cheap and precise screen are confirmed on their full shingle sets.

Documents with the same set form one class, so copies are never paired with each other.
Within a bucket of equal bands, members are first held against the bucket's smallest id.
Where a bucket still holds several components after that, sketches are compared across
components, and only pairs that pass are made, so no link between different texts is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.llm.store import written
from logloom.llm.words import SPACED, hashed_words, mix, shingles
from logloom.sources.tables import read_table

BANDS, ROWS = 24, 5  # two sets of similarity 0.8 share no band once in 14,000 pairs
SAMPLES = BANDS * ROWS
PARTS = 4096  # of the hash range, each with a sample of its own in the sketch
SKETCH_BITS = 2048
SKETCH_WORDS = SKETCH_BITS // 64

FEATURES = pa.struct([
    ("n", pa.int64()), ("f1", pa.int64()), ("f2", pa.int64()),
    ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])


def _samples(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the SAMPLES hash functions."""
    least = np.full(len(salts), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        block = (hashes[at:at + 4096, None] ^ salts) * (salts | np.uint64(1))
        np.minimum(least, block.min(axis=0), out=least)
    return least


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """Parities of the smallest hash in each part of the hash range, given sorted hashes."""
    part = hashes >> np.uint64(64 - PARTS.bit_length() + 1)
    least = hashes[np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))]
    counts = np.bincount((mix(least) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _may_be_near(percent: int) -> Column:
    """Whether sets of na and nb shingles with sketches sa and sb can be similar enough.

    At the least similarity, the expected number of differing samples follows from the set
    sizes. A pair passes up to 4.5 standard deviations beyond that.
    """
    p, na, nb = percent / 100, F.col("na"), F.col("nb")

    def samples(n: Column) -> Column:
        return PARTS * (1 - F.exp(-n / PARTS))
    union = (na + nb) / (1 + p)
    shared = samples(union)
    load = 2 * (samples(na) + samples(nb) - 2 * p * shared) / SKETCH_BITS
    odd = SKETCH_BITS / 2 * (1 - F.exp(-load))
    variance = 4 * p * (1 - p) * shared * (1 - shared / union) * F.exp(-2 * load) \
        + SKETCH_BITS / 4 * (1 - (1 + 2 * load) * F.exp(-2 * load))
    most = odd + 4.5 * F.sqrt(variance) + 1
    differing = sum((F.bit_count(F.col("sa")[i].bitwiseXOR(F.col("sb")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & (differing <= most)


def _set_features(size: int):
    """UDF: size, fingerprint, band hashes and odd sketch of a text's shingle set."""

    @F.arrow_udf("n long, f1 long, f2 long, bands array<long>, sketch array<long>")
    def features(texts: pa.Array) -> pa.Array:
        words, borders = hashed_words(texts, SPACED)
        salts = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
        samples = np.zeros((len(texts), SAMPLES), np.uint64)
        sums = np.zeros((len(texts), 3), np.uint64)
        parities = np.zeros((len(texts), SKETCH_WORDS), np.uint64)
        for i in range(len(texts)):
            found = np.unique(shingles(words[borders[i]:borders[i + 1]], size))
            if len(found):
                samples[i], parities[i] = _samples(found, salts), odd_sketch(found)
                sums[i] = len(found), found.sum(), mix(found).sum()
        bands = np.zeros((len(texts), BANDS), np.uint64)
        for r in range(ROWS):
            bands = mix(bands + samples[:, r::ROWS])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))

        def lists(x: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.int32()),
                pa.array(x.ravel().view(np.int64)))
        n, f1, f2 = (pa.array(np.ascontiguousarray(sums[:, k]).view(np.int64)) for k in range(3))
        return pa.StructArray.from_arrays([n, f1, f2, lists(bands), lists(parities)],
                                          fields=list(FEATURES))
    return features


def _shingle_set(size: int):
    """UDF: the distinct shingle hashes of a text."""

    @F.arrow_udf("array<long>")
    def distinct_shingles(texts: pa.Array) -> pa.Array:
        words, borders = hashed_words(texts, SPACED)
        sets = [np.unique(shingles(words[a:b], size)) for a, b in zip(borders, borders[1:])]
        ends = np.cumsum([0, *map(len, sets)])
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()),
            pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))
    return distinct_shingles


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int,
               percent: int) -> DataFrame:
    """Those distinct (a, b, na, nb) pairs of classes whose full sets are similar enough."""
    near = written(pairs, "near_documents")
    wanted = near.select(F.col("a").alias("node")).union(near.select("b")).distinct() \
        .join(classes.select("node", "k1", "k2"), "node")
    texts = docs.join(wanted, ["k1", "k2"]).select("node", "text").dropDuplicates(["node"])
    sets = written(texts.select("node", _shingle_set(size)("text").alias("s")), "near_documents")
    shared = F.size(F.array_intersect("x", "y"))
    return (near.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .where(100 * shared >= percent * (F.col("na") + F.col("nb") - shared))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Words lie between ASCII white space and are compared without regard to the case of
    A-Z. Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles share at least ``percent`` hundredths of their union. component_id is the
    smallest doc_id reachable over links; kept marks that document.

    A text of fewer words is one shingle. Null, empty and blank texts have no shingles and
    link with nothing, nor does a row without doc_id, which is kept with a null
    component_id. Repeated rows link with each other and are returned each.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("k1"),
                       F.xxhash64(F.lit("text"), "text").alias("k2"))
    found = written(docs.select("doc_id", "k1", "k2", _set_features(shingle_words)("text").alias("f"))
                    .select("doc_id", "k1", "k2", "f.*"), "near_documents")
    linkable = found.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    same = ["n", "f1", "f2"]
    classes = written(linkable.groupBy(*same).agg(
        F.min(F.struct("doc_id", "k1", "k2", "bands", "sketch")).alias("m"))
        .select(*same, F.col("m.doc_id").alias("node"), "m.k1", "m.k2", "m.bands", "m.sketch"),
        "near_documents")

    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("members")) \
        .where("members > 1").drop("members")
    buckets = written(bands.join(shared, "band"), "near_documents")
    light = classes.select("node", "n", "sketch", "bands")
    stars = (buckets.where("a <> node").select("a", F.col("node").alias("b")).distinct()
             .join(light.drop("bands").toDF("a", "na", "sa"), "a").join(light.drop("bands").toDF("b", "nb", "sb"), "b")
             .where(_may_be_near(percent)).select("a", "b", "na", "nb"))
    links = written(_confirmed(stars, classes, docs, shingle_words, percent), "near_documents")
    components = written(connected_components(links, "a", "b"), "near_documents")

    across = written(_across_components(buckets, components, light, percent), "near_documents")
    if not across.isEmpty():
        more = _confirmed(across, classes, docs, shingle_words, percent)
        components = written(connected_components(links.unionByName(more), "a", "b"), "near_documents")

    named = classes.join(components, "node", "left").select(
        *same, F.coalesce("component_id", "node").alias("component_id"))
    labelled = found.join(named, same, "left")
    component = F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(
        F.coalesce("component_id", "doc_id"))
    return labelled.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                           F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _across_components(buckets: DataFrame, components: DataFrame, light: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket that may be linked but lie in different components: what stars may
    have missed. Members of its largest component are compared only with the others, and a
    pair only in the first bucket that it shares."""
    member = buckets.drop("a").join(components, "node", "left") \
        .select("band", "node", F.coalesce("component_id", "node").alias("c"))
    sizes = member.groupBy("band", "c").count()
    mixed = sizes.groupBy("band").agg(F.count("*").alias("parts"), F.max(F.struct("count", "c")).alias("top")) \
        .where("parts > 1").select("band", F.col("top.c").alias("largest"))
    member = written(member.join(mixed, "band").join(light, "node"), "near_documents")
    others = member.where("c <> largest").select(
        "band", F.col("node").alias("a"), F.col("c").alias("ca"), F.col("n").alias("na"), F.col("sketch").alias("sa"),
        F.col("bands").alias("ba"))
    member = member.select("band", "largest", F.col("node").alias("b"), "c", F.col("n").alias("nb"),
                           F.col("sketch").alias("sb"), F.col("bands").alias("bb"))
    across = (F.col("c") != F.col("ca")) & ((F.col("c") == F.col("largest")) | (F.col("a") < F.col("b")))
    first_shared = F.element_at(F.array_intersect("ba", "bb"), 1) == F.col("x.band")
    return others.alias("x").join(
        member.alias("y"), (F.col("x.band") == F.col("y.band")) & across & _may_be_near(percent) & first_shared) \
        .select("a", "b", "na", "nb")


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies; see ``near_duplicates``."""
    gone = near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def near_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
