"""Ranked lexical search: the best documents for each item of a query table.

A document's vector holds an impact for each term, which grows with the term's rarity and
its share of the text; a score is the sum of an item's impacts. Each task sorts vectors by
length into buckets. A bucket is skipped for the items whose tenth-best score exceeds the
product of lengths (Cauchy-Schwarz). Inside a bucket, an item's heaviest terms bound each
score more closely, and only documents that can still rank are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.words import ALPHANUMERIC, hashed_words
from logloom.sources.tables import read_table

TEXT_AT_ONCE = 8 << 20  # characters of the documents that a task counts at once
BLOCK_WORDS = 50_000  # words of the items that are looked up in one pass, on average
BUCKET = 256  # documents
FOCUS = 8  # terms of an item that bound its scores
NO_ID = np.iinfo(np.int64).max


@dataclass
class Items:
    """A block of items: their ids, and the counts of their terms by position in ``terms``."""

    ids: list
    terms: np.ndarray  # sorted hashes
    item: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Items:
        hashes, borders = hashed_words(pa.array([r["text"] for r in rows], pa.string()), ALPHANUMERIC)
        terms, term = np.unique(hashes, return_inverse=True)
        item = np.repeat(np.arange(len(rows)), np.diff(borders))
        pairs, count = np.unique(item * max(1, len(terms)) + term, return_counts=True)
        return cls([r["item_id"] for r in rows], terms, *np.divmod(pairs, max(1, len(terms))), count)


@dataclass
class Texts:
    """Term counts of some documents: ``count`` times term ``term`` in document ``doc``."""

    ids: np.ndarray
    n_terms: np.ndarray  # of each document, with repeats and terms of no item
    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _texts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[Texts]:
    """Counts of ``terms`` in the documents (doc_id, text), a bounded amount of text at a time."""
    for batch in batches:
        ids, texts = batch.column(0).fill_null(NO_ID).to_numpy(), batch.column(1).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
        first = 0
        while first < len(ids):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + TEXT_AT_ONCE, "right")))
            hashes, borders = hashed_words(texts.slice(first, last - first), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[at] == hashes
            doc = np.repeat(np.arange(last - first), np.diff(borders))
            pairs, count = np.unique(doc[known] * len(terms) + at[known], return_counts=True)
            yield Texts(ids[first:last], np.diff(borders), *np.divmod(pairs, len(terms)), count)
            first = last


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each of ``terms``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 2, np.int64)
        for part in _texts(batches, terms):
            found[:2] += (part.n_terms > 0).sum(), part.n_terms.sum()
            found[2:] += np.bincount(part.term, minlength=len(terms))
        which = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(found[which])], ["i", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    # one row for each term of the block, whatever the number of documents
    for row in docs.mapInArrow(counted, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect():
        total[row["i"]] = row["n"]
    return int(total[0]), int(total[1]), total[2:]


class BestDocuments:
    """The ``k`` best documents so far for each item, found bucket by bucket."""

    def __init__(self, items: Items, weights: np.ndarray, k: int):
        self.k, self.weights, self.n_items = k, weights, len(items.ids)
        self.item, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        # The root of a term's weight goes to either side, so common terms are short in both.
        self.root = np.sqrt(weights)
        order = np.lexsort((-items.count * self.root[items.term], items.item))
        item, self.term, self.count = items.item[order], items.term[order], items.count[order]
        self.start = np.searchsorted(item, np.arange(self.n_items + 1))
        value = self.count * self.root[self.term]
        squares = np.bincount(item, value ** 2, self.n_items)
        self.length = np.sqrt(squares)
        place = np.arange(len(item)) - self.start[item]
        self.focus = np.zeros((self.n_items, FOCUS), np.int64)
        self.focus_value = np.zeros((self.n_items, FOCUS))
        heavy = place < FOCUS
        self.focus[item[heavy], place[heavy]] = self.term[heavy]
        self.focus_value[item[heavy], place[heavy]] = value[heavy]
        self.rest = np.sqrt(np.maximum(squares - (self.focus_value ** 2).sum(axis=1), 0))

    def least(self) -> np.ndarray:
        """Score that a document needs for each item: the k-th best, or 1."""
        full = np.bincount(self.item, minlength=self.n_items) >= self.k
        least = np.ones(self.n_items, np.int64)
        worst = np.full(self.n_items, NO_ID)
        np.minimum.at(worst, self.item, self.score)
        least[full] = worst[full]
        return least

    def add(self, texts: Texts, n_docs: int, n_all: int) -> None:
        """Take in documents, given the numbers of documents and terms of the whole table."""
        m = 25 + (75 * texts.n_terms[texts.doc] * n_docs) // max(1, n_all)
        impact = (1_000_000_000 * texts.count) // (1000 * texts.count + 8 * m)
        length = np.sqrt(np.bincount(texts.doc, (impact * self.root[texts.term]) ** 2, len(texts.ids)))
        by_length = np.argsort(-length, kind="stable")
        by_length = by_length[length[by_length] > 0]
        borders = np.searchsorted(texts.doc, np.arange(len(texts.ids) + 1))
        size = max(1, min(BUCKET, (1 << 22) // len(self.weights)))
        for i in range(0, len(by_length), size):
            bucket = by_length[i:i + size]
            least = self.least()
            open_items = np.flatnonzero(self.length * length[bucket[0]] * (1 + 1e-9) >= least)
            if not len(open_items):
                break  # all other buckets are shorter
            vectors = np.zeros((len(bucket), len(self.weights)), np.int64)
            for row, doc in enumerate(bucket):
                own = slice(borders[doc], borders[doc + 1])
                vectors[row, texts.term[own]] = impact[own]
            self._search(vectors, length[bucket], texts.ids[bucket], open_items, least)

    def _search(self, vectors: np.ndarray, length: np.ndarray, ids: np.ndarray, items: np.ndarray,
                least: np.ndarray) -> None:
        """Bound the bucket's scores by the heaviest terms, then score the documents that may rank."""
        focus = self.focus[items]
        seen = vectors[:, focus] * self.root[focus]  # document, item, term
        used = self.focus_value[items] > 0
        rest = np.sqrt(np.maximum(length[:, None] ** 2 - (seen ** 2 * used).sum(axis=2), 0))
        bound = (seen * self.focus_value[items]).sum(axis=2) + rest * self.rest[items]
        doc, at = np.nonzero(bound * (1 + 1e-9) + 1 >= least[items])
        order = np.argsort(at, kind="stable")
        doc, at = doc[order], at[order]
        cuts = np.searchsorted(at, np.arange(len(items) + 1))
        found = [(self.item, self.id, self.score)]
        for j, item in enumerate(items):
            docs = doc[cuts[j]:cuts[j + 1]]
            if len(docs):
                own = slice(self.start[item], self.start[item + 1])
                score = vectors[np.ix_(docs, self.term[own])] @ (self.count[own] * self.weights[self.term[own]])
                ranks = score >= least[item]
                found.append((np.full(ranks.sum(), item), ids[docs[ranks]], score[ranks]))
        item, doc_id, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        best = np.arange(len(item)) - np.searchsorted(item, item) < self.k
        self.item, self.id, self.score = item[best], doc_id[order][best], score[order][best]


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """Best documents (item, doc_id, score) of each task for each item of a block."""
    n_docs, n_all, holding = _statistics(docs, items.terms)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(items, weights, k)
        for texts in _texts(batches, items.terms):
            best.add(texts, n_docs, n_all)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.item), pa.array(best.id, mask=best.id == NO_ID), pa.array(best.score)],
            ["item", "doc_id", "score"])

    return docs.mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``k`` highest-scoring documents.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, regardless of
    the case of A-Z. Only scores above 0 rank; equal ones rank by doc_id, a null one last.
    Null and empty texts have no terms, so such items get no rows. Equal rows of ``items``
    count once; rows that share an id but not the text are ranked each for itself. Rows of
    ``docs`` are ranked one by one, also if their ids are equal. Items are looked up in blocks
    of bounded size, with two scans of ``docs`` for each.
    """
    docs, items = docs.select(F.col("doc_id").cast("long"), "text"), items.select("item_id", "text").distinct()
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + words // (6 * BLOCK_WORDS)
    ranked = None
    for block in range(n_blocks):
        # an even share of the items, about BLOCK_WORDS words
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        known = Items.of(rows)
        if not len(known.terms):
            continue
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        found = (_search_block(docs, known, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .join(F.broadcast(_ids(docs.sparkSession, known, items)), "item")
                 .select("item_id", "rank", "doc_id", "score"))
        ranked = found if ranked is None else ranked.unionByName(found)
    if ranked is None:
        ranked = items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                              F.lit(0).cast("long").alias("score")).where("false")
    return ranked


def _ids(spark: SparkSession, block: Items, items: DataFrame) -> DataFrame:
    kind = items.schema["item_id"].dataType.simpleString()
    return spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {kind}")


def ranked_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
