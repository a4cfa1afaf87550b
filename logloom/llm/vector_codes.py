"""Compression of vectors to short codes: one codebook for each part of a vector.

Components become integers, so codebooks and codes are exact and don't depend on how the
rows are partitioned. The nearest entry of a part is found by Orchard's search: a walk over
the codebook along lists that name every entry's neighbours by distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.store import written
from logloom.sources.tables import read_table

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
LIMIT = 1 << 16  # greatest absolute component whose squared distances surely fit 64 bits
BLOCK = 8192  # vectors searched in step


@dataclass
class Codebook:
    """Entries of one part, and for each entry all entries by distance, itself first."""

    entries: np.ndarray
    near: np.ndarray
    gaps: np.ndarray  # squared distances to the entries in ``near``

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        squares = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        near = np.argsort(squares, axis=1, kind="stable")
        return cls(entries, near, np.take_along_axis(squares, near, 1))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of every point's nearest entry, the lower index in ties.

        A point starts at entry 0 and goes through the current entry's list. A nearer entry
        becomes the current one, and its list is read from the start; entries seen before
        are not measured again. An entry further than twice the current distance from the
        current entry can't be nearer, nor can those behind it, so the walk ends there.
        """
        n, k = len(points), len(self.entries)
        best = np.zeros(n, np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((n, k), bool)
        seen[:, 0] = True
        walking, place = np.arange(n), np.zeros(n, np.int64)
        while len(walking):
            at, place_now = best[walking], place[walking]
            going = self.gaps[at, place_now] <= 4 * distance[walking]
            walking, at, place_now = walking[going], at[going], place_now[going]
            entry = self.near[at, place_now]
            place[walking] += 1
            new = ~seen[walking, entry]
            rows, entry = walking[new], entry[new]
            seen[rows, entry] = True
            measured = ((points[rows] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (measured < distance[rows]) | ((measured == distance[rows]) & (entry < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], place[rows] = entry[nearer], measured[nearer], 0
            walking = walking[place[walking] < k]
        return best, distance


def _integers(vectors: pa.Array) -> np.ndarray:
    """Rows of whole numbers, rounded down, of an array of equally long vectors."""
    values = np.asarray(vectors.flatten(), np.float64) * SCALE
    if len(values) % (PARTS * max(1, len(vectors))):
        raise ValueError(f"all vectors need the same length, a multiple of {PARTS}")
    if len(values) and np.abs(values).max() > LIMIT * SCALE:
        raise ValueError(f"components beyond {LIMIT} can't be coded")
    return np.floor(values).astype(np.int64).reshape(len(vectors), -1)


def _parts(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return iter(np.split(vectors, PARTS, axis=1))


def is_whole(vector: str) -> Column:
    """Whether ``vector`` is not null and holds finite numbers only."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)


def _moved(vectors: DataFrame, books: list[Codebook]) -> list[np.ndarray]:
    """The entries after one round: floored means of the parts that are nearest to them."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = books[0].entries.shape[1]
        counts = np.zeros((PARTS, len(books[0].entries)), np.int64)
        totals = np.zeros((*counts.shape, width), np.int64)
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                rows = _integers(batch.column(0).slice(i, BLOCK))
                for p, (book, part) in enumerate(zip(books, _parts(rows))):
                    entry, _ = book.nearest(part)
                    counts[p] += np.bincount(entry, minlength=counts.shape[1])
                    np.add.at(totals[p], entry, part)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(totals[part, entry].tolist(),
                                                                                     pa.list_(pa.int64()))],
            ["part", "entry", "n", "totals"])

    partial = vectors.mapInArrow(sums, "part long, entry long, n long, totals array<long>")
    width = books[0].entries.shape[1]
    # one row for each entry of each part, whatever the size of the table
    found = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("totals")[i]).alias(f"t{i}") for i in range(width)]).collect()
    entries = [book.entries.copy() for book in books]
    for row in found:
        entries[row["part"]][row["entry"]] = [row[f"t{i}"] // row["n"] for i in range(width)]
    return entries


def train_codebooks(table: DataFrame, vector: str, order: str) -> list[Codebook]:
    """Codebooks of all parts, fitted on every whole vector; none if there is no such vector.

    They start from the vectors that come first by column ``order``.
    """
    rows = table.where(is_whole(vector))
    first = [r[0] for r in rows.orderBy(F.col(order).asc_nulls_last(), vector).select(vector).limit(ENTRIES).collect()]
    if not first:
        return []
    entries = list(_parts(_integers(pa.array(first, pa.list_(pa.float64())))))
    for _ in range(ROUNDS):
        entries = _moved(rows.select(vector), [Codebook.of(e) for e in entries])
    return [Codebook.of(e) for e in entries]


def encode_vectors(table: DataFrame, vector: str, books: list[Codebook]) -> DataFrame:
    """The rows of ``table`` with a whole vector, with code and error instead of it.

    code holds two hexadecimal digits for each part, error the squared distances between
    the parts and their entries, summed. Columns named code or error are replaced.
    """
    @F.arrow_udf("code string, error long")
    def encoded(vectors: pa.Array) -> pa.Array:
        codes, errors = [], []
        for i in range(0, len(vectors), BLOCK):
            found = [book.nearest(part) for book, part in zip(books, _parts(_integers(vectors.slice(i, BLOCK))))]
            codes += [row.tobytes().hex() for row in np.column_stack([e for e, _ in found]).astype(np.uint8)]
            errors.append(sum(d for _, d in found))
        errors = np.concatenate(errors) if errors else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors)], ["code", "error"])

    kept = [c for c in table.columns if c not in (vector, "code", "error")]
    return table.where(is_whole(vector)).select(*kept, encoded(vector).alias("_found")).select(*kept, "_found.*")


def codebook_digest(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components in decimal, joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel()).encode()).hexdigest()


def with_group_total(rows: DataFrame, group: str, value: str, total: str, many: int = 1000) -> DataFrame:
    """``rows`` with the sum of ``value`` over rows of equal ``group``, nulls being equal.

    Sums of groups that hold at least one row in ``many`` are broadcast: there are at most
    ``many`` of them. Their rows are spread by a hash in the join with the other groups' sums.
    """
    sums = written(rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias("_sum"), F.count("*").alias("_n")),
                   "group_totals")
    least = (sums.agg(F.sum("_n")).first()[0] or 0) / many
    large = sums.where(F.col("_n") >= least).select("_group", F.col("_sum").alias("_large"))
    small = sums.where(F.col("_n") < least).select(F.struct(F.col("_group"), F.lit(0).alias("spread")).alias("_key"),
                                                   F.col("_sum").alias("_small"))
    spread = F.when(F.col("_large").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)))
    found = (rows.join(F.broadcast(large), F.col(group).eqNullSafe(F.col("_group")), "left").drop("_group")
             .withColumn("_key", F.struct(F.col(group).alias("_group"), spread.cast("int").alias("spread"))))
    return (found.join(small, found["_key"].eqNullSafe(small["_key"]), "left")
            .select(*rows.columns, F.coalesce("_large", "_small").alias(total)))


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every whole embedding, and the error summed over its label."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = train_codebooks(table, "embedding", "vec_id")
    coded = written(encode_vectors(table, "embedding", books), "vector_codes")
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
