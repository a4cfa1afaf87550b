"""Vector codes against plain integer clustering."""

import hashlib
import math

import numpy as np
import pytest

from logloom.llm.vector_codes import Codebook, encode_vectors, train_codebooks, vector_code_report
from logloom.sources.tables import read_table


def plain_codes(rows, parts=8, k=16, rounds=6):
    """(vec_id, code, error, label_error, digest) by measuring every entry, in Python integers."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    if not kept:
        return []
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i in sorted(cut)[:k]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for c in cut.values():
                groups.setdefault(nearest(p, c[p])[1], []).append(c[p])
            for j, members in groups.items():
                books[p][j] = [sum(x) // len(members) for x in zip(*members)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {i: [nearest(p, c[p]) for p in range(parts)] for i, c in cut.items()}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + errors[i]
    return sorted((i, "".join(f"{j:02x}" for _, j in found[i]), errors[i], by_label[label], digest)
                  for i, _, label in kept)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_codes_of_a_table(spark, data_root, name):
    rows = [tuple(r) for r in read_table(spark, f"{data_root}/{name}", "embeddings")
            .select("vec_id", "embedding", "label").collect()]
    got = [tuple(r) for r in vector_code_report(spark, f"{data_root}/{name}").collect()]
    assert sorted(got) == plain_codes(rows)


def test_search_measures_ties_like_a_full_scan():
    rng = np.random.default_rng(5)
    for k in (1, 2, 16):
        book = Codebook.of(rng.integers(-2, 3, (k, 3)))  # small numbers, so many entries and distances are equal
        points = rng.integers(-3, 4, (500, 3))
        squares = ((points[:, None] - book.entries[None]) ** 2).sum(axis=2)
        entry, distance = book.nearest(points)
        assert (entry == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def test_odd_vectors(spark, scratch):
    schema = "vec_id long, embedding array<double>, label int, code int"
    good = [0.5, -0.5] * 8
    rows = [(1, good, 1, 0), (2, None, 1, 0), (3, good[:-1] + [None], None, 0), (4, good[:-1] + [math.nan], 1, 0),
            (5, good[:-1] + [-math.inf], 1, 0), (6, good, None, 0), (6, good, None, 0), (7, [0.0] * 16, None, 0)]
    table = spark.createDataFrame(rows, schema)
    books = train_codebooks(table, "embedding", "vec_id")
    coded = encode_vectors(table, "embedding", books)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in coded.collect()) == [
        (1, "00" * 8, 0), (6, "00" * 8, 0), (6, "00" * 8, 0), (7, "03" * 8, 0)]
    table.where("vec_id = 2").drop("code").write.parquet(f"{scratch}/embeddings.parquet")
    assert vector_code_report(spark, scratch).collect() == []


def test_vectors_that_cannot_be_coded(spark):
    for vector in ([1.0] * 9, [1e30] * 8):
        with pytest.raises(ValueError):
            train_codebooks(spark.createDataFrame([(1, vector)], "vec_id long, embedding array<double>"),
                            "embedding", "vec_id")
