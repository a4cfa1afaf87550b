"""Near-duplicate vectors and documents, and repeated lines."""

import duckdb
import numpy as np
import pytest

from logloom.llm.components import connected_components
from logloom.llm.near_documents import _may_be_near, drop_near_copies, near_duplicates, odd_sketch
from logloom.llm.near_vectors import linked_vectors, near_vector_groups
from logloom.llm.repeated_lines import REPEATED_LINES_SQL, drop_repeated_lines, repeated_line_report
from logloom.sources.tables import read_table
from tests.llm import models


def test_components_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(70, 80), (80, 90), (90, 70), (5, 5), (None, 3)] \
        + [(100, i) for i in range(101, 160)]
    got = {r[0]: r[1] for r in connected_components(
        spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == models.components({n for link in real for n in link}, real)
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def brute_vectors(rows, least=0.93):
    """{vec_id: (links, component)} by comparing everything."""
    good = [(i, np.array(v, np.float64), g) for i, v, g in rows
            if g is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = [(a, b) for k, (a, x, g) in enumerate(good) for b, y, h in good[k + 1:]
             if g == h and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least]
    found = models.components({r[0] for r in rows}, links)
    return {r[0]: (sum(r[0] in link for link in links), found[r[0]]) for r in rows}


def test_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 8))
    rows = [(i, (base[i % 12] + 0.1 * rng.standard_normal(8)).tolist(), i % 2) for i in range(200)]
    rows += [(200, None, 1), (201, [], 1), (202, [0.0] * 8, 1), (203, [1.0, None] * 4, 1),
             (204, [float("nan")] * 8, 1), (205, [float("inf")] * 8, 1), (206, rows[0][1], None),
             (207, rows[1][1], 1), (208, rows[1][1], 1), (209, [1.0, 2.0], 1)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(df).collect()}
    assert got == brute_vectors(rows)
    assert linked_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_vectors_of_a_table(spark, data_root, name):
    rows = [tuple(r) for r in read_table(spark, f"{data_root}/{name}", "embeddings")
            .select("vec_id", "embedding", "label").collect()]
    got = near_vector_groups(spark, f"{data_root}/{name}").collect()
    assert len(got) == len(rows)
    if len({r[0] for r in rows}) == len(rows):
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_vectors(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def edited(words, rng, share):
    return " ".join(f"w{rng.integers(10 ** 6)}" if rng.random() < share else w for w in words)


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_against_all_pairs(spark, size):
    rng = np.random.default_rng(size)
    docs = []
    for group in range(30):
        words = [f"g{group}w{rng.integers(60)}" for _ in range(rng.integers(20, 200))]
        for share in (0, 0, 0.01, 0.02, 0.03, 0.04, 0.06, 0.3):
            docs.append((len(docs) * 3 % 997, edited(words, rng, share)))
    docs += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1004, "one"), (1005, "one two"),
             (1006, "İ x"), (1007, "i x")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, kept int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, size).collect()}
    assert got == models.near_documents(docs, size)
    stay = drop_near_copies(df, size)
    assert stay.columns == df.columns
    assert {r.doc_id for r in stay.collect()} == {d for d, (_, c) in got.items() if d == c}


def test_near_copies_with_missing_and_repeated_ids(spark):
    text = "a b c d e f g"
    df = spark.createDataFrame([(None, text), (4, text), (4, text), (2, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(df).collect()), key=str)
    assert got == [(2, 2, True), (4, 2, False), (4, 2, False), (None, None, True)]
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("size", [5, 150, 1500, 20000])
def test_sketches_let_similar_sets_pass(spark, size):
    rng = np.random.default_rng(size)
    rows = []
    for near in [True] * 150 + [False] * 50:
        hashes = rng.integers(0, 2 ** 63, 2 * size + 2, dtype=np.uint64) * np.uint64(2)
        shared = -(-8 * size // 9) if near else size // 2  # similarity 0.8 or a third
        a, b = hashes[:size], np.concatenate([hashes[:shared], hashes[size:2 * size - shared]])
        rows.append((near, size, size, *(odd_sketch(np.sort(x)).view(np.int64).tolist() for x in (a, b))))
    df = spark.createDataFrame(rows, "near boolean, na long, nb long, sa array<long>, sb array<long>")
    passed = df.where(_may_be_near(80)).groupBy("near").count().collect()
    assert {r[0]: r[1] for r in passed}.get(True) == 150
    assert size < 100 or {r[0]: r[1] for r in passed}.get(False, 0) == 0


def check_lines(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    out = drop_repeated_lines(df)
    assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()), key=str)


def test_repeated_lines_stay_in_the_last_document(spark):
    menu = "Home | News | Contact | Imprint"
    rows = [(1, f"{menu}\nfirst", "x"), (2, f"  {menu.upper()}\t\nsecond\n{menu}", "x"), (3, f"third\n{menu}", "x"),
            (4, "first", "x"), (5, None, "x"), (6, "", "x"), (None, f"{menu}\nno id", "x")]
    assert check_lines(spark, rows) == sorted([
        (1, "first", 2, 1), (2, "second", 3, 2), (3, f"third\n{menu}", 2, 0), (4, "first", 1, 0),
        (5, "", 1, 0), (6, "", 1, 0), (None, "no id", 2, 1)], key=str)
    assert check_lines(spark, []) == []


def test_repeated_rows_are_one_document(spark):
    line = "x" * 20
    assert [r[3] for r in check_lines(spark, [(1, line, "")] * 3 + [(2, line, "")])] == [0, 0, 0, 0]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repeated_lines_match_their_sql(spark, data_root, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{name}/documents.parquet'")
    want = con.execute(REPEATED_LINES_SQL.read_text()).fetchall()
    got = [tuple(r) for r in repeated_line_report(spark, f"{data_root}/{name}").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(r[2] for r in got) > 0
