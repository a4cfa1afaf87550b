"""Ranked search against scores of all documents, computed in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from logloom.llm import ranked_search
from logloom.llm.ranked_search import best_documents, ranked_search_report
from logloom.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(docs, items, k=10):
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    holding = Counter(w for _, c in terms for w in c)
    n_docs, n_all = sum(1 for _, c in terms if c), sum(c.total() for _, c in terms)
    out = []
    for item, text in set(items):
        wanted = Counter(TERM.findall((text or "").translate(LOWER)))
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) for w in wanted}
        scored = []
        for i, c in terms:
            m = 100 - 75 + (75 * c.total() * n_docs) // max(1, n_all)
            score = sum(n * weight[w] * ((1000000000 * c[w]) // (1000 * c[w] + 8 * m)) for w, n in wanted.items() if w in c)
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ranking_of_a_table(spark, data_root, name):
    d = f"{data_root}/{name}"
    docs, items = ([tuple(r) for r in read_table(spark, d, t).select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, ranked_search_report(spark, d).collect()), key=str) == plain_ranking(docs, items)


def test_small_tables(spark, monkeypatch):
    docs = [(7, "red fish"), (3, "Red Fish"), (5, "fish, fish; fish"), (1, None), (2, ""), (None, "red"), (4, "blue"),
            (9, "ÉTÉ été"), (9, "red"), (8, "word " * 300 + "red"), (6, "..."), (11, "only")]
    items = [("a", "red red fish"), ("a", "red red fish"), ("b", None), ("c", ""), ("d", "nothing here"),
             ("e", "été"), ("a", "blue"), (None, "only"), ("f", "RED")]
    tables = [spark.createDataFrame(rows, f"{key}, text string, item int").repartition(3)
              for key, rows in (("doc_id int", [(*r, 1) for r in docs]), ("item_id string", [(*r, 1) for r in items]))]
    for words in (50_000, 1):  # one block, then several
        monkeypatch.setattr(ranked_search, "BLOCK_WORDS", words)
        for k in (10, 2):
            assert sorted(map(tuple, best_documents(*tables, k).collect()), key=str) == plain_ranking(docs, items, k)
    assert best_documents(tables[0].limit(0), tables[1]).collect() == []
    assert best_documents(tables[0], tables[1].limit(0)).collect() == []


def test_bounds_lose_no_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 4)
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)]
    usual = 1 / np.arange(1, 61)

    def text(n):
        return " ".join(rng.choice(words, n, p=usual / usual.sum()))
    docs = [(i, text(int(rng.integers(1, 40)))) for i in range(600)]
    items = [(i, text(int(rng.integers(1, 25)))) for i in range(40)]
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items)
