"""Toxicity by compression distance: held-out labels, made-up stems and odd texts."""

import random

import pytest

from logloom.llm.toxicity import (
    PIECE, Gains, telling_grams, toxicity_report, train, with_toxicity,
)
from logloom.sources.tables import read_table


def made_up_texts(n, seed=1):
    """Nonsense of random syllables; every third text uses words that start with one stem."""
    rng, texts = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choices("ba do ki lu me no ra su ti vo".split(), k=rng.randint(1, 4))) for _ in range(80)]
        if i % 3 == 0:
            for at in rng.sample(range(80), 5):
                words[at] = "Grumpf" + words[at]
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    return texts


def test_held_out_documents(spark, data_root):
    d = f"{data_root}/sf0.1"
    rows = toxicity_report(spark, d)
    assert rows.count() == read_table(spark, d, "documents").count()
    assert rows.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.5)").count() == 0
    found = {tuple(r)[:2]: r["count"] for r in rows.where("held_out").join(read_table(spark, d, "labels"), "doc_id")
             .groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] >= 0.7 * (found[1, 1] + found[1, 0])  # some labels are wrong on purpose
    assert found.get((0, 1), 0) <= 0.02 * found[0, 0]


def test_words_with_a_learned_stem(spark):
    texts = made_up_texts(300)
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in texts] + [(900, None, 9), (901, "", 9), (901, "", 9),
                                                                     (None, "a", 9)],
                                 "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(i, x) for i, _, x in texts] + [(900, 1), (902, 1), (None, 1), (901, 7)],
                                   "doc_id long, toxic int")
    scored = with_toxicity(docs, labels)
    assert scored.columns == docs.columns
    rows = scored.collect()
    assert len(rows) == 304
    assert all((r["toxicity"] >= 0.5) == (r["doc_id"] is not None and r["doc_id"] < 300 and r["doc_id"] % 3 == 0)
               for r in rows)
    assert {r["toxicity"] for r in with_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert with_toxicity(docs.limit(0), labels).collect() == []


def test_whole_texts_count():
    texts = made_up_texts(300)
    model = train([t for _, t, _ in texts], [bool(x) for _, _, x in texts])
    ordinary = "bado kilu " * (PIECE // 10 + 5)
    toxic = ordinary + "grumpfkilu " * (PIECE // 40)
    low, high = model.probabilities(model.counts([ordinary.encode(), toxic.encode()]))
    assert low < 0.5 < high
    assert model.counts([b"", b"\n\n", b"x" * 200])[:, :].sum(axis=1).tolist() == [0, 0, 4]


def test_copies_teach_nothing():
    copied = [b"only this text says quarkig".split()] * 50
    ordinary = [b"all others talk of something else".split()] * 50
    assert telling_grams(copied, ordinary) == set()


@pytest.mark.parametrize("ordinary", [b"", b"short"])
def test_tiny_dictionaries(ordinary):
    assert Gains(ordinary, b" grumpf ")[b"grumpf"] >= Gains(ordinary, b"")[b"grumpf"] == 0


def test_one_label_teaches_nothing():
    assert train(["a", "b"], [True, True]) is None and train([], []) is None
