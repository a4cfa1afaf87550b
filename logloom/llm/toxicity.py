"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on what toxic texts say
more often. Each window of a text, a word or a piece of a long one, is compressed with the
ordinary dictionary and with both together. The bytes that the toxic one saves are the
window's gain. A text counts as toxic when more of its windows than chance explains reach
certain gains; how many are needed is calibrated on labelled texts.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import read_table

#: Letters of any alphabet, at most 64 bytes of them.
WINDOW = re.compile(rb"[a-z\x80-\xff]{1,64}")
PIECE = 1 << 20  # bytes of a text cut into windows at once
GRAM = 6  # bytes
GAINS = range(1, 8)
KNOWN_WINDOWS = 300_000  # gains that a process remembers


def windows(text: bytes, start: int = 0) -> list[bytes]:
    """The windows of one piece of a lower-cased text."""
    return WINDOW.findall(text, start, start + PIECE)


def _grams(window: bytes) -> set[bytes]:
    padded = b" " + window + b" "
    return {padded[i:i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))}


def telling_grams(toxic: list[list[bytes]], ordinary: list[list[bytes]], times: float = 4.0) -> set[bytes]:
    """Byte sequences that are surely more than ``times`` as frequent in toxic windows.

    A window counts once for each window that it follows, so that copies of one text add
    nothing. Three standard deviations are taken off the toxic count.
    """
    counts, totals = [], []
    for texts in (toxic, ordinary):
        places = set()
        for text in texts:
            places.update(zip([b"", *text], text))
        found = Counter()
        for window, n in Counter(window for _, window in places).items():
            for gram in _grams(window):
                found[gram] += n
        counts.append(found)
        totals.append(max(1, len(places)))
    return {gram for gram, n in counts[0].items()
            if (n - 3 * n ** 0.5) / totals[0] > times * (counts[1][gram] + 1) / totals[1]}


def train_dictionary(texts: list[bytes], size: int, **options: int) -> bytes:
    """Content of a dictionary of at most ``size`` bytes; less text than that is the dictionary."""
    text = b"".join(texts)
    if len(text) > 4 * size:
        samples = [text[i:i + 64] for i in range(0, len(text), 64)]
        text = zstandard.train_dictionary(size, samples, **options).as_bytes()
    return text[-size:]


class Gains(dict):
    """Bytes that the toxic dictionary saves on a window, computed when first asked for."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        # Inputs that don't shrink are stored as they are, and no match starts in the last bytes of
        # one. So text that both dictionaries hold follows every window.
        self.tail = b" " + ordinary[-64:]
        settings = zstandard.ZstdCompressionParameters(
            window_log=15, hash_log=15, chain_log=15, search_log=4, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False)
        self.coders = []
        for content in (ordinary, toxic + ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self.coders.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))

    def __missing__(self, window: bytes) -> int:
        if len(self) >= KNOWN_WINDOWS:
            self.clear()
        plain, toxic = (len(coder.compress(b" " + window + self.tail)) for coder in self.coders)
        self[window] = gain = min(max(plain - toxic, 0), GAINS[-1])
        return gain

    def counts(self, text: bytes) -> np.ndarray:
        """How many windows of a whole text have each gain from 0 on."""
        text, found = text.lower(), np.zeros(GAINS[-1] + 1, np.int64)
        for start in range(0, len(text), PIECE):
            found += np.bincount([self[w] for w in windows(text, start)], minlength=len(found)).astype(np.int64)
        return found


@functools.lru_cache(maxsize=2)
def _gains(ordinary: bytes, toxic: bytes) -> Gains:
    return Gains(ordinary, toxic)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the shares of windows that reach each gain in ordinary texts, and
    the weights that turn the surplus over them into a probability."""

    ordinary: bytes
    toxic: bytes
    usual: np.ndarray
    weights: np.ndarray

    def counts(self, texts: list[bytes]) -> np.ndarray:
        gains = _gains(self.ordinary, self.toxic)
        return np.array([gains.counts(t) for t in texts]).reshape(len(texts), GAINS[-1] + 1)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for texts with these counts of gains."""
        return 1 / (1 + np.exp(-_surplus(counts, self.usual) @ self.weights))


def _reached(counts: np.ndarray) -> np.ndarray:
    """Windows that reach each gain of ``GAINS``."""
    return counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]


def _surplus(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How surprising the windows above each gain are (a root of the Poisson likelihood
    ratio, 0 where there are no more than usual), and a constant column."""
    reached = _reached(counts)
    expected = usual * np.maximum(counts.sum(axis=1, keepdims=True), 20)
    ratio = reached * np.log(np.maximum(reached, 1) / expected) - (reached - expected)
    return np.column_stack([np.sqrt(np.where(reached > expected, np.maximum(ratio, 0), 0)), np.ones(len(counts))])


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - y) + ridge * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights)), slope)
    return weights


def train(texts: list[str], toxic: list[bool]) -> ToxicityModel | None:
    """Dictionaries and calibrated thresholds from labelled texts; None unless both labels occur."""
    if len(set(toxic)) < 2:
        return None
    data = [t.encode().lower() for t in texts]
    cut = [windows(t) for t in data]
    sides = [[c for c, is_toxic in zip(cut, toxic) if is_toxic == side] for side in (True, False)]
    telling = telling_grams(*sides)
    told = [b" " + b" ".join(w for w in text if not telling.isdisjoint(_grams(w))) for text in sides[0]]
    model = ToxicityModel(train_dictionary([b" " + b" ".join(text) for text in sides[1]], 4000, k=32, d=6),
                          train_dictionary([t for t in told if len(t) > 1], 1200, k=24, d=8),
                          np.zeros(0), np.zeros(0))
    y = np.array(toxic, float)
    counts = model.counts(data)
    ordinary = counts[y == 0]
    usual = (_reached(ordinary).sum(axis=0) + 1) / max(20, ordinary.sum())
    return ToxicityModel(model.ordinary, model.toxic, usual, _logistic(_surplus(counts, usual), y))


def sample_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> list:
    """About ``per_label`` texts (text, toxic) of each label, of each at most ``max_chars``
    characters from anywhere in it. A hash of doc_id chooses them."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    pick = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    chosen = F.lit(False)
    for label, size in sizes.items():
        chosen |= (F.col("toxic") == label) & (pick < int(min(1, per_label / size) * (1 << 30)))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - max_chars + 1))
    # the chosen ids are few, whatever the size of the tables
    return (docs.where(F.length("text") > 0).select("doc_id", "text").join(F.broadcast(known.where(chosen)), "doc_id")
            .select(F.substring(F.col("text"), (start + 1).cast("int"), F.lit(max_chars)).alias("text"), "toxic")
            .collect())


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 4000, max_chars: int = 8000) -> ToxicityModel | None:
    """Train on a bounded sample of the labelled texts; None unless both labels occur.

    ``labels`` has doc_id and toxic (0 or 1); other values teach nothing.
    """
    sample = sorted((r["text"], r["toxic"]) for r in sample_texts(docs, labels, per_label, max_chars))
    return train([t for t, _ in sample], [bool(x) for _, x in sample])


def toxicity(model: ToxicityModel | None, text: str) -> Column:
    """Probability from 0 to 1 that the whole text in column ``text`` is toxic.

    Null texts count as empty ones, which get the score of a text with nothing unusual.
    Without a model every score is 0.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.zeros(len(texts)))
        found = [model.counts([(t.as_py() or "").encode()])[0] for t in texts]
        return pa.array(model.probabilities(np.array(found).reshape(len(texts), -1)))
    return score(text)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with column toxicity, learned from the rows that ``labels`` covers."""
    return docs.withColumn("toxicity", toxicity(learn(docs, labels), "text"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, held out, tests the model."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn(docs, read_table(spark, data_dir, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, "text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
