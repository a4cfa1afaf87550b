"""Language identification with a small convolutional network over bytes.

The network embeds bytes, runs filters of several widths over windows of fixed length,
keeps each filter's maximum and ends in a softmax. It is trained in numpy on labelled
windows and then reads every window of every text; a text's prediction is the mean of its
windows' log-probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.words import text_bytes
from logloom.sources.tables import read_table

UNKNOWN = "und"
WINDOW = 192  # bytes
EMBED, FILTERS, WIDTHS = 8, 24, (2, 3, 4, 5)
BLOCK = 8  # windows read at once
LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNetwork:
    """Weights of a trained network and the languages it tells apart."""

    languages: list[str]
    embedding: np.ndarray  # 256 x EMBED
    filters: list[np.ndarray]  # for each width: width * EMBED x FILTERS
    biases: list[np.ndarray]
    out: np.ndarray  # filters of all widths x languages
    out_bias: np.ndarray

    def answers(self, windows: np.ndarray):
        """For each width: every filter's answers, filters x windows x places."""
        seen = self.embedding[windows]
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases):
            places = windows.shape[1] - width + 1
            runs = np.lib.stride_tricks.as_strided(
                seen, (len(seen), places, width * EMBED), seen.strides, writeable=False)
            yield (weights.T @ runs.reshape(-1, width * EMBED).T).reshape(FILTERS, -1, places) \
                + bias[:, None, None]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of each language, for every window.

        Filters of all widths, the narrow ones filled up with zeros, are applied in one product,
        to few windows at a time so that its result stays in the processor's cache.
        """
        widest = max(WIDTHS)
        filters = np.concatenate([np.pad(f, ((0, widest * EMBED - len(f)), (0, 0))) for f in self.filters], axis=1).T
        best = np.empty((len(filters), len(windows)), np.float32)
        for at in range(0, len(windows), BLOCK):
            part = windows[at:at + BLOCK]
            seen = np.zeros((len(part), part.shape[1] + widest - 1, EMBED), np.float32)
            seen[:, :part.shape[1]] = self.embedding[part]
            runs = np.lib.stride_tricks.as_strided(
                seen, (*part.shape, widest * EMBED), seen.strides, writeable=False)
            answers = (filters @ runs.reshape(-1, widest * EMBED).T).reshape(len(WIDTHS), FILTERS, *part.shape)
            for k, width in enumerate(WIDTHS):
                places = part.shape[1] - width + 1
                best[k * FILTERS:(k + 1) * FILTERS, at:at + BLOCK] = answers[k, :, :, :places].max(axis=2)
        best += np.concatenate(self.biases)[:, None]
        return _log_softmax(np.maximum(best.T, 0) @ self.out + self.out_bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def byte_windows(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last one of each filled up with spaces, and the
    number of the text that each window is from."""
    counts = -(-np.diff(borders) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (borders[:-1][text] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < borders[1:][text][:, None]
    return np.where(inside, data[np.where(inside, at, 0)] if len(data) else np.uint8(32), np.uint8(32)), text


def train(texts: list[bytes], labels: list[str], steps: int = 900, rate: float = 3e-3,
          seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled texts of at most one window, by Adam on the cross-entropy."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    goal = np.array([languages.index(x) for x in labels])
    data = np.frombuffer(b"".join(t[:WINDOW].ljust(WINDOW) for t in texts), np.uint8).reshape(-1, WINDOW)

    def start(*shape):
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = ByteNetwork(languages, start(256, EMBED) * 16, [start(w * EMBED, FILTERS) for w in WIDTHS],
                      [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                      start(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32))
    weights = [net.embedding, *net.filters, *net.biases, net.out, net.out_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    while step < steps:
        for rows in np.array_split(rng.permutation(len(data)), max(1, len(data) // 64)):
            windows = data[rows]
            answers = list(net.answers(windows))
            where = [x.argmax(axis=2).T for x in answers]
            hidden = np.maximum(np.concatenate([x.max(axis=2) for x in answers]).T, 0)
            seen = net.embedding[windows]
            error = np.exp(_log_softmax(hidden @ net.out + net.out_bias))
            error[np.arange(len(rows)), goal[rows]] -= 1
            error /= len(rows)
            back = (error @ net.out.T) * (hidden > 0)
            embedding = np.zeros_like(net.embedding)
            filters, biases = [], []
            for k, width in enumerate(WIDTHS):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                at = where[k][:, :, None] + np.arange(width)  # window, filter, place
                picked = seen[np.arange(len(rows))[:, None, None], at].reshape(len(rows), FILTERS, -1)
                filters.append(np.einsum("nfd,nf->df", picked, part))
                biases.append(part.sum(axis=0))
                down = np.einsum("nf,df->nfd", part, net.filters[k]).reshape(-1, EMBED)
                np.add.at(embedding, windows[np.arange(len(rows))[:, None, None], at].ravel(), down)
            step += 1
            for w, g, a, b in zip(weights, [embedding, *filters, *biases, hidden.T @ error, error.sum(axis=0)],
                                  first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return net


def sample_windows(docs: DataFrame, per_language: int) -> list:
    """About ``per_language`` windows (text, lang) of each language, from anywhere in its
    documents. A hash of the id chooses the documents; where there are few, each gives
    several windows."""
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    pick = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    each = F.lit(0)
    for lang, size in sizes.items():
        chosen = (F.col("lang") == lang) & (pick < int(min(1, per_language / size) * (1 << 30)))
        each = F.when(chosen, min(16, -(-per_language // size))).otherwise(each)
    windows = labelled.select("doc_id", "text", "lang", each.alias("n")).where("n > 0") \
        .withColumn("i", F.explode(F.sequence(F.lit(1), "n")))
    size = F.lit(24) + F.pmod(F.xxhash64("doc_id", "i", F.lit("size")), F.lit(WINDOW - 24))
    start = F.pmod(F.xxhash64("doc_id", "i"), F.greatest(F.lit(1), F.length("text") - size + 1))
    return windows.select(F.substring(F.col("text"), (start + 1).cast("int"), size.cast("int")).alias("text"),
                          "lang").collect()


def learn(docs: DataFrame, per_language: int = 1500) -> ByteNetwork | None:
    """Train on a bounded sample of the labelled rows of ``docs``; None if there are none.

    ``per_language`` bounds how many documents of each language are expected in the sample.
    """
    sample = sorted((r["text"], r["lang"]) for r in sample_windows(docs, per_language))
    return train([t.encode() for t, _ in sample], [x for _, x in sample]) if sample else None


def predict(network: ByteNetwork | None, text: str) -> Column:
    """Struct lang, score: the most likely language of the whole text in column ``text``.

    Null texts and texts without a letter are ``und`` with score 0, as are all texts
    without a network. The score is the language's share of the windows' mean likelihoods.
    """

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if network is not None:
            data, borders = text_bytes(texts)
            total = np.zeros((len(texts), len(network.languages)))
            # Texts are taken a few megabytes at a time, a longer one piece by piece.
            for at in range(0, len(data), 1 << 20):
                cut = np.clip(borders, at, at + (1 << 20))
                windows, text_no = byte_windows(data, cut)
                for i in range(0, len(windows), 256):
                    part = slice(i, i + 256)
                    np.add.at(total, text_no[part], network.log_probabilities(windows[part]))
            counts = np.maximum(1, -(-np.diff(borders) // WINDOW))
            shares = np.exp(_log_softmax(total / counts[:, None]))
            best = shares.argmax(axis=1)
            for i, t in enumerate(texts):
                if t.is_valid and LETTER.search(t.as_py()):
                    languages[i], scores[i] = network.languages[best[i]], shares[i, best[i]]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"])
    return classify(text)


def keep_known_languages(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """``docs`` without the rows whose language the network cannot tell.

    Rows go if their text is null, has no letter, or if no language reaches ``min_score``.
    The network learns from the labelled rows of ``docs``; without any, all rows with a
    letter stay.
    """
    network = learn(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("_row"), predict(network, "text").alias("_found"))
    return found.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= min_score)) \
        .select("_row.*")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, held out, tests the network."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    network = learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(network, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
