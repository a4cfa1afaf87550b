"""Token counts under a unigram model, with scores shared by words that begin alike.

The distinct words of a batch go into a trie. The best segmentation of a prefix is the
same for every word that begins with it, so each trie node is scored once from its
ancestors; the node where a word ends holds the word's token count. All nodes of one
length are scored together in arrays. The probabilities of the pieces are estimated on all
texts by expectation-maximisation over the same tries.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.pretokens import batches, distinct_words, sums
from logloom.session import materialize
from logloom.sources.tables import read_table

SPACE = "▁"  # how pieces write a space
MODEL = "piece_bpe_32k.model"
BYTE_SCORE = -20.0  # of one byte of a character that no piece holds
CHAR_BITS = 21  # of a code point
WORD_BYTES = 1 << 20  # words in one trie; each of their characters needs up to some 500 bytes


@functools.cache
def model_pieces(model_file: str) -> tuple[str, ...]:
    """The pieces of a model, without those for single bytes and control."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tuple(model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))


@dataclass
class Endings:
    """The trie of all pieces, read from their last character to their first."""

    steps: pd.Index  # place and next character; step i leads to place i + 1
    piece: np.ndarray  # the number of the piece that is complete at each place, or -1


@functools.lru_cache(maxsize=2)
def piece_endings(pieces: tuple[str, ...]) -> Endings:
    steps: dict[int, int] = {}
    complete = {}
    for number, piece in enumerate(pieces):
        place = 0
        for char in reversed(piece):
            place = steps.setdefault(place << CHAR_BITS | ord(char), len(steps) + 1)
        complete[place] = number
    return Endings(pd.Index(list(steps), dtype=np.int64),
                   np.array([complete.get(i, -1) for i in range(len(steps) + 1)], np.int32))


class WordTrie:
    """The prefixes of some words, and each way in which a last token can end them.

    Nodes are numbered by length; node 0 is the empty prefix. Way w ends the prefix ``node[w]``
    with the token ``piece[w]`` after the prefix ``before[w]``; piece -1 is one character
    spelled in ``size[w]`` bytes. A node's ways are neighbours, that one first, then the longest
    pieces. Words should be sorted, as only neighbours share nodes.
    """

    def __init__(self, words: list[str], pieces: tuple[str, ...]):
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        self.end = np.zeros(len(words), np.int64)  # the node of each whole word
        self.levels = [0, 1]  # the first node of each length
        parents, last = [np.zeros(1, np.int64)], [np.array([(1 << CHAR_BITS) - 1])]  # no character has that code
        longer = np.flatnonzero(sizes)
        while len(longer) > 1:
            parent, char = self.end[longer], chars[starts[longer] + len(parents) - 1]
            new = np.ones(len(longer), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (char[1:] != char[:-1])
            self.end[longer] = self.levels[-1] - 1 + np.cumsum(new)
            parents.append(parent[new])
            last.append(char[new])
            self.levels.append(self.levels[-1] + len(parents[-1]))
            longer = longer[sizes[longer] >= len(parents)]
        for word in longer:  # the end of the longest word is a line of nodes
            rest = chars[starts[word] + len(parents) - 1:starts[word] + sizes[word]]
            nodes = self.levels[-1] + np.arange(len(rest))
            parents.append(np.append(self.end[word], nodes[:-1]))
            last.append(rest)
            self.levels += (nodes + 1).tolist()
            self.end[word] = nodes[-1]
        self._find_ways(np.concatenate(parents), np.concatenate(last), piece_endings(pieces))

    def _find_ways(self, parent: np.ndarray, char: np.ndarray, endings: Endings) -> None:
        node = np.arange(1, len(parent))
        ways = [(node, parent[1:], np.full(len(node), -1, np.int32))]
        before, place = node, np.zeros(len(node), np.int64)
        while len(node):  # back from every node, as long as a piece can end like this
            place = endings.steps.get_indexer(place << CHAR_BITS | char[before]) + 1
            fits = place > 0
            node, before, place = node[fits], parent[before[fits]], place[fits]
            piece = endings.piece[place]
            whole = piece >= 0
            ways.insert(1, (node[whole], before[whole], piece[whole]))
        node, before, piece = map(np.concatenate, zip(*ways))
        order = np.argsort(node, kind="stable")
        self.node, self.before, self.piece = node[order], before[order], piece[order]
        self.size = np.searchsorted([0x80, 0x800, 0x10000], char[self.node], "right") + 1
        self.first = np.searchsorted(self.node, np.arange(len(parent) + 1))  # way of each node
        #: For each length, its nodes and their ways: from, to, from, to.
        ways = self.first[self.levels].tolist()
        self.spans = [*zip(self.levels[1:], self.levels[2:], ways[1:], ways[2:])]

    def way_scores(self, logs: np.ndarray) -> np.ndarray:
        return np.where(self.piece < 0, BYTE_SCORE * self.size, logs[self.piece])

    def node_scores(self, scores: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Each prefix's score, combined from those of its ways."""
        out = np.zeros(self.levels[-1])
        for lo, hi, a, b in self.spans:
            out[lo:hi] = combine.reduceat(out[self.before[a:b]] + scores[a:b], self.first[lo:hi] - a)
        return out


def expected_pieces(words: list[str], counts: np.ndarray, pieces: tuple[str, ...], logs: np.ndarray) -> np.ndarray:
    """How often each piece occurs in the counted words, on average over their segmentations.

    From the longest prefixes down, a node's occurrences pass to the nodes before its last
    token, in proportion to how likely each token is.
    """
    trie = WordTrie(words, pieces)
    scores = trie.way_scores(logs)
    total = trie.node_scores(scores, np.logaddexp)
    share = np.exp(total[trie.before] + scores - total[trie.node])
    times = np.bincount(trie.end, counts, trie.levels[-1])
    for _, _, a, b in reversed(trie.spans):
        share[a:b] *= times[trie.node[a:b]]
        np.add.at(times, trie.before[a:b], share[a:b])
    return np.bincount(trie.piece + 1, share, len(pieces) + 1)[1:]


def estimate_scores(words: dict[str, int] | DataFrame, pieces: list[str], rounds: int = 3,
                    expect: Callable[..., np.ndarray] | None = None) -> np.ndarray:
    """Log-probabilities of ``pieces`` that make the counted ``words`` likely.

    Pieces that never occur keep a small probability. The first guess is Zipf's law, since
    models list their pieces by falling frequency. ``expect(words, logs)`` finds how often
    each piece is expected; by default ``words`` is a dict that is worked through here.
    """
    def expect_here(words: dict[str, int], logs: np.ndarray) -> np.ndarray:
        ordered = sorted(words)
        return expected_pieces(ordered, np.array([words[w] for w in ordered], np.float64), tuple(pieces), logs)

    logs = -np.log(np.arange(1, len(pieces) + 1))
    logs -= np.log(np.exp(logs).sum())
    for _ in range(rounds):
        counts = 0.1 + (expect or expect_here)(words, logs)
        logs = np.log(counts / counts.sum())
    return logs


def learn_scores(docs: DataFrame, model_file: str | None = None) -> np.ndarray:
    """Log-probabilities of the model's pieces in all texts of ``docs``.

    The distinct words are counted once; every round then goes through them in parallel and
    brings back one figure for each piece.
    """
    words = materialize(docs.where(F.length("text") > 0).select(F.explode(F.split("text", " ")).alias("word"))
                        .groupBy("word").count().orderBy("word"))  # neighbours share prefixes
    n_pieces = len(model_pieces(_file(model_file)))

    def expect(words: DataFrame, logs: np.ndarray) -> np.ndarray:
        def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, times = model_pieces(_file(model_file)), np.zeros(n_pieces)
            for part in parts:
                at = 0
                for some in batches(part.column(0), WORD_BYTES):
                    n = part.column(1).slice(at, len(some)).to_numpy()
                    times += expected_pieces([SPACE + w for w in some.to_pylist()], n, pieces, logs)
                    at += len(some)
            found = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times[found])], ["piece", "times"])

        exact = F.sum(F.col("times").cast("decimal(28,9)"))  # the same in whatever order tasks end
        rows = words.mapInArrow(count, "piece long, times double").groupBy("piece").agg(exact.alias("times"))
        times = np.zeros(n_pieces)
        for r in rows.collect():
            times[r["piece"]] = r["times"]
        return times
    return estimate_scores(words, model_pieces(_file(model_file)), expect=expect)


def _file(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def word_token_counts(words: list[str], pieces: tuple[str, ...], logs: np.ndarray) -> np.ndarray:
    """Tokens of each word's best segmentation; of equally good ones, that with the longest
    last token. Characters that no piece holds count one token for each byte."""
    trie = WordTrie(words, pieces)
    scores = trie.way_scores(logs)
    best = trie.node_scores(scores, np.maximum)
    good = np.flatnonzero(best[trie.before] + scores == best[trie.node])
    way = good[np.searchsorted(trie.node[good], np.arange(trie.levels[-1]))]  # the first good one of each node
    before, more = trie.before[way], np.where(trie.piece[way] < 0, trie.size[way], 1)
    tokens = np.zeros(trie.levels[-1], np.int64)
    for lo, hi, _, _ in trie.spans:
        tokens[lo:hi] = tokens[before[lo:hi]] + more[lo:hi]
    return tokens[trie.end]


def count_tokens(text: str, logs: np.ndarray, model_file: str | None = None) -> Column:
    """Struct n_words, n_tokens for the whole text in column ``text``.

    A text is cut before each space; every part is segmented by itself. Null and empty
    texts have no words and no tokens. ``logs`` are the log-probabilities of the model's
    pieces, see ``learn_scores``. ``model_file`` is read by the tasks; by default it is the
    public model in the folder TOKENIZER_DIR.
    """
    @F.arrow_udf("n_words long, n_tokens long")
    def count(texts: pa.Array) -> pa.Array:
        pieces = model_pieces(_file(model_file))
        words, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in batches(texts):
            distinct, codes, borders = distinct_words(part)
            spelled = pa.array([SPACE + w for w in distinct])
            order = pc.sort_indices(spelled)
            counts = np.zeros(len(distinct), np.int64)
            counts[order] = np.concatenate([word_token_counts(some.to_pylist(), pieces, logs)
                                            for some in batches(spelled.take(order), WORD_BYTES)])
            filled = np.array([bool(t.as_py()) for t in part], bool)
            words.append(np.diff(borders) * filled)
            tokens.append(sums(counts, codes, borders) * filled)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (words, tokens)],
                                          ["n_words", "n_tokens"])
    return count(text)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated words and unigram tokens of every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", count_tokens("text", learn_scores(docs)).alias("c")).select("doc_id", "c.*")
