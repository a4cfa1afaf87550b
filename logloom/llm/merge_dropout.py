"""Subword encoding with seeded merge dropout, and exact decoding.

A word starts as single characters. An agenda holds every possible merge of neighbours,
best first. A keyed hash decides for each merge whether it is skipped, anew for every
occurrence of a word, so a seed gives the same segmentation on every run and another seed
gives another one. Whatever was skipped, the pieces spell the text.

Each distinct word is first merged without skipping. Occurrences that skip none of those
merges share that result; the others are merged one by one, many side by side in arrays.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.pretokens import PART_WORDS, batches, distinct_words, lay_out
from logloom.llm.words import mix
from logloom.sources.tables import read_table

SPACE = "▁"  # how pieces write a space
MODEL = "piece_bpe_32k.model"
LONGEST = 60  # characters of the longest words that are merged side by side
TEXT_BYTES = 1 << 20  # texts whose words are merged together; each word needs some 100 bytes
SIDE_BY_SIDE = 1 << 14  # words merged at once
NONE = np.iinfo(np.int32).max  # no merge
STEP = np.uint64(0x9E3779B97F4A7C15)  # between the hash inputs of successive draws


@dataclass
class Pieces:
    """A merge model: the id and merge order of each piece, and the bytes that ids spell."""

    ids: dict[str, int]
    order: dict[str, int]  # of pieces of two characters or more; lower merges first
    byte_ids: list[int]
    spelled: list[bytes]


@functools.cache
def load_pieces(model_file: str) -> Pieces:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, byte_ids, spelled = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            spelled.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            spelled.append(b"")
        else:
            ids[piece] = i
            spelled.append(piece.replace(SPACE, " ").encode())
    merged = sorted((p for p in ids if len(p) > 1), key=lambda p: (-model.get_score(ids[p]), ids[p]))
    return Pieces(ids, {p: r for r, p in enumerate(merged)}, byte_ids, spelled)


def segment(word: str, order: dict[str, int], skip: float, key: bytes) -> list[str]:
    """Merge the characters of ``word``, skipping each candidate merge with chance ``skip``.

    The best-ordered candidate goes first, the leftmost of equal ones. A candidate is named
    by its first and last character; a skipped one is not tried again.
    """
    parts: list[str | None] = list(word)
    size = len(parts)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    agenda = [(rank, i, i + 1, word[i:i + 2]) for i in range(size - 1)
              if (rank := order.get(word[i:i + 2])) is not None]
    heapq.heapify(agenda)
    limit = int(skip * 65536)
    draws = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), key=key, digest_size=8)
                           .digest(), "little") | 1 if limit else 0
    while agenda:
        _, left, right, piece = heapq.heappop(agenda)
        if parts[left] is None or after[left] != right or len(parts[left]) + len(parts[right] or "") != len(piece):
            continue  # one of the two has been merged meanwhile
        if limit and (draws * (left * 0x9E3779B1 + (left + len(piece)) * 0x85EBCA77 + 1) >> 24) & 0xFFFF < limit:
            continue
        parts[left], parts[right] = piece, None
        end = after[left] = after[right]
        if end < size:
            before[end] = left
            longer = piece + parts[end]
            if (rank := order.get(longer)) is not None:
                heapq.heappush(agenda, (rank, left, end, longer))
        start = before[left]
        if start >= 0:
            longer = parts[start] + piece
            if (rank := order.get(longer)) is not None:
                heapq.heappush(agenda, (rank, start, left, longer))
    return [p for p in parts if p is not None]


def word_ids(word: str, pieces: Pieces, skip: float, key: bytes) -> list[int]:
    """Ids of a word and the space before it. Characters without a piece go byte by byte, as
    does the sign that pieces use for a space, so that it is not read back as one."""
    ids: list[int] = []
    for n, part in enumerate(word.split(SPACE)):
        if n:
            ids += [pieces.byte_ids[b] for b in SPACE.encode()]
        for piece in segment(part if n else SPACE + part, pieces.order, skip, key):
            found = pieces.ids.get(piece)
            ids += [found] if found is not None else [pieces.byte_ids[b] for b in piece.encode()]
    return ids


class Merges:
    """The merges of a model as arrays. A symbol is a number: the merge order of a longer
    piece, then the single characters of pieces, then ``never``, which merges with nothing."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        singles = sorted({c for p in pieces.ids for c in p})
        symbols = pieces.order | {c: len(pieces.order) + i for i, c in enumerate(singles)}
        self.never = len(symbols)
        self.space = symbols.get(SPACE, self.never)
        self.of_char = np.full(0x110000, -1, np.int32)
        self.of_char[[ord(c) for c in singles]] = [symbols[c] for c in singles]
        self.of_char[ord(SPACE)] = -1  # in a text, this sign is no space
        self.ids = [self._ids(p) for p in symbols] + [[]]
        pairs = [(symbols[p[:i]] * (self.never + 1) + symbols[p[i:]], rank) for p, rank in pieces.order.items()
                 for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols]
        keys, ranks = np.array(pairs, np.int64).reshape(-1, 2).T
        self.bits = max(10, (8 * len(keys)).bit_length())
        self.keys, self.ranks = np.full(1 << self.bits, -1), np.full(1 << self.bits, NONE, np.int32)
        slots = self._slots(keys)
        while len(keys):  # a taken slot sends a pair to the next one
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) % len(self.keys)

    def _ids(self, piece: str) -> list[int]:
        found = self.pieces.ids.get(piece)
        return [found] if found is not None else [self.pieces.byte_ids[b] for b in piece.encode()]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * STEP >> np.uint64(64 - self.bits)).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge order of each pair of symbols, which is also the merged symbol, or NONE."""
        keys = np.minimum(left, self.never).astype(np.int64) * (self.never + 1) + np.minimum(right, self.never)
        slots = self._slots(keys)
        there = self.keys[slots]
        out = np.where(there == keys, self.ranks[slots], NONE)
        more = np.flatnonzero((there != keys) & (there >= 0))
        while len(more):
            slots[more] = (slots[more] + 1) % len(self.keys)
            there = self.keys[slots[more]]
            same = there == keys[more]
            out[more[same]] = self.ranks[slots[more[same]]]
            more = more[~same & (there >= 0)]
        return out

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' characters as symbols, and the ids of all symbols with their ends.
        Characters without a piece get symbols after ``never``, whose ids are their bytes."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.of_char[chars]
        rare, place = np.unique(chars[symbols < 0], return_inverse=True)
        symbols[symbols < 0] = self.never + 1 + place
        ids = self.ids + [[self.pieces.byte_ids[b] for b in chr(c).encode()] for c in rare.tolist()]
        return (symbols, np.array([i for x in ids for i in x], np.int32),
                np.cumsum([0, *map(len, ids)]))

    def merge(self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, limit: int = 0,
              keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge words side by side: (symbols left, their number in each word, merges tried).

        Word i is a space and chars[starts[i]:starts[i] + sizes[i]]. As in ``segment``, the
        best-ordered candidate goes first, the leftmost of equal ones, and a skipped one is
        not tried again. ``skipped`` tells from a word's key which of its candidates are skipped.
        """
        n, high = len(starts), int(sizes.max(initial=0)) + 3  # a border, the space, the characters, a border
        place = np.arange(high, dtype=np.int32)[:, None]
        parts = np.full((high, n), self.never, np.int32)
        parts[1] = self.space
        for i in range(high - 3):
            there = np.flatnonzero(sizes > i)
            parts[i + 2, there] = chars[starts[there] + i]
        agenda = np.full((high, n), NONE, np.int32)  # merge order and place of each part's merge with the next
        first = self.rank(parts[:-1].ravel(), parts[1:].ravel()).reshape(high - 1, n)
        agenda[:-1] = np.where(first < NONE, first << 6 | place[:-1], NONE)
        after, before = np.repeat(place + 1, n, 1).ravel(), np.repeat(place - 1, n, 1).ravel()
        flat, merges, tried = parts.ravel(), agenda.ravel(), np.zeros(n, np.int32)
        for turn in itertools.count():
            best = agenda.min(axis=0)
            word = np.flatnonzero(best < NONE)
            if not len(word):
                break
            tried[word] += 1
            at = best[word] & 63
            if limit:
                out = skipped(keys[word], turn, limit)
                merges[at[out] * n + word[out]] = NONE
                word, at = word[~out], at[~out]
            piece, left = best[word] >> 6, at * n + word
            right = after[left] * n + word
            end, start = after[right], before[left]
            flat[left], flat[right], merges[right] = piece, -1, NONE
            after[left], before[end * n + word] = end, at
            longer = self.rank(piece, flat[end * n + word])
            merges[left] = np.where(longer < NONE, longer << 6 | at, NONE)
            longer = self.rank(flat[start * n + word], piece)
            merges[start * n + word] = np.where(longer < NONE, longer << 6 | start, NONE)
        whole = parts.T
        left_over = (whole >= 0) & (whole != self.never)
        return whole[left_over], left_over.sum(axis=1), tried


def skipped(keys: np.ndarray, turn: int, limit: int) -> np.ndarray:
    """Whether the words with these keys skip the candidate that is their ``turn``-th."""
    return mix(keys + np.uint64((turn + 1) * int(STEP) % (1 << 64))) >> np.uint64(32) < np.uint64(limit)


@functools.cache
def load_merges(model_file: str) -> Merges:
    return Merges(load_pieces(model_file))


def encode_words(words: list[str], codes: np.ndarray, keys: np.ndarray, skip: float,
                 merges: Merges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, ends, codes): occurrence i of a word, words[codes[i]] with key keys[i], has the ids
    ids[ends[c]:ends[c + 1]] with c the new codes[i]."""
    limit = round(skip * (1 << 32))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    chars, symbol_ids, symbol_ends = merges.symbols(words)
    starts = np.cumsum(sizes) - sizes
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]

    def merge_all(which: np.ndarray, limit: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Append the ids of these words, shortest first; their order and the merges tried."""
        order = np.argsort(sizes[which], kind="stable")
        tried = [np.zeros(0, np.int32)]
        for at in range(0, len(order), SIDE_BY_SIDE):
            part = order[at:at + SIDE_BY_SIDE]
            w = which[part]
            left, n, t = merges.merge(chars, starts[w], sizes[w], limit, keys[part] if limit else None)
            ends = np.concatenate([[0], np.cumsum(np.diff(symbol_ends)[left])])
            ids.append(lay_out(symbol_ids, symbol_ends, left))
            counts.append(np.diff(ends[np.concatenate([[0], np.cumsum(n)])]))
            tried.append(t)
        return order, np.concatenate(tried)

    short = np.flatnonzero(sizes <= LONGEST)
    order, tried = merge_all(short, 0, keys)
    usual, most = np.full(len(words), -1), np.zeros(len(words), np.int32)
    usual[short[order]], most[short[order]] = np.arange(len(short)), tried
    out, varied = usual[codes], []
    for at in range(0, len(codes) if limit else 0, PART_WORDS):
        left, turn = np.arange(at, min(at + PART_WORDS, len(codes))), 0
        while len(left := left[most[codes[left]] > turn]):
            skips = skipped(keys[left], turn, limit)
            varied.append(left[skips])
            left, turn = left[~skips], turn + 1
    again = np.concatenate([*varied, np.zeros(0, np.int64)])
    order, _ = merge_all(codes[again], limit, keys[again])
    out[again[order]] = len(short) + np.arange(len(again))
    long = np.flatnonzero(sizes[codes] > LONGEST)
    named = codes[long] if not limit else long  # without skipping, all occurrences are alike
    _, first, same = np.unique(named, return_index=True, return_inverse=True)
    found = [word_ids(words[codes[i]], merges.pieces, skip, keys[i].tobytes()) for i in long[first]]
    out[long] = len(short) + len(again) + same
    ids += [np.array(f, np.int32) for f in found]
    counts.append(np.array([len(f) for f in found], np.int64))
    return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))]), out


def encode(text: str, key: Column, skip: float = 0.1, model_file: str | None = None) -> Column:
    """Piece ids (array of int) of the whole text in column ``text``.

    ``skip`` is the chance of skipping a merge; 0 gives the model's usual encoding, but for
    runs of spaces, which stay single pieces. Every word draws by ``key`` (a bigint, such as a
    hash of the document's id) and its place in the text. Null and empty texts have no ids.
    ``model_file`` is read by the tasks; by default it is the public model in the folder
    TOKENIZER_DIR.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array, text_keys: pa.Array) -> pa.Array:
        merges = load_merges(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        # A piece spells a byte or more, counting the space before the text. Memory is taken as it fills.
        out, ends, at = np.empty(lengths.sum() + len(texts), np.int32), [np.zeros(1, np.int64)], 0
        for part in batches(texts, TEXT_BYTES):
            words, codes, borders = distinct_words(part)
            sizes, here = np.diff(borders), slice(at, at + len(part))
            own = mix(text_keys.slice(at, len(part)).to_numpy(zero_copy_only=False).view(np.uint64))
            keys = mix(np.repeat(own, sizes) + (np.arange(len(codes)) - np.repeat(borders[:-1], sizes)).astype(np.uint64))
            filled = lengths[here] > 0
            there = np.repeat(filled, sizes)
            flat, word_ends, codes = encode_words(words, codes[there], keys[there], skip, merges)
            done = np.concatenate([[0], np.cumsum(np.diff(word_ends)[codes])])
            start = ends[-1][-1]
            out[start:start + done[-1]] = lay_out(flat, word_ends, codes)
            ends.append(start + done[np.cumsum(sizes * filled)])
            at += len(part)
        ends = np.concatenate(ends)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out[:ends[-1]]))
    # Declared nondeterministic, or the optimizer would run it again for each use of its result.
    return ids.asNondeterministic()(text, key)


def decode(ids: str, model_file: str | None = None) -> Column:
    """The text that the piece ids in column ``ids`` spell."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        spelled = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).spelled
        flat = np.frombuffer(b"".join(spelled), np.uint8)
        ends = np.concatenate([[0], np.cumsum([len(p) for p in spelled])])
        out = [pa.array([], pa.string())]
        for at in range(0, len(lists), 1000):
            part = lists.slice(at, 1000).fill_null([])
            found = part.flatten().to_numpy(zero_copy_only=False)
            sizes = np.concatenate([[0], np.cumsum(ends[found + 1] - ends[found])])
            borders = sizes[np.concatenate([[0], np.cumsum(pc.list_value_length(part).to_numpy())])]
            data = lay_out(flat, ends, found).tobytes()
            # The space before the first word was added by the encoder.
            out.append(pa.array([data[a + 1:b].decode("utf-8", "replace") for a, b in zip(borders, borders[1:])],
                                pa.string()))
        return pa.concat_arrays(out)
    return text(ids)


def encode_documents(docs: DataFrame, skip: float = 0.1, seed: int = 0,
                     model_file: str | None = None) -> DataFrame:
    """``docs`` with a column ``ids`` of piece ids; one named so before is replaced.

    Skipped merges are drawn for every occurrence of a word, by ``seed``, doc_id and the
    word's place in the text.
    """
    return docs.withColumn("ids", encode("text", F.xxhash64(F.lit(seed), "doc_id"), skip, model_file))


def merge_dropout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document, a digest of their ids, and whether they decode to the text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", "ids", F.coalesce("text", F.lit("")).alias("text"),
                          decode("ids").alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"),
        (F.col("decoded") == F.col("text")).alias("lossless"))
