"""Tokenization with merge dropout, token counts and token files."""

import os
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logloom.llm import merge_dropout, token_counts, token_files
from logloom.sources.tables import read_table

#: Texts with loose spaces, rare characters and strings that tokenizers treat specially.
ODD = [None, "", " ", "a", " a", "a ", "a  b", "a \n b", "\n", "x\ty", "▁ ▁x", "漢字 é ß 🙂", "<|endoftext|> a",
       "<s> </s> <0x41>", "word " * 50, "y" * 3000, "foo\r\nbar baz"]


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.MODEL)


@pytest.fixture(scope="module")
def docs(spark, data_root):
    odd = spark.createDataFrame([(10 ** 6 + i, t) for i, t in enumerate(ODD)] + [(None, "no id")],
                                "doc_id long, text string")
    return odd.unionByName(read_table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text"))


def test_pieces_spell_the_text(docs):
    out = []
    for seed in (0, 1, 1):
        rows = merge_dropout.encode_documents(docs, skip=0.3, seed=seed) \
            .withColumn("back", merge_dropout.decode("ids")).collect()
        assert all(r.back == (r.text or "") for r in rows)
        out.append({r.doc_id: r.ids for r in rows})
    assert out[0] != out[1] == out[2]


def test_without_dropout_pieces_are_the_usual_ones(docs, piece_file):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    rows = merge_dropout.encode_documents(docs, skip=0).collect()
    plain = [r for r in rows if r.text and "  " not in r.text and r.text[0] != " " and "▁" not in r.text]
    assert len(plain) > 200
    assert all(r.ids == model.encode(r.text) for r in plain)


def test_dropout_follows_seed_and_chance(piece_file):
    order = merge_dropout.load_pieces(piece_file).order
    cut = [len(merge_dropout.segment("▁international", order, p, b"k")) for p in (0, 0.5, 1)]
    assert cut[0] < cut[1] < cut[2] == len("▁international")


@pytest.mark.parametrize("word", ["of", "international", "x" + "international" * 5])
def test_every_occurrence_is_cut_anew(spark, piece_file, word):
    docs = spark.createDataFrame([(i, " ".join([word] * 2000)) for i in range(2)], "doc_id long, text string")
    pieces = merge_dropout.load_pieces(piece_file)
    usual = merge_dropout.word_ids(word, pieces, 0, b"")
    cuts = []
    for r in merge_dropout.encode_documents(docs, skip=0.1).orderBy("doc_id").collect():
        cuts.append([])
        for i in r.ids:
            if pieces.spelled[i].startswith(b" "):
                cuts[-1].append([])
            cuts[-1][-1].append(i)
    assert cuts[0] != cuts[1]
    one_by_one = [merge_dropout.word_ids(word, pieces, 0.1, b"%d" % i) for i in range(4000)]
    for found in cuts:
        assert len(found) == 2000 and usual in found and len(set(map(tuple, found))) > 1
        assert abs(found.count(usual) / 2000 - one_by_one.count(usual) / 4000) < 0.06
        assert abs(np.mean([*map(len, found)]) / np.mean([*map(len, one_by_one)]) - 1) < 0.05


def plain_count(word, scores):
    """Best score and its tokens, over all segmentations of a short word."""
    best = [(0.0, 0)]
    for i in range(1, len(word) + 1):
        size = len(word[i - 1].encode())
        options = [(best[i - 1][0] + token_counts.BYTE_SCORE * size, best[i - 1][1] + size)]
        options += [(best[j][0] + scores[word[j:i]], best[j][1] + 1) for j in range(i) if word[j:i] in scores]
        best.append(max(options, key=lambda x: x[0]))
    return best[-1][1]


def test_token_counts_equal_separate_scoring(docs, piece_file):
    logs = token_counts.learn_scores(docs)
    scores = dict(zip(token_counts.model_pieces(piece_file), logs.tolist()))
    got = docs.select("text", token_counts.count_tokens("text", logs).alias("c")).select("text", "c.*").collect()
    for r in got:
        words = r.text.split(" ") if r.text else []
        assert r.n_words == len(words)
        assert r.n_tokens == sum(plain_count("▁" + w, scores) for w in words)


def test_estimated_probabilities():
    """Made-up pieces: the words below are best told by "c" and by "ab", which comes last by rank."""
    pieces = ["a", "b", "c", "ba", "ab"]
    scores = token_counts.estimate_scores({"abab": 50, "ab": 50, "c": 10, "\u6f22": 3, "c" * 65: 9}, pieces, rounds=10)
    assert abs(np.exp(scores).sum() - 1) < 1e-9
    assert np.allclose(np.exp(scores[[2, 4]]), [595 / 745, 150 / 745], atol=1e-3) and scores[2] > scores[3]
    # each round makes the words likelier
    def likelihood(rounds):
        logs = dict(zip(pieces, token_counts.estimate_scores({"abab": 5, "ba": 2}, pieces, rounds)))
        return 5 * np.logaddexp.reduce([2 * logs["ab"], logs["a"] + logs["ba"] + logs["b"], 2 * (logs["a"] + logs["b"]),
                                        logs["ab"] + logs["a"] + logs["b"], logs["a"] + logs["b"] + logs["ab"]]) \
            + 2 * np.logaddexp(logs["ba"], logs["a"] + logs["b"])
    assert likelihood(1) < likelihood(2) < likelihood(5)


def segmentations(word, pieces):
    if not word:
        return [[]]
    return [[p, *rest] for p in pieces if word.startswith(p) for rest in segmentations(word[len(p):], pieces)]


def test_estimate_equals_listing_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "bab", "c"]
    words = {"": 4, "a": 1, "ab": 3, "abab": 2, "ababa": 5, "abc": 7, "b": 2, "cabab": 1, "cababbaba": 3}
    first = 1 / np.arange(1, 8)
    chance = dict(zip(pieces, first / first.sum()))
    want = Counter(dict.fromkeys(pieces, 0.1))
    for word, n in words.items():
        found = [(np.prod([chance[p] for p in s]), s) for s in segmentations(word, pieces)]
        for weight, s in found:
            for p in s:
                want[p] += n * weight / sum(w for w, _ in found)
    got = np.exp(token_counts.estimate_scores(words, pieces, rounds=1))
    assert np.allclose(got, [want[p] / want.total() for p in pieces], atol=1e-6)
    assert np.allclose(np.exp(token_counts.estimate_scores({}, pieces)), 1 / 7)


def test_words_are_scored_side_by_side():
    """Ten times the words take hardly more calls, as whole arrays of prefixes are scored at once."""
    def calls(n):
        seen = []
        words = {f"{i:06d}": 1 for i in range(n)}
        sys.setprofile(lambda frame, event, arg: seen.append(event))
        try:
            token_counts.estimate_scores(words, [*"0123456789", "00", "12"])
        finally:
            sys.setprofile(None)
        return len(seen)
    calls(10)  # prepares the pieces
    assert calls(5000) < 2 * calls(500)


def test_every_text_counts_for_the_probabilities(spark, piece_file):
    """Made-up texts: one rare word in each, and one text that is long."""
    texts = [f"the n{i}" for i in range(3000)] + ["of " * 5000 + "international"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = Counter("\u2581" + w for t in texts for w in t.split(" "))
    want = token_counts.estimate_scores(words, token_counts.model_pieces(piece_file))
    assert np.allclose(token_counts.learn_scores(docs), want, atol=1e-6)


def test_token_counts_of_no_documents(docs):
    logs = token_counts.learn_scores(docs.limit(0))
    assert docs.limit(0).select(token_counts.count_tokens("text", logs)).collect() == []


@pytest.mark.parametrize("counts", [[], [0, 0], [0, 5], [1, 1], [1] * 1000, [2 ** i for i in range(40)]])
def test_code_lengths(counts):
    lengths = token_files.code_lengths(np.array(counts, np.int64))
    used = [int(n) for n, c in zip(lengths, counts) if c]
    assert all(0 < n <= token_files.CODE_BITS for n in used)
    assert all(n == 0 for n, c in zip(lengths, counts) if not c)
    if len(used) > 1:
        assert sum(2.0 ** -n for n in used) == 1
    if len(used) == 1000:
        assert sum(used) == 24 * 9 + 976 * 10


def test_packed_ids_come_back():
    ids = np.random.default_rng(1).zipf(1.3, 5000) % 3000
    lengths = token_files.code_lengths(np.bincount(ids))
    codes, table = token_files.canonical_codes(lengths)
    for n in (0, 1, 511, 512, 513, 5000):
        bits, offsets = token_files.pack(ids[:n], codes, lengths)
        assert (token_files.unpack(bits, offsets, n, table) == ids[:n]).all()


def test_token_files_hold_every_document(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 20_000)
    token_files.write_token_files(docs, f"{scratch}/t")
    got = token_files.read_token_files(spark, f"{scratch}/t").orderBy("start").collect()
    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    start = 0
    want = sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        ids = tok.encode(w.text or "", add_special_tokens=False).ids + [2]
        assert (g.doc_id, g.start, g.n_tokens) == (w.doc_id, start, len(ids))
        assert np.frombuffer(g.ids, "<u4").tolist() == ids
        start += len(ids)


def test_report_and_empty_table(spark, data_root, docs, scratch):
    d = f"{data_root}/odd"
    rows = token_files.token_file_report(spark, d).collect()
    assert len(rows) == read_table(spark, d, "documents").count()
    assert any(r.ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes()) for r in rows)
    token_files.write_token_files(docs.limit(0), f"{scratch}/e")
    assert token_files.read_token_files(spark, f"{scratch}/e").count() == 0
