"""Token ids of a corpus in compact files, ordered by document.

A token file table is a folder with two Parquet tables. ``codebook`` holds the length of
each id's code; canonical Huffman codes follow from the lengths, which are limited so that
one table lookup decodes any code. ``blocks`` holds independent blocks of whole documents:
their ids and sizes, the coded bits, and the bit offset of every 512th token, from which
many places of a block are decoded at once.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.pretokens import batches, distinct_words, lay_out
from logloom.llm.store import written
from logloom.session import new_work_dir
from logloom.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
CODE_BITS = 16  # longest code, so ids below 65,536 can all have one
BLOCK_TOKENS = 1 << 20
STEP = 512  # tokens between two bit offsets
#: Letters and what follows them, if it begins with a sign that no token joins to a letter.
LETTERS_FIRST = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[\n!-/:-@\[-`{-~](?s:.*))$"
LOOSE_SPACE = re.compile(r" (?=\s|\Z)")


@functools.cache
def _tokenizer(path: str) -> tuple[Tokenizer, np.ndarray, list[str]]:
    """The tokenizer, which ids begin with a space, and its special tokens' strings."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tok = Tokenizer.from_file(path)
    if tok.get_vocab_size() > 1 << 16:
        raise ValueError(f"{path} has ids beyond 65,535")
    spaced = np.zeros(tok.get_vocab_size(), bool)
    for token, i in tok.get_vocab().items():
        spaced[i] = token[0] == "Ġ"
    return tok, spaced, [t.content for t in tok.get_added_tokens_decoder().values()]


def _encode_words(words: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids, ends) of words that begin with their only space: many are encoded as one text
    and told apart by the tokens that begin with a space."""
    tok, spaced, _ = _tokenizer(path)
    ids, sizes = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), 1 << 15):
        texts = ["".join(words[i:i + 512]) for i in range(at, min(at + (1 << 15), len(words)), 512)]
        part = np.concatenate([np.array(e.ids, np.uint16)
                               for e in tok.encode_batch_fast(texts, add_special_tokens=False)])
        starts = np.flatnonzero(spaced[part])
        ids.append(part)
        sizes.append(np.diff(np.append(starts, len(part))))
    return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids, borders): the ids that the tokenizer gives each whole text; null is empty.

    The tokenizer never joins a word to the space after it, so texts are encoded word by
    word and each distinct word once. Texts with loose spaces (before white space or at the
    end) or with the string of a special token are encoded whole.
    """
    tok, _, special = _tokenizer(path)
    values = [t or "" for t in texts.to_pylist()]
    whole = [i for i, t in enumerate(values) if not t or LOOSE_SPACE.search(t) or any(s in t for s in special)]
    for i in whole:
        values[i] = None
    words, codes, borders = distinct_words(pa.array(values, pa.string()))
    first = np.zeros(len(codes), np.int64)
    first[borders[:-1]] = 1  # a text's first word has no space before it
    codes = codes + first * len(words)
    there = np.bincount(codes, minlength=1) > 0
    used, codes = np.flatnonzero(there), (np.cumsum(there) - 1)[codes]
    inner = int(np.searchsorted(used, len(words)))
    # Most words differ only in what follows their letters: letters and rest are encoded apart.
    spaced = pa.array(words, pa.string()).take(pa.array(used[:inner]))
    cut = pc.extract_regex(spaced, LETTERS_FIRST)
    heads = pc.coalesce(pc.struct_field(cut, 0), spaced).dictionary_encode()
    tails = pc.coalesce(pc.struct_field(cut, 1), pa.scalar("")).dictionary_encode()
    alone = tails.dictionary.to_pylist() + [words[c - len(words)] for c in used[inner:]]
    ids, ends = _encode_words([" " + w for w in heads.dictionary.to_pylist()], path)
    more = [e.ids for e in tok.encode_batch_fast(alone, add_special_tokens=False)]
    ids = np.concatenate([ids, np.fromiter((i for x in more for i in x), np.uint16)])
    ends = np.concatenate([ends, ends[-1] + np.cumsum([len(x) for x in more], dtype=np.int64)])
    first_alone = len(heads.dictionary)
    halves = np.stack([heads.indices.to_numpy(), tails.indices.to_numpy() + first_alone], axis=1).ravel()
    parts = np.concatenate([halves, np.arange(first_alone + len(tails.dictionary), len(ends) - 1)])
    sizes = (ends[1:] - ends[:-1])[parts]
    ids = lay_out(ids, ends, parts)
    # Two parts make a word after a space, one a text's first word.
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([
        np.arange(0, 2 * inner, 2), np.arange(2 * inner, len(parts) + 1)])]
    out = lay_out(ids, ends, codes)
    sizes = np.diff(np.concatenate([[0], np.cumsum((ends[1:] - ends[:-1])[codes])])[borders])
    if any(len(texts[i].as_py() or "") for i in whole):
        parts = np.split(out, np.cumsum(sizes)[:-1])
        for i, e in zip(whole, tok.encode_batch_fast([texts[i].as_py() or "" for i in whole], add_special_tokens=False)):
            parts[i] = np.array(e.ids, np.uint16)
        out, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
    return out, np.concatenate([[0], np.cumsum(sizes)])


def token_ids(text: str, end_id: int, tokenizer_file: str | None = None) -> Column:
    """The ids of the text in column ``text`` and ``end_id``, as 16-bit little-endian binary."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        out = []
        for part in batches(texts):
            ids, borders = encode_texts(part, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
            borders = borders + np.arange(len(borders))
            ended = np.full(borders[-1], end_id, "<u2")
            inside = np.ones(len(ended), bool)
            inside[borders[1:] - 1] = False
            ended[inside] = ids
            out.append(pa.Array.from_buffers(pa.large_binary(), len(part), [
                None, pa.py_buffer(2 * borders), pa.py_buffer(ended)]).cast(pa.binary()))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())
    return encode(text)


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """Code length of each id, 0 for unused ones: the shortest coding with codes of at most
    ``limit`` bits, by merging packages level by level."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = row = counts[used]
    is_leaf = [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        packages = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        order = np.argsort(np.concatenate([leaves, packages]), kind="stable")
        row = np.concatenate([leaves, packages])[order]
        is_leaf.append(order < len(leaves))
    take = 2 * len(used) - 2
    for level in reversed(is_leaf):
        n = int(level[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, table): the code of each id, and id * 32 + length by the next CODE_BITS bits."""
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    span = 1 << (CODE_BITS - lengths[used])
    codes = np.zeros(len(lengths), np.int64)
    codes[used] = (np.cumsum(span) - span) >> (CODE_BITS - lengths[used])
    table = np.zeros(1 << CODE_BITS, np.int64)
    filled = np.repeat(used * 32 + lengths[used], span)
    table[:len(filled)] = filled
    return codes, table


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded bits of ``ids`` and the bit offset of every STEP-th of them."""
    size = lengths[ids]
    ends = np.cumsum(size)
    at = ends - size
    placed = codes[ids] << (64 - (at & 31) - size - 1)  # one bit lower, to stay positive
    total = int(ends[-1]) if len(ends) else 0
    n = (total >> 5) + 2
    words = np.bincount(at >> 5, placed >> 31, n) + np.bincount((at >> 5) + 1, (placed & 0x7FFFFFFF) << 1, n)
    return words.astype(np.int64).astype(">u4").tobytes()[:(total + 7) // 8], at[::STEP]


def unpack(bits: bytes, offsets: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids coded in ``bits``, decoded from all offsets at once."""
    data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.int64)
    ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at = np.array(offsets, np.int64)
    out = np.zeros((STEP, len(at)), np.int64)
    last = len(ahead) - 1
    for i in range(min(STEP, n)):
        found = table[ahead[np.minimum(at >> 3, last)] >> (32 - CODE_BITS - (at & 7)) & ((1 << CODE_BITS) - 1)]
        out[i] = found >> 5
        at += found & 31
    return out.T.ravel()[:n]


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer_file: str | None = None) -> None:
    """Write the token ids of ``docs``, each document's followed by ``end_id``, to ``path``.

    Documents are in ascending order of doc_id, null first; rows with the same doc_id are in
    the order of their ids. Null and empty texts have just the end id.
    """
    encoded = written(docs.select("doc_id", token_ids("text", end_id, tokenizer_file).alias("ids")), "token_files")

    def count(batches):
        total = np.zeros(1 << 16, np.int64)
        for b in batches:
            ids = np.frombuffer(b"".join(b.column(0).to_pylist()), "<u2")
            for at in range(0, len(ids), BLOCK_TOKENS):
                total += np.bincount(ids[at:at + BLOCK_TOKENS], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])
    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")) \
        .toPandas()  # at most the vocabulary
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    lengths = code_lengths(total)
    docs.sparkSession.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)],
                                      "id int, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    codes, _ = canonical_codes(lengths)

    def blocks(batches):
        part, done, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block():
            ids = np.concatenate([x for _, x in held]).astype(np.int64)
            bits, offsets = pack(ids, codes, lengths)
            return pa.RecordBatch.from_pylist([{
                "part": part, "first": done, "n": len(ids), "doc_ids": [d for d, _ in held],
                "sizes": [len(x) for _, x in held], "offsets": offsets, "bits": bits}], schema=layout)
        for b in batches:
            for doc_id, ids in zip(b.column(0).to_pylist(), b.column(1)):
                held.append((doc_id, np.frombuffer(ids.as_py(), "<u2")))
                size += len(held[-1][1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    done, held, size = done + size, [], 0
        if held:
            yield block()
    layout = pa.schema([("part", pa.int64()), ("first", pa.int64()), ("n", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("offsets", pa.list_(pa.int64())), ("bits", pa.binary())])
    encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(
        blocks, "part long, first long, n long, doc_ids array<long>, sizes array<long>, "
                "offsets array<long>, bits binary").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in ``path``; start counts the ids of all
    documents before, ids are 32-bit little-endian binary."""
    blocks = spark.read.parquet(f"{path}/blocks")
    lengths = spark.read.parquet(f"{path}/codebook").toPandas()
    by_id = np.zeros(int(lengths["id"].max()) + 1 if len(lengths) else 1, np.int64)
    by_id[lengths["id"].to_numpy(np.int64)] = lengths["bits"].to_numpy(np.int64)
    _, table = canonical_codes(by_id)
    before, total = {}, 0
    for r in blocks.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():  # a row per task
        before[r["part"]], total = total, total + r["n"]

    def documents(batches):
        for b in batches:
            for r in b.to_pylist():
                ids = unpack(r["bits"], r["offsets"], r["n"], table).astype("<u4")
                ends = np.cumsum(r["sizes"])
                starts = ends - r["sizes"]
                for at in range(0, len(ends), 4096):
                    part = slice(at, at + 4096)
                    yield pa.record_batch([
                        pa.array(r["doc_ids"][part], pa.int64()),
                        pa.array(before[r["part"]] + r["first"] + starts[part]),
                        pa.array(np.array(r["sizes"][part], np.int64)),
                        pa.array([ids[s:e].tobytes() for s, e in zip(starts[part], ends[part])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
    return blocks.select("part", "first", "n", "doc_ids", "sizes", "offsets", "bits").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files; report each document's place and checksum in them."""
    path = new_work_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
