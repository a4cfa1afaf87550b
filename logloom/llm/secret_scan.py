"""Credentials in text: keyword hits first, anchored expressions there, then checksums.

One Aho-Corasick pass finds every place where a credential may begin. Only there is the
kind's expression tried, anchored at the hit. Tokens that carry a checksum count only if
it is right. Runs of hexadecimal digits have no keyword; one expression finds them.
"""

from __future__ import annotations

import functools
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

#: Words a credential begins with, in lower case, and the kind each may begin.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "ghp_": "checked", "gho_": "checked", "ghu_": "checked", "ghs_": "checked", "ghr_": "checked",
    "npm_": "checked",
}
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(body: str, checksum: str) -> bool:
    """Whether ``checksum`` is the CRC-32 of ``body`` in base 62, as such tokens end."""
    value = 0
    for digit in checksum:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


#: Per kind with keywords: its expression and what a match must fulfil.
RULES = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 12),
    "access": (ACCESS, lambda m: len(m[0]) >= 18),
    "checked": (CHECKED, lambda m: checksum_holds(m[1], m[2])),
}


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets in code points, by start, then kind as listed.

    Matches of one kind do not overlap: the leftmost counts, also when it then fails.
    """
    spans = [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(RULES, 0)
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in _keywords().iter(lowered))
    for start, kind in hits:
        expression, holds = RULES[kind]
        if start >= free[kind] and (m := expression.match(text, start)):
            free[kind] = m.end()
            if holds(m):
                spans.append((start, kind, m.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def secret_spans(text: str) -> Column:
    """Array of structs kind, start, stop: the secrets of column ``text``; null is empty."""

    @F.arrow_udf("array<struct<kind:string,start:long,stop:long>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[{"kind": k, "start": a, "stop": b} for a, k, b in find_secrets(t or "")]
             for t in texts.to_pylist()],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))
    return spans(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``: the spans found in its whole text.

    Null and empty texts have none. Repeated rows are each returned.
    """
    return docs.select("doc_id", secret_spans("text").alias("secrets"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, all spans, and a digest of the base kinds."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *map(number, BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
