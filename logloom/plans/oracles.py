"""Expected-result SQL for the jobs whose result plain SQL can state exactly.

The SQL is DuckDB's dialect over the raw tables registered as views under their names.
It is kept beside the jobs in ``plans/sql/<job>.sql`` and used by the tests to check
each job against an independent formulation. ``{{utf8:expr}}`` in a file stands for the
bytes ``expr`` decoded as UTF-8 with each invalid sequence replaced by U+FFFD (the
maximal-subpart rule), which DuckDB has no built-in for, and ``{{shared:name}}`` for the
common table expressions in ``plans/sql/shared/<name>.sql``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

#: Live jobs whose result equals that of a job on stored tables.
SAME_RESULT = {"stream_trade_sequences": "detect_trade_sequences", "stream_device_sessions": "device_activity_sessions"}

# One byte of a hex string spaced as "XY ", by range.
_ASCII = "[0-7][0-9A-F] "
_CONT = "[89AB][0-9A-F] "
# Well-formed UTF-8 sequences (Unicode table 3-7) over spaced hex.
_VALID = (
    f"{_ASCII}"
    f"|(C[2-9A-F]|D[0-9A-F]) {_CONT}"
    f"|E0 [AB][0-9A-F] {_CONT}"
    f"|(E[1-9A-C]|E[EF]) {_CONT}{_CONT}"
    f"|ED [89][0-9A-F] {_CONT}"
    f"|F0 (9[0-9A-F]|[AB][0-9A-F]) {_CONT}{_CONT}"
    f"|F[1-3] {_CONT}{_CONT}{_CONT}"
    f"|F4 8[0-9A-F] {_CONT}{_CONT}"
)
# Maximal subparts: the longest prefixes of a well-formed sequence that are cut short.
_PARTIAL = (
    f"E0 [AB][0-9A-F] |(E[1-9A-C]|E[EF]) {_CONT}|ED [89][0-9A-F] "
    f"|F0 (9[0-9A-F]|[AB][0-9A-F]) ({_CONT})?|F[1-3] {_CONT}({_CONT})?|F4 8[0-9A-F] ({_CONT})?"
)
_TOKEN = f"({_VALID}|{_PARTIAL}|[0-9A-F][0-9A-F] )"


def duckdb_utf8(expr: str) -> str:
    """DuckDB expression decoding the BLOB ``expr`` as UTF-8 with replacement characters."""
    spaced = f"regexp_replace(hex({expr}), '(..)', '\\1 ', 'g')"
    tokens = f"regexp_extract_all({spaced}, '{_TOKEN}')"
    fixed = (f"list_transform({tokens}, lambda tok: CASE WHEN regexp_full_match(tok, '({_VALID})') "
             f"THEN tok ELSE 'EF BF BD ' END)")
    slow = f"decode(unhex(replace(array_to_string({fixed}, ''), ' ', '')))"
    return f"(CASE WHEN {expr} IS NULL THEN NULL ELSE coalesce(try(decode({expr})), {slow}) END)"


_MACRO = re.compile(r"\{\{utf8:([^}]+)\}\}")


_SHARED = re.compile(r"\{\{shared:(\w+)\}\}")


def _shared(m: re.Match) -> str:
    with open(os.path.join(SQL_DIR, "shared", f"{m.group(1)}.sql"), encoding="utf-8") as f:
        return f.read().rstrip()


def expand(sql: str) -> str:
    sql = _SHARED.sub(_shared, sql)
    return _MACRO.sub(lambda m: duckdb_utf8(m.group(1).strip()), sql)


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, for every ``plans/sql/<job>.sql``."""
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                    out[name[:-4]] = expand(f.read())
    return out | {live: out[stored] for live, stored in SAME_RESULT.items() if stored in out}
