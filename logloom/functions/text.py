"""Text helpers: UTF-8 decoding, line handling, Java-style trimming, strict integers.

Everything here is a native Spark expression, so parsing stays inside whole-stage
code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim removes every character up to and including U+0020.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("make_valid_utf8", c.cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    """True when the bytes are valid UTF-8, null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("is_valid_utf8", c.cast("string"))


def strip_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the end of a line."""
    return F.when(line.endswith("\r"),
                  F.substring(line, F.lit(1), F.char_length(line) - 1)).otherwise(line)


def first_line(text: Column) -> Column:
    """Text before the first newline, with one trailing carriage return removed.

    Written so that ``text`` is referenced once: the decoded value is computed once per row.
    """
    return F.regexp_replace(F.substring_index(text, "\n", 1), "\r\\z", "")


def java_trim(col: Column) -> Column:
    """Trim characters up to U+0020 from both ends, as Java's ``String.trim`` does."""
    return F.btrim(col, F.lit(JAVA_TRIM_CHARS))


def literal_split(col: Column, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator (not a regex) into at most ``limit`` parts."""
    return F.split(col, F.lit("\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E"), limit)


def _strict_integer(col: Column, target: str) -> Column:
    ok = col.rlike(r"^[+-]?[0-9]+\z")  # $ would also match before a final line break
    return F.when(ok, col.try_cast(target))


def int32_text(col: Column) -> Column:
    """An optional sign and ASCII digits only, fitting 32 bits; otherwise null."""
    return _strict_integer(col, "int")


def int64_text(col: Column) -> Column:
    """An optional sign and ASCII digits only, fitting 64 bits; otherwise null."""
    return _strict_integer(col, "bigint")
