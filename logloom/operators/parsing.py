"""Rule-driven parsing of log lines into typed records.

A parse rule is plain data (stored as JSON text in the rule table). On the driver it
becomes Spark column expressions, so parsing runs inside whole-stage code generation on
the executors; no per-row Python is involved.

Two rule kinds exist:

* ``split``: split the line on a separator into named fields, optionally trimming and
  limiting the number of parts (the last part keeps the rest of the line). Fields may be told
  to read blank text as null, or a comma before the fraction as a point.
* ``extract``: match the whole line against a small pattern language with named slots,
  such as ``<time> <level> <class> <int:rowNum> | <content>``. ``<time>`` is a clock time
  ``HH:mm:ss`` with an optional fraction after ``:``, ``.`` or ``,``; ``<int:...>`` an
  optionally signed integer; any other slot takes the longest text that still lets the
  rest of the line match, left to right.

Typed records are then produced by :func:`parse_frame`, which converts text fields to the
declared Spark types and rejects a record when a required field is missing or does not
convert.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import first_line, int32_text, java_trim, literal_split
from logloom.functions.time import MICROS_PER_DAY, parse_utc_timestamp

# Slot regexes of the extract pattern language.
TIME_SLOT = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[:.,][0-9]+)?"
INT_SLOT = r"[+-]?[0-9]+"
TEXT_SLOT = r".*"
NO_SPACE_SLOT = r"[^ ]*"

# Shapes accepted before a text field is converted to a typed value.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


@dataclass(frozen=True)
class ParseRule:
    """One topic's parse rule."""

    rule_id: str
    kind: str
    fields: tuple[str, ...]
    required: tuple[str, ...] = ()
    separator: str | None = None
    is_regex: bool = False
    keep_empty: bool = True
    trim: bool = False
    limit: int = -1
    pattern: str | None = None
    read: str = "lines"
    blank_as_null: tuple[str, ...] = ()
    decimal_comma: tuple[str, ...] = ()

    @classmethod
    def from_dict(cls, spec: dict) -> "ParseRule":
        if "split" in spec:
            s = spec["split"]
            return cls(rule_id=spec.get("id"), kind="split", fields=tuple(s["fields"]),
                       required=tuple(spec.get("required", ())), separator=s["separator"],
                       is_regex=bool(s.get("regex", False)),
                       keep_empty=bool(s.get("keepEmpty", True)), trim=bool(s.get("trim", False)),
                       limit=int(s.get("limit", -1) or -1), read=spec.get("read", "lines"),
                       blank_as_null=tuple(s.get("blankAsNull", ())),
                       decimal_comma=tuple(s.get("decimalComma", ())))
        if "extract" in spec:
            e = spec["extract"]
            return cls(rule_id=spec.get("id"), kind="extract", fields=tuple(e["fields"]),
                       required=tuple(spec.get("required", ())), pattern=e["pattern"],
                       read=spec.get("read", "lines"))
        raise ValueError(f"rule {spec.get('id')!r} has neither a split nor an extract spec")

    @classmethod
    def from_json(cls, text: str) -> "ParseRule":
        return cls.from_dict(json.loads(text))


# The transaction-log rule: eleven '|'-separated fields, trimmed, empty strings kept.
TRANS_RULE = ParseRule.from_dict({
    "id": "trans_rule", "read": "lines",
    "split": {"separator": "|", "regex": False, "keepEmpty": True, "trim": True, "limit": 11,
              "fields": ["trans_date", "trans_code", "trans_channel_id", "trans_start_datetime",
                         "trans_end_datetime", "trans_cust_time", "trans_org_id", "trans_clerk",
                         "trans_return_code", "trans_err_msg", "trans_tuexdo_name"]},
    "required": ["trans_date", "trans_start_datetime", "trans_end_datetime", "trans_cust_time"],
})

# The device trade-log rule: clock time, level, class, step code and free content.
TRADE_RULE = ParseRule.from_dict({
    "id": "trade_rule", "read": "lines",
    "extract": {"pattern": "<time> <level> <class> <int:rowNum> | <content>",
                "fields": ["transTime", "logLevel", "className", "rowNum", "logContent"]},
    "required": ["transTime", "rowNum"],
})

# Declared Spark types of the typed tables; fields not listed stay text.
TRANS_TYPES = {
    "trans_date": "date",
    "trans_start_datetime": "timestamp",
    "trans_end_datetime": "timestamp",
    "trans_cust_time": "double",
}
TRADE_TYPES = {"rowNum": "int"}


def _split_parts(line: Column, rule: ParseRule) -> Column:
    if rule.is_regex:
        return F.split(line, F.lit(rule.separator), rule.limit)
    return literal_split(line, rule.separator, rule.limit)


def _split_texts(parts: Column, rule: ParseRule) -> dict[str, Column]:
    out = {}
    for i, name in enumerate(rule.fields):
        value = F.get(parts, i)
        if rule.trim:
            value = java_trim(value)
        if not rule.keep_empty or name in rule.blank_as_null:
            value = F.when(value != "", value)
        if name in rule.decimal_comma:
            value = F.regexp_replace(value, ",([0-9]+)$", ".$1")
        out[name] = value
    return out


_SLOT = re.compile(r"<(?:(\w+):)?(\w+)>")


def extract_regex(pattern: str) -> tuple[str, list[str]]:
    """Java regex for an extract pattern, anchored at both ends, and its slot names."""
    pieces, names, pos = ["(?s)^"], [], 0
    previous_text = False
    for m in _SLOT.finditer(pattern):
        literal = pattern[pos:m.start()]
        if literal:
            pieces.append(re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", literal))
        kind, name = m.group(1), m.group(2)
        if name == "time" and kind is None:
            pieces.append(f"({TIME_SLOT})")
        elif kind == "int":
            pieces.append(f"({INT_SLOT})")
        elif previous_text and literal == " " and pos > 0:
            # A text slot right after "<text> " can never hold a space: the greedy slot
            # before it would have taken the text up to that space. Saying so keeps the
            # regex from backtracking quadratically without changing any capture.
            pieces.append(f"({NO_SPACE_SLOT})")
        else:
            pieces.append(f"({TEXT_SLOT})")
        previous_text = kind is None and name != "time"
        names.append(name)
        pos = m.end()
    tail = pattern[pos:]
    if tail:
        pieces.append(re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", tail))
    pieces.append("$")
    return "".join(pieces), names


#: Stands between the slots of a matched line; lines that hold it themselves are rare.
MARK = "\x01"


def _joined_slots(line: Column, regex: str, n: int) -> Column:
    """The slots of a matching line, each after a mark: one regex run for all of them."""
    return F.regexp_replace(line, regex, "".join(f"{MARK}${i}" for i in range(1, n + 1)))


def _slot_texts(line: Column, joined: Column, regex: str, n: int) -> Column:
    """An array of an empty text and the slots' texts; null for lines that don't match."""
    by_slot = F.array(F.lit(""), *[F.regexp_extract(line, regex, i) for i in range(1, n + 1)])
    return F.when(line.contains(MARK), F.when(line.rlike(regex), by_slot)) \
        .when(joined.startswith(MARK), F.split(joined, MARK, n + 1))


def convert(text: Column, spark_type: str) -> Column:
    """Convert one text field to ``spark_type``; null when the text does not fit."""
    if spark_type == "string":
        return text
    if spark_type == "date":
        return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))
    if spark_type == "timestamp":
        return F.when(text.rlike(DATETIME_SHAPE), parse_utc_timestamp(text))
    if spark_type == "double":
        return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast("double"))
    if spark_type == "int":
        return int32_text(text)
    if spark_type == "bigint":
        return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    raise ValueError(f"unsupported type {spark_type}")


def conform_checks(texts: dict[str, Column], typed: dict[str, Column], types: dict[str, str],
                   required: tuple[str, ...]) -> Column:
    """Acceptance of converted fields: every required field present and converted, and
    every other present typed field converted."""
    ok = F.lit(True)
    for name in texts:
        t = types.get(name, "string")
        if name in required:
            ok = ok & typed[name].isNotNull()
        elif t != "string":
            ok = ok & (texts[name].isNull() | typed[name].isNotNull())
    return ok


def parse_frame(df: DataFrame, line_col: str, rule: ParseRule, types: dict[str, str],
                prefix: str = "", guard: Column | None = None) -> DataFrame:
    """Apply ``rule`` to ``line_col`` and add typed fields and ``<prefix>_accepted``.

    The work is staged in successive projections so that the costly step (one split, or
    one regex match) is evaluated once per row, and later steps read its result. With a
    ``guard``, only rows passing it are parsed (the others get nulls and ``False``), which
    lets several rules share one scan.
    """
    line = F.col(line_col)
    active = line.isNotNull() if guard is None else (guard & line.isNotNull())
    active = F.coalesce(active, F.lit(False))
    p = prefix
    if rule.kind == "split":
        staged = df.withColumn(f"{p}_parts", F.when(active, _split_parts(line, rule)))
        texts = _split_texts(F.col(f"{p}_parts"), rule)
        layout = active
    else:
        regex, slots = extract_regex(rule.pattern)
        if len(slots) != len(rule.fields):
            raise ValueError(f"rule {rule.rule_id!r}: {len(slots)} slots, {len(rule.fields)} fields")
        staged = df.withColumn(f"{p}_joined", F.when(active, _joined_slots(line, regex, len(slots)))) \
            .withColumn(f"{p}_parts", _slot_texts(line, F.col(f"{p}_joined"), regex, len(slots))).drop(f"{p}_joined")
        texts = {name: F.get(f"{p}_parts", i + 1) for i, name in enumerate(rule.fields)}
        layout = F.col(f"{p}_parts").isNotNull()
    staged = staged.withColumns({f"{p}_t_{n}": c for n, c in texts.items()}) \
        .withColumn(f"{p}_layout", layout)
    text_cols = {n: F.col(f"{p}_t_{n}") for n in rule.fields}
    typed = {n: convert(text_cols[n], types.get(n, "string")) for n in rule.fields}
    staged = staged.withColumns({f"{p}{n}": c for n, c in typed.items()})
    ok = F.col(f"{p}_layout") & conform_checks(
        text_cols, {n: F.col(f"{p}{n}") for n in rule.fields}, types, rule.required)
    staged = staged.withColumn(f"{p}_accepted", F.coalesce(ok, F.lit(False)))
    return staged.drop(*[f"{p}_t_{n}" for n in rule.fields], f"{p}_layout", f"{p}_parts")


def parse_trans_frame(df: DataFrame, line_col: str, rule: ParseRule = TRANS_RULE,
                      prefix: str = "", guard: Column | None = None) -> DataFrame:
    """Typed transaction records from transaction-log lines."""
    return parse_frame(df, line_col, rule, TRANS_TYPES, prefix, guard)


def clock_micros(trans_time: Column) -> Column:
    """Microseconds since midnight of ``HH:mm:ss[<sep>fraction]``; null for an impossible time."""
    rx = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[:.,]([0-9]+))?$"
    hh = F.regexp_extract(trans_time, rx, 1).try_cast("int")
    mm = F.regexp_extract(trans_time, rx, 2).try_cast("int")
    ss = F.regexp_extract(trans_time, rx, 3).try_cast("int")
    frac = F.rpad(F.substring(F.regexp_extract(trans_time, rx, 4), 1, 6), 6, "0").cast("bigint")
    valid = (hh < 24) & (mm < 60) & (ss < 60)
    return F.when(valid, ((hh * 3600 + mm * 60 + ss).cast("bigint") * 1_000_000) + frac)


def trade_event_time(trans_time: Column, envelope_ts: Column) -> Column:
    """Event time of a trade line that carries only a clock time.

    The date comes from the envelope timestamp (UTC). A line time more than twelve hours
    after the envelope time belongs to the previous day (the line crossed midnight before
    it was produced).
    """
    env = F.unix_micros(envelope_ts)
    candidate = env - F.pmod(env, F.lit(MICROS_PER_DAY)) + clock_micros(trans_time)
    half_day = MICROS_PER_DAY // 2
    return F.timestamp_micros(
        F.when(candidate > env + half_day, candidate - MICROS_PER_DAY).otherwise(candidate))


def parse_trade_frame(df: DataFrame, line_col: str, ts_col: str, rule: ParseRule = TRADE_RULE,
                      prefix: str = "", guard: Column | None = None) -> DataFrame:
    """Typed trade records from trade-log lines, with ``<prefix>event_time``.

    The date of a trade line comes from the envelope timestamp in ``ts_col``.
    """
    parsed = parse_frame(df, line_col, rule, TRADE_TYPES, prefix, guard)
    p = prefix
    time_field = f"{p}{rule.fields[0]}"
    parsed = parsed.withColumn(
        f"{p}event_time",
        F.when(F.col(f"{p}_accepted"), trade_event_time(F.col(time_field), F.col(ts_col))))
    return parsed.withColumn(f"{p}_accepted",
                             F.col(f"{p}_accepted") & F.col(f"{p}event_time").isNotNull())


def message_line(value_text: Column) -> Column:
    """The line a rule reads: the first line of the decoded message value."""
    return first_line(value_text)
