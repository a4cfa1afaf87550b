"""Time helpers that do not depend on the session time zone.

Log times are UTC wall-clock texts. Parsing them with an explicit ``Z`` suffix and
doing day arithmetic on epoch microseconds keeps results identical whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def parse_utc_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,9}]`` read as UTC; fractions cut to microseconds.

    The text must already be validated by shape; impossible values give null.
    """
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def _floor_micros(ts: Column, step: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(step))


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC of the day holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def epoch_millis(ts: Column) -> Column:
    """Whole epoch milliseconds of ``ts`` (floor)."""
    return ((_floor_micros(ts, 1000)) / 1000).cast("bigint")


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, seconds * 1_000_000))
