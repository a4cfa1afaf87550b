"""Column-level helpers shared by the operators."""

from logloom.functions.text import (
    first_line, int32_text, int64_text, is_valid_utf8, java_trim, literal_split,
    strip_trailing_cr, utf8_text,
)
from logloom.functions.time import (
    epoch_millis, floor_to_seconds, parse_utc_timestamp, utc_date, utc_day_start,
)
