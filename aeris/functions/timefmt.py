"""Wall-clock time parsing and display.

Feed times are local wall clock. A ``Z`` or UTC offset in the text is dropped,
not applied, so the stored value is the clock reading as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeris.config import DISPLAY

# An ISO-8601 date-time with minutes, optional seconds and fraction, and an
# optional Z or numeric offset.
_CLOCK = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_wall_clock(text: Column) -> Column:
    """ISO-8601 text to ``timestamp_ntz`` with any suffix dropped; NULL, empty or malformed gives NULL."""
    stripped = F.regexp_replace(text, _SUFFIX, "")
    # most texts have no suffix and need no second look
    return F.when(text.rlike(f"{_CLOCK}$"), text.try_cast("timestamp_ntz")).when(
        text.rlike(_CLOCK + _SUFFIX), stripped.try_cast("timestamp_ntz"))


def wall_clock_shape(text: Column) -> Column:
    """True when ``text`` is a well-formed date-time that parses; NULL input gives false."""
    return parse_wall_clock(text).isNotNull()


def display_time(ts: Column, zone: str = DISPLAY.zone, suffix: str = DISPLAY.suffix) -> Column:
    """Read ``ts`` as UTC, convert to ``zone`` and write ``YYYY-MM-DD HH:MM <suffix>``; NULL stays NULL."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))
    return F.concat(F.substring(local.cast("string"), 1, 16), F.lit(f" {suffix}"))


def _micros_between(later: Column, earlier: Column) -> Column:
    seconds = (later.cast("timestamp_ntz") - earlier.cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds of a wall-clock time since 1970-01-01, with no time-zone conversion."""
    return _micros_between(ts, F.lit("1970-01-01 00:00:00"))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a double, on wall-clock values (no zone shifts)."""
    return _micros_between(later, earlier).cast("double") / F.lit(3_600_000_000.0)
