"""Alert presence, payload element access and audit stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def alert_presence(count: Column) -> tuple[Column, Column]:
    """(count with a missing value as 0, whether it is above 0)."""
    filled = F.coalesce(count, F.lit(0)).cast("bigint")
    return filled, filled > F.lit(0)


def array_value(values: Column, position: Column) -> Column:
    """Element at a 0-based position; NULL when the array is absent or too short."""
    return F.get(values, position)


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, text, or an existing column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def audit_columns(source: str | None = None, as_of=None) -> dict[str, Column]:
    """Audit stamps from one clock reading: ``source`` tag and ``ingested_at``.

    ``as_of`` defaults to the query's current time as wall clock.
    """
    clock = F.current_timestamp().cast("timestamp_ntz") if as_of is None else wall_clock(as_of)
    stamps = {"ingested_at": clock}
    if source is not None:
        stamps["source"] = F.lit(source)
    return stamps
