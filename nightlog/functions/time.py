"""Time arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, exact to the microsecond; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(1_000_000.0)


def epoch_seconds(col) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp (no zone shift)."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", origin, _c(col))


def micros(col) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(col))


def from_micros(col) -> Column:
    """The zone-less timestamp of :func:`micros`."""
    return F.timestamp_add("MICROSECOND", _c(col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
