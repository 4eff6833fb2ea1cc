"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000

ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def utc_date(col: Column) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def in_utc_year(col: Column, year: int) -> Column:
    """True when the instant falls in the UTC calendar year ``year``.

    Compared with timestamp literals, so Parquet scans can skip row groups.
    """
    start = datetime(year, 1, 1, tzinfo=timezone.utc)
    end = datetime(year + 1, 1, 1, tzinfo=timezone.utc)
    return (col >= F.lit(start)) & (col < F.lit(end))


def delay_micros(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def iso_instant(col: Column) -> Column:
    """Parse ISO-8601 text with optional fraction and a ``Z`` or offset; junk gives null."""
    return F.try_to_timestamp(col, F.lit(ISO_INSTANT_PATTERN))
