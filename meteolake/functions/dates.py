"""Date expressions: strict parsing, request windows, calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The archive is asked for days ending three days before the run date, and
# 31 dates in all: as_of - 33 up to as_of - 3, both included.
WINDOW_LAG_DAYS = 3
WINDOW_SPAN_DAYS = 30

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; anything else (``2024-3-7``, ``2024-02-30``) is NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def window_end(as_of: Column) -> Column:
    return F.date_sub(as_of, WINDOW_LAG_DAYS)


def window_start(as_of: Column) -> Column:
    return F.date_sub(as_of, WINDOW_LAG_DAYS + WINDOW_SPAN_DAYS)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", d).cast("date")


def epoch_day(d: Column) -> Column:
    return F.unix_date(d)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds, microseconds kept."""
    return (F.unix_micros(_ltz(later)) - F.unix_micros(_ltz(earlier))) / F.lit(1_000_000.0)


def _ltz(ts: Column) -> Column:
    # TIMESTAMP_NTZ values stand for UTC; the session zone is UTC.
    return ts.cast("timestamp")
