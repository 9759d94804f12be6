"""Processing-time batch arithmetic on timestamp columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def batch_end(ts: Column, interval_seconds: int) -> Column:
    """End of the epoch-aligned window ``[end - interval, end)`` holding ``ts``.

    An instant exactly on a boundary belongs to the window that starts there.
    """
    step = interval_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)) + F.lit(step))


def seconds_before(ts: Column, seconds: int) -> Column:
    """``ts`` minus a fixed number of seconds."""
    return ts - F.make_dt_interval(secs=F.lit(seconds))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def format_utc(ts: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
