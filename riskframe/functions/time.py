"""Calendar parts of timestamps taken in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp whose session-zone fields are the UTC fields of ``ts``."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_wall_clock(ts))


def utc_month_start(ts: Column | str) -> Column:
    """First instant (UTC) of the calendar month of ``ts``."""
    wall = utc_wall_clock(ts)
    return F.make_timestamp(F.year(wall), F.month(wall), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def utc_date(ts: Column | str) -> Column:
    return F.to_date(utc_wall_clock(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a double (microsecond precision)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(1e6)
