"""Local-time column expressions that do not depend on the session time zone.

Instants are stored as Spark ``timestamp`` values. ``from_utc_timestamp`` shifts
an instant by the zone's real offset at that instant, so ``unix_micros`` of the
result is the local wall clock counted from the epoch. Dates, hours and
weekdays are derived from that number with integer arithmetic, which keeps
every expression inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "America/Los_Angeles"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_micros(ts, tz: str = LOCAL_TZ) -> Column:
    """Local wall-clock time of an instant, as microseconds since 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts, tz: str = LOCAL_TZ) -> Column:
    """Local calendar date of an instant."""
    days = F.floor(local_wall_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts, tz: str = LOCAL_TZ) -> Column:
    """Local hour of day (0-23); both autumn 01:00 hours give 1."""
    wall = local_wall_micros(ts, tz)
    return F.floor(F.pmod(wall, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def local_weekday(ts, tz: str = LOCAL_TZ) -> Column:
    """Local ISO weekday, 1 = Monday .. 7 = Sunday."""
    return (F.weekday(local_date(ts, tz)) + 1).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, the partition key of stored buckets."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_instant(date_col, minutes_after_midnight: int = 0, tz: str = LOCAL_TZ) -> Column:
    """The instant at which a local date's wall clock shows the given minute of day.

    The zone's real offset on that date is used; an ambiguous autumn wall time
    takes its first occurrence.
    """
    wall = (F.unix_date(_col(date_col)).cast("long") * F.lit(MICROS_PER_DAY)
            + F.lit(minutes_after_midnight * MICROS_PER_MINUTE))
    return F.to_utc_timestamp(F.timestamp_micros(wall), tz)


def bucket_start(ts, width_seconds: int = 300) -> Column:
    """Start of the UTC-aligned interval of ``width_seconds`` that holds the instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_seconds * MICROS_PER_SECOND)))


def seconds_between(later, earlier) -> Column:
    """Elapsed seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def zone(tz: str) -> dt.tzinfo:
    """A zone name such as ``America/Los_Angeles`` or a fixed offset such as ``-07:53``."""
    if tz and tz[0] in "+-" and ":" in tz:
        sign = -1 if tz[0] == "-" else 1
        hours, minutes = tz[1:].split(":")
        return dt.timezone(sign * dt.timedelta(hours=int(hours), minutes=int(minutes)))
    return ZoneInfo(tz)


def to_instant(value, tz: str = LOCAL_TZ) -> dt.datetime:
    """Turn a parameter into an aware instant.

    A ``date`` means local midnight; a naive ``datetime`` or an ISO string
    without offset is local wall time in ``tz``; aware values are kept.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=zone(tz))
    return value.astimezone(dt.timezone.utc)


def to_date(value) -> dt.date:
    """Turn a date parameter (``date`` or ISO string) into a ``date``."""
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def day_bounds(day, tz: str = LOCAL_TZ) -> tuple[dt.datetime, dt.datetime]:
    """Instants of the local midnights that start and end a local date."""
    d = to_date(day)
    return to_instant(d, tz), to_instant(d + dt.timedelta(days=1), tz)
