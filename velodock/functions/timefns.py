"""Time helpers whose results never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts: Column | str, tz: str) -> Column:
    """Local wall-clock time of a UTC instant, as microseconds since 1970-01-01."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts: Column | str, tz: str) -> Column:
    """Local calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(local_micros(ts, tz) / F.lit(_US_PER_DAY)).cast("int")
    )


def local_wall_clock(ts: Column | str, tz: str) -> Column:
    """Local wall-clock time of an instant as ``timestamp_ntz``."""
    us = local_micros(ts, tz)
    day_us = F.pmod(us, F.lit(_US_PER_DAY))
    midnight = F.date_from_unix_date(F.floor(us / F.lit(_US_PER_DAY)).cast("int"))
    return midnight.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (day_us / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def local_second_of_day(ts: Column | str, tz: str) -> Column:
    """Seconds since local midnight (0 to 86399)."""
    return F.floor(F.pmod(local_micros(ts, tz), F.lit(_US_PER_DAY)) / F.lit(1_000_000)).cast("int")


def local_hour(ts: Column | str, tz: str) -> Column:
    """Local hour of day (0 to 23)."""
    return F.floor(F.pmod(local_micros(ts, tz), F.lit(_US_PER_DAY)) / F.lit(_US_PER_HOUR)).cast("int")


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole minutes from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # The remainder takes the dividend's sign, so this truncates toward zero.
    return ((diff - diff % F.lit(_US_PER_MINUTE)) / F.lit(_US_PER_MINUTE)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_US_PER_DAY)).cast("int"))


def utc_stamp(ts: Column | str) -> Column:
    """Compact UTC stamp ``yyyyMMdd'T'HHmmss'Z'`` of an instant."""
    us = F.unix_micros(_col(ts))
    day = F.date_from_unix_date(F.floor(us / F.lit(_US_PER_DAY)).cast("int"))
    sec = F.floor(F.pmod(us, F.lit(_US_PER_DAY)) / F.lit(1_000_000)).cast("int")
    return F.concat(
        F.regexp_replace(day.cast("string"), "-", ""),
        F.lit("T"),
        F.lpad((sec / 3600).cast("int").cast("string"), 2, "0"),
        F.lpad(((sec % 3600) / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((sec % 60).cast("string"), 2, "0"),
        F.lit("Z"),
    )
