"""Date and duration helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import floor_div

# Daily schedule: runs start at 10:00 UTC (05:00 local time) and have a one-hour limit.
LOCAL_ZONE = "-05:00"
RUN_TIME_UTC = timedelta(hours=10)
RUN_LIMIT = timedelta(minutes=60)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_datetime(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0
) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def local_date(ts: Column | str, tz: str = LOCAL_ZONE) -> Column:
    """The date of ``instant`` in ``zone``, an offset or a region such as ``America/Bogota``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(
        floor_div(local_micros, to_microseconds(DAY)).cast("int")
    )


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(ts), to_microseconds(HOUR)) * to_microseconds(HOUR)
    )


def elapsed_units(
    start: Column | str, end: Column | str, unit: timedelta = SECOND
) -> Column:
    """Return the number of whole units from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), to_microseconds(unit))


def next_daily_run(ts: Column | str, time_of_day: timedelta = RUN_TIME_UTC) -> Column:
    """Return the timestamp of the first daily run at or after ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros + F.pmod(to_microseconds(time_of_day) - micros, to_microseconds(DAY))
    )
