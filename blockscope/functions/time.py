"""UTC time helpers that do not depend on the session time zone.

Chain timestamps are epoch seconds. Day keys are ``timestamp_ntz`` values at
UTC midnight; they are computed with integer arithmetic and date casts, never
through zoned timestamps, so a session running in another zone gets the same
days.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(seconds) -> Column:
    """Epoch seconds → UTC calendar date (floor division, also for negative seconds)."""
    s = _col(seconds)
    days = (s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_day(seconds) -> Column:
    """Epoch seconds → UTC midnight of that day as ``timestamp_ntz``."""
    return utc_date(seconds).cast("timestamp_ntz")


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds → ``timestamp_ntz`` meaning UTC: the epoch plus that many seconds."""
    s = _col(seconds)
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), s.cast("decimal(18,6)"))


def month_start(ts) -> Column:
    """A ``timestamp_ntz`` or date → first day of its month at midnight, as ``timestamp_ntz``."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def day_bounds(ds: str) -> tuple[int, int]:
    """``YYYY-MM-DD`` → epoch seconds of 00:00:00 and 23:59:59 UTC that day, both inclusive."""
    day = _dt.date.fromisoformat(ds)
    start = calendar.timegm(day.timetuple())
    return start, start + SECONDS_PER_DAY - 1


def range_bounds(first_ds: str, last_ds: str) -> tuple[int, int]:
    """Inclusive epoch-second bounds from ``first_ds`` 00:00:00 to ``last_ds`` 23:59:59 UTC."""
    return day_bounds(first_ds)[0], day_bounds(last_ds)[1]


def parse_cutoff(cutoff) -> _dt.datetime:
    """A cutoff given as text or datetime → naive UTC datetime."""
    if isinstance(cutoff, _dt.datetime):
        return cutoff
    return _dt.datetime.fromisoformat(str(cutoff))
