"""Time conversions and window bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# The start of the all-time ranking window.
DEFAULT_EPOCH = dt.date(2012, 1, 1)

# Ranking periods: 1 all time, 2 thirty days, 3 seven days, 4 ninety days.
PERIOD_ALLTIME, PERIOD_MONTH, PERIOD_WEEK, PERIOD_RECENT = 1, 2, 3, 4
PERIOD_DAYS = {PERIOD_MONTH: 30, PERIOD_WEEK: 7, PERIOD_RECENT: 90}


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_utc_datetime(value) -> dt.datetime:
    """Accept a date, a datetime or ISO text and return an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def midnight(value) -> Column:
    """A timestamp literal for 00:00 UTC of a date, independent of the session zone."""
    return F.lit(as_utc_datetime(as_date(value)))


def ts_lit(value) -> Column:
    return F.lit(as_utc_datetime(value))


def minus_years(day: dt.date, years: int = 1) -> dt.date:
    """Calendar subtraction: Feb 29 falls back to Feb 28."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def period_start(period: int, end_date, epoch=DEFAULT_EPOCH) -> dt.date:
    """First day of a ranking window ending (exclusively) at ``end_date``."""
    end_date = as_date(end_date)
    if period == PERIOD_ALLTIME:
        return as_date(epoch)
    return end_date - dt.timedelta(days=PERIOD_DAYS[period])


def to_epoch_micros(c) -> Column:
    """Timestamp to microseconds since 1970-01-01 UTC."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def from_epoch_micros(c) -> Column:
    """Microseconds since the epoch to a timestamp truncated to whole seconds."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(F.floor(c / F.lit(1_000_000)))


def to_epoch_seconds(c) -> Column:
    """Timestamp to whole seconds since the epoch (UTC)."""
    return F.unix_seconds(F.col(c) if isinstance(c, str) else c)


def whole_second(c) -> Column:
    """Truncate a timestamp down to the whole second."""
    return F.date_trunc("second", F.col(c) if isinstance(c, str) else c)


def parse_archive_time(c) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SSZ' as UTC; anything else is null."""
    c = F.col(c) if isinstance(c, str) else c
    # Both forms are read with an explicit zero offset, so the session zone never applies.
    plain = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    iso = F.when(c.endswith("Z"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    return F.coalesce(plain, iso)


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
