"""The event archive: day, month or year slices in nested, flat or legacy layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold import schemas
from starfold.functions.time import as_date, midnight


def period_bounds(year: int, month: int | None = None, day: int | None = None) -> tuple[dt.date, dt.date]:
    """First day and the day after the last of a calendar day, month or year."""
    if day is not None:
        if month is None:
            raise ValueError("a day needs a month")
        start = dt.date(year, month, day)
        return start, start + dt.timedelta(days=1)
    if month is not None:
        start = dt.date(year, month, 1)
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        return start, nxt
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def check_period_closed(year: int, month: int | None, day: int | None, as_of) -> None:
    """Refuse a day at or after ``as_of`` and a whole year that is not over.

    Months are not checked.
    """
    as_of = as_date(as_of)
    if day is not None:
        if dt.date(year, month, day) >= as_of:
            raise ValueError(f"day {year}-{month:02d}-{day:02d} is not over as of {as_of}")
    elif month is None and year >= as_of.year:
        raise ValueError(f"year {year} is not over as of {as_of}")


def slice_period(events: DataFrame, year: int, month: int | None = None,
                 day: int | None = None) -> DataFrame:
    """Rows with period start <= created_at < period end (UTC)."""
    start, end = period_bounds(year, month, day)
    return events.filter((F.col("created_at") >= midnight(start))
                         & (F.col("created_at") < midnight(end)))


def scan_archive(spark: SparkSession, path: str, year: int, month: int | None = None,
                 day: int | None = None, *, as_of, fmt: str = "parquet",
                 schema=schemas.ARCHIVE_EVENTS) -> DataFrame:
    """Read one closed day, month or year of the archive.

    The period is checked before anything is read. The time filter reaches
    the scan, so Parquet row groups (or date partitions) outside the period
    are skipped.
    """
    check_period_closed(year, month, day, as_of)
    reader = spark.read.schema(schema)
    raw = reader.json(path) if fmt == "json" else reader.format(fmt).load(path)
    return slice_period(raw, year, month, day)
