"""Time helpers over TIMESTAMP_NTZ values (no zone, microseconds)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value: dt.datetime | dt.date | str | Column | None) -> Column:
    """A TIMESTAMP_NTZ literal. A bare date means midnight of that day."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    # Parsed from text, so neither the Python process's nor the session's time zone
    # can shift the wall-clock value.
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.to_timestamp_ntz(F.lit(value.isoformat()), F.lit("yyyy-MM-dd"))
    text = str(value).strip()
    fmt = "yyyy-MM-dd" if len(text) == 10 else "yyyy-MM-dd HH:mm:ss"
    return F.to_timestamp_ntz(F.lit(text), F.lit(fmt))


def days_before(now: Column, days: int) -> Column:
    """now minus n days, keeping the time of day."""
    return now - F.make_dt_interval(F.lit(days))


def iso_date(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def to_python_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    return dt.datetime.fromisoformat(text)
