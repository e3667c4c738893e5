"""Date and time expressions that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal for ``dt``."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp")


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(time), "month")
