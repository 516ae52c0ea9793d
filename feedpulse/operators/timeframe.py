"""Time windows used by the reports and alerts.

Reports look at whole calendar days before the evaluation date; alerts look at
15-minute buckets from yesterday's midnight up to the bucket still filling.
All ranges are half-open ``[start, end)`` on the raw ``time`` column, so the
filter reaches the Parquet scan and rows after the evaluation instant (the day
still being written, far-future device clocks) never count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import ntz

BUCKET = dt.timedelta(minutes=15)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def floor_bucket(instant: dt.datetime) -> dt.datetime:
    """Start of the 15-minute bucket holding ``instant``."""
    return instant.replace(minute=instant.minute - instant.minute % 15, second=0, microsecond=0)


def report_days(as_of: dt.datetime, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """``[midnight(d0 - days), midnight(d0))``: the last ``days`` complete days before ``as_of``'s date."""
    d0 = as_of.date()
    return midnight(d0 - dt.timedelta(days=days)), midnight(d0)


def single_day(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    return midnight(day), midnight(day + dt.timedelta(days=1))


def alert_range(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Since yesterday's midnight up to, not including, the bucket holding ``as_of``."""
    return midnight(as_of.date() - dt.timedelta(days=1)), floor_bucket(as_of)


def within(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None, column: str = "time") -> DataFrame:
    """Rows whose ``column`` lies in ``[start, end)``; a missing bound is open. NULL times never pass."""
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= ntz(start))
    if end is not None:
        cond = cond & (F.col(column) < ntz(end))
    return df.where(cond)
