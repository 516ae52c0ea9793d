"""Column expressions: literals, rounding, ratios, 15-minute buckets and labels.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_MINUTES = 15


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal.

    Event times are stored without a zone, so comparing them with a zoned
    literal would cast the column and keep the filter from reaching the
    Parquet scan. Casting the literal instead folds to a constant that does.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_start(day: dt.date) -> dt.datetime:
    """Midnight at the start of ``day``."""
    return dt.datetime(day.year, day.month, day.day)


def round_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even on the scaled value.

    ``rint(x * 10^d) / 10^d`` is how the published reports round: 1/16 gives
    0.062, where Spark's ``round`` (half up) would give 0.063.
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point division that is NULL, not an error or infinity, on a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def is_exact_action(col: Column, name: str) -> Column:
    """Case- and space-sensitive action match; NULL actions never match."""
    return F.coalesce(col == F.lit(name), F.lit(False))


def bucket_start(col: Column, minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the ``minutes``-wide bucket holding a ``TIMESTAMP_NTZ`` value.

    Buckets are [hh:00, hh:15), [hh:15, hh:30) and so on; the expression is
    zone-independent and NULL-preserving, unlike ``window()`` used as a scalar.
    """
    floored = (F.floor(F.minute(col) / minutes) * minutes).cast("int")
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), floored, F.lit(0)
    )


def ceil_to_grid(col: Column, minutes: int = BUCKET_MINUTES, offset_minutes: int = 0) -> Column:
    """Least instant of the grid ``offset + k * minutes`` that is at or after ``col``.

    Used to find the first poll that can see a row that arrived at ``col``.
    """
    shifted = col - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(offset_minutes))
    start = bucket_start(shifted, minutes)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    ceiled = F.when(start == shifted, start).otherwise(start + step)
    return ceiled + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(offset_minutes))


def hm_label(col: Column) -> Column:
    """Bucket start as 'HH:mm' on a 24-hour clock."""
    return F.date_format(col, "HH:mm")


def percent_label(value: Column, prev: Column, pct: Column) -> Column:
    """Signed deviation text such as '+12.36%', '-11.0%' or 'n/a'.

    The sign is '+' only for a rise, so equal values read '-0.0%'. The number
    keeps at least one decimal and no trailing zero beyond it.
    """
    sign = F.when(value > prev, F.lit("+")).otherwise(F.lit("-"))
    digits = F.regexp_replace(F.format_string("%.2f", pct), r"(\.\d)0$", "$1")
    return F.when(pct.isNull(), F.lit("n/a")).otherwise(F.concat(sign, digits, F.lit("%")))
