"""Day-over-day change labels of the report metrics.

Two rules are supported:

* ``symmetric`` (default): ``r = 100 * (value - prev) / prev``; 'up' above +10,
  'down' below -10, else 'unchanged'; ``pct`` is ``r`` to 2 decimals.
* ``compat``: the rule of the original morning report. For counts the test is
  ``floor(100 * (value - prev) / value) > 10``, so a fall is never reported;
  for CTR it works on truncated 3-decimal values,
  ``floor((trunc(v*10^4) - trunc(p*10^4)) / trunc(v*10^2))``, in both
  directions. ``pct`` divides by the current value and is only set when the
  status is up or down.

Both give 'undefined' (and a NULL ``pct``) for a missing day or a zero divisor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import ratio, round_even

RULES = ("symmetric", "compat")
COUNT_METRICS = ("dau", "views", "likes")


def _check_rule(rule: str) -> None:
    if rule not in RULES:
        raise ValueError(f"unknown change rule {rule!r}; expected one of {RULES}")


def _symmetric(value: Column, prev: Column) -> tuple[Column, Column]:
    undefined = value.isNull() | prev.isNull() | (prev == 0)
    r = ratio(F.lit(100) * (value - prev), prev)
    status = (
        F.when(undefined, F.lit("undefined"))
        .when(r > 10, F.lit("up"))
        .when(r < -10, F.lit("down"))
        .otherwise(F.lit("unchanged"))
    )
    pct = F.when(undefined, F.lit(None).cast("double")).otherwise(round_even(r, 2))
    return status, pct


def count_change(value: Column, prev: Column, rule: str = "symmetric") -> tuple[Column, Column]:
    """``(status, pct)`` of an integer count against the previous day."""
    _check_rule(rule)
    if rule == "symmetric":
        return _symmetric(value, prev)
    undefined = value.isNull() | prev.isNull() | (value == 0)
    # floor(100 * (v - p) / v) > 10  <=>  100 * (v - p) >= 11 * v  for v > 0, in exact integers.
    up = (F.lit(100) * (value - prev)) >= (F.lit(11) * value)
    status = F.when(undefined, F.lit("undefined")).when(up, F.lit("up")).otherwise(F.lit("unchanged"))
    pct = F.when(status == "up", round_even(ratio(F.lit(100) * (value - prev), value), 2))
    return status, pct


def ctr_change(value: Column, prev: Column, rule: str = "symmetric") -> tuple[Column, Column]:
    """``(status, pct)`` of a 3-decimal click-through rate against the previous day."""
    _check_rule(rule)
    if rule == "symmetric":
        return _symmetric(value, prev)
    c = (value * F.lit(10000.0)).cast("long")
    q = (prev * F.lit(10000.0)).cast("long")
    k = (value * F.lit(100.0)).cast("long")
    undefined = value.isNull() | prev.isNull() | (k == 0)
    d = F.floor(ratio(c - q, k))
    moved = F.abs(d) > 10
    status = (
        F.when(undefined, F.lit("undefined"))
        .when(moved & (value > prev), F.lit("up"))
        .when(moved & (value < prev), F.lit("down"))
        .otherwise(F.lit("unchanged"))
    )
    pct = F.when(status.isin("up", "down"), round_even(F.lit(100.0) * F.abs(value - prev) / value, 2))
    return status, pct


def pair_days(daily: DataFrame, day: dt.date, metrics: tuple[str, ...]) -> DataFrame:
    """One row for ``day`` with each metric's value on ``day`` and ``<metric>_prev`` on the day before.

    A global aggregate always yields exactly one row, so a day without rows
    still gets a report row, with NULL values.
    """
    prev_day = day - dt.timedelta(days=1)
    cur = [F.max(F.when(F.col("day") == F.lit(day), F.col(m))).alias(m) for m in metrics]
    old = [F.max(F.when(F.col("day") == F.lit(prev_day), F.col(m))).alias(f"{m}_prev") for m in metrics]
    return daily.agg(*cur, *old).select(F.lit(day).alias("day"), "*")


def change_rows(paired: DataFrame, metrics: tuple[str, ...], kind: str, rule: str) -> DataFrame:
    """Long form ``day, metric, value, prev, status, pct`` of a paired-day row."""
    value_type = "bigint" if kind == "count" else "double"
    stacked = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(m).cast(value_type).alias("value"),
            F.col(f"{m}_prev").cast(value_type).alias("prev"),
        )
        for m in metrics
    ]
    rows = paired.select("day", F.explode(F.array(*stacked)).alias("r")).select("day", "r.*")
    fn = count_change if kind == "count" else ctr_change
    status, pct = fn(F.col("value"), F.col("prev"), rule)
    return rows.select("day", "metric", "value", "prev", status.alias("status"), pct.alias("pct"))


def change_history(daily: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """Symmetric status of every metric of every day against the previous calendar day.

    ``daily`` has one row per day; it is joined to itself shifted by one day, so
    a missing previous day gives a NULL ``prev`` instead of an earlier day.
    """
    prev = daily.select(
        F.date_add("day", 1).alias("day"), *[F.col(m).cast("double").alias(f"{m}_prev") for m in metrics]
    )
    cur = daily.select("day", *[F.col(m).cast("double").alias(m) for m in metrics])
    paired = cur.join(prev, "day", "left")
    stacked = [
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"{m}_prev").alias("prev"))
        for m in metrics
    ]
    rows = paired.select("day", F.explode(F.array(*stacked)).alias("r")).select("day", "r.*")
    status, pct = _symmetric(F.col("value"), F.col("prev"))
    return rows.select("day", "metric", "value", "prev", status.alias("status"), pct.alias("pct"))
