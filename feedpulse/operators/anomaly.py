"""Rolling interquartile-range (IQR) band detector.

A metric series is a sequence of rows ordered in time; row positions skip
missing buckets or days (nothing is filled). For row ``t`` with parameters
``a`` (band width in IQRs) and ``n`` (history length):

* ``q25``/``q75``: linearly interpolated quartiles of the ``n`` rows before
  ``t``; NULL unless all ``n`` exist and are non-NULL;
* raw fences: ``q75 + a * iqr`` and ``q25 - a * iqr``;
* ``up``/``down``: mean of the non-NULL raw fences over rows ``t - n//2`` to
  ``t`` (causal, what a verdict may use) or to ``t + (n-1)//2`` (centred, as
  drawn on charts -- it looks ahead);
* ``is_alert``: ``value > up or value < down``, false when any is NULL.

Everything is window functions over ``partitionBy(keys..., metric)``, so the
series of different metrics or segments are judged in parallel tasks, and the
per-row cost is bounded by ``n``. Series are aggregates (one row per bucket or
day), so their length grows with the time span, never with event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import percent_label, round_even

BAND_COLUMNS = ["q25", "q75", "iqr", "up", "down"]


def metric_series_long(wide: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """One row per (id, metric) with ``value`` cast to double; NULL values stay rows."""
    cast = [F.col(m).cast("double").alias(m) for m in metrics]
    return wide.select(*ids, *cast).unpivot(list(ids), list(metrics), "metric", "value")


def enabled_metrics(config: DataFrame) -> DataFrame:
    """Monitored metrics that are switched on: ``metric, label, position, a, n``."""
    return config.where(F.col("enabled")).select("metric", "label", "position", "a", "n")


def detector_params(spark, metrics: Sequence[str], a: float, n: int) -> DataFrame:
    """Band parameters ``(metric, a, n)`` for series not driven by the monitored-metrics table."""
    return spark.createDataFrame([(m, float(a), int(n)) for m in metrics], "metric string, a double, n int")


# Configuration tables are broadcast only up to this many rows; above it they join like any table.
CONFIG_BROADCAST_ROWS = 10_000


def _config_shape(params: DataFrame) -> tuple[list[int], bool]:
    """Distinct history lengths of a configuration and whether it is small enough to broadcast.

    Window frame bounds must be literals, so the lengths (one value in
    practice) are read at plan time; the same small job measures the table.
    """
    row = params.agg(F.count(F.lit(1)).alias("rows"), F.collect_set("n").alias("sizes")).first()
    return sorted(int(n) for n in row["sizes"]), row["rows"] <= CONFIG_BROADCAST_ROWS


def sized_side(config: DataFrame) -> DataFrame:
    """``config`` hinted for broadcast when its measured row count is within the limit."""
    return F.broadcast(config) if config.count() <= CONFIG_BROADCAST_ROWS else config


def bands(
    series: DataFrame,
    params: DataFrame,
    keys: Sequence[str] = (),
    order: str = "ts",
    look_ahead: bool = False,
) -> DataFrame:
    """Add ``q25, q75, iqr, up, down``, the previous value and the deviation from it.

    ``series`` holds ``keys..., metric, <order>, value``; ``params`` holds
    ``metric, a, n`` and restricts the metrics judged. ``params`` is a
    configuration table; it is broadcast when measured small.
    """
    parts = []
    sizes, small = _config_shape(params)
    for n in sizes or [1]:
        cfg = params.where(F.col("n") == n).select("metric", "a")
        s = series.join(F.broadcast(cfg) if small else cfg, "metric")
        w = Window.partitionBy(*keys, "metric").orderBy(order)
        history = w.rowsBetween(-n, -1)
        full = F.count("value").over(history) == n
        s = (
            s.withColumn("q25", F.when(full, F.percentile("value", 0.25).over(history)))
            .withColumn("q75", F.when(full, F.percentile("value", 0.75).over(history)))
            .withColumn("prev", F.lag("value").over(w))
            .withColumn("iqr", F.col("q75") - F.col("q25"))
            .withColumn("_up_raw", F.col("q75") + F.col("a") * F.col("iqr"))
            .withColumn("_down_raw", F.col("q25") - F.col("a") * F.col("iqr"))
        )
        smooth = w.rowsBetween(-(n // 2), (n - 1) // 2 if look_ahead else 0)
        s = (
            s.withColumn("up", F.avg("_up_raw").over(smooth))
            .withColumn("down", F.avg("_down_raw").over(smooth))
            .drop("_up_raw", "_down_raw", "a")
        )
        parts.append(s)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_deviation(out)


def is_alert(value: Column, up: Column, down: Column) -> Column:
    """Strictly outside the band; false when the value or either fence is NULL."""
    undefined = value.isNull() | up.isNull() | down.isNull()
    return F.when(undefined, F.lit(False)).otherwise((value > up) | (value < down))


def with_deviation(df: DataFrame) -> DataFrame:
    """``deviation_pct`` = |value - prev| * 100 / prev (2 decimals, ties to even) and its label."""
    v, p = F.col("value"), F.col("prev")
    pct = F.when(v.isNull() | p.isNull() | (p == 0), F.lit(None).cast("double")).otherwise(
        round_even(F.abs(v - p) * F.lit(100.0) / p, 2)
    )
    return df.withColumn("deviation_pct", pct).withColumn(
        "deviation_label", percent_label(v, p, F.col("deviation_pct"))
    )


def replay(series: DataFrame, params: DataFrame, keys: Sequence[str] = (), order: str = "ts") -> DataFrame:
    """Verdict of every row as if it were the latest: causal bands and ``is_alert``."""
    b = bands(series, params, keys, order, look_ahead=False)
    return b.withColumn("is_alert", is_alert(F.col("value"), F.col("up"), F.col("down")))


def latest(replayed: DataFrame, keys: Sequence[str] = (), order: str = "ts") -> DataFrame:
    """Last row of every (keys, metric) series."""
    w = Window.partitionBy(*keys, "metric")
    marked = replayed.withColumn("_last", F.max(order).over(w))
    return marked.where(F.col(order) == F.col("_last")).drop("_last")


def number_text(col: Column, decimals: int = 3) -> Column:
    """A number without trailing zeros, e.g. 0.5, 40 or 0.215; 'n/a' when NULL."""
    fixed = F.format_string(f"%.{decimals}f", col)
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.coalesce(trimmed, F.lit("n/a"))


def alert_rows(judged_latest: DataFrame, config: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per alerting latest verdict: label, value (3 decimals), deviation label and caption."""
    return described_verdicts(judged_latest.where(F.col("is_alert")), config, keys).drop("is_alert")


def described_verdicts(judged: DataFrame, config: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Verdicts as an alert message shows them, alerting or not: the columns of :func:`alert_rows` and ``is_alert``."""
    labels = sized_side(config.select("metric", "label"))
    hits = judged.join(labels, "metric")
    value = round_even(F.col("value"), 3)
    caption = F.format_string(
        "%s is outside its expected range at %s: %s (%s against the previous bucket)",
        F.col("label"),
        F.date_format("ts", "yyyy-MM-dd HH:mm"),
        number_text(value),
        F.col("deviation_label"),
    )
    return hits.select(
        *keys, "metric", "ts", "label", value.alias("value"), "deviation_label", caption.alias("caption"), "is_alert"
    )


def check_anomaly(
    df: DataFrame,
    column: str,
    order: str = "ts",
    keys: Sequence[str] = (),
    a: float = 5.0,
    n: int = 5,
    look_ahead: bool = False,
) -> DataFrame:
    """The band detector on one numeric column of any DataFrame, one series per ``keys``.

    Keeps every input column and adds ``value`` (the column as double),
    ``q25, q75, iqr, up, down, prev, deviation_pct, deviation_label`` and
    ``is_alert``; with ``look_ahead`` the bands are the centred chart bands.
    Use as ``df.transform(lambda d: check_anomaly(d, "views", order="day"))``.
    """
    params = detector_params(df.sparkSession, [column], a, n)
    series = df.withColumn("metric", F.lit(column)).withColumn("value", F.col(column).cast("double"))
    banded = bands(series, params, keys, order, look_ahead=look_ahead)
    return banded.withColumn("is_alert", is_alert(F.col("value"), F.col("up"), F.col("down"))).drop("metric")
