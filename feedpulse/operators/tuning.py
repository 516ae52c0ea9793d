"""The band detector replayed under many settings at once, to choose the alert configuration."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import ratio

# Keeps rounding noise from raising an alert.
NOISE = 1e-9


def tuning_grid(series: DataFrame, widths: Sequence[float], lengths: Sequence[int]) -> DataFrame:
    """Alerts that each band width ``a`` and window length ``n`` would have raised per metric.

    ``series`` holds ``metric, ts, value``. Quartiles are computed once per length: a
    smoothed fence is the mean of quartile + a * range, so it follows for every width from the means
    of both. Returns ``metric, a, n, judged, alerts, alert_share, incidents``; an incident
    is an unbroken run of alerting rows.
    """
    in_order = Window.partitionBy("metric").orderBy("ts")
    parts = []
    for n in lengths:
        history, smooth = in_order.rowsBetween(-n, -1), in_order.rowsBetween(-(n // 2), 0)
        full = F.count("value").over(history) == n
        rows = series.withColumns({
            q: F.when(full, F.percentile("value", p).over(history)) for q, p in (("q25", 0.25), ("q75", 0.75))
        }).withColumn("iqr", F.col("q75") - F.col("q25"))
        rows = rows.withColumns({c: F.avg(c).over(smooth) for c in ("q25", "q75", "iqr")})
        alerts = F.array(*[
            F.coalesce(
                (F.col("value") > F.col("q75") + a * F.col("iqr") + NOISE)
                | (F.col("value") < F.col("q25") - a * F.col("iqr") - NOISE),
                F.lit(False),
            ) for a in widths
        ])
        rows = rows.withColumn("alerts", alerts).withColumn("before", F.lag("alerts").over(in_order))
        judged = F.col("value").isNotNull() & F.col("iqr").isNotNull()
        counts = rows.groupBy("metric").agg(F.array(*[
            F.struct(
                F.lit(float(a)).alias("a"),
                F.lit(n).alias("n"),
                F.count_if(judged).alias("judged"),
                F.count_if(F.col("alerts")[i]).alias("alerts"),
                F.count_if(F.col("alerts")[i] & ~F.coalesce(F.col("before")[i], F.lit(False))).alias("incidents"),
            ) for i, a in enumerate(widths)
        ]).alias("settings"))
        parts.append(counts.select("metric", F.explode("settings").alias("s")).select("metric", "s.*"))
    share = ratio(F.col("alerts"), F.col("judged")).alias("alert_share")
    return reduce(DataFrame.unionByName, parts).select("metric", "a", "n", "judged", "alerts", share, "incidents")
