"""Single accounts and posts that alone distort a day's feed metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import is_exact_action, ratio
from feedpulse.operators.timeframe import midnight, within

# Keeps rounding noise from deciding.
NOISE = 1e-9


def report_outliers(feed: DataFrame, before: dt.date, threshold: float) -> DataFrame:
    """Per day, kind ('user' or 'post') and id: metrics that change by over ``threshold`` % without its rows.

    Every event counts once for its user and once for its post, and is added up per
    day and id before anything moves, so a bot or a viral post is a single row then.
    """
    action = F.col("action")
    subjects = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
        F.struct(F.lit("post").alias("kind"), F.col("post_id").alias("id")),
    )
    counts = (
        within(feed, None, midnight(before))
        .select(F.to_date("time").alias("day"), "action", F.explode(subjects).alias("s"))
        .groupBy("day", "s.kind", "s.id")
        .agg(
            F.count_if(is_exact_action(action, "view")).alias("views"),
            F.count_if(is_exact_action(action, "like")).alias("likes"),
        )
    )
    days = counts.where(F.col("kind") == "post").groupBy("day").agg(
        F.sum("views").alias("all_views"), F.sum("likes").alias("all_likes")
    )
    views, likes = (F.col(f"all_{c}") - F.col(c) for c in ("views", "likes"))
    pairs = {
        "views": (F.col("all_views"), views),
        "likes": (F.col("all_likes"), likes),
        "ctr": (ratio(F.col("all_likes"), F.col("all_views")), ratio(likes, views)),
    }
    metrics = F.array(*[
        F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"), w.cast("double").alias("without"))
        for m, (v, w) in pairs.items()
    ])
    rows = counts.where(F.col("id").isNotNull()).join(days, "day").select("day", "kind", "id", F.explode(metrics).alias("m"))
    value, without = F.col("m.value"), F.col("m.without")
    rows = rows.select("day", "kind", "id", "m.*", ratio(100 * (without - value), value).alias("change_pct"))
    return rows.where(F.abs("change_pct") > threshold + NOISE)
