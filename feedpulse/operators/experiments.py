"""Experiment groups compared on ratios of per-user totals, with confidence intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import is_exact_action, ratio
from feedpulse.operators.timeframe import within

# Two-sided 95 % quantile of the normal distribution, as usually rounded.
Z = 1.96
# Numerator and denominator of each metric, per user.
METRICS = {
    "ctr": ("likes", "views"),
    "views_per_user": ("views", "users"),
    "likes_per_user": ("likes", "users"),
    "messages_per_user": ("messages", "users"),
}


def _per_user(feed: DataFrame, messages: DataFrame, users: DataFrame) -> DataFrame:
    """Group and totals of every user, active or not; rows of one account are added up before they move."""
    nothing = F.lit(0).cast("long")
    f = feed.groupBy("user_id").agg(
        F.count_if(is_exact_action(F.col("action"), "view")).alias("views"),
        F.count_if(is_exact_action(F.col("action"), "like")).alias("likes"),
        nothing.alias("messages"),
    )
    m = messages.groupBy("user_id").agg(
        nothing.alias("views"), nothing.alias("likes"), F.count(F.lit(1)).alias("messages")
    )
    totals = ["views", "likes", "messages"]
    active = f.unionByName(m).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in totals])
    return users.select("user_id", "exp_group").join(active, "user_id", "left").select(
        "exp_group", F.lit(1).alias("users"), *[F.coalesce(c, nothing).alias(c) for c in totals]
    )


def _without_control(column: Column, control: int) -> Column:
    return F.when(F.col("exp_group") != control, column)


def group_comparison(
    feed: DataFrame, messages: DataFrame, users: DataFrame, start: dt.datetime, end: dt.datetime, control: int
) -> DataFrame:
    """Per group and metric: value, standard error, and difference from ``control`` with its 95 % interval.

    A value is a ratio of two sums over users; its error follows from how far each
    user's numerator is from the value times the denominator (the delta method).
    """
    each = _per_user(within(feed, start, end), within(messages, start, end), users)
    sums = each.groupBy("exp_group").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"sum_{c}") for c in ("users", "views", "likes", "messages")]
    )
    values = {m: ratio(F.col(f"sum_{x}"), F.col(f"sum_{y}")) for m, (x, y) in METRICS.items()}
    sums = sums.withColumns(values)
    # Deviations need the value first. Sums of squares would save the second pass but cancel out their digits.
    squares = each.join(sums.select("exp_group", *METRICS), "exp_group").groupBy("exp_group").agg(
        *[F.sum((F.col(x) - F.col(m) * F.col(y)) ** 2).alias(f"dev_{m}") for m, (x, y) in METRICS.items()]
    )
    n = F.col("n")
    rows = sums.join(squares, "exp_group").select("exp_group", n.alias("users"), F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("metric"), F.col(m).alias("value"),
            ratio(F.sqrt(ratio(n, n - 1) * F.col(f"dev_{m}")), F.col(f"sum_{y}")).alias("std_error"),
        ) for m, (_, y) in METRICS.items()
    ])).alias("m")).select("exp_group", "users", "m.*")
    base = rows.where(F.col("exp_group") == control).select(
        "metric", F.col("value").alias("base"), F.col("std_error").alias("base_error")
    )
    diff = F.col("value") - F.col("base")
    margin = F.lit(Z) * F.sqrt(F.col("std_error") ** 2 + F.col("base_error") ** 2)
    return rows.join(base, "metric", "left").select(
        "exp_group", "metric", "users", "value", "std_error",
        *[_without_control(c, control).alias(name) for name, c in (("diff", diff), ("low", diff - margin), ("high", diff + margin))],
    )
