"""Daily feed metrics split by a segment: device OS, acquisition channel or country.

OS and channel are read from each row, so the grouping is ``(day, segment)``
and the exact distinct count pre-aggregates on ``(day, segment, user_id)``.
Country comes from the user table; feed rows are first reduced to one row per
(day, user) and only then joined, so the very active accounts that hold a large
share of raw rows never reach the join as more than one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import is_exact_action, ratio, round_even
from feedpulse.operators.audience import _flag_senders
from feedpulse.operators.daily import daily_feed_metrics, feed_user_days
from feedpulse.operators.timeframe import within


def feed_metrics_by_column(
    feed: DataFrame, start: dt.datetime | None, end: dt.datetime | None, column: str
) -> DataFrame:
    """Daily metrics per value of a feed column, taken exactly as stored; NULL is its own group."""
    return daily_feed_metrics(feed, start, end, keys=(column,))


def feed_metrics_by_country(
    feed: DataFrame, users: DataFrame, start: dt.datetime | None, end: dt.datetime | None
) -> DataFrame:
    """Daily metrics per registered country of the acting user.

    Country is NULL for logged-out rows, users missing from the user table, or
    users without a country. Every user lies in one group, so the groups sum
    to the unsplit metrics.
    """
    action = F.col("action")
    per_user = (
        within(feed, start, end)
        .groupBy(F.to_date("time").alias("day"), "user_id")
        .agg(
            F.count_if(is_exact_action(action, "view")).alias("views"),
            F.count_if(is_exact_action(action, "like")).alias("likes"),
        )
    )
    countries = users.select("user_id", "country")
    return (
        per_user.join(countries, "user_id", "left")
        .groupBy("day", "country")
        .agg(
            F.count("user_id").alias("dau"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
        )
        .withColumn("ctr", round_even(ratio(F.col("likes"), F.col("views")), 3))
        .select("day", "country", "dau", "views", "likes", "ctr")
    )


def audience_overlap_by_country(
    feed: DataFrame,
    senders: DataFrame,
    users: DataFrame,
    start: dt.datetime | None,
    end: dt.datetime | None,
) -> DataFrame:
    """Per (day, country): feed users who are senders and who are not."""
    user_days = feed_user_days(feed, start, end).select("day", "user_id")
    flagged = _flag_senders(user_days, senders).join(users.select("user_id", "country"), "user_id", "left")
    return flagged.groupBy("day", "country").agg(
        F.count_if(F.col("is_sender")).alias("dau_both"),
        F.count_if(~F.col("is_sender")).alias("dau_feed_only"),
    )
