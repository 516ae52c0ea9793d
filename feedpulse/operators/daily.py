"""Daily report metrics of the feed and the messenger.

A row's day is ``date(time)``; NULL times count nowhere. Counts of distinct
users are exact: Spark plans ``count_distinct`` as a partial aggregation on
``(day, user_id)`` before the shuffle, so a single very active account (one
user can hold a tenth of all rows) reaches the exchange as one row per task and
day and cannot skew it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import is_exact_action, ratio, round_even
from feedpulse.operators.timeframe import within

DAILY_FEED_COLUMNS = ["day", "dau", "views", "likes", "ctr"]


def _day() -> F.Column:
    return F.to_date(F.col("time")).alias("day")


def daily_feed_metrics(
    feed: DataFrame,
    start: dt.datetime | None,
    end: dt.datetime | None,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Active users, views, likes and CTR per day (and per ``keys``) for feed rows in ``[start, end)``.

    ``dau`` counts distinct non-NULL users whatever the action; ``views`` and
    ``likes`` count rows whose action is exactly 'view' or 'like'; ``ctr`` is
    likes / views rounded to 3 decimals, ties to even, NULL without views.
    Repeated rows each count. Only days with at least one row appear.
    """
    action = F.col("action")
    out = (
        within(feed, start, end)
        .groupBy(_day(), *keys)
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_if(is_exact_action(action, "view")).alias("views"),
            F.count_if(is_exact_action(action, "like")).alias("likes"),
        )
        .withColumn("ctr", round_even(ratio(F.col("likes"), F.col("views")), 3))
    )
    return out.select("day", *keys, "dau", "views", "likes", "ctr")


def feed_user_days(feed: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """One row per ``(day, user_id)`` of non-NULL users: ``events``, ``views``, ``likes``.

    This is the reduced input of every audience metric: joining it, rather than
    raw rows, to per-user tables keeps those joins small and skew-free.
    """
    action = F.col("action")
    return (
        within(feed, start, end)
        .where(F.col("user_id").isNotNull())
        .groupBy(_day(), "user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_exact_action(action, "view")).alias("views"),
            F.count_if(is_exact_action(action, "like")).alias("likes"),
        )
    )


def daily_feed_summary(feed: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Per day: ``dau``, ``views``, ``likes``, ``ctr`` and ``feed_events`` (rows with a non-NULL user)."""
    action = F.col("action")
    return (
        within(feed, start, end)
        .groupBy(_day())
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_if(is_exact_action(action, "view")).alias("views"),
            F.count_if(is_exact_action(action, "like")).alias("likes"),
            F.count("user_id").alias("feed_events"),
        )
        .withColumn("ctr", round_even(ratio(F.col("likes"), F.col("views")), 3))
    )


def daily_message_metrics(messages: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Per day with a message row: distinct senders, messages with a sender, with a receiver, and all rows."""
    return (
        within(messages, start, end)
        .groupBy(_day())
        .agg(
            F.count_distinct("user_id").alias("messenger_users"),
            F.count("user_id").alias("messages"),
            F.count("receiver_id").alias("sent"),
            F.count(F.lit(1)).alias("all_rows"),
        )
        .select("day", "messenger_users", "messages", "sent", "all_rows")
    )


def feed_events_per_user(feed: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Feed rows with a user per distinct user, per day, rounded to 3 decimals (ties to even)."""
    s = daily_feed_summary(feed, start, end)
    return s.select("day", round_even(ratio(F.col("feed_events"), F.col("dau")), 3).alias("ratio"))


def messages_per_user(messages: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Messages with a sender per distinct sender, per day, rounded to 3 decimals (ties to even)."""
    m = daily_message_metrics(messages, start, end)
    return m.select("day", round_even(ratio(F.col("messages"), F.col("messenger_users")), 3).alias("ratio"))


def _feed_with_messenger_day(
    feed: DataFrame, messages: DataFrame, start: dt.datetime | None, end: dt.datetime | None
) -> DataFrame:
    # Both sides are one row per day, so the join is tiny whatever the input size.
    f = daily_feed_summary(feed, start, end)
    m = daily_message_metrics(messages, start, end)
    return f.join(m, "day", "left")


def feed_messenger_user_ratio(
    feed: DataFrame, messages: DataFrame, start: dt.datetime | None, end: dt.datetime | None
) -> DataFrame:
    """Distinct feed users per distinct same-day sender, for every day with a feed row."""
    j = _feed_with_messenger_day(feed, messages, start, end)
    return j.select("day", round_even(ratio(F.col("dau"), F.col("messenger_users")), 3).alias("ratio"))


def feed_messenger_event_ratio(
    feed: DataFrame, messages: DataFrame, start: dt.datetime | None, end: dt.datetime | None
) -> DataFrame:
    """Feed rows with a user per same-day message with a sender, for every day with a feed row."""
    j = _feed_with_messenger_day(feed, messages, start, end)
    return j.select("day", round_even(ratio(F.col("feed_events"), F.col("messages")), 3).alias("ratio"))


def approx_daily_users(
    feed: DataFrame, start: dt.datetime | None, end: dt.datetime | None, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct users per day with a HyperLogLog++ sketch of relative error ``rsd``.

    The sketch has a fixed size per day, so the aggregation needs no
    ``(day, user_id)`` shuffle at all and its memory does not grow with users.
    """
    return (
        within(feed, start, end)
        .groupBy(_day())
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate"))
    )
