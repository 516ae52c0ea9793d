"""Audience overlap of the feed and the messenger.

Messenger membership is all-time: a user belongs from their first message on,
however old it is, up to the evaluation instant. Feed activity is first
reduced to one row per (day, user), then left-joined to the one-row-per-user
sender table. The join is a shuffle join on ``user_id`` that adaptive execution
turns into a broadcast only when the measured sender table is small; it is
never forced, because the sender table grows with the user base. ``left``
joins also keep NULL sender ids from emptying the result, which ``NOT IN``
would do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import ntz
from feedpulse.operators.daily import feed_user_days


def messenger_senders(messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Users with a message before ``as_of``: ``user_id, first_sent, messages``.

    No lower time bound: a 1970 device clock still makes a member. Receivers do
    not become members by receiving.
    """
    return (
        messages.where(F.col("user_id").isNotNull() & (F.col("time") < ntz(as_of)))
        .groupBy("user_id")
        .agg(F.min("time").alias("first_sent"), F.count(F.lit(1)).alias("messages"))
    )


def senders_before(stored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Members at ``as_of`` from a stored table of users with their first send time."""
    return stored.where(F.col("first_sent") < ntz(as_of)).select("user_id", "first_sent")


def _flag_senders(user_days: DataFrame, senders: DataFrame) -> DataFrame:
    s = senders.select("user_id", F.lit(True).alias("is_sender"))
    return user_days.join(s, "user_id", "left").withColumn("is_sender", F.coalesce("is_sender", F.lit(False)))


def daily_audience(
    feed: DataFrame, senders: DataFrame, start: dt.datetime | None, end: dt.datetime | None
) -> DataFrame:
    """Per day with a non-NULL feed user: ``dau_both`` (users who are senders) and ``dau_feed_only``."""
    flagged = _flag_senders(feed_user_days(feed, start, end).select("day", "user_id"), senders)
    return flagged.groupBy("day").agg(
        F.count_if(F.col("is_sender")).alias("dau_both"),
        F.count_if(~F.col("is_sender")).alias("dau_feed_only"),
    )


def dau_feed_and_messenger(audience: DataFrame) -> DataFrame:
    """Days on which at least one feed user is a sender, with that count as ``dau``."""
    return audience.where(F.col("dau_both") > 0).select("day", F.col("dau_both").alias("dau"))


def dau_feed_only(audience: DataFrame) -> DataFrame:
    """Days on which at least one feed user is not a sender, with that count as ``dau``."""
    return audience.where(F.col("dau_feed_only") > 0).select("day", F.col("dau_feed_only").alias("dau"))


def daily_audience_as_of_report(
    feed: DataFrame,
    messages: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    report_delay: dt.timedelta,
) -> DataFrame:
    """Daily audience where each day ``y`` uses the membership known at ``y + report_delay``.

    Used by backfills: a report for day ``y`` produced the next morning knows
    only the senders whose first message precedes that morning. One join of
    user-days with per-user first-send times serves every day of the range.
    """
    last_report = end + report_delay
    first_sent = messenger_senders(messages, last_report).select("user_id", "first_sent")
    user_days = feed_user_days(feed, start, end).select("day", "user_id")
    report_time = F.col("day").cast("timestamp_ntz") + F.lit(report_delay)
    flagged = user_days.join(first_sent, "user_id", "left").withColumn(
        "is_sender", F.coalesce(F.col("first_sent") < report_time, F.lit(False))
    )
    return flagged.groupBy("day").agg(
        F.count_if(F.col("is_sender")).alias("dau_both"),
        F.count_if(~F.col("is_sender")).alias("dau_feed_only"),
    )
