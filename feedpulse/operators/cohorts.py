"""How users come, stay and leave: retention by registration day, and each day's flow of active users.

Activity is first reduced to one row per user and day. A user then has at most as many
rows as there are days, so windows over a user stay small, whatever an account does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import ntz, ratio, round_even
from feedpulse.operators.timeframe import midnight, within


def retention(feed: DataFrame, messages: DataFrame, users: DataFrame, before: dt.date) -> DataFrame:
    """Per cohort (registration day and channel) and day since then: users, active ones and their share.

    Reading the feed and writing messages both count as activity, receiving does not.
    Only days before ``before`` count; days on which nobody of a cohort was active have no row.
    """
    cohort = ["cohort_day", "source"]
    members = users.select("user_id", F.to_date("registered_at").alias("cohort_day"), "source").distinct()
    sizes = members.groupBy(*cohort).agg(F.count(F.lit(1)).alias("users"))
    day = F.to_date("time").alias("day")
    active = [within(events, None, midnight(before)).select("user_id", day) for events in (feed, messages)]
    active_days = active[0].union(active[1]).distinct()
    number = F.date_diff("day", "cohort_day").alias("day_number")
    counted = (
        active_days.join(members, "user_id")
        .where("day >= cohort_day")
        .groupBy(*cohort, number)
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # One row per cohort. A missing channel is a channel of its own.
    sizes = sizes.select(F.col("cohort_day").alias("_day"), F.col("source").alias("_source"), "users")
    same = (F.col("cohort_day") == F.col("_day")) & F.col("source").eqNullSafe(F.col("_source"))
    share = round_even(ratio(F.col("active"), F.col("users")), 3)
    return counted.join(sizes, same).select(*cohort, "day_number", "users", "active", share.alias("share"))


def audience_flow(feed: DataFrame, before: dt.date) -> DataFrame:
    """Per calendar day since the first active one: active users, by whether they are new, stayed or
    returned, and those of the day before who are gone.

    ``feed`` holds plausible rows only; see :func:`feedpulse.sources.tables.flag_feed_rows`.
    """
    days = within(feed, None, midnight(before)).where(F.col("user_id").isNotNull())
    days = days.select(F.to_date("time").alias("day"), "user_id").distinct()
    own = Window.partitionBy("user_id").orderBy("day")
    days = days.select("day", F.lag("day").over(own).alias("last"), F.lead("day").over(own).alias("next"))
    stayed = F.col("last") == F.date_sub("day", 1)
    leaves = F.col("next").isNull() | (F.col("next") > F.date_add("day", 1))
    counts = days.groupBy("day").agg(
        F.count(F.lit(1)).alias("dau"),
        F.count_if(F.col("last").isNull()).alias("new_users"),
        F.count_if(F.coalesce(stayed, F.lit(False))).alias("retained"),
        F.count_if(F.coalesce(~stayed, F.lit(False))).alias("returned"),
        F.count_if(leaves).alias("leaving"),
    )
    # From here on there is one row per day.
    span = counts.agg(F.min("day").alias("first")).where(F.col("first").isNotNull())
    spine = span.select(F.explode(F.sequence("first", F.date_sub(F.lit(before), 1))).alias("day"))
    lost = counts.select(F.date_add("day", 1).alias("day"), F.col("leaving").alias("lost"))
    joined = spine.join(counts.drop("leaving"), "day", "left").join(lost, "day", "left")
    return joined.select("day", *[
        F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("dau", "new_users", "retained", "returned", "lost")
    ])
