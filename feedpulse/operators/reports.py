"""Report rows: yesterday's metrics with day-over-day statuses, app overview, chart series.

Report rows are built for an explicit spine of report days, so a day without
any events still gets its row (with NULL values) and a backfill over many days
is one set of joins rather than one job per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import ratio, round_even
from feedpulse.operators.change import COUNT_METRICS, count_change, ctr_change
from feedpulse.operators.timeframe import within

FEED_REPORT_METRICS = ("dau", "views", "likes", "ctr")
APP_COUNT_METRICS = ("dau_both", "dau_feed_only")
APP_RATIO_METRICS = ("user_ratio", "event_ratio", "feed_per_user", "messages_per_user")
APP_METRICS = APP_COUNT_METRICS + APP_RATIO_METRICS


def day_spine(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` (the report days of a run or backfill)."""
    if last < first:
        return spark.createDataFrame([], "day date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("n/a"))


def _status_text(status: Column, pct: Column) -> Column:
    pct_part = F.when(pct.isNotNull(), F.concat(F.lit(", "), pct.cast("string"), F.lit("%"))).otherwise(F.lit(""))
    return F.concat(status, pct_part)


def feed_report_rows(daily: DataFrame, spine: DataFrame, rule: str = "symmetric") -> DataFrame:
    """Per spine day: the four feed metrics, their statuses and percentages against the previous
    calendar day under ``rule``, and an English caption.

    ``daily`` holds ``day, dau, views, likes, ctr`` for the spine days and the day before each.
    """
    cur = daily.select("day", *FEED_REPORT_METRICS)
    prev = daily.select(
        F.date_add("day", 1).alias("day"), *[F.col(m).alias(f"{m}_prev") for m in FEED_REPORT_METRICS]
    )
    rows = spine.join(cur, "day", "left").join(prev, "day", "left")
    cols = [F.col("day")] + [F.col(m) for m in FEED_REPORT_METRICS]
    for m in FEED_REPORT_METRICS:
        fn = count_change if m in COUNT_METRICS else ctr_change
        status, pct = fn(F.col(m), F.col(f"{m}_prev"), rule)
        cols += [status.alias(f"{m}_status"), pct.alias(f"{m}_pct")]
    out = rows.select(*cols)
    caption = F.format_string(
        "Feed report for %s. Active users: %s (%s). Views: %s (%s). Likes: %s (%s). CTR: %s (%s).",
        F.date_format("day", "yyyy-MM-dd"),
        *[
            x
            for m in FEED_REPORT_METRICS
            for x in (_text(F.col(m)), _status_text(F.col(f"{m}_status"), F.col(f"{m}_pct")))
        ],
    )
    return out.withColumn("caption", caption)


def app_daily(
    feed: DataFrame,
    messages: DataFrame,
    first_sent: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    membership_delay: dt.timedelta | None = None,
    later_mornings: int = 0,
) -> DataFrame:
    """The six app metrics per day that has a feed or a message row, aligned on ``day``.

    Feed rows are reduced once to ``(day, user_id, events)`` -- logged-out rows
    form one NULL-user group per day -- and joined to the per-user first send
    time. A user counts as a sender on ``day`` if they had sent before the
    evaluation instant (``membership_delay`` None, ``first_sent`` already cut
    there) or before ``day + membership_delay`` (one membership per report
    morning, for backfills). Counts of absent series are 0 and ratios NULL.

    With ``later_mornings``, the array ``both_later`` adds ``dau_both`` as known 0, 1, ...
    mornings after the day's own, for charts that show the day again in later reports.
    """
    user_days = (
        within(feed, start, end)
        .groupBy(F.to_date("time").alias("day"), "user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    joined = user_days.join(first_sent.select("user_id", "first_sent"), "user_id", "left")

    def known_member(mornings: int) -> Column:
        if membership_delay is None:
            return F.col("first_sent").isNotNull()
        known_at = F.col("day").cast("timestamp_ntz") + F.lit(membership_delay + dt.timedelta(days=mornings))
        return F.coalesce(F.col("first_sent") < known_at, F.lit(False))

    member = known_member(0)
    known = F.col("user_id").isNotNull()
    feed_daily = joined.groupBy("day").agg(
        F.count("user_id").alias("dau"),
        F.coalesce(F.sum(F.when(known, F.col("events"))), F.lit(0).cast("long")).alias("feed_events"),
        F.count_if(known & member).alias("dau_both"),
        F.count_if(known & ~member).alias("dau_feed_only"),
        *([F.array(*[F.count_if(known & known_member(n)) for n in range(later_mornings + 1)]).alias("both_later")]
          if later_mornings else []),
    )
    msg_daily = (
        within(messages, start, end)
        .groupBy(F.to_date("time").alias("day"))
        .agg(F.count_distinct("user_id").alias("messenger_users"), F.count("user_id").alias("messages"))
    )
    j = feed_daily.join(msg_daily, "day", "full")
    return j.select(
        "day",
        F.coalesce("dau_both", F.lit(0).cast("long")).alias("dau_both"),
        F.coalesce("dau_feed_only", F.lit(0).cast("long")).alias("dau_feed_only"),
        round_even(ratio(F.col("dau"), F.col("messenger_users")), 3).alias("user_ratio"),
        round_even(ratio(F.col("feed_events"), F.col("messages")), 3).alias("event_ratio"),
        round_even(ratio(F.col("feed_events"), F.col("dau")), 3).alias("feed_per_user"),
        round_even(ratio(F.col("messages"), F.col("messenger_users")), 3).alias("messages_per_user"),
        *(["both_later"] if later_mornings else []),
    )


def app_caption(df: DataFrame) -> DataFrame:
    caption = F.format_string(
        "App report for %s. Feed users who also message: %s. Feed-only users: %s. "
        "Feed users per messenger user: %s. Feed events per message: %s. "
        "Feed events per user: %s. Messages per user: %s.",
        F.date_format("day", "yyyy-MM-dd"),
        *[_text(F.col(m)) for m in APP_METRICS],
    )
    return df.withColumn("caption", caption)


def app_report_rows(aligned: DataFrame, spine: DataFrame) -> DataFrame:
    """Per spine day, the six app metrics (0 counts, NULL ratios where absent) and a caption."""
    j = spine.join(aligned, "day", "left").select(
        "day",
        *[F.coalesce(F.col(m), F.lit(0).cast("long")).alias(m) for m in APP_COUNT_METRICS],
        *APP_RATIO_METRICS,
    )
    return app_caption(j)


def long_series(wide: DataFrame, metrics: tuple[str, ...], day: str = "day") -> DataFrame:
    """``metric, day, value`` rows of the chart panels, values as doubles."""
    cast = [F.col(m).cast("double").alias(m) for m in metrics]
    return wide.select(day, *cast).unpivot([day], list(metrics), "metric", "value").select("metric", day, "value")
