"""Daily report metrics as they were published and as they are now that late rows are in.

Day ``y`` is published at ``y + 1 day + publish_time``. One pass over the events
gives both values of every metric: rows are reduced per day and user with one
count of all rows and one of those that had arrived by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import is_exact_action, ntz, ratio, round_even
from feedpulse.operators.reports import APP_METRICS, FEED_REPORT_METRICS
from feedpulse.operators.timeframe import within

STATES = ("published", "corrected")


def published_at(day: Column, delay: dt.timedelta) -> Column:
    """When the reports of ``day`` go out."""
    return day.cast("timestamp_ntz") + F.lit(delay)


def _counts(delay: dt.timedelta, **measures: Column) -> list[Column]:
    """Each measure (a condition on a row) counted over all rows and over those in time."""
    in_time = F.col("ingested_at") <= published_at(F.to_date("time"), delay)
    return [
        F.count_if(condition if state == "corrected" else condition & in_time).alias(f"{name}_{state}")
        for name, condition in measures.items()
        for state in STATES
    ]


def known_senders(messages: DataFrame, until: dt.datetime) -> DataFrame:
    """Per sender, the first instant at which a report counts them: as known then, and as known now.

    A report at ``p`` counts messages sent before ``p``; when it was published, they had to have arrived as well.
    """
    just_after = F.col("time") + F.expr("INTERVAL '0.000001' SECOND")
    return (
        messages.where(F.col("user_id").isNotNull() & (F.col("time") < ntz(until)))
        .groupBy("user_id")
        .agg(
            F.min(F.greatest(just_after, "ingested_at")).alias("from_published"),
            F.min(just_after).alias("from_corrected"),
        )
    )


def metrics_then_and_now(
    feed: DataFrame, messages: DataFrame, start: dt.datetime, end: dt.datetime, delay: dt.timedelta
) -> DataFrame:
    """``report, day, metric, published, corrected`` for every day in ``[start, end)`` with a row."""
    anything, known = F.lit(True), F.col("user_id").isNotNull()
    day = F.to_date("time").alias("day")
    user_days = within(feed, start, end).groupBy(day, "user_id").agg(
        *_counts(
            delay,
            rows=anything,
            views=is_exact_action(F.col("action"), "view"),
            likes=is_exact_action(F.col("action"), "like"),
        )
    )
    joined = user_days.join(known_senders(messages, end + delay), "user_id", "left")
    per_day = []
    for s in STATES:
        active = known & (F.col(f"rows_{s}") > 0)
        member = F.coalesce(F.col(f"from_{s}") <= published_at(F.col("day"), delay), F.lit(False))
        per_day += [
            *[F.sum(f"{c}_{s}").alias(f"{c}_{s}") for c in ("rows", "views", "likes")],
            F.sum(F.when(known, F.col(f"rows_{s}")).otherwise(0)).alias(f"events_{s}"),
            F.count_if(active).alias(f"dau_{s}"),
            F.count_if(active & member).alias(f"dau_both_{s}"),
            F.count_if(active & ~member).alias(f"dau_feed_only_{s}"),
        ]
    feed_days = joined.groupBy("day").agg(*per_day)
    message_days = (
        within(messages, start, end)
        .where(known)
        .groupBy(day, "user_id")
        .agg(*_counts(delay, sent=anything))
        .groupBy("day")
        .agg(
            *[F.sum(f"sent_{s}").alias(f"messages_{s}") for s in STATES],
            *[F.count_if(F.col(f"sent_{s}") > 0).alias(f"senders_{s}") for s in STATES],
        )
    )
    days = feed_days.join(message_days, "day", "full")
    metrics = []
    for s in STATES:
        value = {c: F.coalesce(F.col(f"{c}_{s}"), F.lit(0)) for c in (
            "rows", "events", "dau", "dau_both", "dau_feed_only", "messages", "senders")}
        any_rows = value["rows"] > 0
        shown = {
            # Without feed rows the feed report shows no numbers, the app report counts of 0.
            **{m: F.when(any_rows, F.col(f"{m}_{s}")) for m in ("dau", "views", "likes")},
            "ctr": _share(F.col(f"likes_{s}"), F.col(f"views_{s}")),
            "dau_both": value["dau_both"],
            "dau_feed_only": value["dau_feed_only"],
            "user_ratio": _share(value["dau"], value["senders"]),
            "event_ratio": _share(value["events"], value["messages"]),
            "feed_per_user": _share(value["events"], value["dau"]),
            "messages_per_user": _share(value["messages"], value["senders"]),
        }
        metrics.append({m: v.cast("double") for m, v in shown.items()})
    published, corrected = metrics
    rows = F.array(*[
        F.struct(F.lit(report).alias("report"), F.lit(m).alias("metric"), published[m].alias("published"),
                 corrected[m].alias("corrected"))
        for report, names in (("feed", FEED_REPORT_METRICS), ("app", APP_METRICS))
        for m in names
    ])
    return days.select("day", F.explode(rows).alias("m")).select("m.report", "day", "m.metric", "m.published", "m.corrected")


def _share(part: Column, whole: Column) -> Column:
    return round_even(ratio(part, whole), 3)
