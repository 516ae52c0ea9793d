"""What moved a metric between two buckets, by every value of several dimensions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import is_exact_action, ntz, ratio
from feedpulse.operators.timeframe import BUCKET

DIMENSIONS = ("os", "source", "country")
# Metrics that come from message rows; all others come from feed rows.
MESSAGE_METRICS = ("sent", "messenger_users")


def _in_bucket(start: dt.datetime) -> Column:
    return (F.col("time") >= ntz(start)) & (F.col("time") < ntz(start + BUCKET))


def _changes(events: DataFrame, users: DataFrame, ts: dt.datetime, before: dt.datetime, measures: dict) -> DataFrame:
    """Both buckets' metrics per dimension and segment, from one pass over the events of both."""
    both = events.where(_in_bucket(ts) | _in_bucket(before))
    placed = both.join(users.select("user_id", "country"), "user_id", "left")
    segments = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in DIMENSIONS]))
    rows = placed.select("*", segments.alias("s")).select("*", "s.dimension", "s.segment")
    found = rows.groupBy("dimension", "segment").agg(*[
        measure(_in_bucket(start)).alias(f"{m}_{when}")
        for m, measure in measures.items()
        for when, start in (("value", ts), ("prev", before))
    ])
    if "likes" in measures:
        found = found.withColumns({f"ctr_{w}": ratio(F.col(f"likes_{w}"), F.col(f"views_{w}")) for w in ("value", "prev")})
    names = [c.removesuffix("_value") for c in found.columns if c.endswith("_value")]
    return found.select("dimension", "segment", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}_{w}").cast("double").alias(w) for w in ("value", "prev")])
        for m in names
    ])).alias("m")).select("m.metric", "dimension", "segment", "m.value", "m.prev")


def segment_changes(
    feed: DataFrame, messages: DataFrame, users: DataFrame, ts: dt.datetime, before: dt.datetime, metrics: Sequence[str]
) -> DataFrame:
    """``metric, dimension, segment, value, prev, change`` of every segment with an event in either bucket.

    Segments are the stored values, NULL being one of them. Counts are 0 without
    events, the click-through rate is NULL without views.
    """
    users_in = lambda bucket: F.count_distinct(F.when(bucket, F.col("user_id")))
    action = lambda name: lambda bucket: F.count_if(bucket & is_exact_action(F.col("action"), name))
    of_feed = _changes(feed, users, ts, before, {"dau": users_in, "likes": action("like"), "views": action("view")})
    of_messages = _changes(messages, users, ts, before, {
        "sent": lambda bucket: F.count(F.when(bucket, F.col("receiver_id"))), "messenger_users": users_in,
    })
    wanted = [m for m in metrics if m not in MESSAGE_METRICS]
    found = of_feed.where(F.col("metric").isin(wanted))
    if len(wanted) < len(metrics):
        found = found.unionByName(of_messages.where(F.col("metric").isin(list(metrics))))
    return found.withColumn("change", F.col("value") - F.col("prev"))
