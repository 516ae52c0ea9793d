"""15-minute alert metrics of the feed and the messenger.

Buckets are ``[hh:00, hh:15)`` and so on. A bucket forms a row only when it
holds at least one feed row; buckets with messages alone, or nothing, give no
row, so the anomaly detector never sees an outage (``missing_buckets`` lists
those instead). Both inputs are filtered on the raw ``time`` column before
bucketing, so the range reaches the Parquet scan, and each is aggregated to one
row per bucket before the two are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import bucket_start, hm_label, is_exact_action, ntz, ratio
from feedpulse.operators.timeframe import BUCKET, within

INTRADAY_COLUMNS = ["ts", "date", "hm", "dau", "likes", "views", "ctr", "sent"]
INTRADAY_METRICS = ["dau", "likes", "views", "ctr", "sent"]


def feed_buckets(
    feed: DataFrame, start: dt.datetime | None, end: dt.datetime | None, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Per bucket (and ``keys``): distinct users, likes and views, and unrounded CTR."""
    action = F.col("action")
    return (
        within(feed, start, end)
        .groupBy(bucket_start(F.col("time")).alias("ts"), *keys)
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_if(is_exact_action(action, "like")).alias("likes"),
            F.count_if(is_exact_action(action, "view")).alias("views"),
        )
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    )


def message_buckets(
    messages: DataFrame, start: dt.datetime | None, end: dt.datetime | None, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Per bucket (and ``keys``): messages with a receiver (``sent``) and distinct senders."""
    return (
        within(messages, start, end)
        .groupBy(bucket_start(F.col("time")).alias("ts"), *keys)
        .agg(
            F.count("receiver_id").alias("sent"),
            F.count_distinct("user_id").alias("messenger_users"),
        )
    )


def _join_buckets(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    # Segment values such as a NULL OS must match NULL, so keys join null-safely.
    r = right.select(F.col("ts").alias("_r_ts"), *[F.col(k).alias(f"_r_{k}") for k in keys], "sent", "messenger_users")
    cond = F.col("ts") == F.col("_r_ts")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return left.join(r, cond, "left").drop("_r_ts", *[f"_r_{k}" for k in keys])


def bucket_metrics(
    feed: DataFrame,
    messages: DataFrame,
    start: dt.datetime | None,
    end: dt.datetime | None,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Feed buckets with ``sent`` and ``messenger_users`` of the same bucket (0 when none)."""
    joined = _join_buckets(feed_buckets(feed, start, end, keys), message_buckets(messages, start, end, keys), keys)
    return joined.select(
        *keys,
        "ts",
        F.to_date("ts").alias("date"),
        hm_label(F.col("ts")).alias("hm"),
        "dau",
        "likes",
        "views",
        "ctr",
        F.coalesce("sent", F.lit(0).cast("long")).alias("sent"),
        F.coalesce("messenger_users", F.lit(0).cast("long")).alias("messenger_users"),
    )


def intraday_metrics(
    feed: DataFrame,
    messages: DataFrame,
    start: dt.datetime | None,
    end: dt.datetime | None,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """The five alert metrics per closed bucket: ``ts, date, hm, dau, likes, views, ctr, sent``."""
    return bucket_metrics(feed, messages, start, end, keys).select(*keys, *INTRADAY_COLUMNS)


def intraday_messenger_users(
    feed: DataFrame, messages: DataFrame, start: dt.datetime | None, end: dt.datetime | None
) -> DataFrame:
    """Distinct senders per bucket that holds feed rows (0 when none)."""
    return bucket_metrics(feed, messages, start, end).select("ts", "messenger_users")


def missing_buckets(feed: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Buckets in ``[start, end)`` without any feed row, with the run of empty buckets each belongs to.

    The candidate buckets are generated from the bounds, so their number is
    fixed by the horizon (at most 192 for the alert range), not by the data.
    """
    spark = feed.sparkSession
    last = end - BUCKET
    if last < start:
        return spark.createDataFrame([], "ts timestamp_ntz, hm string, run_start timestamp_ntz, run_buckets bigint")
    candidates = spark.range(1).select(
        F.explode(F.sequence(ntz(start), ntz(last), F.make_dt_interval(F.lit(0), F.lit(0), F.lit(15)))).alias("ts")
    )
    present = within(feed, start, end).select(bucket_start(F.col("time")).alias("ts")).distinct()
    gaps = candidates.join(present, "ts", "left_anti")
    # Consecutive empty buckets share ts - position * 15 minutes; the horizon bounds the rows.
    order = F.row_number().over(Window.orderBy("ts"))
    islands = gaps.withColumn(
        "_island", F.col("ts") - F.make_dt_interval(F.lit(0), F.lit(0), (order * 15).cast("int"))
    )
    run = Window.partitionBy("_island")
    return islands.select(
        "ts",
        hm_label(F.col("ts")).alias("hm"),
        F.min("ts").over(run).alias("run_start"),
        F.count(F.lit(1)).over(run).alias("run_buckets"),
    )

