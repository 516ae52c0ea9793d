"""Streaming 15-minute metrics.

Two policies for late rows:

* :func:`intraday_metrics_stream` accepts a row while its event time is at
  most ``allowed_lateness`` behind its arrival (and not more than five minutes
  ahead of it, which would be a broken device clock). The stream's state store
  holds the users that a bucket has seen, and forgets them once no accepted row
  can follow. Every micro-batch stores what it adds to each bucket, then
  rebuilds the days it touched from those sums and replaces them in the metrics
  table. Its work follows its own rows, not the day so far, and a day is always
  rewritten whole, so a replayed batch or a restart gives the same table.
* :func:`intraday_metrics_watermarked` is a plain append-mode aggregation: a
  bucket is emitted once the event-time watermark passes it and later rows
  for it are dropped. Its state holds the user sets of the buckets inside the
  watermark delay only.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import bucket_start, hm_label, is_exact_action, ratio
from feedpulse.functions.columns import BUCKET_MINUTES
from feedpulse.plans.storage import job_folder
from feedpulse.sources.tables import FUTURE_TOLERANCE_MINUTES
from feedpulse.streaming.sources import stream_events
from feedpulse.streaming.state import BatchTable

STREAM_COLUMNS = ["ts", "date", "hm", "dau", "likes", "views", "ctr", "sent", "messenger_users"]
ALLOWED_LATENESS = dt.timedelta(days=1)
WATERMARK_DELAY = dt.timedelta(hours=1)
# Sets into which the users of a bucket are dealt, so that none of them grows large.
USER_SLICES = 64


# Equivalent DuckDB SQL: the table the late-row-accepting stream holds once drained, default allowance.
INTRADAY_METRICS_STREAM_SQL = """
WITH ev AS (
  SELECT 'feed' AS kind, user_id, action, CAST(NULL AS BIGINT) AS receiver_id, time, ingested_at FROM feed_actions
  UNION ALL
  SELECT 'message' AS kind, user_id, NULL AS action, reciever_id AS receiver_id, time, ingested_at FROM message_actions
), ok AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, time) AS ts FROM ev
  WHERE time IS NOT NULL AND time <= ingested_at + INTERVAL 5 MINUTE AND time >= ingested_at - INTERVAL 1 DAY
)
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm,
       count(DISTINCT user_id) FILTER (WHERE kind = 'feed') AS dau,
       count(*) FILTER (WHERE kind = 'feed' AND action = 'like') AS likes,
       count(*) FILTER (WHERE kind = 'feed' AND action = 'view') AS views,
       (count(*) FILTER (WHERE kind = 'feed' AND action = 'like'))
         / nullif(count(*) FILTER (WHERE kind = 'feed' AND action = 'view'), 0) AS ctr,
       count(receiver_id) FILTER (WHERE kind = 'message') AS sent,
       count(DISTINCT user_id) FILTER (WHERE kind = 'message') AS messenger_users
FROM ok GROUP BY ts
HAVING count(*) FILTER (WHERE kind = 'feed') > 0
"""

def _interval(delta: dt.timedelta) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delta.total_seconds()))


def accepted(events: DataFrame, allowed_lateness: dt.timedelta) -> DataFrame:
    """Rows with an event time no later than arrival + tolerance and no earlier than arrival - lateness."""
    t, arrived = F.col("time"), F.col("ingested_at")
    ahead = arrived + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(FUTURE_TOLERANCE_MINUTES))
    return events.where(t.isNotNull() & (t <= ahead) & (t >= arrived - _interval(allowed_lateness)))


def state_window(allowed_lateness: dt.timedelta) -> dt.timedelta:
    """How far behind the newest bucket an accepted row's bucket can lie.

    A row may be five minutes ahead of its arrival, a bucket starts up to 15 minutes before its
    rows, and a row may be late by the allowance. The allowance counts twice, so that files
    may also land out of order by as much.
    """
    return 2 * allowed_lateness + dt.timedelta(minutes=FUTURE_TOLERANCE_MINUTES + BUCKET_MINUTES)


def with_bucket_watermark(source: DataFrame, allowed_lateness: dt.timedelta) -> DataFrame:
    """One source's accepted rows with their ``bucket`` and a watermark on it that passes no row still to come."""
    delay = f"{int(state_window(allowed_lateness).total_seconds())} seconds"
    # The watermark needs a zoned timestamp; the bucket start is computed zone-free and cast.
    keyed = accepted(source, allowed_lateness).withColumn("bucket", bucket_start(F.col("time")).cast("timestamp"))
    return keyed.withWatermark("bucket", delay)


def user_slice() -> Column:
    """The slice of all users that ``user_id`` belongs to."""
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_SLICES))


def rows_and_user_counts(events: DataFrame) -> DataFrame:
    """Every event, with a NULL ``slice``, and the distinct users so far of each bucket and slice with new events.

    The stream's own state store holds the users of a bucket as sets, and forgets
    them once no accepted row of that bucket can arrive any more.
    """
    ts = F.col("bucket").cast("timestamp_ntz").alias("ts")
    users = events.where(F.col("user_id").isNotNull()).groupBy("bucket", "kind", user_slice().alias("slice"))
    counts = users.agg(F.size(F.collect_set("user_id")).cast("long").alias("users"))
    return events.select("kind", ts, "action", "receiver_id").unionByName(
        counts.select("kind", ts, "slice", "users"), allowMissingColumns=True
    )


ADDED = ["feed_rows", "likes", "views", "sent"]
GROWING = ["dau", "messenger_users"]


def bucket_increments(batch: DataFrame) -> DataFrame:
    """What the rows of :func:`rows_and_user_counts` add to each bucket, and the users so far of its slices."""
    row = F.col("slice").isNull()
    feed, message = F.col("kind") == "feed", F.col("kind") == "message"
    return batch.groupBy("ts", "slice").agg(
        F.count_if(row & feed).alias("feed_rows"),
        F.count_if(row & feed & is_exact_action(F.col("action"), "like")).alias("likes"),
        F.count_if(row & feed & is_exact_action(F.col("action"), "view")).alias("views"),
        F.count_if(row & message & F.col("receiver_id").isNotNull()).alias("sent"),
        F.coalesce(F.max(F.when(feed, F.col("users"))), F.lit(0)).alias("dau"),
        F.coalesce(F.max(F.when(message, F.col("users"))), F.lit(0)).alias("messenger_users"),
    )


def _totals(increments: DataFrame) -> DataFrame:
    """Batches taken together: rows add up, and the users of a slice only ever grow."""
    return increments.groupBy("ts", "slice").agg(
        *[F.sum(c).alias(c) for c in ADDED], *[F.max(c).alias(c) for c in GROWING]
    )


def metrics_from_increments(increments: DataFrame) -> DataFrame:
    """Final bucket rows from stored increments; buckets without feed rows give no row."""
    totals = _totals(increments).groupBy("ts").agg(*[F.sum(c).alias(c) for c in [*ADDED, *GROWING]])
    return totals.where(F.col("feed_rows") > 0).select(
        "ts",
        F.to_date("ts").alias("date"),
        hm_label(F.col("ts")).alias("hm"),
        "dau",
        "likes",
        "views",
        ratio(F.col("likes"), F.col("views")).alias("ctr"),
        "sent",
        "messenger_users",
    )


def _upsert_batch(root: str):
    table = os.path.join(root, "intraday_metrics_table")

    def process(batch: DataFrame, batch_id: int) -> None:
        stored = BatchTable(batch.sparkSession, root, "increments")
        stored.merge_if_due(batch_id, lambda settled: _totals(settled).repartition(1))
        # The only action on the batch itself: its state store must not run twice.
        # It is added up in many tasks; only the sums go to one, which writes one file.
        stored.write(bucket_increments(batch).repartition(1), batch_id)
        days = stored.slice(batch_id).select(F.to_date("ts").alias("date")).distinct()
        if days.isEmpty():
            return
        # Replace the days that this batch touched, whole, from one row per bucket and recent batch.
        touched = stored.upto(batch_id).withColumn("date", F.to_date("ts")).join(days, "date", "left_semi")
        (
            metrics_from_increments(touched)
            .repartition("date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(table)
        )

    return process


def _job_root(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None) -> str:
    return output_dir or job_folder(spark, job, tables_dir)


def _metrics_writer(spark, tables_dir, allowed_lateness, output_dir, max_files_per_trigger):
    root = _job_root(spark, "metrics_stream", tables_dir, output_dir)
    events = stream_events(
        spark, tables_dir, max_files_per_trigger, lambda source: with_bucket_watermark(source, allowed_lateness)
    )
    writer = (
        rows_and_user_counts(events)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_batch(root))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )
    return root, writer


def start_metrics_stream(
    spark: SparkSession,
    tables_dir: str,
    allowed_lateness: dt.timedelta = ALLOWED_LATENESS,
    output_dir: str | None = None,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
):
    """Start the late-row-accepting metrics job as a long-running stream; returns the ``StreamingQuery``."""
    _, writer = _metrics_writer(spark, tables_dir, allowed_lateness, output_dir, max_files_per_trigger)
    return writer.trigger(processingTime=processing_time).start()


def run_metrics_stream(
    spark: SparkSession,
    tables_dir: str,
    allowed_lateness: dt.timedelta = ALLOWED_LATENESS,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Process every event that has landed so far and stop; a rerun resumes from the checkpoint."""
    root, writer = _metrics_writer(spark, tables_dir, allowed_lateness, output_dir, max_files_per_trigger)
    writer.trigger(availableNow=True).start().awaitTermination()
    return root


def intraday_metrics_stream(
    spark: SparkSession,
    tables_dir: str,
    allowed_lateness: dt.timedelta = ALLOWED_LATENESS,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the late-row-accepting metrics stream to the end of the landed events; return the table."""
    root = run_metrics_stream(spark, tables_dir, allowed_lateness, output_dir, max_files_per_trigger)
    return spark.read.parquet(os.path.join(root, "intraday_metrics_table")).select(*STREAM_COLUMNS)


def watermarked(events: DataFrame, delay: dt.timedelta) -> DataFrame:
    """One source's rows with their ``bucket`` and a watermark on it.

    Clocks ahead of arrival would drag the watermark forward, so those rows go
    first. Old rows cannot, and are only dropped once the watermark has passed them.
    """
    ahead = F.col("ingested_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(FUTURE_TOLERANCE_MINUTES))
    # The watermark needs a zoned timestamp; the bucket start is computed zone-free and cast.
    keyed = events.where(F.col("time") <= ahead).withColumn("bucket", bucket_start(F.col("time")).cast("timestamp"))
    return keyed.withWatermark("bucket", f"{int(delay.total_seconds())} seconds")


def watermarked_metrics(events: DataFrame) -> DataFrame:
    """Append-mode metrics of ``watermarked`` rows: each bucket is emitted once the watermark passes it.

    The users of a bucket are kept as sets, each of one slice of all users. A set takes a
    few bytes a user, where a state row for each user would take hundreds.
    """
    feed = F.col("kind") == "feed"
    per_slice = events.groupBy("bucket", "kind", user_slice().alias("slice")).agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set("user_id").alias("users"),
        F.count_if(feed & is_exact_action(F.col("action"), "like")).alias("likes"),
        F.count_if(feed & is_exact_action(F.col("action"), "view")).alias("views"),
        F.count("receiver_id").alias("sent"),
    )
    # Slices share no user, so the sizes of their sets add up.
    users = F.size("users").cast("long")
    agg = per_slice.groupBy("bucket").agg(
        F.sum(F.when(feed, F.col("n")).otherwise(0)).alias("feed_rows"),
        F.sum(F.when(feed, users).otherwise(0)).alias("dau"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        F.sum("sent").alias("sent"),
        F.sum(F.when(feed, 0).otherwise(users)).alias("messenger_users"),
    )
    ts = F.col("bucket").cast("timestamp_ntz")
    return agg.where(F.col("feed_rows") > 0).select(
        ts.alias("ts"),
        F.to_date(ts).alias("date"),
        hm_label(ts).alias("hm"),
        "dau",
        "likes",
        "views",
        ratio(F.col("likes"), F.col("views")).alias("ctr"),
        "sent",
        "messenger_users",
    )


def intraday_metrics_watermarked(
    spark: SparkSession,
    tables_dir: str,
    delay: dt.timedelta = WATERMARK_DELAY,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the watermarked metrics stream over the landed events; return the buckets emitted so far.

    Buckets still inside the watermark delay of the newest event are not
    emitted until later events move the watermark past them.
    """
    root = _job_root(spark, "watermarked_metrics", tables_dir, output_dir)
    table = os.path.join(root, "intraday_metrics_table")
    events = stream_events(spark, tables_dir, max_files_per_trigger, lambda source: watermarked(source, delay))
    query = (
        watermarked_metrics(events)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table).select(*STREAM_COLUMNS)
