"""Daily refresh of stored metrics and of the all-time sender table from newly arrived rows.

Each run takes in the rows that arrived since the one before, finds the event
days they touch, late ones included, and rewrites just those days. Events are
read once in their life; everything else comes from what earlier runs stored::

    daily_metrics_table   one row per event day, replaced when rows arrive for it
    senders               users with their first send time; only new or earlier ones are added
    user_days             who was active on which day, partitioned by day
    refresh_log           what each run found: one row per run and touched day
    finished              how far arrivals were taken in, one row per finished refresh

Rows of the appended tables name the refresh that wrote them and count only
once ``finished`` lists it. A refresh that dies midway leaves nothing that
counts, and the next one starts where the last finished one ended. Runs of one
table must follow one another, as a scheduler without overlap starts them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions import is_exact_action, ntz, ratio, round_even
from feedpulse.operators.timeframe import as_datetime
from feedpulse.plans.defaults import BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY
from feedpulse.plans.storage import job_folder, read_if_written
from feedpulse.sources import load_feed_actions, load_message_actions
from feedpulse.sources.tables import FUTURE_TOLERANCE_MINUTES

COUNTS = ["dau", "views", "likes", "messenger_users", "sent"]
REFRESH_COLUMNS = ["run_at", "day", "new_rows", "dau", "views", "likes", "ctr", "messenger_users", "sent"]
RUN_HOUR = dt.timedelta(hours=11)

# Equivalent DuckDB SQL: what the daily runs from 2024-03-05 to 2024-03-31, 11:00, found and stored.
DAILY_METRICS_REFRESH_SQL = """
WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-03-05 11:00:00', TIMESTAMP '2024-03-31 11:00:00', INTERVAL 1 DAY)) AS run_at
), ev AS (
  SELECT 'feed' AS kind, user_id, action, CAST(NULL AS BIGINT) AS receiver_id, time, ingested_at FROM feed_actions
  UNION ALL
  SELECT 'message' AS kind, user_id, NULL AS action, reciever_id AS receiver_id, time, ingested_at FROM message_actions
), ok AS (
  SELECT *, CAST(time AS DATE) AS day FROM ev WHERE time <= ingested_at + INTERVAL 5 MINUTE
), touched AS (
  SELECT run_at, day, count(*) AS new_rows
  FROM (SELECT day, (SELECT min(run_at) FROM runs WHERE run_at >= ok.ingested_at) AS run_at FROM ok)
  WHERE run_at IS NOT NULL GROUP BY run_at, day
)
SELECT t.run_at, t.day, t.new_rows,
       count(DISTINCT user_id) FILTER (WHERE kind = 'feed') AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       round_even(1000.0 * (count(*) FILTER (WHERE action = 'like'))
                  / nullif(count(*) FILTER (WHERE action = 'view'), 0), 0) / 1000 AS ctr,
       count(DISTINCT user_id) FILTER (WHERE kind = 'message') AS messenger_users,
       count(receiver_id) AS sent
FROM touched t JOIN ok ON ok.day = t.day AND ok.ingested_at <= t.run_at
GROUP BY t.run_at, t.day, t.new_rows
"""


def _root(spark: SparkSession, tables_dir: str, output_dir: str | None) -> str:
    return output_dir or job_folder(spark, "daily_refresh", tables_dir)


def _counted(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Rows of table ``name`` that finished refreshes wrote; None before the first."""
    rows, finished = read_if_written(spark, os.path.join(root, name)), read_if_written(spark, os.path.join(root, "finished"))
    if rows is None or finished is None:
        return None
    return rows.join(finished.select("refresh"), "refresh", "left_semi").drop("refresh")


def _arrived(events: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Rows that arrived in ``(since, until]`` and whose clock is not ahead of their arrival."""
    arrived, time = F.col("ingested_at"), F.col("time")
    kept = events.where((arrived <= ntz(until)) & (time <= arrived + F.make_dt_interval(mins=F.lit(FUTURE_TOLERANCE_MINUTES))))
    return kept if since is None else kept.where(arrived > ntz(since))


def _run_of(runs: Sequence[dt.datetime]) -> Column:
    """The first of the rising instants ``runs`` at or after the row's arrival."""
    passed = sum(((F.col("ingested_at") > ntz(r)).cast("int") for r in runs[:-1]), F.lit(0))
    return F.element_at(F.array(*[ntz(r) for r in runs]), passed + 1)


def _activity(feed: DataFrame, messages: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """New rows reduced to one per source, day, user and run; ``first`` marks a user's first run of a day."""
    nothing = F.lit(0).cast("long")
    same = [F.to_date("time").alias("day"), "user_id", _run_of(runs).alias("run_at")]
    f = feed.groupBy(F.lit("feed").alias("kind"), *same).agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.count_if(is_exact_action(F.col("action"), "view")).alias("views"),
        F.count_if(is_exact_action(F.col("action"), "like")).alias("likes"),
        nothing.alias("sent"),
        F.min("time").alias("first_time"),
    )
    m = messages.groupBy(F.lit("message").alias("kind"), *same).agg(
        F.count(F.lit(1)).alias("new_rows"), nothing.alias("views"), nothing.alias("likes"),
        F.count("receiver_id").alias("sent"), F.min("time").alias("first_time"),
    )
    earliest = F.min("run_at").over(Window.partitionBy("kind", "day", "user_id"))
    # Rows without a user would form one window of each day; they are no user, so they stay out of it.
    rows = f.unionByName(m)
    known = rows.where(F.col("user_id").isNotNull()).withColumn("first", F.col("run_at") == earliest)
    return known.unionByName(rows.where(F.col("user_id").isNull()).withColumn("first", F.lit(False)))


def _new_senders(activity: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Senders not stored yet, or now known to have sent earlier."""
    sent = activity.where((F.col("kind") == "message") & F.col("user_id").isNotNull())
    sent = sent.groupBy("user_id").agg(F.min("first_time").alias("first_sent"))
    if stored is None:
        return sent
    known = stored.groupBy("user_id").agg(F.min("first_sent").alias("known"))
    joined = sent.join(known, "user_id", "left")
    return joined.where(F.col("known").isNull() | (F.col("first_sent") < F.col("known"))).drop("known")


def _take_in(spark: SparkSession, tables_dir: str, root: str, since: dt.datetime | None, runs: list[dt.datetime]) -> None:
    refresh = F.lit(uuid.uuid4().hex).alias("refresh")

    def append(rows: DataFrame, name: str, *partitions: str) -> None:
        # Rebalancing gives files of even size: few for quiet days, several for busy ones.
        rows.select("*", refresh).hint("rebalance", *partitions).write.mode("append").partitionBy(*partitions).parquet(
            os.path.join(root, name)
        )

    activity = _activity(
        _arrived(load_feed_actions(spark, tables_dir), since, runs[-1]),
        _arrived(load_message_actions(spark, tables_dir), since, runs[-1]),
        runs,
    ).persist()
    days = [r["day"] for r in activity.select("day").distinct().collect()]
    known = _counted(spark, root, "user_days")
    if known is not None:
        # The list of days, one per date at most, prunes the stored days that are not touched.
        known = known.where(F.col("day").isin(days)).select("kind", "day", "user_id", F.lit(True).alias("known"))
        marked = activity.join(known, ["kind", "day", "user_id"], "left")
        marked = marked.withColumn("first", F.col("first") & F.col("known").isNull()).drop("known")
    else:
        marked = activity
    marked = marked.persist()
    append(marked.where("first").select("kind", "day", "user_id"), "user_days", "day")
    append(_new_senders(activity, _counted(spark, root, "senders")), "senders")

    first = F.col("first")
    added = marked.groupBy("day", "run_at").agg(
        *[F.sum(c).alias(c) for c in ("new_rows", "views", "likes", "sent")],
        F.count_if(first & (F.col("kind") == "feed")).alias("dau"),
        F.count_if(first & (F.col("kind") == "message")).alias("messenger_users"),
    )
    so_far = Window.partitionBy("day").orderBy("run_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = added.select("day", "run_at", "new_rows", *[F.sum(c).over(so_far).alias(c) for c in COUNTS])
    log = _counted(spark, root, "refresh_log")
    if log is not None:
        before = log.groupBy("day").agg(F.max_by(F.struct(*COUNTS), "run_at").alias("before"))
        totals = totals.join(before, "day", "left").withColumns(
            {c: F.col(c) + F.coalesce(F.col(f"before.{c}"), F.lit(0)) for c in COUNTS}
        )
    totals = totals.withColumn("ctr", round_even(ratio(F.col("likes"), F.col("views")), 3)).select(*REFRESH_COLUMNS)
    totals = totals.persist()
    append(totals, "refresh_log")
    newest = totals.groupBy("day").agg(F.max_by(F.struct(*REFRESH_COLUMNS[3:]), "run_at").alias("m")).select("day", "m.*")
    (
        newest.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(os.path.join(root, "daily_metrics_table"))
    )
    # From here on the refresh counts.
    spark.range(1).select(refresh, ntz(runs[-1]).alias("taken_to")).coalesce(1).write.mode("append").parquet(
        os.path.join(root, "finished")
    )
    for kept in (totals, marked, activity):
        kept.unpersist()


def daily_metrics_refresh_job(
    spark: SparkSession, tables_dir: str, runs: Sequence[dt.datetime] | None = None, output_dir: str | None = None
) -> DataFrame:
    """Take in what arrived up to each instant of ``runs`` and return the days each run rewrote.

    ``runs`` are rising instants; by default every morning of the bundled
    history. Those not after the last finished run are not run again. Several
    waiting runs are computed together, each as it would have been by itself.
    Rows with a NULL time or a clock more than five minutes ahead never count;
    old times do. Returns ``run_at, day, new_rows`` and the day's totals as the
    run left them.
    """
    if runs is None:
        days = (BACKFILL_LAST_DAY - BACKFILL_FIRST_DAY).days + 1
        runs = [dt.datetime.combine(BACKFILL_FIRST_DAY, dt.time()) + RUN_HOUR + dt.timedelta(days=i) for i in range(days)]
    runs = sorted({as_datetime(r) for r in runs})
    root = _root(spark, tables_dir, output_dir)
    finished = read_if_written(spark, os.path.join(root, "finished"))
    since = None if finished is None else finished.agg(F.max("taken_to")).first()[0]
    waiting = [r for r in runs if since is None or r > since]
    if waiting:
        _take_in(spark, tables_dir, root, since, waiting)
    log = _counted(spark, root, "refresh_log")
    return log.where(F.col("run_at").isin([ntz(r) for r in runs])).select(*REFRESH_COLUMNS)


def stored_senders(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Everyone known to have sent a message, with ``first_sent``, as of the last finished refresh.

    Pass it to the audience queries and the app report to spare them reading all messages ever sent.
    """
    senders = _counted(spark, _root(spark, tables_dir, output_dir), "senders")
    if senders is None:
        raise RuntimeError("no daily refresh has finished for these tables yet")
    return senders.groupBy("user_id").agg(F.min("first_sent").alias("first_sent"))
