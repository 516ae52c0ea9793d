"""Validated loads of the raw event tables and the validation summary that accompanies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import bucket_start
from feedpulse.sources import load_app_users, load_feed_actions, load_message_actions
from feedpulse.sources.tables import (
    FUTURE_TOLERANCE_MINUTES,
    STALE_AFTER_DAYS,
    flag_feed_rows,
    flag_message_rows,
)

# Equivalent DuckDB SQL for the validation summary.
EVENT_VALIDATION_SUMMARY_SQL = """
WITH f AS (
  SELECT *,
    time > ingested_at + INTERVAL 5 MINUTE AS fut,
    time < ingested_at - INTERVAL 30 DAY AS stale
  FROM feed_actions
), m AS (
  SELECT *,
    time > ingested_at + INTERVAL 5 MINUTE AS fut,
    time < ingested_at - INTERVAL 30 DAY AS stale
  FROM message_actions
), fc AS (
  SELECT
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE time IS NULL) AS null_time,
    count(*) FILTER (WHERE fut) AS future_time,
    count(*) FILTER (WHERE stale) AS stale_time,
    count(*) FILTER (WHERE time IS NOT NULL AND NOT fut AND NOT stale
      AND ingested_at > time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 20 MINUTE) AS late,
    count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)) AS unknown_user,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS repeated,
    count(*) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')) AS unknown_action
  FROM f
), mc AS (
  SELECT
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE time IS NULL) AS null_time,
    count(*) FILTER (WHERE fut) AS future_time,
    count(*) FILTER (WHERE stale) AS stale_time,
    count(*) FILTER (WHERE time IS NOT NULL AND NOT fut AND NOT stale
      AND ingested_at > time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 20 MINUTE) AS late,
    count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)) AS unknown_user,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_actions)) AS repeated,
    count(*) FILTER (WHERE reciever_id IS NULL) AS null_receiver
  FROM m
)
SELECT 'feed_actions' AS table_name, issue, rows FROM fc
  UNPIVOT (rows FOR issue IN (null_user, null_time, future_time, stale_time, late, unknown_user, repeated,
                              unknown_action))
UNION ALL
SELECT 'message_actions' AS table_name, issue, rows FROM mc
  UNPIVOT (rows FOR issue IN (null_user, null_time, future_time, stale_time, late, unknown_user, repeated,
                              null_receiver))
"""

# How long after its bucket closes a row may arrive before it counts as late.
LATE_AFTER_CLOSE_MINUTES = 5


# Equivalent DuckDB SQL for the validated loads.
FEED_ACTIONS_LOAD_SQL = """
SELECT user_id, post_id, action, time, ingested_at, os, source,
       time IS NULL OR time > ingested_at + INTERVAL 5 MINUTE OR time < ingested_at - INTERVAL 30 DAY AS bad_time,
       action IS NULL OR action NOT IN ('view', 'like') AS bad_action
FROM feed_actions
"""

MESSAGE_ACTIONS_LOAD_SQL = """
SELECT user_id, reciever_id AS receiver_id, time, ingested_at, os, source,
       time IS NULL OR time > ingested_at + INTERVAL 5 MINUTE OR time < ingested_at - INTERVAL 30 DAY AS bad_time
FROM message_actions
"""

def feed_actions_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed actions with ``bad_time`` and ``bad_action`` flags; fails on a schema mismatch."""
    return flag_feed_rows(load_feed_actions(spark, tables_dir))


def message_actions_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed messages with ``receiver_id`` and the ``bad_time`` flag; fails on a schema mismatch."""
    return flag_message_rows(load_message_actions(spark, tables_dir))


def _issue_counts(table: str, rows: DataFrame, users: DataFrame, extra: dict[str, F.Column]) -> DataFrame:
    """``table_name, issue, rows`` for one event table.

    Row-level issues are conditional counts of one scan. Orphans are found on
    per-user row counts joined to the one-row-per-user table, so a single
    account holding a large share of rows is one row in that join. Repeats are
    ``count(*) - count(DISTINCT row)`` from a grouping on every column, which
    Spark pre-aggregates before the shuffle, so even a huge group of copies
    reaches the exchange as one row per task.
    """
    time, arrived = F.col("time"), F.col("ingested_at")
    future = time > arrived + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(FUTURE_TOLERANCE_MINUTES))
    stale = time < arrived - F.make_dt_interval(F.lit(STALE_AFTER_DAYS))
    close = bucket_start(time) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(15 + LATE_AFTER_CLOSE_MINUTES))
    row_level = rows.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(time.isNull()).alias("null_time"),
        F.count_if(F.coalesce(future, F.lit(False))).alias("future_time"),
        F.count_if(F.coalesce(stale, F.lit(False))).alias("stale_time"),
        F.count_if(time.isNotNull() & ~future & ~stale & (arrived > close)).alias("late"),
        *[F.count_if(cond).alias(name) for name, cond in extra.items()],
    )
    names = ["null_user", "null_time", "future_time", "stale_time", "late", *extra]
    per_user = rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_user.join(users.select("user_id"), "user_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("unknown_user")
    )
    copies = rows.groupBy(*rows.columns).count()
    repeats = copies.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("repeated"))
    parts = [
        row_level.unpivot([], names, "issue", "rows"),
        orphans.unpivot([], ["unknown_user"], "issue", "rows"),
        repeats.unpivot([], ["repeated"], "issue", "rows"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(F.lit(table).alias("table_name"), "issue", "rows")


def event_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid, late, repeated and orphan rows of both event tables, one row per (table, issue)."""
    users = load_app_users(spark, tables_dir)
    action = F.col("action")
    feed = _issue_counts(
        "feed_actions",
        load_feed_actions(spark, tables_dir),
        users,
        {"unknown_action": action.isNull() | ~action.isin("view", "like")},
    )
    messages = _issue_counts(
        "message_actions",
        load_message_actions(spark, tables_dir),
        users,
        {"null_receiver": F.col("receiver_id").isNull()},
    )
    return feed.unionByName(messages)
