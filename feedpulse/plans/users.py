"""Queries on how users behave over time: retention, audience flow and experiments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import cohorts, experiments
from feedpulse.operators.timeframe import as_datetime, report_days
from feedpulse.plans.defaults import REPORT_AS_OF
from feedpulse.sources import load_app_users, load_feed_actions, load_message_actions
from feedpulse.sources.tables import flag_feed_rows

CONTROL_GROUP = 0

# Equivalent DuckDB SQL at the default parameters.
USER_RETENTION_SQL = """
WITH members AS (
  SELECT DISTINCT user_id, CAST(registered_at AS DATE) AS cohort_day, source FROM app_users
), active AS (
  SELECT DISTINCT user_id, CAST(time AS DATE) AS day
  FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
  WHERE time < TIMESTAMP '2024-03-31 00:00:00'
)
SELECT m.cohort_day, m.source, CAST(a.day - m.cohort_day AS INTEGER) AS day_number, s.users, count(*) AS active,
       round_even(1000.0 * count(*) / s.users, 0) / 1000 AS share
FROM active a JOIN members m ON m.user_id = a.user_id AND a.day >= m.cohort_day
JOIN (SELECT cohort_day, source, count(*) AS users FROM members GROUP BY 1, 2) s
  ON s.cohort_day = m.cohort_day AND s.source IS NOT DISTINCT FROM m.source
GROUP BY m.cohort_day, m.source, a.day, s.users
"""

DAILY_AUDIENCE_FLOW_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM feed_actions
  WHERE user_id IS NOT NULL AND time < TIMESTAMP '2024-03-31 00:00:00'
    AND time <= ingested_at + INTERVAL 5 MINUTE AND time >= ingested_at - INTERVAL 30 DAY
), spine AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM a), DATE '2024-03-30', INTERVAL 1 DAY)) AS DATE) AS day
), first AS (SELECT user_id, min(day) AS day FROM a GROUP BY 1)
SELECT s.day,
  (SELECT count(*) FROM a WHERE a.day = s.day) AS dau,
  (SELECT count(*) FROM first WHERE first.day = s.day) AS new_users,
  (SELECT count(*) FROM a JOIN a b USING (user_id) WHERE a.day = s.day AND b.day = s.day - 1) AS retained,
  (SELECT count(*) FROM a JOIN first USING (user_id) LEFT JOIN a b ON b.user_id = a.user_id AND b.day = a.day - 1
   WHERE a.day = s.day AND first.day < a.day AND b.user_id IS NULL) AS returned,
  (SELECT count(*) FROM a LEFT JOIN a b ON b.user_id = a.user_id AND b.day = a.day + 1
   WHERE a.day = s.day - 1 AND b.user_id IS NULL) AS lost
FROM spine s
"""

EXPERIMENT_REPORT_SQL = """
WITH f AS (
  SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00' GROUP BY 1
), m AS (
  SELECT user_id, count(*) AS messages
  FROM message_actions WHERE time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00' GROUP BY 1
), u AS (
  SELECT exp_group, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(messages, 0) AS messages
  FROM app_users LEFT JOIN f USING (user_id) LEFT JOIN m USING (user_id)
), xy AS (
  SELECT exp_group, 'ctr' AS metric, likes AS x, views AS y FROM u
  UNION ALL SELECT exp_group, 'views_per_user', views, 1 FROM u
  UNION ALL SELECT exp_group, 'likes_per_user', likes, 1 FROM u
  UNION ALL SELECT exp_group, 'messages_per_user', messages, 1 FROM u
), v AS (
  SELECT exp_group, metric, count(*) AS n, sum(x) / nullif(sum(y), 0) AS value, sum(y) AS sy FROM xy GROUP BY 1, 2
), e AS (
  SELECT exp_group, metric, any_value(n) AS users, any_value(value) AS value,
         sqrt(any_value(n) / nullif(any_value(n) - 1, 0) * sum((x - value * y) ** 2)) / nullif(any_value(sy), 0) AS std_error
  FROM xy JOIN v USING (exp_group, metric) GROUP BY 1, 2
)
SELECT e.exp_group, metric, e.users, e.value, e.std_error,
       CASE WHEN e.exp_group <> 0 THEN e.value - c.value END AS diff,
       CASE WHEN e.exp_group <> 0 THEN e.value - c.value - 1.96 * sqrt(e.std_error ** 2 + c.std_error ** 2) END AS low,
       CASE WHEN e.exp_group <> 0 THEN e.value - c.value + 1.96 * sqrt(e.std_error ** 2 + c.std_error ** 2) END AS high
FROM e LEFT JOIN (SELECT * FROM e WHERE exp_group = 0) c USING (metric)
"""


def user_retention(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """How many users of each registration day and channel are active on each day since."""
    return cohorts.retention(
        load_feed_actions(spark, tables_dir),
        load_message_actions(spark, tables_dir),
        load_app_users(spark, tables_dir),
        as_datetime(as_of).date(),
    )


def daily_audience_flow(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Each day's active feed users by new, retained and returned, and those lost since the day before.

    Rows with a broken clock would invent users of long ago, so they do not count.
    """
    plausible = flag_feed_rows(load_feed_actions(spark, tables_dir)).where(~F.col("bad_time"))
    return cohorts.audience_flow(plausible, as_datetime(as_of).date())


def experiment_report(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, control: int = CONTROL_GROUP
) -> DataFrame:
    """Last week's CTR, views, likes and messages per user of each experiment group against ``control``."""
    start, end = report_days(as_datetime(as_of))
    return experiments.group_comparison(
        load_feed_actions(spark, tables_dir),
        load_message_actions(spark, tables_dir),
        load_app_users(spark, tables_dir),
        start,
        end,
        control,
    )
