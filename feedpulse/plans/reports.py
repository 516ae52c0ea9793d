"""Report queries: day-over-day changes, the feed and app reports and their chart series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import audience, change, daily, outliers, reports
from feedpulse.operators.timeframe import as_datetime, midnight, report_days
from feedpulse.plans.defaults import REPORT_AS_OF
from feedpulse.sources import load_feed_actions, load_message_actions

CHANGE_COLUMNS = ["day", "metric", "value", "prev", "status", "pct"]

# Equivalent DuckDB SQL for the default evaluation instant.
FEED_CHART_SERIES_SQL = """
WITH d AS (
  SELECT CAST(time AS DATE) AS day,
         CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
         CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
         round_even(1000.0 * (count(*) FILTER (WHERE action = 'like'))
                    / nullif(count(*) FILTER (WHERE action = 'view'), 0), 0) / 1000 AS ctr
  FROM feed_actions
  WHERE time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
  GROUP BY 1
)
SELECT metric, day, value FROM d UNPIVOT INCLUDE NULLS (value FOR metric IN (dau, views, likes, ctr))
"""

DAILY_CHANGE_HISTORY_SQL = """
WITH d AS (
  SELECT CAST(time AS DATE) AS day,
         CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
         CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
         round_even(1000.0 * (count(*) FILTER (WHERE action = 'like'))
                    / nullif(count(*) FILTER (WHERE action = 'view'), 0), 0) / 1000 AS ctr
  FROM feed_actions
  WHERE time < TIMESTAMP '2024-03-31 00:00:00'
  GROUP BY 1
), l AS (
  SELECT day, metric, value FROM d UNPIVOT INCLUDE NULLS (value FOR metric IN (dau, views, likes, ctr))
), p AS (
  SELECT c.day, c.metric, c.value, o.value AS prev,
         100 * (c.value - o.value) / nullif(o.value, 0) AS r
  FROM l c LEFT JOIN l o ON o.metric = c.metric AND o.day = c.day - INTERVAL 1 DAY
)
SELECT day, metric, value, prev,
       CASE WHEN value IS NULL OR prev IS NULL OR prev = 0 THEN 'undefined'
            WHEN r > 10 THEN 'up' WHEN r < -10 THEN 'down' ELSE 'unchanged' END AS status,
       CASE WHEN value IS NULL OR prev IS NULL OR prev = 0 THEN NULL
            ELSE round_even(r * 100, 0) / 100 END AS pct
FROM p
"""


# Yesterday (2024-03-30) and the day before, for the default evaluation instant.
_TWO_DAYS_SQL = """
WITH d AS (
  SELECT CAST(time AS DATE) AS day,
         count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         round_even(1000.0 * (count(*) FILTER (WHERE action = 'like'))
                    / nullif(count(*) FILTER (WHERE action = 'view'), 0), 0) / 1000 AS ctr
  FROM feed_actions
  WHERE time >= TIMESTAMP '2024-03-29 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
  GROUP BY 1
), cur AS (SELECT * FROM d WHERE day = DATE '2024-03-30'
), old AS (SELECT * FROM d WHERE day = DATE '2024-03-29'
), pair AS (
  SELECT DATE '2024-03-30' AS day,
         c.dau, c.views, c.likes, c.ctr, o.dau AS dau_prev, o.views AS views_prev, o.likes AS likes_prev,
         o.ctr AS ctr_prev
  FROM (SELECT 1 AS k) one LEFT JOIN cur c ON true LEFT JOIN old o ON true
)
"""

_COUNT_PAIRS_SQL = """, rows AS (
  SELECT day, 'dau' AS metric, dau AS value, dau_prev AS prev FROM pair
  UNION ALL SELECT day, 'views', views, views_prev FROM pair
  UNION ALL SELECT day, 'likes', likes, likes_prev FROM pair
)
"""

_CTR_PAIRS_SQL = """, rows AS (SELECT day, 'ctr' AS metric, ctr AS value, ctr_prev AS prev FROM pair)
"""

# Signed rule: r = 100 (value - prev) / prev; up above 10, down below -10.
_SYMMETRIC_SQL = """
SELECT day, metric, value, prev,
       CASE WHEN value IS NULL OR prev IS NULL OR prev = 0 THEN 'undefined'
            WHEN r > 10 THEN 'up' WHEN r < -10 THEN 'down' ELSE 'unchanged' END AS status,
       CASE WHEN value IS NULL OR prev IS NULL OR prev = 0 THEN NULL ELSE round_even(r * 100, 0) / 100 END AS pct
FROM (SELECT *, CAST(100 * (value - prev) AS DOUBLE) / nullif(CAST(prev AS DOUBLE), 0) AS r FROM rows)
"""

# Original count rule: floor(100 (value - prev) / value) > 10, a fall never shows.
_COUNT_COMPAT_SQL = """
SELECT day, metric, value, prev, status,
       CASE WHEN status = 'up'
            THEN round_even(CAST(100 * (value - prev) AS DOUBLE) / CAST(value AS DOUBLE) * 100, 0) / 100 END AS pct
FROM (
  SELECT *, CASE WHEN value IS NULL OR prev IS NULL OR value = 0 THEN 'undefined'
                 WHEN 100 * (value - prev) >= 11 * value THEN 'up' ELSE 'unchanged' END AS status
  FROM rows
)
"""

# Original CTR rule on truncated 4- and 2-decimal values, both directions.
_CTR_COMPAT_SQL = """
SELECT day, metric, value, prev, status,
       CASE WHEN status IN ('up', 'down')
            THEN round_even(100.0 * abs(value - prev) / value * 100, 0) / 100 END AS pct
FROM (
  SELECT *, CASE WHEN value IS NULL OR prev IS NULL OR k = 0 THEN 'undefined'
                 WHEN abs(floor(CAST(c - q AS DOUBLE) / CAST(k AS DOUBLE))) > 10 AND value > prev THEN 'up'
                 WHEN abs(floor(CAST(c - q AS DOUBLE) / CAST(k AS DOUBLE))) > 10 AND value < prev THEN 'down'
                 ELSE 'unchanged' END AS status
  FROM (SELECT *, CAST(trunc(value * 10000.0) AS BIGINT) AS c, CAST(trunc(prev * 10000.0) AS BIGINT) AS q,
               CAST(trunc(value * 100.0) AS BIGINT) AS k FROM rows)
)
"""

COUNT_CHANGE_SYMMETRIC_SQL = _TWO_DAYS_SQL + _COUNT_PAIRS_SQL + _SYMMETRIC_SQL
COUNT_CHANGE_COMPAT_SQL = _TWO_DAYS_SQL + _COUNT_PAIRS_SQL + _COUNT_COMPAT_SQL
CTR_CHANGE_SYMMETRIC_SQL = _TWO_DAYS_SQL + _CTR_PAIRS_SQL + _SYMMETRIC_SQL
CTR_CHANGE_COMPAT_SQL = _TWO_DAYS_SQL + _CTR_PAIRS_SQL + _CTR_COMPAT_SQL


def _symmetric_columns(m: str) -> str:
    r = f"(CAST(100 * ({m} - {m}_prev) AS DOUBLE) / nullif(CAST({m}_prev AS DOUBLE), 0))"
    undefined = f"{m} IS NULL OR {m}_prev IS NULL OR {m}_prev = 0"
    return (
        f"CASE WHEN {undefined} THEN 'undefined' WHEN {r} > 10 THEN 'up' WHEN {r} < -10 THEN 'down' "
        f"ELSE 'unchanged' END AS {m}_status,\n"
        f"  CASE WHEN {undefined} THEN NULL ELSE round_even({r} * 100, 0) / 100 END AS {m}_pct"
    )


def _caption_part(m: str) -> str:
    return (
        f"coalesce(CAST({m} AS VARCHAR), 'n/a'), "
        f"{m}_status || CASE WHEN {m}_pct IS NOT NULL THEN ', ' || CAST({m}_pct AS VARCHAR) || '%' ELSE '' END"
    )


FEED_REPORT_SQL = (
    _TWO_DAYS_SQL
    + ", s AS (\n  SELECT day, dau, views, likes, ctr,\n  "
    + ",\n  ".join(_symmetric_columns(m) for m in ("dau", "views", "likes", "ctr"))
    + "\n  FROM pair\n)\n"
    + "SELECT *, printf('Feed report for %s. Active users: %s (%s). Views: %s (%s). Likes: %s (%s). CTR: %s (%s).', "
    + "strftime(day, '%Y-%m-%d'), "
    + ", ".join(_caption_part(m) for m in ("dau", "views", "likes", "ctr"))
    + ") AS caption FROM s\n"
)

# The six app metrics per day with a feed or message row in [{start}, {end}); {member} decides, per feed
# user-day with the user's first send time s.first_sent, whether the user counts as a sender.
APP_DAILY_SQL_TEMPLATE = """
WITH senders AS (
  SELECT user_id, min(time) AS first_sent FROM message_actions
  WHERE user_id IS NOT NULL AND time < {cutoff} GROUP BY 1
), fu AS (
  SELECT CAST(time AS DATE) AS day, user_id, count(*) AS events FROM feed_actions
  WHERE time >= {start} AND time < {end} GROUP BY 1, 2
), fd AS (
  SELECT fu.day, count(fu.user_id) AS users,
         coalesce(sum(fu.events) FILTER (WHERE fu.user_id IS NOT NULL), 0) AS events,
         count(*) FILTER (WHERE fu.user_id IS NOT NULL AND {member}) AS dau_both,
         count(*) FILTER (WHERE fu.user_id IS NOT NULL AND NOT ({member})) AS dau_feed_only
  FROM fu LEFT JOIN senders s ON s.user_id = fu.user_id
  GROUP BY 1
), md AS (
  SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS users, count(user_id) AS events
  FROM message_actions WHERE time >= {start} AND time < {end} GROUP BY 1
), aligned AS (
  SELECT coalesce(fd.day, md.day) AS day,
         coalesce(fd.dau_both, 0) AS dau_both, coalesce(fd.dau_feed_only, 0) AS dau_feed_only,
         round_even(1000.0 * fd.users / nullif(md.users, 0), 0) / 1000 AS user_ratio,
         round_even(1000.0 * fd.events / nullif(md.events, 0), 0) / 1000 AS event_ratio,
         round_even(1000.0 * fd.events / nullif(fd.users, 0), 0) / 1000 AS feed_per_user,
         round_even(1000.0 * md.events / nullif(md.users, 0), 0) / 1000 AS messages_per_user
  FROM fd FULL JOIN md ON fd.day = md.day
)
"""

APP_CAPTION_SQL = """printf('App report for %s. Feed users who also message: %s. Feed-only users: %s. '
       || 'Feed users per messenger user: %s. Feed events per message: %s. '
       || 'Feed events per user: %s. Messages per user: %s.',
       strftime(day, '%Y-%m-%d'), CAST(dau_both AS VARCHAR), CAST(dau_feed_only AS VARCHAR),
       coalesce(CAST(user_ratio AS VARCHAR), 'n/a'), coalesce(CAST(event_ratio AS VARCHAR), 'n/a'),
       coalesce(CAST(feed_per_user AS VARCHAR), 'n/a'), coalesce(CAST(messages_per_user AS VARCHAR), 'n/a'))"""

_APP_WEEK_SQL = APP_DAILY_SQL_TEMPLATE.format(
    cutoff="TIMESTAMP '2024-03-31 14:50:00'",
    start="TIMESTAMP '2024-03-24 00:00:00'",
    end="TIMESTAMP '2024-03-31 00:00:00'",
    member="s.first_sent IS NOT NULL",
)

APP_REPORT_SQL = (
    _APP_WEEK_SQL
    + f"SELECT *, {APP_CAPTION_SQL} AS caption FROM aligned WHERE day = (SELECT max(day) FROM aligned)\n"
)

APP_CHART_SERIES_SQL = (
    _APP_WEEK_SQL
    + """SELECT metric, day, value FROM (
  SELECT day, CAST(dau_both AS DOUBLE) AS dau_both, CAST(dau_feed_only AS DOUBLE) AS dau_feed_only,
         user_ratio, event_ratio, feed_per_user, messages_per_user FROM aligned
) UNPIVOT INCLUDE NULLS (value FOR metric IN
  (dau_both, dau_feed_only, user_ratio, event_ratio, feed_per_user, messages_per_user))
"""
)

# A change that the day-over-day labels call up or down.
OUTLIER_PERCENT = 10.0

REPORT_OUTLIERS_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS day, user_id, post_id, action FROM feed_actions WHERE time < TIMESTAMP '2024-03-31 00:00:00'
), d AS (
  SELECT day, count(*) FILTER (WHERE action = 'view') AS v, count(*) FILTER (WHERE action = 'like') AS l FROM f GROUP BY 1
), s AS (
  SELECT day, 'user' AS kind, user_id AS id, count(*) FILTER (WHERE action = 'view') AS ov,
         count(*) FILTER (WHERE action = 'like') AS ol FROM f WHERE user_id IS NOT NULL GROUP BY 1, 3
  UNION ALL
  SELECT day, 'post', post_id, count(*) FILTER (WHERE action = 'view'), count(*) FILTER (WHERE action = 'like')
  FROM f WHERE post_id IS NOT NULL GROUP BY 1, 3
), m AS (
  SELECT day, kind, id, 'views' AS metric, CAST(v AS DOUBLE) AS value, CAST(v - ov AS DOUBLE) AS without FROM s JOIN d USING (day)
  UNION ALL SELECT day, kind, id, 'likes', l, l - ol FROM s JOIN d USING (day)
  UNION ALL SELECT day, kind, id, 'ctr', l / nullif(v, 0), (l - ol) / nullif(v - ov, 0) FROM s JOIN d USING (day)
)
SELECT *, 100 * (without - value) / nullif(value, 0) AS change_pct FROM m
WHERE abs(100 * (without - value) / nullif(value, 0)) > 10 + 1e-9
"""


def _report_day_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime, rule: str) -> DataFrame:
    y = as_datetime(as_of).date() - dt.timedelta(days=1)
    feed = load_feed_actions(spark, tables_dir)
    two_days = daily.daily_feed_metrics(feed, midnight(y - dt.timedelta(days=1)), midnight(y + dt.timedelta(days=1)))
    return reports.feed_report_rows(two_days, reports.day_spine(spark, y, y), rule)


def _with_prev(spark: SparkSession, tables_dir: str, as_of: dt.datetime, kind: str, rule: str) -> DataFrame:
    y = as_datetime(as_of).date() - dt.timedelta(days=1)
    feed = load_feed_actions(spark, tables_dir)
    two_days = daily.daily_feed_metrics(feed, midnight(y - dt.timedelta(days=1)), midnight(y + dt.timedelta(days=1)))
    metrics = change.COUNT_METRICS if kind == "count" else ("ctr",)
    return change.change_rows(change.pair_days(two_days, y, metrics), metrics, kind, rule)


def count_change_symmetric(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Yesterday's users, views and likes labelled up, down or unchanged by the signed 10% rule."""
    return _with_prev(spark, tables_dir, as_of, "count", "symmetric").select(*CHANGE_COLUMNS)


def count_change_compat(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Yesterday's users, views and likes labelled by the original report's lopsided rule."""
    return _with_prev(spark, tables_dir, as_of, "count", "compat").select(*CHANGE_COLUMNS)


def ctr_change_symmetric(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Yesterday's CTR labelled up, down or unchanged by the signed 10% rule."""
    return _with_prev(spark, tables_dir, as_of, "ctr", "symmetric").select(*CHANGE_COLUMNS)


def ctr_change_compat(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Yesterday's CTR labelled by the original report's truncating percentage rule."""
    return _with_prev(spark, tables_dir, as_of, "ctr", "compat").select(*CHANGE_COLUMNS)


def feed_report(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, rule: str = "symmetric"
) -> DataFrame:
    """One report row for yesterday: the four metrics, statuses, percentages and a caption."""
    return _report_day_rows(spark, tables_dir, as_of, rule)


def feed_chart_series(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The four feed panels' data: each daily metric of the last seven complete days, long form."""
    start, end = report_days(as_datetime(as_of))
    d = daily.daily_feed_metrics(load_feed_actions(spark, tables_dir), start, end)
    return reports.long_series(d, reports.FEED_REPORT_METRICS)


def app_aligned(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The six app metrics per day of the last seven complete days with a feed or message row."""
    as_of = as_datetime(as_of)
    start, end = report_days(as_of)
    messages = load_message_actions(spark, tables_dir)
    senders = audience.messenger_senders(messages, as_of)
    return reports.app_daily(load_feed_actions(spark, tables_dir), messages, senders, start, end)


def app_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The six app metrics of the latest day with data, side by side, with a caption."""
    aligned = app_aligned(spark, tables_dir, as_of)
    latest_day = aligned.agg(F.max("day").alias("day"))
    return reports.app_caption(aligned.join(latest_day, "day"))


def app_chart_series(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The six app panels' data: every aligned day's six metrics in long form."""
    return reports.long_series(app_aligned(spark, tables_dir, as_of), reports.APP_METRICS)


def daily_change_history(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Symmetric day-over-day status of every daily feed metric for every day of the history."""
    end = midnight(as_datetime(as_of).date())
    history = daily.daily_feed_metrics(load_feed_actions(spark, tables_dir), None, end)
    return change.change_history(history, reports.FEED_REPORT_METRICS)


def report_outliers(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, threshold: float = OUTLIER_PERCENT
) -> DataFrame:
    """Accounts and posts without which a day's views, likes or CTR would differ by over ``threshold`` percent."""
    return outliers.report_outliers(load_feed_actions(spark, tables_dir), as_datetime(as_of).date(), threshold)
