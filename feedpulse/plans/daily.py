"""Daily report queries: key feed metrics, audience overlap, ratios and segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import audience, daily, segments
from feedpulse.operators.timeframe import as_datetime, midnight, report_days, single_day
from feedpulse.plans.defaults import REPORT_AS_OF
from feedpulse.sources import load_app_users, load_feed_actions, load_message_actions

# Equivalent DuckDB SQL (tables registered as views under their own names) for
# the default evaluation instant; tests compare the Spark queries with it.
FEED_METRICS_7D_SQL = """
SELECT CAST(time AS DATE) AS day,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       round_even(1000.0 * (count(*) FILTER (WHERE action = 'like'))
                  / nullif(count(*) FILTER (WHERE action = 'view'), 0), 0) / 1000 AS ctr
FROM feed_actions
WHERE time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
GROUP BY 1
"""

FEED_METRICS_YESTERDAY_SQL = FEED_METRICS_7D_SQL.replace(
    "time >= TIMESTAMP '2024-03-24 00:00:00'", "time >= TIMESTAMP '2024-03-30 00:00:00'"
)

FEED_METRICS_DAY_BEFORE_SQL = FEED_METRICS_7D_SQL.replace(
    "time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'",
    "time >= TIMESTAMP '2024-03-29 00:00:00' AND time < TIMESTAMP '2024-03-30 00:00:00'",
)

FEED_METRICS_HISTORY_SQL = FEED_METRICS_7D_SQL.replace(
    "time >= TIMESTAMP '2024-03-24 00:00:00' AND ", ""
)

FEED_USER_DAYS_SQL = """
SELECT CAST(time AS DATE) AS day, user_id,
       count(*) AS events,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes
FROM feed_actions
WHERE user_id IS NOT NULL
  AND time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
GROUP BY 1, 2
"""

MESSENGER_SENDERS_SQL = """
SELECT user_id, min(time) AS first_sent, count(*) AS messages
FROM message_actions
WHERE user_id IS NOT NULL AND time < TIMESTAMP '2024-03-31 14:50:00'
GROUP BY 1
"""

_AUDIENCE_SQL = """
WITH senders AS (
  SELECT DISTINCT user_id FROM message_actions
  WHERE user_id IS NOT NULL AND time < TIMESTAMP '2024-03-31 14:50:00'
), days AS (
  SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM feed_actions
  WHERE user_id IS NOT NULL
    AND time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
)
SELECT day, count(*) AS dau
FROM days
WHERE user_id {op} (SELECT user_id FROM senders)
GROUP BY 1
"""

DAU_FEED_AND_MESSENGER_SQL = _AUDIENCE_SQL.format(op="IN")
DAU_FEED_ONLY_SQL = _AUDIENCE_SQL.format(op="NOT IN")

DAILY_MESSAGE_METRICS_SQL = """
SELECT CAST(time AS DATE) AS day,
       count(DISTINCT user_id) AS messenger_users,
       count(user_id) AS messages,
       count(reciever_id) AS sent,
       count(*) AS all_rows
FROM message_actions
WHERE time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
GROUP BY 1
"""

_DAILY_RATIO_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS users, count(user_id) AS events
  FROM feed_actions
  WHERE time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
  GROUP BY 1
), m AS (
  SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS users, count(user_id) AS events
  FROM message_actions
  WHERE time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
  GROUP BY 1
)
SELECT {side}.day, round_even(1000.0 * {num} / nullif({den}, 0), 0) / 1000 AS ratio
FROM {frm}
"""

FEED_MESSENGER_USER_RATIO_SQL = _DAILY_RATIO_SQL.format(
    side="f", num="f.users", den="m.users", frm="f LEFT JOIN m USING (day)"
)
FEED_MESSENGER_EVENT_RATIO_SQL = _DAILY_RATIO_SQL.format(
    side="f", num="f.events", den="m.events", frm="f LEFT JOIN m USING (day)"
)
FEED_EVENTS_PER_USER_SQL = _DAILY_RATIO_SQL.format(side="f", num="f.events", den="f.users", frm="f")
MESSAGES_PER_USER_SQL = _DAILY_RATIO_SQL.format(side="m", num="m.events", den="m.users", frm="m")

_SEGMENT_SQL = """
SELECT CAST(time AS DATE) AS day, {col},
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       round_even(1000.0 * (count(*) FILTER (WHERE action = 'like'))
                  / nullif(count(*) FILTER (WHERE action = 'view'), 0), 0) / 1000 AS ctr
FROM feed_actions
WHERE time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
GROUP BY 1, 2
"""

FEED_METRICS_7D_BY_OS_SQL = _SEGMENT_SQL.format(col="os")
FEED_METRICS_7D_BY_SOURCE_SQL = _SEGMENT_SQL.format(col="source")

FEED_METRICS_7D_BY_COUNTRY_SQL = """
SELECT CAST(f.time AS DATE) AS day, u.country,
       count(DISTINCT f.user_id) AS dau,
       count(*) FILTER (WHERE f.action = 'view') AS views,
       count(*) FILTER (WHERE f.action = 'like') AS likes,
       round_even(1000.0 * (count(*) FILTER (WHERE f.action = 'like'))
                  / nullif(count(*) FILTER (WHERE f.action = 'view'), 0), 0) / 1000 AS ctr
FROM feed_actions f LEFT JOIN app_users u ON f.user_id = u.user_id
WHERE f.time >= TIMESTAMP '2024-03-24 00:00:00' AND f.time < TIMESTAMP '2024-03-31 00:00:00'
GROUP BY 1, 2
"""

AUDIENCE_OVERLAP_BY_COUNTRY_SQL = """
WITH senders AS (
  SELECT DISTINCT user_id FROM message_actions
  WHERE user_id IS NOT NULL AND time < TIMESTAMP '2024-03-31 14:50:00'
), days AS (
  SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM feed_actions
  WHERE user_id IS NOT NULL
    AND time >= TIMESTAMP '2024-03-24 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'
)
SELECT d.day, u.country,
       count(*) FILTER (WHERE s.user_id IS NOT NULL) AS dau_both,
       count(*) FILTER (WHERE s.user_id IS NULL) AS dau_feed_only
FROM days d
LEFT JOIN senders s ON d.user_id = s.user_id
LEFT JOIN app_users u ON d.user_id = u.user_id
GROUP BY 1, 2
"""


def _load(spark: SparkSession, tables_dir: str):
    return load_feed_actions(spark, tables_dir)


def feed_metrics_7d(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Key feed metrics (active users, views, likes, CTR) for each of the last seven complete days."""
    start, end = report_days(as_datetime(as_of))
    return daily.daily_feed_metrics(_load(spark, tables_dir), start, end)


def feed_metrics_yesterday(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Key feed metrics of the day before the evaluation date (no row if it has no feed rows)."""
    start, end = single_day(as_datetime(as_of).date() - dt.timedelta(days=1))
    return daily.daily_feed_metrics(_load(spark, tables_dir), start, end)


def feed_metrics_day_before(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Key feed metrics two days before the evaluation date: the day-over-day baseline."""
    start, end = single_day(as_datetime(as_of).date() - dt.timedelta(days=2))
    return daily.daily_feed_metrics(_load(spark, tables_dir), start, end)


def feed_metrics_history(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Key feed metrics of every day before the evaluation date, however early."""
    end = midnight(as_datetime(as_of).date())
    return daily.daily_feed_metrics(_load(spark, tables_dir), None, end)


def feed_user_days(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Feed activity of the report window reduced to one row per (day, user)."""
    start, end = report_days(as_datetime(as_of))
    return daily.feed_user_days(_load(spark, tables_dir), start, end)


def messenger_senders(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """All-time messenger membership at ``as_of`` with each member's first send time."""
    return audience.messenger_senders(load_message_actions(spark, tables_dir), as_datetime(as_of))


def _daily_audience(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime, senders: DataFrame | None
) -> DataFrame:
    as_of = as_datetime(as_of)
    start, end = report_days(as_of)
    if senders is None:
        senders = audience.messenger_senders(load_message_actions(spark, tables_dir), as_of)
    else:
        senders = audience.senders_before(senders, as_of)
    return audience.daily_audience(_load(spark, tables_dir), senders, start, end)


def dau_feed_and_messenger(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, senders: DataFrame | None = None
) -> DataFrame:
    """Daily feed users who have ever sent a message, last seven complete days.

    ``senders`` is a stored sender table to use instead of reading all messages.
    """
    return audience.dau_feed_and_messenger(_daily_audience(spark, tables_dir, as_of, senders))


def dau_feed_only(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, senders: DataFrame | None = None
) -> DataFrame:
    """Daily feed users who have never sent a message, last seven complete days.

    ``senders`` is a stored sender table to use instead of reading all messages.
    """
    return audience.dau_feed_only(_daily_audience(spark, tables_dir, as_of, senders))


def feed_messenger_user_ratio(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Distinct feed users per distinct same-day messenger user, last seven complete days."""
    start, end = report_days(as_datetime(as_of))
    return daily.feed_messenger_user_ratio(
        _load(spark, tables_dir), load_message_actions(spark, tables_dir), start, end
    )


def feed_messenger_event_ratio(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Feed events per same-day message, last seven complete days."""
    start, end = report_days(as_datetime(as_of))
    return daily.feed_messenger_event_ratio(
        _load(spark, tables_dir), load_message_actions(spark, tables_dir), start, end
    )


def feed_events_per_user(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Feed events per active feed user, last seven complete days."""
    start, end = report_days(as_datetime(as_of))
    return daily.feed_events_per_user(_load(spark, tables_dir), start, end)


def messages_per_user(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Messages per active sender, last seven complete days."""
    start, end = report_days(as_datetime(as_of))
    return daily.messages_per_user(load_message_actions(spark, tables_dir), start, end)


def daily_message_metrics(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Daily senders, messages, messages with a receiver and all rows, last seven complete days."""
    start, end = report_days(as_datetime(as_of))
    return daily.daily_message_metrics(load_message_actions(spark, tables_dir), start, end)


def feed_metrics_7d_by_os(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Key daily feed metrics per device OS as recorded on each action."""
    start, end = report_days(as_datetime(as_of))
    return segments.feed_metrics_by_column(_load(spark, tables_dir), start, end, "os")


def feed_metrics_7d_by_source(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Key daily feed metrics per acquisition channel as recorded on each action."""
    start, end = report_days(as_datetime(as_of))
    return segments.feed_metrics_by_column(_load(spark, tables_dir), start, end, "source")


def feed_metrics_7d_by_country(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Key daily feed metrics per registered country of the acting user."""
    start, end = report_days(as_datetime(as_of))
    return segments.feed_metrics_by_country(_load(spark, tables_dir), load_app_users(spark, tables_dir), start, end)


def audience_overlap_by_country(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF
) -> DataFrame:
    """Daily feed users who have and have not ever messaged, per registered country."""
    as_of = as_datetime(as_of)
    start, end = report_days(as_of)
    senders = audience.messenger_senders(load_message_actions(spark, tables_dir), as_of)
    return segments.audience_overlap_by_country(
        _load(spark, tables_dir), senders, load_app_users(spark, tables_dir), start, end
    )


def feed_dau_approx(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Approximate daily active feed users (HyperLogLog++, 1% relative standard error)."""
    start, end = report_days(as_datetime(as_of))
    return daily.approx_daily_users(_load(spark, tables_dir), start, end)
