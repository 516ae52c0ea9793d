"""Back-tests of the 15-minute alert run against what had arrived at each poll.

Late rows change history: a bucket judged at one poll may look different once
its stragglers land. These queries answer what the alert run *would have*
said at each poll, which alerts it would have sent, and which verdicts the
complete data later contradicts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import ntz
from feedpulse.operators import anomaly, polls
from feedpulse.operators.timeframe import BUCKET, as_datetime, floor_bucket, midnight
from feedpulse.plans import alerting
from feedpulse.sources import load_feed_actions, load_message_actions, load_monitored_metrics

REPLAY_FROM = dt.datetime(2024, 3, 5)
REPLAY_TO = dt.datetime(2024, 4, 1)
CLOSE_DELAY_MINUTES = 5
FINAL_AS_OF = dt.datetime(2024, 4, 5)

POLL_REPLAY_COLUMNS = ["poll_ts", "metric", "ts", "value", "up", "down", "is_alert"]

# Equivalent DuckDB SQL. Every poll rebuilds its series from the rows that had arrived by then;
# {polls} is a query yielding poll_ts.
_POLL_VERDICTS_SQL = """
WITH polls AS ({polls}
), f AS (
  SELECT p.poll_ts, time_bucket(INTERVAL 15 MINUTE, e.time) AS ts,
         count(DISTINCT e.user_id) AS dau,
         count(*) FILTER (WHERE e.action = 'like') AS likes,
         count(*) FILTER (WHERE e.action = 'view') AS views
  FROM polls p JOIN feed_actions e
    ON e.ingested_at <= p.poll_ts
   AND e.time >= CAST(CAST(p.poll_ts AS DATE) - 1 AS TIMESTAMP)
   AND e.time < time_bucket(INTERVAL 15 MINUTE, p.poll_ts)
  GROUP BY 1, 2
), m AS (
  SELECT p.poll_ts, time_bucket(INTERVAL 15 MINUTE, e.time) AS ts,
         count(e.reciever_id) AS sent, count(DISTINCT e.user_id) AS messenger_users
  FROM polls p JOIN message_actions e
    ON e.ingested_at <= p.poll_ts
   AND e.time >= CAST(CAST(p.poll_ts AS DATE) - 1 AS TIMESTAMP)
   AND e.time < time_bucket(INTERVAL 15 MINUTE, p.poll_ts)
  GROUP BY 1, 2
), w AS (
  SELECT f.poll_ts, f.ts, CAST(f.dau AS DOUBLE) AS dau, CAST(f.likes AS DOUBLE) AS likes,
         CAST(f.views AS DOUBLE) AS views, f.likes / nullif(f.views, 0) AS ctr,
         CAST(coalesce(m.sent, 0) AS DOUBLE) AS sent, CAST(coalesce(m.messenger_users, 0) AS DOUBLE) AS messenger_users
  FROM f LEFT JOIN m USING (poll_ts, ts)
), l AS (
  SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN (dau, likes, views, ctr, sent, messenger_users))
), s AS (
  SELECT l.poll_ts, l.metric, l.ts, l.value, c.a, c.label
  FROM l JOIN monitored_metrics c ON c.metric = l.metric AND c.enabled
), q AS (
  SELECT *,
    CASE WHEN count(value) OVER h = 5 THEN quantile_cont(value, 0.25) OVER h END AS q25,
    CASE WHEN count(value) OVER h = 5 THEN quantile_cont(value, 0.75) OVER h END AS q75,
    lag(value) OVER (PARTITION BY poll_ts, metric ORDER BY ts) AS prev
  FROM s
  WINDOW h AS (PARTITION BY poll_ts, metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), b AS (
  SELECT *,
    avg(q75 + a * (q75 - q25)) OVER k AS up,
    avg(q25 - a * (q75 - q25)) OVER k AS down,
    max(ts) OVER (PARTITION BY poll_ts, metric) AS last_ts
  FROM q
  WINDOW k AS (PARTITION BY poll_ts, metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
), d AS (
  SELECT *,
    CASE WHEN value IS NULL OR up IS NULL OR down IS NULL THEN false ELSE value > up OR value < down END AS is_alert,
    CASE WHEN value IS NULL OR prev IS NULL OR prev = 0 THEN NULL
         ELSE round_even(abs(value - prev) * 100.0 / prev * 100, 0) / 100 END AS deviation_pct
  FROM b WHERE ts = last_ts
), v AS (
  SELECT *,
    CASE WHEN deviation_pct IS NULL THEN 'n/a'
         ELSE (CASE WHEN value > prev THEN '+' ELSE '-' END)
              || regexp_replace(printf('%.2f', deviation_pct), '(\\.[0-9])0$', '\\1') || '%' END AS deviation_label
  FROM d
)
"""

_EVERY_POLL = """
  SELECT unnest(generate_series(TIMESTAMP '2024-03-05 00:00:00', TIMESTAMP '2024-04-01 00:00:00',
                                INTERVAL 15 MINUTE)) AS poll_ts"""

# Each bucket's closing poll, 15 + 5 minutes after its start, if a feed row had arrived by then.
_CLOSING_POLLS = """
  SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 20 MINUTE AS poll_ts FROM feed_actions
  WHERE ingested_at <= time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 20 MINUTE
    AND time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 20 MINUTE <= (SELECT max(ingested_at) FROM feed_actions)"""

ALERT_POLL_REPLAY_SQL = (
    _POLL_VERDICTS_SQL.format(polls=_EVERY_POLL)
    + "SELECT poll_ts, metric, ts, value, up, down, is_alert FROM v\n"
)

def _per_os(sql: str) -> str:
    """The poll-verdict SQL with one series per device OS; a NULL OS is its own platform."""
    return (
        sql.replace(
            "SELECT p.poll_ts, time_bucket(INTERVAL 15 MINUTE, e.time) AS ts,",
            "SELECT p.poll_ts, e.os, time_bucket(INTERVAL 15 MINUTE, e.time) AS ts,",
        )
        .replace("GROUP BY 1, 2", "GROUP BY 1, 2, 3")
        .replace("SELECT f.poll_ts, f.ts,", "SELECT f.poll_ts, f.os, f.ts,")
        .replace(
            "FROM f LEFT JOIN m USING (poll_ts, ts)",
            "FROM f LEFT JOIN m ON f.poll_ts = m.poll_ts AND f.ts = m.ts AND f.os IS NOT DISTINCT FROM m.os",
        )
        .replace("SELECT l.poll_ts, l.metric,", "SELECT l.poll_ts, l.os, l.metric,")
        .replace("PARTITION BY poll_ts, metric", "PARTITION BY poll_ts, os, metric")
    )


ALERT_POLL_REPLAY_BY_OS_SQL = (
    _per_os(_POLL_VERDICTS_SQL.format(polls=_EVERY_POLL))
    + "SELECT os, poll_ts, metric, ts, value, up, down, is_alert FROM v\n"
)

ALERT_NOTIFICATIONS_REPLAY_SQL = (
    _POLL_VERDICTS_SQL.format(polls=_EVERY_POLL)
    + """, firsts AS (
  SELECT metric, ts, min(poll_ts) AS first_poll_ts FROM v WHERE is_alert GROUP BY 1, 2
)
SELECT v.metric, v.ts, firsts.first_poll_ts, v.label, round_even(v.value * 1000, 0) / 1000 AS value, v.deviation_label
FROM v JOIN firsts ON v.metric = firsts.metric AND v.ts = firsts.ts AND v.poll_ts = firsts.first_poll_ts
"""
)

CLOSING_VERDICTS_SQL = (
    _POLL_VERDICTS_SQL.format(polls=_CLOSING_POLLS)
    + ", closing AS (SELECT * FROM v WHERE ts = poll_ts - INTERVAL 20 MINUTE)\n"
)

CLOSING_VERDICTS_BY_OS_SQL = (
    _per_os(_POLL_VERDICTS_SQL.format(polls=_CLOSING_POLLS))
    + ", closing AS (SELECT * FROM v WHERE ts = poll_ts - INTERVAL 20 MINUTE)\n"
)

ALERT_VERDICT_REVISIONS_SQL = (
    CLOSING_VERDICTS_SQL
    + ", final AS (\n"
    + alerting.ANOMALY_REPLAY_SQL.replace("TIMESTAMP '2024-03-31 14:45:00'", "TIMESTAMP '2024-04-05 00:00:00'")
    + """)
SELECT c.metric, c.ts, c.value AS value_at_poll, c.is_alert AS is_alert_at_poll,
       fi.value AS value_final, fi.is_alert AS is_alert_final
FROM closing c LEFT JOIN final fi ON c.metric = fi.metric AND c.ts = fi.ts
WHERE fi.ts IS NULL OR c.value IS DISTINCT FROM fi.value OR c.is_alert IS DISTINCT FROM fi.is_alert
"""
)


def _config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.enabled_metrics(load_monitored_metrics(spark, tables_dir))


def _grid_bounds(first: dt.datetime, last: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    lo = floor_bucket(first)
    if lo < first:
        lo += BUCKET
    return lo, floor_bucket(last)


def verdicts_on_grid(
    feed: DataFrame,
    messages: DataFrame,
    config: DataFrame,
    first: dt.datetime,
    last: dt.datetime,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Verdicts (per ``keys``) at every poll on the 15-minute grid in ``[first, last]``, with deviations."""
    lo, hi = _grid_bounds(as_datetime(first), as_datetime(last))
    # Only buckets some poll can see, and only rows that arrived by the last poll, are read.
    start, end = midnight(lo.date() - dt.timedelta(days=1)), floor_bucket(hi)
    counts = polls.arrival_counts(feed, messages, 0, start, end, hi, keys)
    users = polls.arrival_users(feed, messages, 0, start, end, hi, keys)
    state = polls.state_at_polls(counts, users, polls.poll_grid(feed.sparkSession, lo, hi), 0, keys)
    return polls.judge_polls(state, config, keys=keys)


def poll_verdicts(
    spark: SparkSession, tables_dir: str, first: dt.datetime, last: dt.datetime, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Verdicts at every poll on the 15-minute grid in ``[first, last]``, read from ``tables_dir``."""
    feed, messages = load_feed_actions(spark, tables_dir), load_message_actions(spark, tables_dir)
    return verdicts_on_grid(feed, messages, _config(spark, tables_dir), first, last, keys)


def alert_poll_replay(
    spark: SparkSession, tables_dir: str, first: dt.datetime = REPLAY_FROM, last: dt.datetime = REPLAY_TO
) -> DataFrame:
    """For every 15-minute poll in ``[first, last]``, the verdict the alert run would have given then."""
    return poll_verdicts(spark, tables_dir, first, last).select(*POLL_REPLAY_COLUMNS)



def alert_poll_replay_by_os(
    spark: SparkSession, tables_dir: str, first: dt.datetime = REPLAY_FROM, last: dt.datetime = REPLAY_TO
) -> DataFrame:
    """The poll back-test per device OS: each platform's series and verdict at every poll (NULL OS is its own)."""
    return poll_verdicts(spark, tables_dir, first, last, ("os",)).select("os", *POLL_REPLAY_COLUMNS)

def alert_notifications_replay(
    spark: SparkSession, tables_dir: str, first: dt.datetime = REPLAY_FROM, last: dt.datetime = REPLAY_TO
) -> DataFrame:
    """The alerts the 15-minute run would have published over ``[first, last]``, each (metric, bucket) once."""
    judged = poll_verdicts(spark, tables_dir, first, last)
    return polls.first_alerts(judged, _config(spark, tables_dir))


def closing_verdicts(
    spark: SparkSession, tables_dir: str, close_delay_minutes: int = CLOSE_DELAY_MINUTES, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Each bucket judged once, ``close_delay`` after it closes, on the rows that had arrived by then.

    This is the batch form of the streaming alert job: the same verdicts from
    the complete tables in one pass. Polls stop at the last feed arrival.
    """
    feed, messages = load_feed_actions(spark, tables_dir), load_message_actions(spark, tables_dir)
    last_arrival = feed.agg(F.max("ingested_at")).first()[0]
    if last_arrival is None:
        return spark.createDataFrame(
            [],
            "".join(f"{k} string, " for k in keys)
            + "poll_ts timestamp_ntz, metric string, ts timestamp_ntz, value double, prev double, up double, "
            "down double, is_alert boolean, deviation_pct double, deviation_label string",
        )
    counts = polls.arrival_counts(feed, messages, close_delay_minutes, seen_by=last_arrival, keys=keys)
    users = polls.arrival_users(feed, messages, close_delay_minutes, seen_by=last_arrival, keys=keys)
    due = polls.closing_polls(counts, close_delay_minutes, ntz(last_arrival))
    state = polls.state_at_polls(counts, users, due, close_delay_minutes, keys)
    judged = polls.judge_polls(state, _config(spark, tables_dir), keys=keys)
    return polls.judged_on_close(judged, close_delay_minutes)


def alert_verdict_revisions(
    spark: SparkSession,
    tables_dir: str,
    close_delay_minutes: int = CLOSE_DELAY_MINUTES,
    final_as_of: dt.datetime = FINAL_AS_OF,
) -> DataFrame:
    """Buckets whose verdict at close differs from the verdict on the complete data.

    A row appears when the value or the alert flag changed after late rows
    arrived, or when the complete history has no such row at all.
    """
    at_poll = closing_verdicts(spark, tables_dir, close_delay_minutes).select(
        "metric", "ts", F.col("value").alias("value_at_poll"), F.col("is_alert").alias("is_alert_at_poll")
    )
    final = alerting.anomaly_replay(spark, tables_dir, final_as_of).select(
        "metric", "ts", F.col("value").alias("value_final"), F.col("is_alert").alias("is_alert_final"), F.lit(True).alias("_final")
    )
    joined = at_poll.join(final, ["metric", "ts"], "left")
    changed = (
        F.col("_final").isNull()
        | ~F.col("value_at_poll").eqNullSafe(F.col("value_final"))
        | ~F.col("is_alert_at_poll").eqNullSafe(F.col("is_alert_final"))
    )
    return joined.where(changed).select(
        "metric", "ts", "value_at_poll", "is_alert_at_poll", "value_final", "is_alert_final"
    )
