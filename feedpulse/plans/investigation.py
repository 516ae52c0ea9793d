"""Queries for whoever looks after the alerts: what is behind one, and how to set the detector."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions import ntz
from feedpulse.operators import anomaly, tuning
from feedpulse.operators.segment_changes import DIMENSIONS, segment_changes
from feedpulse.plans import alerting
from feedpulse.plans.defaults import ALERT_AS_OF, REPORT_AS_OF
from feedpulse.sources import load_app_users, load_feed_actions, load_message_actions

DASHBOARD_LINK = "https://example.org/alerts"
WIDTHS = (1.5, 3.0, 5.0, 8.0)
LENGTHS = (5, 8, 12, 24)
INVESTIGATION_COLUMNS = ["metric", "ts", "prev_ts", "dimension", "segment", "value", "prev", "change", "link"]

# Equivalent DuckDB SQL at the default parameters.
ALERT_INVESTIGATION_SQL = (
    "WITH alerts AS (\n" + alerting.ALERTS_SQL + "\n), pair AS (\n"
    "  SELECT a.metric, a.ts, (SELECT max(x.ts) FROM (" + alerting.INTRADAY_METRICS_SQL + ") x WHERE x.ts < a.ts) AS prev_ts\n"
    "  FROM alerts a\n), ev AS (\n"
    + "  UNION ALL\n".join(
        f"  SELECT '{kind}' AS kind, time_bucket(INTERVAL 15 MINUTE, e.time) AS bucket, '{d}' AS dimension, "
        f"{'u.country' if d == 'country' else 'e.' + d} AS segment, e.user_id, {action} AS action, {receiver} AS receiver\n"
        f"  FROM {kind}_actions e LEFT JOIN app_users u ON u.user_id = e.user_id\n"
        for kind, action, receiver in (("feed", "e.action", "NULL"), ("message", "NULL", "e.reciever_id"))
        for d in DIMENSIONS
    )
    + """), v AS (
  SELECT p.metric, p.ts, p.prev_ts, dimension, segment, CASE p.metric
      WHEN 'dau' THEN count(DISTINCT user_id) FILTER (WHERE bucket = ts)
      WHEN 'sent' THEN count(receiver) FILTER (WHERE bucket = ts)
      WHEN 'likes' THEN count(*) FILTER (WHERE bucket = ts AND action = 'like')
      WHEN 'views' THEN count(*) FILTER (WHERE bucket = ts AND action = 'view')
      ELSE (count(*) FILTER (WHERE bucket = ts AND action = 'like'))
           / nullif(count(*) FILTER (WHERE bucket = ts AND action = 'view'), 0) END AS value,
    CASE p.metric
      WHEN 'dau' THEN count(DISTINCT user_id) FILTER (WHERE bucket = prev_ts)
      WHEN 'sent' THEN count(receiver) FILTER (WHERE bucket = prev_ts)
      WHEN 'likes' THEN count(*) FILTER (WHERE bucket = prev_ts AND action = 'like')
      WHEN 'views' THEN count(*) FILTER (WHERE bucket = prev_ts AND action = 'view')
      ELSE (count(*) FILTER (WHERE bucket = prev_ts AND action = 'like'))
           / nullif(count(*) FILTER (WHERE bucket = prev_ts AND action = 'view'), 0) END AS prev
  FROM pair p JOIN ev ON bucket IN (ts, prev_ts) AND kind = CASE WHEN p.metric = 'sent' THEN 'message' ELSE 'feed' END
  GROUP BY p.metric, p.ts, p.prev_ts, dimension, segment
)
SELECT metric, ts, prev_ts, dimension, segment, CAST(value AS DOUBLE) AS value, CAST(prev AS DOUBLE) AS prev,
       CAST(value - prev AS DOUBLE) AS change, 'https://example.org/alerts' AS link
FROM v
"""
)

_TUNING_SQL = """
SELECT metric, CAST({a} AS DOUBLE) AS a, {n} AS n, count(*) FILTER (WHERE value IS NOT NULL AND up IS NOT NULL) AS judged,
       count(*) FILTER (WHERE alert) AS alerts,
       (count(*) FILTER (WHERE alert)) / nullif(count(*) FILTER (WHERE value IS NOT NULL AND up IS NOT NULL), 0) AS alert_share,
       count(*) FILTER (WHERE alert AND NOT before) AS incidents
FROM (
  SELECT *, coalesce(lag(alert) OVER (PARTITION BY metric ORDER BY ts), false) AS before
  FROM (
    SELECT *, coalesce(value > up + 1e-9 OR value < down - 1e-9, false) AS alert
    FROM (
      SELECT *, avg(q75 + {a} * (q75 - q25)) OVER s AS up, avg(q25 - {a} * (q75 - q25)) OVER s AS down
      FROM (
        SELECT *, CASE WHEN count(value) OVER h = {n} THEN quantile_cont(value, 0.25) OVER h END AS q25,
               CASE WHEN count(value) OVER h = {n} THEN quantile_cont(value, 0.75) OVER h END AS q75
        FROM series WINDOW h AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)
      ) WINDOW s AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN {half} PRECEDING AND CURRENT ROW)
    )
  )
) GROUP BY metric
"""

DETECTOR_TUNING_SQL = (
    "WITH series AS (SELECT l.* FROM ("
    + alerting._LONG_SQL.format(wide=alerting.INTRADAY_METRICS_HISTORY_SQL)
    + ") l JOIN monitored_metrics c ON c.metric = l.metric AND c.enabled)\n"
    + "UNION ALL\n".join(_TUNING_SQL.format(a=a, n=n, half=n // 2) for a in WIDTHS for n in LENGTHS)
)


def alert_investigation(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF, dashboard_link: str = DASHBOARD_LINK
) -> DataFrame:
    """For each alert of the run at ``as_of``: how every OS, channel and country moved the metric since the
    bucket before, with a link to the dashboard."""
    config = alerting._config(spark, tables_dir)
    series = alerting._detector_series(alerting._alert_buckets(spark, tables_dir, as_of))
    replayed = anomaly.replay(series, config).withColumn(
        "prev_ts", F.lag("ts").over(Window.partitionBy("metric").orderBy("ts"))
    )
    # At most one row per monitored metric. The instants are needed as literals to prune the event scans.
    alerts = anomaly.latest(replayed).where("is_alert").select("metric", "ts", "prev_ts").collect()
    pairs: dict[tuple, list[str]] = {}
    for alert in alerts:
        pairs.setdefault((alert["ts"], alert["prev_ts"]), []).append(alert["metric"])
    if not pairs:
        return spark.createDataFrame([], (
            "metric string, ts timestamp_ntz, prev_ts timestamp_ntz, dimension string, segment string, "
            "value double, prev double, change double, link string"
        ))
    events = [load(spark, tables_dir) for load in (load_feed_actions, load_message_actions, load_app_users)]
    parts = [
        segment_changes(*events, ts, before, metrics).withColumns(
            {"ts": ntz(ts), "prev_ts": ntz(before), "link": F.lit(dashboard_link)}
        )
        for (ts, before), metrics in pairs.items()
    ]
    return reduce(DataFrame.unionByName, parts).select(*INVESTIGATION_COLUMNS)


def detector_tuning(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = REPORT_AS_OF,
    widths: Sequence[float] = WIDTHS,
    lengths: Sequence[int] = LENGTHS,
) -> DataFrame:
    """Alerts and incidents that each detector setting would have raised over the whole history."""
    series = alerting._detector_series(alerting._history_buckets(spark, tables_dir, as_of))
    enabled = alerting._config(spark, tables_dir).select("metric")
    return tuning.tuning_grid(series.join(enabled, "metric", "left_semi"), widths, lengths)
