"""15-minute alert metrics, the band detector and the alerts built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import anomaly, daily, intraday
from feedpulse.operators.timeframe import alert_range, as_datetime, floor_bucket, midnight
from feedpulse.plans.defaults import ALERT_AS_OF, OUTAGE_AS_OF, REPORT_AS_OF
from feedpulse.sources import load_feed_actions, load_message_actions, load_monitored_metrics

# Every bucket metric the detector can watch; the monitored-metrics table decides which are on.
DETECTABLE = intraday.INTRADAY_METRICS + ["messenger_users"]
DAILY_DETECTED = ["dau", "views", "likes", "ctr"]

# Equivalent DuckDB SQL for the default evaluation instants.
INTRADAY_METRICS_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
         count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions
  WHERE time >= TIMESTAMP '2024-03-26 00:00:00' AND time < TIMESTAMP '2024-03-27 19:45:00'
  GROUP BY 1
), m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(reciever_id) AS sent,
         count(DISTINCT user_id) AS messenger_users
  FROM message_actions
  WHERE time >= TIMESTAMP '2024-03-26 00:00:00' AND time < TIMESTAMP '2024-03-27 19:45:00'
  GROUP BY 1
)
SELECT f.ts, CAST(f.ts AS DATE) AS date, strftime(f.ts, '%H:%M') AS hm,
       f.dau, f.likes, f.views, f.likes / nullif(f.views, 0) AS ctr, coalesce(m.sent, 0) AS sent
FROM f LEFT JOIN m USING (ts)
"""

INTRADAY_MESSENGER_USERS_SQL = (
    INTRADAY_METRICS_SQL.split("SELECT f.ts, CAST")[0]
    + "SELECT f.ts, coalesce(m.messenger_users, 0) AS messenger_users FROM f LEFT JOIN m USING (ts)\n"
)

INTRADAY_METRICS_HISTORY_SQL = INTRADAY_METRICS_SQL.replace(
    "time >= TIMESTAMP '2024-03-26 00:00:00' AND time < TIMESTAMP '2024-03-27 19:45:00'",
    "time < TIMESTAMP '2024-03-31 14:45:00'",
)

INTRADAY_METRICS_BY_OS_SQL = """
WITH f AS (
  SELECT os, time_bucket(INTERVAL 15 MINUTE, time) AS ts,
         count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions
  WHERE time >= TIMESTAMP '2024-03-26 00:00:00' AND time < TIMESTAMP '2024-03-27 19:45:00'
  GROUP BY 1, 2
), m AS (
  SELECT os, time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(reciever_id) AS sent
  FROM message_actions
  WHERE time >= TIMESTAMP '2024-03-26 00:00:00' AND time < TIMESTAMP '2024-03-27 19:45:00'
  GROUP BY 1, 2
)
SELECT f.os, f.ts, CAST(f.ts AS DATE) AS date, strftime(f.ts, '%H:%M') AS hm,
       f.dau, f.likes, f.views, f.likes / nullif(f.views, 0) AS ctr, coalesce(m.sent, 0) AS sent
FROM f LEFT JOIN m ON f.ts = m.ts AND f.os IS NOT DISTINCT FROM m.os
"""

_LONG_SQL = """
SELECT metric, ts, value FROM (
  SELECT ts, CAST(dau AS DOUBLE) AS dau, CAST(likes AS DOUBLE) AS likes, CAST(views AS DOUBLE) AS views,
         CAST(ctr AS DOUBLE) AS ctr, CAST(sent AS DOUBLE) AS sent
  FROM ({wide})
) UNPIVOT INCLUDE NULLS (value FOR metric IN (dau, likes, views, ctr, sent))
"""

METRIC_SERIES_LONG_SQL = _LONG_SQL.format(wide=INTRADAY_METRICS_SQL)

_DETECTOR_SQL = """
WITH s AS (
  SELECT l.metric, l.ts, l.value, c.a
  FROM ({long}) l JOIN monitored_metrics c ON c.metric = l.metric AND c.enabled
), q AS (
  SELECT *,
    CASE WHEN count(value) OVER h = 5 THEN quantile_cont(value, 0.25) OVER h END AS q25,
    CASE WHEN count(value) OVER h = 5 THEN quantile_cont(value, 0.75) OVER h END AS q75,
    lag(value) OVER (PARTITION BY metric ORDER BY ts) AS prev
  FROM s
  WINDOW h AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), f AS (
  SELECT *, q75 - q25 AS iqr, q75 + a * (q75 - q25) AS up_raw, q25 - a * (q75 - q25) AS down_raw FROM q
), b AS (
  SELECT *,
    avg(up_raw) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND {ahead}) AS up,
    avg(down_raw) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND {ahead}) AS down
  FROM f
), v AS (
  SELECT *, CASE WHEN value IS NULL OR up IS NULL OR down IS NULL THEN false
                 ELSE value > up OR value < down END AS is_alert,
         max(ts) OVER (PARTITION BY metric) AS last_ts
  FROM b
)
"""

IQR_BANDS_SQL = (
    _DETECTOR_SQL.format(long=METRIC_SERIES_LONG_SQL, ahead="2 FOLLOWING")
    + "SELECT metric, ts, value, q25, q75, iqr, up, down FROM v\n"
)

ANOMALY_LATEST_SQL = (
    _DETECTOR_SQL.format(long=METRIC_SERIES_LONG_SQL, ahead="CURRENT ROW")
    + "SELECT metric, ts, value, up, down, is_alert FROM v WHERE ts = last_ts\n"
)

ANOMALY_REPLAY_SQL = (
    _DETECTOR_SQL.format(long=_LONG_SQL.format(wide=INTRADAY_METRICS_HISTORY_SQL), ahead="CURRENT ROW")
    + "SELECT metric, ts, value, up, down, is_alert FROM v\n"
)

METRIC_DEVIATION_SQL = (
    _DETECTOR_SQL.format(long=METRIC_SERIES_LONG_SQL, ahead="CURRENT ROW")
    + """, d AS (
  SELECT metric, ts, value, prev,
         CASE WHEN value IS NULL OR prev IS NULL OR prev = 0 THEN NULL
              ELSE round_even(abs(value - prev) * 100.0 / prev * 100, 0) / 100 END AS deviation_pct
  FROM v
)
SELECT metric, ts, value, prev, deviation_pct,
       CASE WHEN deviation_pct IS NULL THEN 'n/a'
            ELSE (CASE WHEN value > prev THEN '+' ELSE '-' END)
                 || regexp_replace(printf('%.2f', deviation_pct), '(\\.[0-9])0$', '\\1') || '%' END
         AS deviation_label
FROM d
"""
)

MISSING_BUCKETS_SQL = """
WITH c AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-03-19 00:00:00', TIMESTAMP '2024-03-20 05:30:00',
                                INTERVAL 15 MINUTE)) AS ts
), p AS (
  SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, time) AS ts FROM feed_actions
  WHERE time >= TIMESTAMP '2024-03-19 00:00:00' AND time < TIMESTAMP '2024-03-20 05:45:00'
), g AS (
  SELECT ts, ts - to_minutes(CAST(15 * row_number() OVER (ORDER BY ts) AS BIGINT)) AS island
  FROM c WHERE ts NOT IN (SELECT ts FROM p)
)
SELECT ts, strftime(ts, '%H:%M') AS hm, min(ts) OVER (PARTITION BY island) AS run_start,
       count(*) OVER (PARTITION BY island) AS run_buckets
FROM g
"""


_OS_HISTORY_SQL = INTRADAY_METRICS_BY_OS_SQL.replace(
    "time >= TIMESTAMP '2024-03-26 00:00:00' AND time < TIMESTAMP '2024-03-27 19:45:00'",
    "time < TIMESTAMP '2024-03-31 14:45:00'",
)

ANOMALY_REPLAY_BY_OS_SQL = (
    _DETECTOR_SQL.replace("PARTITION BY metric", "PARTITION BY os, metric")
    .replace("SELECT l.metric, l.ts", "SELECT l.os, l.metric, l.ts")
    .format(
        long=f"""
SELECT os, metric, ts, value FROM (
  SELECT os, ts, CAST(dau AS DOUBLE) AS dau, CAST(likes AS DOUBLE) AS likes, CAST(views AS DOUBLE) AS views,
         CAST(ctr AS DOUBLE) AS ctr, CAST(sent AS DOUBLE) AS sent
  FROM ({_OS_HISTORY_SQL})
) UNPIVOT INCLUDE NULLS (value FOR metric IN (dau, likes, views, ctr, sent))
""",
        ahead="CURRENT ROW",
    )
    + "SELECT os, metric, ts, value, up, down, is_alert FROM v\n"
)

# The daily detector runs on the daily feed metrics with a = 5 and n = 5 for every metric.
DAILY_ANOMALY_REPLAY_SQL = """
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
), s AS (
  SELECT day, metric, value, 5.0 AS a FROM d UNPIVOT INCLUDE NULLS (value FOR metric IN (dau, views, likes, ctr))
), q AS (
  SELECT *,
    CASE WHEN count(value) OVER h = 5 THEN quantile_cont(value, 0.25) OVER h END AS q25,
    CASE WHEN count(value) OVER h = 5 THEN quantile_cont(value, 0.75) OVER h END AS q75
  FROM s
  WINDOW h AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), b AS (
  SELECT *,
    avg(q75 + a * (q75 - q25)) OVER k AS up,
    avg(q25 - a * (q75 - q25)) OVER k AS down
  FROM q
  WINDOW k AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT metric, day, value, up, down,
       CASE WHEN value IS NULL OR up IS NULL OR down IS NULL THEN false ELSE value > up OR value < down END AS is_alert
FROM b
"""

# Alert rows: the latest verdicts that alert, with label, rounded value, deviation label and caption.
_ALERT_ROWS_SQL = """
, hits AS (
  SELECT {vkeys}v.metric, v.ts, c.label, round_even(v.value * 1000, 0) / 1000 AS value, v.prev, v.value AS raw
  FROM v JOIN monitored_metrics c ON c.metric = v.metric
  WHERE v.ts = v.last_ts AND v.is_alert
), labelled AS (
  SELECT *,
    CASE WHEN raw IS NULL OR prev IS NULL OR prev = 0 THEN 'n/a'
         ELSE (CASE WHEN raw > prev THEN '+' ELSE '-' END)
              || regexp_replace(printf('%.2f', round_even(abs(raw - prev) * 100.0 / prev * 100, 0) / 100),
                                '(\\.[0-9])0$', '\\1') || '%' END AS deviation_label
  FROM hits
)
SELECT {keys}metric, ts, label, value, deviation_label{caption}
FROM labelled
"""

_CAPTION_SQL = """,
  printf('%s is outside its expected range at %s: %s (%s against the previous bucket)',
         label, strftime(ts, '%Y-%m-%d %H:%M'),
         regexp_replace(regexp_replace(printf('%.3f', value), '0+$', ''), '\\.$', ''),
         deviation_label) AS caption"""

ALERTS_SQL = _DETECTOR_SQL.format(long=METRIC_SERIES_LONG_SQL, ahead="CURRENT ROW") + _ALERT_ROWS_SQL.format(
    vkeys="", keys="", caption=_CAPTION_SQL
)

ALERTS_BY_OS_SQL = (
    _DETECTOR_SQL.replace("PARTITION BY metric", "PARTITION BY os, metric")
    .replace("SELECT l.metric, l.ts", "SELECT l.os, l.metric, l.ts")
    .format(
        long=f"""
SELECT os, metric, ts, value FROM (
  SELECT os, ts, CAST(dau AS DOUBLE) AS dau, CAST(likes AS DOUBLE) AS likes, CAST(views AS DOUBLE) AS views,
         CAST(ctr AS DOUBLE) AS ctr, CAST(sent AS DOUBLE) AS sent
  FROM ({INTRADAY_METRICS_BY_OS_SQL})
) UNPIVOT INCLUDE NULLS (value FOR metric IN (dau, likes, views, ctr, sent))
""",
        ahead="CURRENT ROW",
    )
    + _ALERT_ROWS_SQL.format(vkeys="v.os, ", keys="os, ", caption="")
)

ALERT_CHART_SERIES_SQL = (
    _DETECTOR_SQL.format(long=METRIC_SERIES_LONG_SQL, ahead="2 FOLLOWING")
    + ", latest AS (\n"
    + ANOMALY_LATEST_SQL
    + """)
SELECT metric, ts, value, up, down FROM v WHERE metric IN (SELECT metric FROM latest WHERE is_alert)
"""
)

def _events(spark: SparkSession, tables_dir: str):
    return load_feed_actions(spark, tables_dir), load_message_actions(spark, tables_dir)


def _config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.enabled_metrics(load_monitored_metrics(spark, tables_dir))


def _alert_buckets(spark: SparkSession, tables_dir: str, as_of: dt.datetime, keys: tuple[str, ...] = ()) -> DataFrame:
    feed, messages = _events(spark, tables_dir)
    start, end = alert_range(as_datetime(as_of))
    return intraday.bucket_metrics(feed, messages, start, end, keys)


def _history_buckets(spark: SparkSession, tables_dir: str, as_of: dt.datetime, keys: tuple[str, ...] = ()) -> DataFrame:
    feed, messages = _events(spark, tables_dir)
    return intraday.bucket_metrics(feed, messages, None, floor_bucket(as_datetime(as_of)), keys)


def intraday_metrics(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """Users, likes, views, CTR and messages sent per closed bucket since yesterday's midnight."""
    return _alert_buckets(spark, tables_dir, as_of).select(*intraday.INTRADAY_COLUMNS)


def intraday_messenger_users(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """Distinct senders per closed bucket that holds feed rows, since yesterday's midnight."""
    return _alert_buckets(spark, tables_dir, as_of).select("ts", "messenger_users")


def intraday_metrics_history(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The five bucket metrics for every closed bucket of the whole history."""
    return _history_buckets(spark, tables_dir, as_of).select(*intraday.INTRADAY_COLUMNS)


def intraday_metrics_by_os(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """The five bucket metrics since yesterday's midnight per device OS (NULL is its own platform)."""
    return _alert_buckets(spark, tables_dir, as_of, ("os",)).select("os", *intraday.INTRADAY_COLUMNS)


def missing_buckets(spark: SparkSession, tables_dir: str, as_of: dt.datetime = OUTAGE_AS_OF) -> DataFrame:
    """Closed buckets since yesterday's midnight without any feed row, with their outage runs."""
    start, end = alert_range(as_datetime(as_of))
    return intraday.missing_buckets(load_feed_actions(spark, tables_dir), start, end)


def metric_series_long(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """The five alert metrics as one long series per metric, the detector's input."""
    wide = _alert_buckets(spark, tables_dir, as_of)
    return anomaly.metric_series_long(wide, ["ts"], intraday.INTRADAY_METRICS).select("metric", "ts", "value")


def _detector_series(buckets: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return anomaly.metric_series_long(buckets, [*keys, "ts"], DETECTABLE)


def iqr_bands(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """Quartiles, IQR and centred (look-ahead) bands of every monitored metric row, as charted."""
    series = _detector_series(_alert_buckets(spark, tables_dir, as_of))
    b = anomaly.bands(series, _config(spark, tables_dir), look_ahead=True)
    return b.select("metric", "ts", "value", *anomaly.BAND_COLUMNS)


def _latest(spark: SparkSession, tables_dir: str, as_of: dt.datetime, keys: tuple[str, ...] = ()) -> DataFrame:
    series = _detector_series(_alert_buckets(spark, tables_dir, as_of, keys), keys)
    return anomaly.latest(anomaly.replay(series, _config(spark, tables_dir), keys), keys)


def anomaly_latest(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """Verdict on each monitored metric's latest closed bucket against its causal band."""
    return _latest(spark, tables_dir, as_of).select("metric", "ts", "value", "up", "down", "is_alert")


def anomaly_replay(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The verdict every historical bucket would have received as the latest, with no look-ahead."""
    series = _detector_series(_history_buckets(spark, tables_dir, as_of))
    r = anomaly.replay(series, _config(spark, tables_dir))
    return r.select("metric", "ts", "value", "up", "down", "is_alert")


def anomaly_replay_by_os(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The anomaly replay per device OS: every bucket's verdict per platform and metric."""
    keys = ("os",)
    series = _detector_series(_history_buckets(spark, tables_dir, as_of, keys), keys)
    r = anomaly.replay(series, _config(spark, tables_dir), keys)
    return r.select("os", "metric", "ts", "value", "up", "down", "is_alert")


def metric_deviation(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """Signed change of each monitored metric row from the previous row of its series."""
    series = _detector_series(_alert_buckets(spark, tables_dir, as_of))
    b = anomaly.bands(series, _config(spark, tables_dir))
    return b.select("metric", "ts", "value", "prev", "deviation_pct", "deviation_label")


def alerts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """One row per monitored metric whose latest closed bucket is anomalous, with a caption."""
    return anomaly.alert_rows(_latest(spark, tables_dir, as_of), _config(spark, tables_dir))


def alerts_by_os(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """Alerts per device OS: each platform's latest bucket tested against its own band."""
    keys = ("os",)
    rows = anomaly.alert_rows(_latest(spark, tables_dir, as_of, keys), _config(spark, tables_dir), keys)
    return rows.select("os", "metric", "ts", "label", "value", "deviation_label")


def alert_chart_series(spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """Values and centred bands since yesterday of every metric that alerts now."""
    config = _config(spark, tables_dir)
    buckets = _alert_buckets(spark, tables_dir, as_of)
    series = _detector_series(buckets)
    alerting = anomaly.alert_rows(anomaly.latest(anomaly.replay(series, config)), config).select("metric")
    charted = anomaly.bands(series, config, look_ahead=True)
    return charted.join(alerting, "metric", "left_semi").select("metric", "ts", "value", "up", "down")


def daily_anomaly_replay(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, a: float = 5.0, n: int = 5
) -> DataFrame:
    """The band detector on the daily feed metrics: every day's verdict against the days before it."""
    end = midnight(as_datetime(as_of).date())
    history = daily.daily_feed_metrics(load_feed_actions(spark, tables_dir), None, end)
    series = anomaly.metric_series_long(history, ["day"], DAILY_DETECTED)
    params = anomaly.detector_params(spark, DAILY_DETECTED, a, n)
    r = anomaly.replay(series, params, order="day")
    return r.select("metric", "day", "value", "up", "down", "is_alert")
