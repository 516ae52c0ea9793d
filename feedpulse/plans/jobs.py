"""Publishing jobs: the daily feed and app reports, the 15-minute alert run, and backfills.

Report table (one per deployment), partitioned by ``report`` and ``day``::

    report string, day date, section string, metric string, series_day date,
    value double, status string, pct double, caption string

``section`` is 'summary' (one row per report metric), 'caption' (the text) or
'chart' (the seven-day panel series). Writes use dynamic partition overwrite,
so a rerun for a day replaces that day's partition and nothing else.

Alert table, partitioned by ``run_date`` and ``attempt`` and keyed by ``(metric, ts)``:
alerts already stored are never appended again, so reruns and retries of the same
run publish nothing twice. Each run adds one file in a folder of its own, which
appears whole or not at all; the charts of its alerts are stored before it, under the
same ``attempt``. Runs that overlap may store the same alert, each in its own folder;
``published_alerts`` then shows the one of the earlier run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import ntz
from feedpulse.operators import anomaly, audience, corrections, daily, intraday, reports
from feedpulse.operators.timeframe import as_date, as_datetime, floor_bucket, midnight
from feedpulse.plans import alerting
from feedpulse.plans import reports as report_queries
from feedpulse.plans.defaults import (
    ALERT_AS_OF,
    BACKFILL_FIRST_DAY,
    BACKFILL_LAST_DAY,
    REPORT_AS_OF,
    REPORT_DELAY,
)
from feedpulse.plans.storage import job_folder, read_if_written
from feedpulse.sources import load_feed_actions, load_message_actions, load_monitored_metrics

FEED_REPORT_JOB_COLUMNS = [
    "day", "dau", "views", "likes", "ctr",
    "dau_status", "views_status", "likes_status", "ctr_status", "caption",
]
APP_REPORT_COLUMNS = ["day", *reports.APP_METRICS, "caption"]
ALERT_COLUMNS = ["metric", "ts", "label", "value", "deviation_label", "caption"]
CHART_DAYS = 7
REPORT_TABLE_COLUMNS = ["section", "metric", "series_day", "value", "status", "pct", "caption", "report", "day"]


# Equivalent DuckDB SQL for the rows the jobs return at their default parameters.
FEED_REPORT_JOB_SQL = (
    "SELECT day, dau, views, likes, ctr, dau_status, views_status, likes_status, ctr_status, caption FROM (\n"
    + report_queries.FEED_REPORT_SQL
    + ")\n"
)

APP_REPORT_JOB_SQL = (
    report_queries.APP_DAILY_SQL_TEMPLATE.format(
        cutoff="TIMESTAMP '2024-03-31 14:50:00'",
        start="TIMESTAMP '2024-03-30 00:00:00'",
        end="TIMESTAMP '2024-03-31 00:00:00'",
        member="s.first_sent IS NOT NULL",
    )
    + """, row AS (
  SELECT DATE '2024-03-30' AS day, coalesce(a.dau_both, 0) AS dau_both, coalesce(a.dau_feed_only, 0) AS dau_feed_only,
         a.user_ratio, a.event_ratio, a.feed_per_user, a.messages_per_user
  FROM (SELECT 1 AS k) one LEFT JOIN aligned a ON a.day = DATE '2024-03-30'
)
SELECT *, """
    + report_queries.APP_CAPTION_SQL
    + " AS caption FROM row\n"
)

# Every day from 2024-03-05 to 2024-03-31, each with the membership known at 11:00 the next morning.
APP_REPORT_BACKFILL_SQL = (
    report_queries.APP_DAILY_SQL_TEMPLATE.format(
        cutoff="TIMESTAMP '2024-04-01 11:00:00'",
        start="TIMESTAMP '2024-03-05 00:00:00'",
        end="TIMESTAMP '2024-04-01 00:00:00'",
        member="coalesce(s.first_sent < CAST(fu.day AS TIMESTAMP) + INTERVAL 35 HOUR, false)",
    )
    + """, spine AS (
  SELECT CAST(unnest(generate_series(DATE '2024-03-05', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
), row AS (
  SELECT spine.day, coalesce(a.dau_both, 0) AS dau_both, coalesce(a.dau_feed_only, 0) AS dau_feed_only,
         a.user_ratio, a.event_ratio, a.feed_per_user, a.messages_per_user
  FROM spine LEFT JOIN aligned a ON a.day = spine.day
)
SELECT *, """
    + report_queries.APP_CAPTION_SQL
    + " AS caption FROM row\n"
)

FEED_REPORT_BACKFILL_SQL = """
WITH d AS (
  SELECT CAST(time AS DATE) AS day,
         count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         round_even(1000.0 * (count(*) FILTER (WHERE action = 'like'))
                    / nullif(count(*) FILTER (WHERE action = 'view'), 0), 0) / 1000 AS ctr
  FROM feed_actions
  WHERE time >= TIMESTAMP '2024-03-04 00:00:00' AND time < TIMESTAMP '2024-04-01 00:00:00'
  GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(DATE '2024-03-05', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
), pair AS (
  SELECT spine.day, c.dau, c.views, c.likes, c.ctr,
         o.dau AS dau_prev, o.views AS views_prev, o.likes AS likes_prev, o.ctr AS ctr_prev
  FROM spine LEFT JOIN d c ON c.day = spine.day LEFT JOIN d o ON o.day = spine.day - INTERVAL 1 DAY
)"""

FEED_REPORT_BACKFILL_SQL = FEED_REPORT_JOB_SQL.replace(
    report_queries.FEED_REPORT_SQL[: report_queries.FEED_REPORT_SQL.index(", s AS (")], FEED_REPORT_BACKFILL_SQL
)

INTRADAY_METRICS_BACKFILL_SQL = alerting.INTRADAY_METRICS_SQL.replace(
    "time >= TIMESTAMP '2024-03-26 00:00:00' AND time < TIMESTAMP '2024-03-27 19:45:00'",
    "time >= TIMESTAMP '2024-03-04 00:00:00' AND time < TIMESTAMP '2024-03-31 00:00:00'",
)

ALERT_JOB_SQL = alerting.ALERTS_SQL

# The daily reports of 2024-03-05 to 2024-03-31 on what had arrived at 11:00 the next morning, and on all rows.
_REPORT_VALUES_SQL = """
SELECT d.day, f.dau, f.views, f.likes, f.ctr, coalesce(a.both, 0) AS dau_both, coalesce(f.dau, 0) - coalesce(a.both, 0) AS dau_feed_only,
       round_even(1000.0 * coalesce(f.dau, 0) / nullif(m.senders, 0), 0) / 1000 AS user_ratio,
       round_even(1000.0 * coalesce(f.events, 0) / nullif(m.messages, 0), 0) / 1000 AS event_ratio,
       round_even(1000.0 * f.events / nullif(f.dau, 0), 0) / 1000 AS feed_per_user,
       round_even(1000.0 * m.messages / nullif(m.senders, 0), 0) / 1000 AS messages_per_user
FROM d
LEFT JOIN (
  SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau, count(user_id) AS events,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
         round_even(1000.0 * (count(*) FILTER (WHERE action = 'like'))
                    / nullif(count(*) FILTER (WHERE action = 'view'), 0), 0) / 1000 AS ctr
  FROM feed_actions WHERE {in_time} GROUP BY 1) f ON f.day = d.day
LEFT JOIN (
  SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS senders, count(user_id) AS messages
  FROM message_actions WHERE {in_time} GROUP BY 1) m ON m.day = d.day
LEFT JOIN (
  SELECT x.day, count(*) AS both
  FROM (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM feed_actions WHERE {in_time}) x
  WHERE EXISTS (SELECT 1 FROM message_actions s WHERE s.user_id = x.user_id
                AND s.time < x.day + INTERVAL 35 HOUR AND {seen})
  GROUP BY 1) a ON a.day = d.day
"""

REPORT_CORRECTIONS_JOB_SQL = (
    "WITH d AS (SELECT CAST(unnest(generate_series(DATE '2024-03-05', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day),\n"
    "p AS (" + _REPORT_VALUES_SQL.format(
        in_time="ingested_at <= CAST(time AS DATE) + INTERVAL 35 HOUR",
        seen="s.ingested_at <= x.day + INTERVAL 35 HOUR") + "),\n"
    "c AS (" + _REPORT_VALUES_SQL.format(in_time="true", seen="true") + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{report}' AS report, day, '{m}' AS metric, CAST(p.{m} AS DOUBLE) AS published, "
        f"CAST(c.{m} AS DOUBLE) AS corrected FROM p JOIN c USING (day) WHERE p.{m} IS DISTINCT FROM c.{m}"
        for report, metrics in (("feed", reports.FEED_REPORT_METRICS), ("app", reports.APP_METRICS))
        for m in metrics
    )
)

def _overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    # Published partitions are small (one report day, one bucket date), so each is written as one file.
    (
        df.repartition(*partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _publish_reports(daily_wide: DataFrame, rows_of: Callable[[DataFrame], DataFrame], path: str) -> None:
    """Write the report rows that ``rows_of`` makes from the daily metrics.

    Summaries, captions and charts all start from these few rows, one a day, so they
    are kept while writing instead of being computed from the events for each.
    """
    daily_wide = daily_wide.persist()
    try:
        _overwrite_partitions(rows_of(daily_wide), path, "report", "day")
    finally:
        daily_wide.unpersist()


def _report_folder(spark: SparkSession, tables_dir: str, output_dir: str | None) -> str:
    root = output_dir or job_folder(spark, "reports", tables_dir)
    return os.path.join(root, "report_table")


def _summary_rows(report: str, rows: DataFrame, metrics: tuple[str, ...], with_status: bool) -> DataFrame:
    parts = []
    for m in metrics:
        parts.append(
            rows.select(
                F.lit("summary").alias("section"),
                F.lit(m).alias("metric"),
                F.col("day").alias("series_day"),
                F.col(m).cast("double").alias("value"),
                (F.col(f"{m}_status") if with_status else F.lit(None).cast("string")).alias("status"),
                (F.col(f"{m}_pct") if with_status else F.lit(None).cast("double")).alias("pct"),
                F.lit(None).cast("string").alias("caption"),
                F.lit(report).alias("report"),
                "day",
            )
        )
    parts.append(
        rows.select(
            F.lit("caption").alias("section"),
            F.lit(None).cast("string").alias("metric"),
            F.col("day").alias("series_day"),
            F.lit(None).cast("double").alias("value"),
            F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("double").alias("pct"),
            "caption",
            F.lit(report).alias("report"),
            "day",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _chart_rows(report: str, daily_wide: DataFrame, spine: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """Seven-day panel rows for every report day of ``spine``.

    Each daily row belongs to the charts of the seven report days from its own
    day on, so it is expanded seven times and equi-joined to the spine. Where it has
    ``both_later``, each chart shows the membership known at its own report's morning.
    """
    shown = daily_wide.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(CHART_DAYS - 1))))
    if "both_later" in daily_wide.columns:
        both = F.coalesce(F.get("both_later", "later"), "dau_both")
        shown = shown.withColumns({"dau_both": both, "dau_feed_only": F.col("dau_both") + F.col("dau_feed_only") - both})
    values = [F.col(m).cast("double").alias(m) for m in metrics]
    shown = shown.select(F.col("day").alias("series_day"), F.date_add("day", F.col("later")).alias("day"), *values)
    joined = shown.join(spine, "day").unpivot(["day", "series_day"], list(metrics), "metric", "value")
    return joined.select(
        F.lit("chart").alias("section"),
        "metric",
        "series_day",
        "value",
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("double").alias("pct"),
        F.lit(None).cast("string").alias("caption"),
        F.lit(report).alias("report"),
        "day",
    )


def read_feed_reports(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Feed report rows of ``[first, last]`` as published in the report table."""
    t = spark.read.parquet(path).where(
        (F.col("report") == "feed") & F.col("day").between(F.lit(first), F.lit(last))
    )
    summary = F.col("section") == "summary"
    cols = []
    for m in reports.FEED_REPORT_METRICS:
        v = F.max(F.when(summary & (F.col("metric") == m), F.col("value")))
        cols.append((v if m == "ctr" else v.cast("long")).alias(m))
    for m in reports.FEED_REPORT_METRICS:
        cols.append(F.max(F.when(summary & (F.col("metric") == m), F.col("status"))).alias(f"{m}_status"))
    cols.append(F.max(F.when(F.col("section") == "caption", F.col("caption"))).alias("caption"))
    return t.groupBy("day").agg(*cols).select(*FEED_REPORT_JOB_COLUMNS)


def read_app_reports(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """App report rows of ``[first, last]`` as published in the report table."""
    t = spark.read.parquet(path).where(
        (F.col("report") == "app") & F.col("day").between(F.lit(first), F.lit(last))
    )
    summary = F.col("section") == "summary"
    cols = []
    for m in reports.APP_METRICS:
        v = F.max(F.when(summary & (F.col("metric") == m), F.col("value")))
        cols.append((v.cast("long") if m in reports.APP_COUNT_METRICS else v).alias(m))
    cols.append(F.max(F.when(F.col("section") == "caption", F.col("caption"))).alias("caption"))
    return t.groupBy("day").agg(*cols).select(*APP_REPORT_COLUMNS)


def _feed_reports(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date,
    last: dt.date,
    rule: str,
    output_dir: str | None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Publish the reports of ``days``, which lie in ``[first, last]``; by default, of every day of that range."""
    feed = load_feed_actions(spark, tables_dir)
    # Metrics of every day any report or chart of the range needs, in one aggregation.
    wide = daily.daily_feed_metrics(feed, midnight(first - dt.timedelta(days=6)), midnight(last + dt.timedelta(days=1)))
    spine = reports.day_spine(spark, first, last) if days is None else days

    def report_rows(wide: DataFrame) -> DataFrame:
        rows = reports.feed_report_rows(wide, spine, rule)
        summary = _summary_rows("feed", rows, reports.FEED_REPORT_METRICS, with_status=True)
        return summary.unionByName(_chart_rows("feed", wide, spine, reports.FEED_REPORT_METRICS))

    path = _report_folder(spark, tables_dir, output_dir)
    _publish_reports(wide, report_rows, path)
    return read_feed_reports(spark, path, first, last)


def feed_report_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = REPORT_AS_OF,
    rule: str = "symmetric",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish yesterday's feed report row and its seven-day chart series; return the row."""
    y = as_datetime(as_of).date() - dt.timedelta(days=1)
    return _feed_reports(spark, tables_dir, y, y, rule, output_dir)


def feed_report_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = BACKFILL_FIRST_DAY,
    last: dt.date = BACKFILL_LAST_DAY,
    rule: str = "symmetric",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the feed report of every day of ``[first, last]`` as each morning's run would have."""
    return _feed_reports(spark, tables_dir, as_date(first), as_date(last), rule, output_dir)


def _app_reports(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date,
    last: dt.date,
    membership_delay: dt.timedelta | None,
    as_of: dt.datetime | None,
    output_dir: str | None,
    senders: DataFrame | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Report rows for ``[first, last]``: membership fixed at ``as_of`` when given, else known at
    ``day + membership_delay`` for each report day, its chart included. ``days`` limits them to some of the range."""
    feed = load_feed_actions(spark, tables_dir)
    messages = load_message_actions(spark, tables_dir)
    cutoff = as_of if as_of is not None else midnight(last) + membership_delay
    stored = senders is not None
    first_sent = audience.senders_before(senders, cutoff) if stored else audience.messenger_senders(messages, cutoff)
    aligned = reports.app_daily(
        feed, messages, first_sent, midnight(first - dt.timedelta(days=6)), midnight(last + dt.timedelta(days=1)),
        membership_delay, later_mornings=0 if as_of is not None else CHART_DAYS - 1,
    )
    # With senders but no feed rows, a published ratio is 0 over their number.
    quiet_feed = F.when(F.col("messages_per_user").isNotNull(), F.lit(0.0))
    aligned = aligned.withColumns({c: F.coalesce(c, quiet_feed) for c in ("user_ratio", "event_ratio")})
    spine = reports.day_spine(spark, first, last) if days is None else days

    def report_rows(aligned: DataFrame) -> DataFrame:
        summary = _summary_rows("app", reports.app_report_rows(aligned, spine), reports.APP_METRICS, with_status=False)
        return summary.unionByName(_chart_rows("app", aligned, spine, reports.APP_METRICS))

    path = _report_folder(spark, tables_dir, output_dir)
    _publish_reports(aligned, report_rows, path)
    return read_app_reports(spark, path, first, last)


def app_report_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = REPORT_AS_OF,
    output_dir: str | None = None,
    senders: DataFrame | None = None,
) -> DataFrame:
    """Publish yesterday's app report row and its seven-day chart series; return the row.

    Membership counts every sender up to ``as_of`` itself. ``senders`` is a stored
    sender table to use instead of reading all messages.
    """
    as_of = as_datetime(as_of)
    y = as_of.date() - dt.timedelta(days=1)
    return _app_reports(spark, tables_dir, y, y, None, as_of, output_dir, senders)


def app_report_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = BACKFILL_FIRST_DAY,
    last: dt.date = BACKFILL_LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the app report of every day of ``[first, last]``, each with that morning's membership."""
    return _app_reports(spark, tables_dir, as_date(first), as_date(last), REPORT_DELAY, None, output_dir)


def report_corrections_job(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = BACKFILL_FIRST_DAY,
    last: dt.date = BACKFILL_LAST_DAY,
    rule: str = "symmetric",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish again the daily reports of ``[first, last]`` that late rows have made wrong.

    Returns ``report, day, metric, published, corrected`` for every value that the
    report, sent at 11:00 the next morning on what had arrived, would now show
    differently. Only the partitions of those reports are replaced.
    """
    first, last = as_date(first), as_date(last)
    start, end = midnight(first), midnight(last + dt.timedelta(days=1))
    both = corrections.metrics_then_and_now(
        load_feed_actions(spark, tables_dir), load_message_actions(spark, tables_dir), start, end, REPORT_DELAY
    )
    # A few rows a day. They name the partitions to replace and are returned, so they are computed once.
    wrong = both.where(~F.col("published").eqNullSafe(F.col("corrected"))).checkpoint(eager=True)
    spans = {r["report"]: r for r in wrong.groupBy("report").agg(F.min("day").alias("a"), F.max("day").alias("b")).collect()}
    for report, span in spans.items():
        days = wrong.where(F.col("report") == report).select("day").distinct()
        if report == "feed":
            _feed_reports(spark, tables_dir, span["a"], span["b"], rule, output_dir, days)
        else:
            _app_reports(spark, tables_dir, span["a"], span["b"], REPORT_DELAY, None, output_dir, days=days)
    return wrong


def published_alerts(
    spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame | None:
    """The alerts that runs have stored under ``root``, each metric's bucket once; None before the first alert.

    ``first`` and ``last`` limit them to runs of these days. An alert that overlapping runs
    stored twice is that of the smaller ``run_ts``, and of one attempt where these are equal.
    ``attempt`` and ``metric`` lead to its chart in the chart table.
    """
    stored = read_if_written(spark, os.path.join(root, "alert_table"))
    if stored is None:
        return None
    if first is not None:
        stored = stored.where(F.col("run_date") >= F.lit(first))
    if last is not None:
        stored = stored.where(F.col("run_date") <= F.lit(last))
    others = [c for c in ALERT_COLUMNS if c not in ("metric", "ts")]
    earliest = F.min_by(F.struct(*others, "run_ts", "attempt"), F.struct("run_ts", "attempt")).alias("alert")
    return stored.groupBy("metric", "ts").agg(earliest).select("metric", "ts", "alert.*")


def alert_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = ALERT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """One 15-minute alert run: judge each monitored metric's latest bucket, publish new alerts
    with the charts of their metrics, and return this run's alerts."""
    as_of = as_datetime(as_of)
    root = output_dir or job_folder(spark, "alerts", tables_dir)
    config = anomaly.enabled_metrics(load_monitored_metrics(spark, tables_dir))
    buckets = alerting._alert_buckets(spark, tables_dir, as_of)
    # The run's series feeds the verdicts, the alert table and the charts; materialise it once
    # in the shared checkpoint folder instead of scanning the events three times.
    series = alerting._detector_series(buckets).checkpoint(eager=True)
    judged = anomaly.replay(series, config)
    found = anomaly.alert_rows(anomaly.latest(judged), config).select(*ALERT_COLUMNS).checkpoint(eager=True)
    # A run judges buckets of its own day and the day before, so only neighbouring days' runs share any.
    day = dt.timedelta(days=1)
    stored = published_alerts(spark, root, as_of.date() - day, as_of.date() + day)
    fresh = found if stored is None else found.join(stored, ["metric", "ts"], "left_anti")
    if fresh.isEmpty():
        return found
    attempt = os.path.join(f"run_date={as_of.date()}", f"attempt=run-{uuid.uuid4().hex}")
    charts = anomaly.bands(series, config, look_ahead=True).join(fresh.select("metric"), "metric", "left_semi")
    charts = charts.select("metric", "ts", "value", "up", "down").withColumn("run_ts", ntz(as_of))
    charts.coalesce(1).write.parquet(os.path.join(root, "alert_chart_table", attempt))
    fresh.withColumn("run_ts", ntz(as_of)).coalesce(1).write.parquet(os.path.join(root, "alert_table", attempt))
    return found


def intraday_metrics_backfill(
    spark: SparkSession,
    tables_dir: str,
    days: list[dt.date] | None = None,
    as_of: dt.datetime = REPORT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute the bucket metrics of whole event days and replace those days in the stored table."""
    as_of = as_datetime(as_of)
    if days is None:
        days = [BACKFILL_FIRST_DAY - dt.timedelta(days=1) + dt.timedelta(days=i) for i in range(27)]
    days = sorted({as_date(d) for d in days})
    start = midnight(days[0])
    end = min(midnight(days[-1] + dt.timedelta(days=1)), floor_bucket(as_of))
    feed = load_feed_actions(spark, tables_dir)
    messages = load_message_actions(spark, tables_dir)
    listed = [F.lit(d) for d in days]
    m = intraday.intraday_metrics(
        feed.where(F.to_date("time").isin(*listed)), messages.where(F.to_date("time").isin(*listed)), start, end
    )
    path = os.path.join(output_dir or job_folder(spark, "intraday", tables_dir), "intraday_metrics_table")
    # Only days with rows are overwritten, so every listed day gets one without a bucket; readers skip it.
    emptied = spark.createDataFrame([(d,) for d in days], "date date")
    _overwrite_partitions(m.unionByName(emptied, allowMissingColumns=True), path, "date")
    stored = spark.read.parquet(path).where(F.col("date").isin(*listed) & F.col("ts").isNotNull())
    return stored.select(*intraday.INTRADAY_COLUMNS)
