"""Laws that tie queries together and make results independent of physical layout."""

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from feedpulse.operators import anomaly, intraday
from feedpulse.operators.timeframe import alert_range
from feedpulse.plans import alerting, daily, jobs, replays
from feedpulse.sources import load_feed_actions, load_message_actions, load_monitored_metrics
from tests.conftest import rows_of


def test_audience_segments_sum_to_daily_users(spark, sf001):
    dau = {r["day"]: r["dau"] for r in daily.feed_metrics_7d(spark, sf001).collect()}
    both = {r["day"]: r["dau"] for r in daily.dau_feed_and_messenger(spark, sf001).collect()}
    only = {r["day"]: r["dau"] for r in daily.dau_feed_only(spark, sf001).collect()}
    assert dau and both and only
    for day, users in dau.items():
        assert both.get(day, 0) + only.get(day, 0) == users


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        small = rows_of(alerting.anomaly_replay(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        large = rows_of(alerting.anomaly_replay(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert small and small == large


def test_replay_at_a_poll_equals_the_alert_run_on_arrived_rows(spark, sf001):
    poll = dt.datetime(2024, 3, 27, 19, 45)
    replayed = replays.alert_poll_replay(spark, sf001, poll, poll)
    arrived = F.col("ingested_at") <= F.lit("2024-03-27 19:45:00").cast("timestamp_ntz")
    feed = load_feed_actions(spark, sf001).where(arrived)
    messages = load_message_actions(spark, sf001).where(arrived)
    start, end = alert_range(poll)
    series = anomaly.metric_series_long(
        intraday.bucket_metrics(feed, messages, start, end), ["ts"], alerting.DETECTABLE
    )
    config = anomaly.enabled_metrics(load_monitored_metrics(spark, sf001))
    direct = anomaly.latest(anomaly.replay(series, config))
    cols = ["metric", "ts", "value", "up", "down", "is_alert"]
    assert rows_of(replayed.select(*cols)) == rows_of(direct.select(*cols))


def test_alert_job_publishes_each_alert_once(spark, sf001, out_dir):
    first = rows_of(jobs.alert_job(spark, sf001, output_dir=out_dir))
    jobs.alert_job(spark, sf001, output_dir=out_dir)
    stored = spark.read.parquet(f"{out_dir}/alert_table")
    assert first
    assert stored.count() == len(first)
    assert stored.select("metric", "ts").distinct().count() == len(first)


def test_overlapping_alert_runs_publish_each_alert_once(spark, sf001, out_dir, monkeypatch):
    """Both runs look for stored alerts before either stores its own."""
    both_looked, look = threading.Barrier(2, timeout=300), jobs.published_alerts

    def look_together(*args):
        stored = look(*args)
        both_looked.wait()
        return stored

    monkeypatch.setattr(jobs, "published_alerts", look_together)
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(lambda: rows_of(jobs.alert_job(spark, sf001, output_dir=out_dir))) for _ in range(2)]
        first, second = (run.result() for run in runs)
    assert first and first == second
    assert spark.read.parquet(f"{out_dir}/alert_table").count() == 2 * len(first)
    published = look(spark, out_dir)
    assert rows_of(published.select(*jobs.ALERT_COLUMNS)) == first
    charts = spark.read.parquet(f"{out_dir}/alert_chart_table")
    assert charts.join(published, ["attempt", "metric", "ts"], "left_semi").count() == len(first)
    monkeypatch.undo()
    jobs.alert_job(spark, sf001, output_dir=out_dir)
    assert spark.read.parquet(f"{out_dir}/alert_table").count() == 2 * len(first)


def test_report_rerun_replaces_its_partition(spark, sf001, out_dir):
    a = rows_of(jobs.feed_report_job(spark, sf001, output_dir=out_dir))
    b = rows_of(jobs.feed_report_job(spark, sf001, output_dir=out_dir))
    assert a and a == b
    table = spark.read.parquet(f"{out_dir}/report_table")
    assert table.where("section = 'caption'").count() == 1


def test_approximate_users_stay_within_the_sketch_error(spark, data_dir):
    for folder in ("sf0.01", "sf0.1"):
        tables = f"{data_dir}/{folder}"
        exact = {r["day"]: r["dau"] for r in daily.feed_metrics_7d(spark, tables).collect()}
        approx = {r["day"]: r["dau_estimate"] for r in daily.feed_dau_approx(spark, tables).collect()}
        assert set(exact) == set(approx) and exact
        for day, users in exact.items():
            # Four standard errors of a 1% sketch.
            assert abs(approx[day] - users) <= 0.04 * users + 1


def test_poll_replay_per_os_equals_the_replay_of_each_platform_alone(spark, sf001):
    first, last = dt.datetime(2024, 3, 27, 12, 0), dt.datetime(2024, 3, 28, 0, 0)
    feed, messages = load_feed_actions(spark, sf001), load_message_actions(spark, sf001)
    config = anomaly.enabled_metrics(load_monitored_metrics(spark, sf001))
    keyed = replays.verdicts_on_grid(feed, messages, config, first, last, ("os",))
    cols = ["poll_ts", "metric", "ts", "value", "up", "down", "is_alert"]
    platforms = [r["os"] for r in keyed.select("os").distinct().collect()]
    assert None in platforms and len(platforms) >= 3
    for os_name in platforms:
        same = F.col("os").eqNullSafe(F.lit(os_name))
        alone = replays.verdicts_on_grid(feed.where(same), messages.where(same), config, first, last)
        assert rows_of(keyed.where(same).select(*cols)) == rows_of(alone.select(*cols))
