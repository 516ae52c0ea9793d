"""Each query with equivalent SQL returns exactly what DuckDB computes from that SQL."""

import pytest

from feedpulse.plans import alerting, daily, investigation, jobs, replays, reports, users, validation
from feedpulse.streaming import alerts, metrics
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (daily.feed_metrics_yesterday, daily.FEED_METRICS_YESTERDAY_SQL),
    (daily.feed_metrics_day_before, daily.FEED_METRICS_DAY_BEFORE_SQL),
    (daily.feed_metrics_7d, daily.FEED_METRICS_7D_SQL),
    (daily.feed_metrics_history, daily.FEED_METRICS_HISTORY_SQL),
    (daily.feed_user_days, daily.FEED_USER_DAYS_SQL),
    (daily.messenger_senders, daily.MESSENGER_SENDERS_SQL),
    (daily.dau_feed_and_messenger, daily.DAU_FEED_AND_MESSENGER_SQL),
    (daily.dau_feed_only, daily.DAU_FEED_ONLY_SQL),
    (daily.daily_message_metrics, daily.DAILY_MESSAGE_METRICS_SQL),
    (daily.feed_messenger_user_ratio, daily.FEED_MESSENGER_USER_RATIO_SQL),
    (daily.feed_messenger_event_ratio, daily.FEED_MESSENGER_EVENT_RATIO_SQL),
    (daily.feed_events_per_user, daily.FEED_EVENTS_PER_USER_SQL),
    (daily.messages_per_user, daily.MESSAGES_PER_USER_SQL),
    (daily.feed_metrics_7d_by_os, daily.FEED_METRICS_7D_BY_OS_SQL),
    (daily.feed_metrics_7d_by_source, daily.FEED_METRICS_7D_BY_SOURCE_SQL),
    (daily.feed_metrics_7d_by_country, daily.FEED_METRICS_7D_BY_COUNTRY_SQL),
    (daily.audience_overlap_by_country, daily.AUDIENCE_OVERLAP_BY_COUNTRY_SQL),
    (alerting.intraday_metrics, alerting.INTRADAY_METRICS_SQL),
    (alerting.intraday_messenger_users, alerting.INTRADAY_MESSENGER_USERS_SQL),
    (alerting.intraday_metrics_history, alerting.INTRADAY_METRICS_HISTORY_SQL),
    (alerting.intraday_metrics_by_os, alerting.INTRADAY_METRICS_BY_OS_SQL),
    (alerting.missing_buckets, alerting.MISSING_BUCKETS_SQL),
    (alerting.metric_series_long, alerting.METRIC_SERIES_LONG_SQL),
    (alerting.iqr_bands, alerting.IQR_BANDS_SQL),
    (alerting.anomaly_latest, alerting.ANOMALY_LATEST_SQL),
    (alerting.anomaly_replay, alerting.ANOMALY_REPLAY_SQL),
    (alerting.metric_deviation, alerting.METRIC_DEVIATION_SQL),
    (alerting.anomaly_replay_by_os, alerting.ANOMALY_REPLAY_BY_OS_SQL),
    (alerting.daily_anomaly_replay, alerting.DAILY_ANOMALY_REPLAY_SQL),
    (alerting.alerts, alerting.ALERTS_SQL),
    (alerting.alerts_by_os, alerting.ALERTS_BY_OS_SQL),
    (alerting.alert_chart_series, alerting.ALERT_CHART_SERIES_SQL),
    (reports.feed_chart_series, reports.FEED_CHART_SERIES_SQL),
    (reports.count_change_symmetric, reports.COUNT_CHANGE_SYMMETRIC_SQL),
    (reports.count_change_compat, reports.COUNT_CHANGE_COMPAT_SQL),
    (reports.ctr_change_symmetric, reports.CTR_CHANGE_SYMMETRIC_SQL),
    (reports.ctr_change_compat, reports.CTR_CHANGE_COMPAT_SQL),
    (reports.feed_report, reports.FEED_REPORT_SQL),
    (reports.app_report, reports.APP_REPORT_SQL),
    (reports.app_chart_series, reports.APP_CHART_SERIES_SQL),
    (jobs.feed_report_job, jobs.FEED_REPORT_JOB_SQL),
    (jobs.app_report_job, jobs.APP_REPORT_JOB_SQL),
    (jobs.feed_report_backfill, jobs.FEED_REPORT_BACKFILL_SQL),
    (jobs.app_report_backfill, jobs.APP_REPORT_BACKFILL_SQL),
    (jobs.intraday_metrics_backfill, jobs.INTRADAY_METRICS_BACKFILL_SQL),
    (jobs.alert_job, jobs.ALERT_JOB_SQL),
    (validation.feed_actions_load, validation.FEED_ACTIONS_LOAD_SQL),
    (validation.message_actions_load, validation.MESSAGE_ACTIONS_LOAD_SQL),
    (reports.daily_change_history, reports.DAILY_CHANGE_HISTORY_SQL),
    (validation.event_validation_summary, validation.EVENT_VALIDATION_SUMMARY_SQL),
    (replays.alert_poll_replay, replays.ALERT_POLL_REPLAY_SQL),
    (replays.alert_poll_replay_by_os, replays.ALERT_POLL_REPLAY_BY_OS_SQL),
    (replays.alert_notifications_replay, replays.ALERT_NOTIFICATIONS_REPLAY_SQL),
    (replays.alert_verdict_revisions, replays.ALERT_VERDICT_REVISIONS_SQL),
    (investigation.alert_investigation, investigation.ALERT_INVESTIGATION_SQL),
    (investigation.detector_tuning, investigation.DETECTOR_TUNING_SQL),
    (users.user_retention, users.USER_RETENTION_SQL),
    (users.daily_audience_flow, users.DAILY_AUDIENCE_FLOW_SQL),
    (users.experiment_report, users.EXPERIMENT_REPORT_SQL),
    (reports.report_outliers, reports.REPORT_OUTLIERS_SQL),
    (alerts.alert_stream_job, alerts.ALERT_STREAM_JOB_SQL),
    (alerts.alert_stream_job_by_os, alerts.ALERT_STREAM_JOB_BY_OS_SQL),
    (metrics.intraday_metrics_stream, metrics.INTRADAY_METRICS_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, folder, query, sql):
    tables_dir = f"{data_dir}/{folder}"
    got = rows_of(query(spark, tables_dir))
    want = sql_rows(duck(tables_dir), sql)
    assert got, "an empty result proves nothing"
    assert got == want
