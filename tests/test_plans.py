"""Physical plans: time ranges reach the Parquet scan, and no Python runs per row."""

import pytest

from feedpulse.plans import alerting, daily, replays


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [daily.feed_metrics_7d, daily.dau_feed_only, alerting.intraday_metrics, alerting.anomaly_latest],
    ids=lambda q: q.__name__,
)
def test_time_filter_is_pushed_to_the_scan(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "feed_actions" in line]
    assert pushed
    assert "GreaterThanOrEqual(time" in pushed[0] and "LessThan(time" in pushed[0]


@pytest.mark.parametrize(
    "query",
    [daily.feed_metrics_7d, daily.audience_overlap_by_country, alerting.anomaly_replay, replays.alert_poll_replay],
    ids=lambda q: q.__name__,
)
def test_no_python_evaluation(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(daily.feed_metrics_7d(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "feed_actions" in line]
    assert scan
    assert "post_id" not in scan[0] and "source" not in scan[0]
