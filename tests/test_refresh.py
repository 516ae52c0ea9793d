"""The daily refresh: run by run, in one go, after a failure, and against a full rebuild."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import daily, jobs, refresh
from tests.conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_equals_its_sql(spark, data_dir, out_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = rows_of(refresh.daily_metrics_refresh_job(spark, tables, output_dir=out_dir))
    assert got and got == sql_rows(duck(tables), refresh.DAILY_METRICS_REFRESH_SQL)


def _run_days(*days):
    return [dt.datetime(2024, 3, d, 11) for d in days]


def test_runs_one_by_one_leave_what_a_full_rebuild_gives(spark, sf001, out_dir, monkeypatch):
    stepwise, at_once = os.path.join(out_dir, "stepwise"), os.path.join(out_dir, "at_once")
    whole = rows_of(refresh.daily_metrics_refresh_job(spark, sf001, _run_days(8, 15, 16), at_once))
    got = rows_of(refresh.daily_metrics_refresh_job(spark, sf001, _run_days(8), stepwise))

    # The second run dies just before it is finished, and is then repeated.
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "range", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.daily_metrics_refresh_job(spark, sf001, _run_days(15), stepwise)
    got += rows_of(refresh.daily_metrics_refresh_job(spark, sf001, _run_days(15), stepwise))
    got += rows_of(refresh.daily_metrics_refresh_job(spark, sf001, _run_days(16), stepwise))
    assert sorted(got, key=repr) == whole
    for folder in (stepwise, at_once):
        table = spark.read.parquet(os.path.join(folder, "daily_metrics_table"))
        newest = {r[1]: r[3:] for r in sorted(whole)}
        assert {r["day"]: tuple(r[c] for c in refresh.REFRESH_COLUMNS[3:]) for r in table.collect()} == newest
    senders = refresh.stored_senders(spark, sf001, stepwise)
    want = duck(sf001).execute(
        "SELECT user_id, min(time) FROM message_actions WHERE user_id IS NOT NULL "
        "AND time <= ingested_at + INTERVAL 5 MINUTE AND ingested_at <= TIMESTAMP '2024-03-16 11:00:00' GROUP BY 1"
    ).fetchall()
    assert rows_of(senders) == sorted(want, key=repr)


def test_a_repeated_run_writes_nothing(spark, sf001, out_dir):
    first = rows_of(refresh.daily_metrics_refresh_job(spark, sf001, _run_days(9), out_dir))
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(out_dir) for f in names)
    assert rows_of(refresh.daily_metrics_refresh_job(spark, sf001, _run_days(9), out_dir)) == first
    assert sorted(os.path.join(d, f) for d, _, names in os.walk(out_dir) for f in names) == files


def test_reports_give_the_same_from_the_stored_senders(spark, sf001, out_dir):
    as_of = dt.datetime(2024, 3, 20, 11)
    refresh.daily_metrics_refresh_job(spark, sf001, [dt.datetime(2024, 4, 5)], out_dir)
    senders = refresh.stored_senders(spark, sf001, out_dir)
    for query in (daily.dau_feed_and_messenger, daily.dau_feed_only):
        assert rows_of(query(spark, sf001, as_of, senders)) == rows_of(query(spark, sf001, as_of))
        plan = query(spark, sf001, as_of, senders)._jdf.queryExecution().toString()
        assert "message_actions" not in plan
    reports = [
        rows_of(jobs.app_report_job(spark, sf001, as_of, os.path.join(out_dir, name), s))
        for name, s in (("stored", senders), ("scanned", None))
    ]
    assert reports[0] == reports[1]
