"""Corrected reports: which values changed, and which partitions are written again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import jobs
from tests.conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_equal_their_sql(spark, data_dir, out_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = rows_of(jobs.report_corrections_job(spark, tables, output_dir=out_dir))
    assert got and got == sql_rows(duck(tables), jobs.REPORT_CORRECTIONS_JOB_SQL)


def _write(spark, folder, feed, messages):
    # Made up for the test: (user_id, action or receiver_id, time, ingested_at).
    common = "time timestamp_ntz, ingested_at timestamp_ntz, os string, source string"
    rows = [(u, 1, a, t, i, "iOS", "ads") for u, a, t, i in feed]
    spark.createDataFrame(rows, f"user_id long, post_id long, action string, {common}").write.parquet(
        os.path.join(folder, "feed_actions.parquet"))
    rows = [(u, r, t, i, "iOS", "ads") for u, r, t, i in messages]
    spark.createDataFrame(rows, f"user_id long, reciever_id long, {common}").write.parquet(
        os.path.join(folder, "message_actions.parquet"))


def test_only_reports_that_late_rows_changed_are_written_again(spark, out_dir):
    at = lambda day, hour=10: dt.datetime(2024, 1, day, hour)
    _write(
        spark, out_dir,
        # A second view of the 2nd arrives on the 5th. User 1's only message, of the 3rd, arrives on the 6th.
        [(1, "view", at(2), at(2)), (2, "view", at(2), at(5)), (1, "view", at(3), at(3)), (1, "view", at(4), at(4))],
        [(1, 9, at(3), at(6))],
    )
    published = os.path.join(out_dir, "published")
    jobs.feed_report_backfill(spark, out_dir, dt.date(2024, 1, 2), dt.date(2024, 1, 4), output_dir=published)
    jobs.app_report_backfill(spark, out_dir, dt.date(2024, 1, 2), dt.date(2024, 1, 4), output_dir=published)

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(published) for f in names if f.endswith(".parquet")}

    before = files()
    got = rows_of(jobs.report_corrections_job(
        spark, out_dir, dt.date(2024, 1, 2), dt.date(2024, 1, 4), output_dir=published))
    second, third, fourth = (dt.date(2024, 1, d) for d in (2, 3, 4))
    assert got == sorted([
        ("feed", second, "dau", 1.0, 2.0), ("feed", second, "views", 1.0, 2.0),
        # Sent at 10:00 on the 3rd, the message makes user 1 a member for the report of the 2nd, at 11:00 that day.
        ("app", second, "dau_both", 0.0, 1.0),
        ("app", third, "dau_both", 0.0, 1.0), ("app", third, "dau_feed_only", 1.0, 0.0),
        ("app", third, "user_ratio", None, 1.0), ("app", third, "event_ratio", None, 1.0),
        ("app", third, "messages_per_user", None, 1.0),
        ("app", fourth, "dau_both", 0.0, 1.0), ("app", fourth, "dau_feed_only", 1.0, 0.0),
    ], key=repr)
    after = files()
    kept = {p for p in before if after.get(p) == before[p]}
    assert {p.split("report_table/")[1].rsplit("/", 1)[0] for p in kept} == {
        "report=feed/day=2024-01-03", "report=feed/day=2024-01-04"}
    report = jobs.read_feed_reports(spark, os.path.join(published, "report_table"), second, second)
    assert report.select(F.col("views")).first()[0] == 2
