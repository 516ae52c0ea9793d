import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedpulse.plans import jobs
from feedpulse.plans.storage import job_folder, read_if_written
from tests.conftest import rows_of


def test_job_folder_of_a_url_does_not_depend_on_the_working_directory(spark, monkeypatch):
    before = job_folder(spark, "reports", "s3a://landing/")
    monkeypatch.chdir("/tmp")
    assert job_folder(spark, "reports", "s3a://landing") == before


def test_only_a_missing_table_reads_as_none(spark, out_dir):
    assert read_if_written(spark, os.path.join(out_dir, "nothing")) is None
    with pytest.raises(AnalysisException):
        spark.read.schema("a int, a int").parquet(out_dir)


def test_backfilled_app_report_equals_the_one_published_that_morning(spark, sf001, out_dir):
    day = dt.date(2024, 3, 12)
    stored = {}
    for name, publish in {
        "morning": lambda to: jobs.app_report_job(spark, sf001, dt.datetime(2024, 3, 13, 11), to),
        "backfill": lambda to: jobs.app_report_backfill(spark, sf001, day, dt.date(2024, 3, 14), to),
    }.items():
        folder = os.path.join(out_dir, name)
        publish(folder)
        table = spark.read.parquet(os.path.join(folder, "report_table")).where(F.col("day") == F.lit(day))
        stored[name] = rows_of(table.select(*jobs.REPORT_TABLE_COLUMNS))
    assert len(stored["morning"]) == 7 + 6 * 7
    assert stored["backfill"] == stored["morning"]


def test_backfill_empties_a_day_that_lost_its_rows(spark, sf001, out_dir):
    day, other = dt.date(2024, 3, 30), dt.date(2024, 3, 29)
    full = jobs.intraday_metrics_backfill(spark, sf001, [other, day], dt.datetime(2024, 3, 31, 12), out_dir)
    kept = full.where(full.date == other).count()
    assert kept and full.where(full.date == day).count()
    again = jobs.intraday_metrics_backfill(spark, sf001, [day], dt.datetime(2024, 3, 30), out_dir)
    assert again.count() == 0
    stored = spark.read.parquet(os.path.join(out_dir, "intraday_metrics_table")).where("ts IS NOT NULL")
    assert stored.where(stored.date == other).count() == kept
    assert stored.where(stored.date == day).count() == 0
