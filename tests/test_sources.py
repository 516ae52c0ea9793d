"""Validated loads, catalog tables and ad-hoc SQL over the registered views."""

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import daily
from feedpulse.sources import SchemaMismatch, check_schema, load_catalog_table, load_feed_actions, run_sql
from feedpulse.sources.tables import FEED_ACTIONS_SCHEMA
from tests.conftest import rows_of


def test_sql_with_a_bound_parameter_equals_the_query(spark, sf001):
    text = """
        SELECT to_date(time) AS day, count(DISTINCT user_id) AS dau,
               count_if(action = 'view') AS views, count_if(action = 'like') AS likes,
               rint(try_divide(CAST(count_if(action = 'like') AS DOUBLE), count_if(action = 'view')) * 1000) / 1000 AS ctr
        FROM feed_actions
        WHERE time >= CAST(:day AS TIMESTAMP_NTZ) AND time < CAST(:day AS TIMESTAMP_NTZ) + INTERVAL 1 DAY
        GROUP BY 1
    """
    got = rows_of(run_sql(spark, sf001, text, {"day": "2024-03-30"}))
    assert got and got == rows_of(daily.feed_metrics_yesterday(spark, sf001))


def test_views_carry_the_renamed_receiver(spark, sf001):
    cols = run_sql(spark, sf001, "SELECT * FROM message_actions LIMIT 0").columns
    assert "receiver_id" in cols and "reciever_id" not in cols


def test_catalog_table_is_validated(spark, sf001):
    load_feed_actions(spark, sf001).createOrReplaceTempView("landing_feed")
    assert load_catalog_table(spark, "landing_feed", "feed_actions").columns == FEED_ACTIONS_SCHEMA.fieldNames()
    wrong = load_feed_actions(spark, sf001).withColumn("time", F.col("time").cast("string"))
    with pytest.raises(SchemaMismatch):
        check_schema(wrong, FEED_ACTIONS_SCHEMA, "feed_actions")
    missing = load_feed_actions(spark, sf001).drop("action")
    with pytest.raises(SchemaMismatch):
        check_schema(missing, FEED_ACTIONS_SCHEMA, "feed_actions")
