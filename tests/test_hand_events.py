"""Daily and 15-minute metrics on a handful of events written for the edge cases."""

import datetime as dt
import os
import tempfile

import pytest

from feedpulse.plans import alerting, daily

AS_OF = dt.datetime(2024, 1, 10, 11, 5)
D = dt.datetime


def _feed_rows():
    # Made up for the test: (user_id, action, time), each row on an edge -- range ends, bucket ends,
    # a NULL user, the open bucket.
    events = [
        (1, "view", D(2024, 1, 2, 23, 59, 59)),
        (1, "view", D(2024, 1, 3, 0, 0, 0)),
        (1, "view", D(2024, 1, 8, 10, 0, 0)),
        (2, "like", D(2024, 1, 8, 10, 15, 0)),
        (1, "view", D(2024, 1, 9, 9, 0, 0)),
        (1, "like", D(2024, 1, 9, 9, 14, 59)),
        (2, "view", D(2024, 1, 9, 9, 15, 0)),
        (3, "view", D(2024, 1, 9, 9, 20, 0)),
        (None, "view", D(2024, 1, 9, 9, 25, 0)),
        (3, "like", D(2024, 1, 10, 10, 50, 0)),
        (2, "view", D(2024, 1, 10, 11, 2, 0)),
    ]
    return [(u, 7, a, t, t, "iOS", "organic") for u, a, t in events]


def _message_rows():
    # Made up for the test: (user_id, receiver_id, time) -- an old message, an ordinary one, one without
    # a receiver, one without a sender.
    events = [
        (2, 1, D(2023, 12, 1, 8, 0, 0)),
        (1, 2, D(2024, 1, 9, 9, 5, 0)),
        (1, None, D(2024, 1, 9, 9, 6, 0)),
        (None, 1, D(2024, 1, 9, 12, 0, 0)),
    ]
    return [(u, r, t, t, "Android", "ads") for u, r, t in events]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(
        _feed_rows(),
        "user_id bigint, post_id bigint, action string, time timestamp_ntz, ingested_at timestamp_ntz, "
        "os string, source string",
    ).coalesce(1).write.parquet(os.path.join(folder, "feed_actions.parquet"))
    spark.createDataFrame(
        _message_rows(),
        "user_id bigint, reciever_id bigint, time timestamp_ntz, ingested_at timestamp_ntz, os string, source string",
    ).coalesce(1).write.parquet(os.path.join(folder, "message_actions.parquet"))
    # Made-up registered users.
    spark.createDataFrame(
        [(u, D(2023, 1, 1), "Cyprus", "Limassol", 30, u % 5, "organic") for u in (1, 2, 3)],
        "user_id bigint, registered_at timestamp_ntz, country string, city string, age int, exp_group int, "
        "source string",
    ).coalesce(1).write.parquet(os.path.join(folder, "app_users.parquet"))
    spark.createDataFrame(
        [
            (m, m.upper(), i, 5.0, 5, m != "messenger_users")
            for i, m in enumerate(["dau", "likes", "views", "ctr", "sent", "messenger_users"])
        ],
        "metric string, label string, position int, a double, n int, enabled boolean",
    ).coalesce(1).write.parquet(os.path.join(folder, "monitored_metrics.parquet"))
    return folder


def by_day(df, column):
    return {r["day"]: r[column] for r in df.collect()}


DAYS = [dt.date(2024, 1, 3), dt.date(2024, 1, 8), dt.date(2024, 1, 9)]


def test_feed_metrics_7d(spark, tables):
    rows = {r["day"]: tuple(r)[1:] for r in daily.feed_metrics_7d(spark, tables, AS_OF).collect()}
    assert rows == {
        DAYS[0]: (1, 1, 0, 0.0),
        DAYS[1]: (2, 1, 1, 1.0),
        DAYS[2]: (3, 4, 1, 0.25),
    }


def test_audience_split(spark, tables):
    assert by_day(daily.dau_feed_and_messenger(spark, tables, AS_OF), "dau") == dict(zip(DAYS, [1, 2, 2]))
    assert by_day(daily.dau_feed_only(spark, tables, AS_OF), "dau") == {DAYS[2]: 1}


def test_ratios(spark, tables):
    assert by_day(daily.feed_messenger_user_ratio(spark, tables, AS_OF), "ratio").get(DAYS[2]) == 3.0
    assert by_day(daily.feed_messenger_event_ratio(spark, tables, AS_OF), "ratio").get(DAYS[2]) == 2.0
    assert by_day(daily.feed_events_per_user(spark, tables, AS_OF), "ratio") == dict(zip(DAYS, [1.0, 1.0, 1.333]))
    assert by_day(daily.messages_per_user(spark, tables, AS_OF), "ratio") == {DAYS[2]: 2.0}
    for q in (daily.feed_messenger_user_ratio, daily.feed_messenger_event_ratio):
        assert all(by_day(q(spark, tables, AS_OF), "ratio").get(d) is None for d in DAYS[:2])


def test_intraday_metrics(spark, tables):
    rows = sorted(tuple(r) for r in alerting.intraday_metrics(spark, tables, AS_OF).collect())
    assert [(r[0], *r[3:]) for r in rows] == [
        (D(2024, 1, 9, 9, 0), 1, 1, 1, 1.0, 1),
        (D(2024, 1, 9, 9, 15), 2, 0, 3, 0.0, 0),
        (D(2024, 1, 10, 10, 45), 1, 1, 0, None, 0),
    ]
    assert [r[2] for r in rows] == ["09:00", "09:15", "10:45"]


def test_missing_buckets_list_the_empty_closed_buckets(spark, tables):
    gaps = alerting.missing_buckets(spark, tables, AS_OF).collect()
    # 140 closed buckets since yesterday's midnight; three of them hold feed rows.
    assert len(gaps) == 4 * 24 + 11 * 4 - 3
    assert D(2024, 1, 9, 9, 0) not in {r["ts"] for r in gaps}
