"""Retention, flow, experiments, outliers, tuning and investigation on a few rows with known answers."""

import datetime as dt

import pytest

from feedpulse.operators import cohorts, experiments, outliers, segment_changes, tuning

DAY = dt.date
FEED = "user_id long, post_id long, action string, time timestamp_ntz, ingested_at timestamp_ntz, os string, source string"
SENT = "user_id long, receiver_id long, time timestamp_ntz, ingested_at timestamp_ntz, os string, source string"
USERS = "user_id long, registered_at timestamp_ntz, country string, city string, age int, exp_group int, source string"


def at(day, hour=9, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def feed(spark, *rows):
    """Made-up feed rows from (user, action, time) and, where it matters, post and OS."""
    full = [(*r, 1, "iOS")[:5] if len(r) == 3 else (*r, "iOS")[:5] for r in rows]
    return spark.createDataFrame([(u, p, a, t, t, os, "ads") for u, a, t, p, os in full], FEED)


def messages(spark, *rows):
    return spark.createDataFrame([(u, 9, t, t, "iOS", "ads") for u, t in rows], SENT)


def users(spark, *rows):
    """Made-up users from (id, registration, channel, group, country)."""
    return spark.createDataFrame([(u, r, c, None, None, g, s) for u, r, s, g, c in rows], USERS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_retention(spark):
    people = users(spark, (1, at(1), "ads", 0, None), (2, at(1, 23), "ads", 0, None), (3, at(1), None, 0, None),
                   (4, at(3), "ads", 0, None))
    got = cohorts.retention(
        feed(spark, (1, "view", at(1)), (1, "like", at(1)), (1, "view", at(2)), (4, "view", at(2)), (8, "view", at(2)),
             (3, None, at(4)), (2, "view", at(5))),
        messages(spark, (2, at(2)), (None, at(2))), people, DAY(2024, 1, 5),
    )
    assert rows(got) == sorted([
        (DAY(2024, 1, 1), "ads", 0, 2, 1, 0.5), (DAY(2024, 1, 1), "ads", 1, 2, 2, 1.0),
        (DAY(2024, 1, 1), None, 3, 1, 1, 1.0),
    ], key=repr)


def test_audience_flow(spark):
    events = feed(spark, (1, "view", at(1)), (2, "view", at(1)), (1, "view", at(2)), (1, "like", at(2)), (2, "view", at(4)),
                  (3, "view", at(4)), (None, "view", at(4)), (3, "view", at(6)))
    assert rows(cohorts.audience_flow(events, DAY(2024, 1, 6))) == [
        (DAY(2024, 1, 1), 2, 2, 0, 0, 0), (DAY(2024, 1, 2), 1, 0, 1, 0, 1), (DAY(2024, 1, 3), 0, 0, 0, 0, 1),
        (DAY(2024, 1, 4), 2, 1, 0, 1, 0), (DAY(2024, 1, 5), 0, 0, 0, 0, 2),
    ]
    assert cohorts.audience_flow(events, DAY(2024, 1, 1)).count() == 0


def test_experiment_groups(spark):
    people = users(spark, (1, at(1), "a", 0, None), (2, at(1), "a", 0, None), (3, at(1), "a", 1, None))
    got = experiments.group_comparison(
        feed(spark, (1, "view", at(2)), (1, "view", at(2)), (1, "like", at(2)), (3, "view", at(2))),
        messages(spark), people, at(1, 0), at(3, 0), control=0,
    )
    found = {(r["exp_group"], r["metric"]): tuple(r)[2:] for r in got.collect()}
    # Views of 2 and 0: mean 1, standard error sqrt(2 / 1 * (1 + 1)) / 2 = 1.
    assert found[0, "views_per_user"] == (2, 1.0, 1.0, None, None, None)
    assert found[0, "ctr"] == (2, 0.5, 0.0, None, None, None)
    # A single user has no error, so there is no interval.
    assert found[1, "views_per_user"] == (1, 1.0, None, 0.0, None, None)
    assert found[1, "ctr"][:1] + found[1, "ctr"][3:4] == (1, -0.5)


def test_outliers(spark):
    events = [(u, "view", at(1), u) for u in range(18)] + [(50, "view", at(1), 7)] * 2 + [(None, "like", at(1), 3)]
    got = rows(outliers.report_outliers(feed(spark, *events), DAY(2024, 1, 2), 10.0))
    # Without user 50, 18 of 20 views are left: exactly 10 %, which is not over it. Post 7 has three.
    assert [r[:6] for r in got] == [
        (DAY(2024, 1, 1), "post", 3, "ctr", 0.05, 0.0), (DAY(2024, 1, 1), "post", 3, "likes", 1.0, 0.0),
        (DAY(2024, 1, 1), "post", 7, "ctr", 0.05, 1 / 17), (DAY(2024, 1, 1), "post", 7, "views", 20.0, 17.0),
        (DAY(2024, 1, 1), "user", 50, "ctr", 0.05, 1 / 18),
    ]


def test_tuning(spark):
    values = [1.0, 2.0, 3.0, 2.0, 10.0, 10.0, 2.0, None, 3.0]
    series = spark.createDataFrame([("m", at(1, h), v) for h, v in enumerate(values)], "metric string, ts timestamp_ntz, value double")
    got = {(r["a"], r["n"]): tuple(r)[3:] for r in tuning.tuning_grid(series, [1.0, 100.0], [3, 20]).collect()}
    # The last value has a band, smoothed from the row before; the missing one is not judged. Both tens exceed theirs.
    assert got[1.0, 3] == (5, 2, 0.4, 1)
    assert got[100.0, 3] == (5, 0, 0.0, 0)
    assert got[1.0, 20] == (0, 0, None, 0)


@pytest.mark.parametrize("metric", ["likes", "views", "sent"])
def test_changes_of_each_dimension_sum_to_the_metric_s_change(spark, metric):
    events = feed(spark, (1, "like", at(1, 9)), (1, "view", at(1, 9)), (2, "like", at(1, 9, 15), 1, None), (2, "view", at(1, 9, 16), 1, "all"),
                  (3, "like", at(1, 9, 29), 1, "iOS"), (3, "like", at(1, 9, 30)))
    sent = messages(spark, (1, at(1, 9)), (2, at(1, 9, 20)), (2, at(1, 9, 21)), (None, at(1, 9, 22)))
    people = users(spark, (1, at(1), "a", 0, "Cyprus"), (2, at(1), "a", 0, None))
    found = rows(segment_changes.segment_changes(events, sent, people, at(1, 9, 15), at(1, 9), [metric]))
    whole = {"likes": 1.0, "views": 0.0, "sent": 2.0}[metric]
    for dimension in segment_changes.DIMENSIONS:
        assert sum(r[5] for r in found if r[1] == dimension) == whole
    if metric == "likes":
        assert [r[2:] for r in found if r[1] == "os"] == [("all", 0.0, 0.0, 0.0), ("iOS", 1.0, 1.0, 0.0), (None, 1.0, 0.0, 1.0)]
