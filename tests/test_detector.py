"""The rolling interquartile band detector on hand-made series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import anomaly

T0 = dt.datetime(2024, 1, 1)


def series(spark, values, metric="m"):
    rows = [(metric, T0 + dt.timedelta(minutes=15 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")


def params(spark, metric="m", a=5.0, n=5):
    return anomaly.detector_params(spark, [metric], a, n)


CASES = [
    ("spike", [10, 12, 11, 13, 12, 11, 12, 40], 6, 17, True),
    ("drop", [100, 102, 101, 103, 102, 101, 102, 50], 96, 107, True),
    ("too short", [10, 12, 11, 13, 99], None, None, False),
    ("shortest that can alert", [10, 12, 11, 13, 12, 40], 6, 17, True),
    ("exactly on the band", [10, 12, 11, 13, 12, 17], 6, 17, False),
    ("flat", [7] * 8, 7, 7, False),
    ("flat then a small step", [7] * 7 + [8], 7, 7, True),
    ("previous value zero", [0] * 7 + [3], 0, 0, True),
    ("null in the history", [10, 12, 11, 13, None, 11, 12, 40], None, None, False),
]


@pytest.mark.parametrize("name,values,down,up,alert", CASES, ids=[c[0] for c in CASES])
def test_latest_verdict(spark, name, values, down, up, alert):
    judged = anomaly.latest(anomaly.replay(series(spark, values), params(spark))).collect()
    assert len(judged) == 1
    row = judged[0]
    assert row["ts"] == T0 + dt.timedelta(minutes=15 * (len(values) - 1))
    for got, want in ((row["down"], down), (row["up"], up)):
        assert (got is None) if want is None else got == pytest.approx(want)
    assert row["is_alert"] is alert


def test_zero_previous_value_gives_no_deviation(spark):
    judged = anomaly.latest(anomaly.replay(series(spark, [0] * 7 + [3]), params(spark))).collect()[0]
    assert judged["deviation_pct"] is None
    assert judged["deviation_label"] == "n/a"


def test_replay_does_not_look_ahead(spark):
    values = [10] * 6 + [20] * 4
    r = anomaly.replay(series(spark, values), params(spark)).orderBy("ts").collect()
    flagged = [i + 1 for i, row in enumerate(r) if row["is_alert"]]
    assert flagged == [7, 8]
    assert (r[6]["down"], r[6]["up"]) == (10, 10)
    assert (r[7]["down"], r[7]["up"]) == (10, 10)
    centred = anomaly.bands(series(spark, values), params(spark), look_ahead=True).orderBy("ts").collect()
    assert (centred[6]["down"], centred[6]["up"]) == (pytest.approx(-2.5), pytest.approx(25))
    assert (centred[7]["down"], centred[7]["up"]) == (pytest.approx(-10), pytest.approx(34))


def test_replay_equals_latest_on_the_cut_series(spark):
    values = [10, 12, 11, 13, 12, 11, 12, 40, 11, 12, 0, 13, 12, 12, 9, 30]
    full = {
        r["ts"]: (r["up"], r["down"], r["is_alert"])
        for r in anomaly.replay(series(spark, values), params(spark)).collect()
    }
    for cut in (6, 8, 11, 16):
        last = anomaly.latest(anomaly.replay(series(spark, values[:cut]), params(spark))).collect()[0]
        assert full[last["ts"]] == (last["up"], last["down"], last["is_alert"])


def test_series_are_judged_per_key(spark):
    a = series(spark, [10, 12, 11, 13, 12, 11, 12, 40]).withColumn("os", F.lit("iOS"))
    b = series(spark, [10, 12, 11, 13, 12, 11, 12, 12]).withColumn("os", F.lit("Android"))
    judged = anomaly.latest(anomaly.replay(a.unionByName(b), params(spark), keys=["os"]), keys=["os"])
    got = {r["os"]: r["is_alert"] for r in judged.collect()}
    assert got == {"iOS": True, "Android": False}


def test_check_anomaly_on_any_column(spark):
    rows = [("a", T0 + dt.timedelta(days=i), v, i) for i, v in enumerate([10, 12, 11, 13, 12, 11, 12, 40])]
    rows += [("b", T0 + dt.timedelta(days=i), v, i) for i, v in enumerate([7] * 7 + [7])]
    df = spark.createDataFrame(rows, "shop string, day timestamp_ntz, orders bigint, extra int")
    out = df.transform(lambda d: anomaly.check_anomaly(d, "orders", order="day", keys=["shop"]))
    assert {"shop", "day", "orders", "extra", "up", "down", "is_alert"} <= set(out.columns)
    flagged = {(r["shop"], r["extra"]) for r in out.where("is_alert").collect()}
    assert flagged == {("a", 7)}
