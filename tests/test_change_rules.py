"""Day-over-day status rules on hand-picked pairs of values."""

import pytest

from feedpulse.operators import change

CASES = [
    ("count", 100, 89, "up", 11.0, "up", 12.36),
    ("count", 1000, 891, "unchanged", None, "up", 12.23),
    ("count", 110, 100, "unchanged", None, "unchanged", 10.0),
    ("count", 50, 100, "unchanged", None, "down", -50.0),
    ("count", 0, 10, "undefined", None, "down", -100.0),
    ("count", 10, 0, "up", 100.0, "undefined", None),
    ("count", 10, None, "undefined", None, "undefined", None),
    ("ctr", 0.25, 0.125, "up", 50.0, "up", 100.0),
    ("ctr", 0.25, 0.224, "unchanged", None, "up", 11.61),
    ("ctr", 0.25, 0.276, "down", 10.4, "unchanged", -9.42),
    ("ctr", 0.005, 0.01, "undefined", None, "down", -50.0),
]


@pytest.mark.parametrize("kind,cur,prev,c_status,c_pct,s_status,s_pct", CASES)
def test_rules(spark, kind, cur, prev, c_status, c_pct, s_status, s_pct):
    value_type = "bigint" if kind == "count" else "double"
    df = spark.createDataFrame([(cur, prev)], f"value {value_type}, prev {value_type}")
    fn = change.count_change if kind == "count" else change.ctr_change
    out = []
    for rule in ("compat", "symmetric"):
        status, pct = fn(df["value"], df["prev"], rule)
        out.append(tuple(df.select(status, pct).first()))
    assert out[0] == (c_status, c_pct)
    assert out[1] == (s_status, s_pct)


def test_unknown_rule_is_rejected(spark):
    df = spark.createDataFrame([(1, 1)], "value bigint, prev bigint")
    with pytest.raises(ValueError):
        change.count_change(df["value"], df["prev"], "lenient")
