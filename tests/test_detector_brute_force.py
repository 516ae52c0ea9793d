"""The detector against a direct computation of its rules on random series."""

import datetime as dt
import random

import numpy as np
import pytest

from feedpulse.operators import anomaly

T0 = dt.datetime(2024, 1, 1)


def brute_force(values, a, n):
    """Causal verdict of every row: quartiles of the n rows before it, fences smoothed over t - n//2 .. t."""
    raw = []
    for t in range(len(values)):
        hist = values[t - n : t] if t >= n else None
        if hist is None or any(v is None for v in hist):
            raw.append((None, None))
            continue
        q25, q75 = np.percentile(hist, [25, 75])
        raw.append((q75 + a * (q75 - q25), q25 - a * (q75 - q25)))
    out = []
    for t, v in enumerate(values):
        window = raw[max(0, t - n // 2) : t + 1]
        ups = [u for u, _ in window if u is not None]
        downs = [d for _, d in window if d is not None]
        up = sum(ups) / len(ups) if ups else None
        down = sum(downs) / len(downs) if downs else None
        alert = v is not None and up is not None and down is not None and (v > up or v < down)
        out.append((up, down, alert))
    return out


@pytest.mark.parametrize("a,n", [(5.0, 5), (1.5, 3), (0.0, 4)])
def test_replay_matches_brute_force(spark, a, n):
    rng = random.Random(7 + n)
    series = {}
    for sid in range(40):
        length = rng.randint(1, 30)
        style = rng.choice(["noisy", "flat", "steps", "sparse"])
        values = []
        for _ in range(length):
            if style == "flat":
                v = 7.0 if rng.random() > 0.1 else rng.choice([8.0, 0.0])
            elif style == "steps":
                v = float(rng.choice([10, 10, 10, 20]))
            else:
                v = float(rng.randint(0, 20))
            if style == "sparse" and rng.random() < 0.2:
                v = None
            values.append(v)
        series[f"s{sid}"] = values
    rows = [
        (sid, T0 + dt.timedelta(minutes=15 * i), v) for sid, values in series.items() for i, v in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")
    params = anomaly.detector_params(spark, list(series), a, n)
    got = {(r["metric"], r["ts"]): (r["up"], r["down"], r["is_alert"]) for r in anomaly.replay(df, params).collect()}
    assert len(got) == len(rows)
    for sid, values in series.items():
        for i, (up, down, alert) in enumerate(brute_force(values, a, n)):
            g_up, g_down, g_alert = got[(sid, T0 + dt.timedelta(minutes=15 * i))]
            assert (g_up is None) == (up is None) and (g_down is None) == (down is None)
            if up is not None:
                assert g_up == pytest.approx(up, abs=1e-9) and g_down == pytest.approx(down, abs=1e-9)
            near = values[i] is not None and up is not None and min(abs(values[i] - up), abs(values[i] - down)) < 1e-9
            if not near:
                assert g_alert == alert
