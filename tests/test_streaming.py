"""Streaming jobs against their batch forms, over a landing folder that fills in arrival order."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedpulse.operators import anomaly
from feedpulse.plans import replays
from feedpulse.sources.tables import FEED_ACTIONS_SCHEMA
from feedpulse.streaming import alerts, metrics, state
from tests.conftest import duck, rows_of, sql_rows

CHUNKS = 5


def _land(source_dir, chunks, only=None):
    """Copy the event tables into a landing folder as files cut by arrival time, oldest first.

    ``only`` limits the copy to the first chunks, to stop a stream midway.
    """
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(source_dir, "monitored_metrics.parquet"), landing)
    tables = {n: pq.read_table(os.path.join(source_dir, f"{n}.parquet")) for n in ("feed_actions", "message_actions")}
    lo = min(pc.min(t["ingested_at"]).as_py() for t in tables.values())
    hi = max(pc.max(t["ingested_at"]).as_py() for t in tables.values()) + dt.timedelta(seconds=1)
    cuts = [lo + (hi - lo) * i / chunks for i in range(chunks + 1)]
    for name, table in tables.items():
        folder = os.path.join(landing, f"{name}.parquet")
        os.makedirs(folder)
        for i in range(chunks if only is None else only):
            arrived = table["ingested_at"]
            mask = pc.and_(
                pc.greater_equal(arrived, pa.scalar(cuts[i], pa.timestamp("us"))),
                pc.less(arrived, pa.scalar(cuts[i + 1], pa.timestamp("us"))),
            )
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(table.filter(mask), path)
            # The file source takes files in modification order.
            os.utime(path, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    return landing


def _add_chunks(landing, source_dir, chunks, first):
    full = _land(source_dir, chunks)
    for name in ("feed_actions", "message_actions"):
        for i in range(first, chunks):
            src = os.path.join(full, f"{name}.parquet", f"part-{i:03d}.parquet")
            dst = os.path.join(landing, f"{name}.parquet", f"part-{i:03d}.parquet")
            shutil.copy(src, dst)
            os.utime(dst, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))


def _land_between(source_dir, until, landing=None, after=(None, None)):
    """Land each table's rows that arrived before its instant in ``until`` and not before that in ``after``."""
    first = landing is None
    landing = landing or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if first:
        shutil.copy(os.path.join(source_dir, "monitored_metrics.parquet"), landing)
    for (name, end), start in zip(until.items(), after):
        table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
        start, end = start or dt.datetime(1970, 1, 1), end or dt.datetime(2100, 1, 1)
        arrived = table["ingested_at"]
        kept = pc.and_(
            pc.greater_equal(arrived, pa.scalar(start, pa.timestamp("us"))),
            pc.less(arrived, pa.scalar(end, pa.timestamp("us"))),
        )
        os.makedirs(os.path.join(landing, f"{name}.parquet"), exist_ok=True)
        pq.write_table(table.filter(kept), os.path.join(landing, f"{name}.parquet", f"part-{int(not first)}.parquet"))
    return landing


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _batch_alerts(spark, source):
    judged = replays.closing_verdicts(spark, source)
    config = anomaly.enabled_metrics(spark.read.parquet(os.path.join(source, "monitored_metrics.parquet")))
    return rows_of(anomaly.alert_rows(judged, config).select(*alerts.STREAM_ALERT_COLUMNS))


def test_alert_stream_equals_batch_and_survives_a_restart(spark, source, out_dir):
    want = _batch_alerts(spark, source)
    assert want, "an empty result proves nothing"
    landing = _land(source, CHUNKS, only=2)
    first = alerts.alert_stream_job(spark, landing, output_dir=out_dir, max_files_per_trigger=1)
    partial = rows_of(first)
    _add_chunks(landing, source, CHUNKS, 2)
    got = rows_of(alerts.alert_stream_job(spark, landing, output_dir=out_dir, max_files_per_trigger=1))
    assert got == want
    assert set(partial) <= set(got)
    again = rows_of(alerts.alert_stream_job(spark, landing, output_dir=out_dir, max_files_per_trigger=1))
    assert again == got


@pytest.mark.parametrize("behind", [dt.timedelta(hours=1), dt.timedelta(hours=4), dt.timedelta(hours=80)], ids=str)
def test_messages_that_land_late_correct_the_alerts_made_without_them(spark, source, out_dir, behind):
    noon = dt.datetime(2024, 3, 25, 13)
    landing = _land_between(source, {"feed_actions": noon, "message_actions": noon - behind})
    alerts.run_alert_stream(spark, landing, output_dir=out_dir)
    _land_between(source, {"feed_actions": None, "message_actions": None}, landing, after=(noon, noon - behind))
    assert rows_of(alerts.alert_stream_job(spark, landing, output_dir=out_dir)) == _batch_alerts(spark, source)


def test_a_silent_messenger_holds_up_no_alert(spark, source, out_dir):
    landing = _land_between(source, {"feed_actions": None, "message_actions": dt.datetime(2024, 3, 11)})
    got = rows_of(alerts.alert_stream_job(spark, landing, output_dir=out_dir))
    assert got == _batch_alerts(spark, landing)
    assert max(r[1] for r in got) > dt.datetime(2024, 3, 25)


@pytest.mark.parametrize("job", [alerts.alert_stream_job, metrics.intraday_metrics_stream])
def test_many_batches_keep_a_fixed_number_of_folders(spark, source, out_dir, monkeypatch, job):
    monkeypatch.setattr(state, "MERGE_EVERY", 2)
    landing = _land(source, 6)
    got = rows_of(job(spark, landing, output_dir=out_dir, max_files_per_trigger=1))
    want = _batch_alerts(spark, source) if job is alerts.alert_stream_job else sql_rows(
        duck(source), metrics.INTRADAY_METRICS_STREAM_SQL)
    assert got == want
    kept = [n for n in os.listdir(out_dir) if n not in ("checkpoint", "verdict_table", "intraday_metrics_table")]
    assert kept and all(len(os.listdir(os.path.join(out_dir, n))) <= 4 + 2 for n in kept)


def test_merged_state_survives_a_batch_that_runs_again(spark, out_dir, monkeypatch):
    monkeypatch.setattr(state, "MERGE_EVERY", 2)
    table = state.BatchTable(spark, out_dir, "sums")

    def run(batch):
        table.merge_if_due(batch, lambda rows: rows.groupBy().sum("n").toDF("n"))
        table.write(spark.createDataFrame([(10**batch,)], "n long"), batch)
        return table.upto(batch).groupBy().sum("n").first()[0]

    for batch in range(9):
        assert run(batch) == int("1" * (batch + 1))
        assert run(batch) == int("1" * (batch + 1))


def test_metrics_stream_is_complete_after_a_restart(spark, source, out_dir, data_dir):
    landing = _land(source, CHUNKS, only=3)
    metrics.intraday_metrics_stream(spark, landing, output_dir=out_dir, max_files_per_trigger=1).collect()
    _add_chunks(landing, source, CHUNKS, 3)
    got = rows_of(metrics.intraday_metrics_stream(spark, landing, output_dir=out_dir, max_files_per_trigger=1))
    assert got == sql_rows(duck(source), metrics.INTRADAY_METRICS_STREAM_SQL)


def test_watermarked_stream_emits_each_bucket_once(spark, source, out_dir):
    landing = _land(source, CHUNKS)
    got = metrics.intraday_metrics_watermarked(spark, landing, output_dir=out_dir, max_files_per_trigger=1)
    rows = got.collect()
    assert rows
    assert len({r["ts"] for r in rows}) == len(rows)
    # A bucket emitted once can only have missed rows, never gained any: its counts stay within
    # those of all rows whose clock isn't ahead of their arrival.
    bound_sql = metrics.INTRADAY_METRICS_STREAM_SQL.replace("INTERVAL 1 DAY", "INTERVAL 36500 DAY")
    full = {r[0]: r for r in duck(source).execute(bound_sql).fetchall()}
    for r in rows:
        assert r["ts"] in full
        bound = full[r["ts"]]
        got = (r["dau"], r["likes"], r["views"], r["sent"])
        assert all(x <= y for x, y in zip(got, (bound[3], bound[4], bound[5], bound[7])))


def _busy_bucket(spark, folder, users):
    """Tables made up for the test: everyone likes and writes twice in one bucket; a day later one user shows up."""
    noon, n = dt.datetime(2024, 3, 5, 12), 2 * users
    rows = [(i % users, 1, "like", noon, noon, "iOS", "ads") for i in range(n)] + [(None, 1, "view", noon, noon, None, None)]
    rows.append((1, 1, "view", *[noon + dt.timedelta(days=1)] * 2, "iOS", "ads"))
    feed = spark.createDataFrame(rows, FEED_ACTIONS_SCHEMA)
    feed.write.parquet(os.path.join(folder, "feed_actions.parquet"))
    messages = feed.selectExpr("user_id", "post_id AS reciever_id", "time", "ingested_at", "os", "source")
    messages.write.parquet(os.path.join(folder, "message_actions.parquet"))


@pytest.mark.parametrize("job", [metrics.intraday_metrics_watermarked, metrics.intraday_metrics_stream])
def test_state_does_not_hold_a_row_for_each_user(spark, out_dir, job):
    users = 3000
    _busy_bucket(spark, out_dir, users)
    first = job(spark, out_dir, output_dir=os.path.join(out_dir, "job")).orderBy("ts").first()
    assert (first["dau"], first["likes"], first["views"], first["sent"], first["messenger_users"]) == (
        users, 2 * users, 1, 2 * users + 1, users)
    checkpoint = os.path.join(out_dir, "job", "checkpoint")
    state_rows = spark.read.format("statestore").option("batchId", 0)
    operators = [i for i in os.listdir(os.path.join(checkpoint, "state")) if i.isdigit()]
    assert 0 < sum(state_rows.option("operatorId", i).load(checkpoint).count() for i in operators) < users / 5


def test_long_running_alert_stream_publishes_the_batch_alerts(spark, source, out_dir):
    landing = _land(source, CHUNKS)
    query = alerts.start_alert_stream(spark, landing, output_dir=out_dir, processing_time="1 second", max_files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(alerts.published_alerts(spark, out_dir)) == _batch_alerts(spark, source)


def test_alert_stream_per_os_across_batches_equals_its_sql(spark, source, out_dir):
    landing = _land(source, CHUNKS, only=2)
    alerts.alert_stream_job_by_os(spark, landing, output_dir=out_dir, max_files_per_trigger=1).collect()
    _add_chunks(landing, source, CHUNKS, 2)
    got = rows_of(alerts.alert_stream_job_by_os(spark, landing, output_dir=out_dir, max_files_per_trigger=1))
    want = sql_rows(duck(source), alerts.ALERT_STREAM_JOB_BY_OS_SQL)
    assert want and got == want
