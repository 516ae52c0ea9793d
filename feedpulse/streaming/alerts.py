"""Streaming alert job: each bucket judged on what had arrived ``close_delay`` after it closed.

A bucket ``[s, s + 15 min)`` is judged at poll ``p = s + 15 min + close_delay``
on the rows with ``ingested_at <= p``, with exactly the alert run's rules, if it
holds such a feed row. Polls take place up to the newest feed arrival.

The two sources need not land together: messages may reach the stream minutes
or days after the feed rows that arrived at the same time. A batch can change
only the verdicts of polls at or after the earliest arrival among its rows, so
it judges those polls again, next to the new ones, and the newest verdict of a
bucket counts. A pause of the messenger thus delays no alert, and messages that
land late correct the verdicts made without them; rows that arrived after a
poll never do.

Per micro-batch the job keeps arrival increments (see
:mod:`feedpulse.operators.polls`), each user's first arrival in a bucket, the
arrival range of each source and the verdicts. Buckets that no further arrival
can change are forgotten. The verdicts are published as ``verdict_table``, one
row per judged metric and bucket, by replacing the dates a batch touched;
:func:`published_alerts` reads the alerts from it.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import ntz
from feedpulse.operators import anomaly, polls
from feedpulse.plans.replays import CLOSING_VERDICTS_BY_OS_SQL, CLOSING_VERDICTS_SQL
from feedpulse.operators.timeframe import midnight
from feedpulse.plans.storage import job_folder, read_if_written
from feedpulse.sources import load_monitored_metrics
from feedpulse.streaming.sources import split_events, stream_events
from feedpulse.streaming.state import BatchTable

CLOSE_DELAY_MINUTES = 5
SOURCES = ("feed", "message")
VERDICT_TABLE = "verdict_table"
STREAM_ALERT_COLUMNS = ["metric", "ts", "label", "value", "deviation_label"]

# Equivalent DuckDB SQL: the alerts of every bucket judged at its closing poll, default delay.
ALERT_STREAM_JOB_SQL = (
    CLOSING_VERDICTS_SQL
    + "SELECT metric, ts, label, round_even(value * 1000, 0) / 1000 AS value, deviation_label FROM closing "
    "WHERE is_alert\n"
)

ALERT_STREAM_JOB_BY_OS_SQL = (
    CLOSING_VERDICTS_BY_OS_SQL
    + "SELECT os, metric, ts, label, round_even(value * 1000, 0) / 1000 AS value, deviation_label FROM closing "
    "WHERE is_alert\n"
)


def _config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.enabled_metrics(load_monitored_metrics(spark, tables_dir))


def _seen(marks: DataFrame | None) -> dict[str, dt.datetime]:
    """Newest arrival of each source that has delivered rows."""
    if marks is None:
        return {}
    return {r["kind"]: r["last"] for r in marks.groupBy("kind").agg(F.max("last_arrival").alias("last")).collect()}


def _settled_before(seen: dict[str, dt.datetime]) -> dt.datetime | None:
    """Midnight from which polls may still change: that of the slower source's newest arrival.

    None while a source has delivered nothing yet, since its rows may come from any time.
    """
    return midnight(min(seen.values()).date()) if len(seen) == len(SOURCES) else None


def _still_needed(rows: DataFrame, settled: dt.datetime | None) -> DataFrame:
    # The series of a poll starts at midnight of the day before it.
    return rows if settled is None else rows.where(F.col("ts") >= ntz(settled - dt.timedelta(days=1)))


def _first_arrivals(users: DataFrame, earlier: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    """``users`` that no earlier batch had in their bucket, or only with a later arrival poll (``was``)."""
    if earlier is None:
        return users.withColumn("was", F.lit(None).cast("timestamp_ntz"))
    oldest = users.agg(F.min("ts")).first()[0]
    if oldest is not None:
        # Files are sorted by bucket, so row-group statistics skip the older part.
        earlier = earlier.where(F.col("ts") >= ntz(oldest))
    same = ["kind", "ts", "user_id", *keys]
    known = earlier.groupBy(*same).agg(F.min("v").alias("was"))
    known = known.select(*[F.col(c).alias(f"_e_{c}") for c in same], "was")
    # Segment values such as a NULL OS must match themselves.
    matches = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in same])
    joined = users.join(known, matches, "left").select(*users.columns, "was")
    return joined.where(F.col("was").isNull() | (F.col("v") < F.col("was")))


def _user_steps(first: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per ``(bucket, poll)``: by how much the distinct users grow there.

    A user now known to have come earlier moves: one more at the new poll, one less at the old.
    """
    moves = F.array(
        F.struct(F.col("v").alias("v"), F.lit(1).alias("step")), F.struct(F.col("was").alias("v"), F.lit(-1).alias("step"))
    )
    steps = first.select("kind", *keys, "ts", F.explode(moves).alias("m")).where(F.col("m.v").isNotNull())
    return steps.groupBy(*keys, "ts", F.col("m.v").alias("v")).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("m.step"))), F.lit(0)).cast("long").alias(name)
            for kind, name in (("feed", "dau"), ("message", "messenger_users"))
        ]
    )


def _added_up(keys: tuple[str, ...], columns: list[str]):
    return lambda rows: rows.groupBy(*keys, "ts", "v").agg(*[F.sum(c).alias(c) for c in columns])


def _newest(verdicts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The verdict of the newest batch on each metric and bucket."""
    same = [*keys, "metric", "ts"]
    rest = [c for c in verdicts.columns if c not in same]
    return verdicts.groupBy(*same).agg(F.max_by(F.struct(*rest), "batch").alias("v")).select(*same, "v.*")


def _batch_step(root: str, config: DataFrame, close_delay_minutes: int, keys: tuple[str, ...] = ()):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks, counts, users, steps, verdicts = (
            BatchTable(spark, root, name) for name in ("arrivals", "counts", "users", "user_steps", "verdicts")
        )
        marks.merge_if_due(batch_id, lambda m: m.groupBy("kind").agg(
            F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")))
        seen_before = _seen(marks.before(batch_id))
        settled = _settled_before(seen_before)
        same_user = ["kind", *keys, "ts", "user_id"]
        for table, merge in (
            (counts, _added_up(keys, polls.COUNT_COLUMNS)),
            (steps, _added_up(keys, ["dau", "messenger_users"])),
            (users, lambda u: u.groupBy(*same_user).agg(F.min("v").alias("v")).sortWithinPartitions("ts")),
            (verdicts, lambda v: _newest(v, keys)),
        ):
            table.merge_if_due(batch_id, lambda rows, merge=merge: merge(_still_needed(rows, settled)))

        batch.persist()
        feed, messages = split_events(batch)
        arrived = batch.groupBy("kind").agg(
            F.min("ingested_at").alias("first_arrival"), F.max("ingested_at").alias("last_arrival")
        )
        marks.write(arrived.repartition(1), batch_id)
        counts.write(polls.arrival_counts(feed, messages, close_delay_minutes, keys=keys).repartition(1), batch_id)
        found = polls.arrival_users(feed, messages, close_delay_minutes, keys=keys).persist()
        first = _first_arrivals(found, users.before(batch_id), keys)
        users.write(first.sortWithinPartitions("ts"), batch_id)
        found.unpersist()
        batch.unpersist()
        new_users = users.slice(batch_id)
        steps.write(_user_steps(new_users, keys).repartition(1), batch_id)

        seen = _seen(marks.upto(batch_id))
        earliest = marks.slice(batch_id).agg(F.min("first_arrival")).first()[0]
        last_poll = seen.get("feed")
        if earliest is not None and "feed" in seen_before:
            earliest = min(earliest, seen_before["feed"])
        if settled is not None and earliest is not None:
            earliest = max(earliest, settled)
        judged = _judge(counts.upto(batch_id), steps.upto(batch_id), config, earliest, last_poll, close_delay_minutes, keys)
        verdicts.write(judged.withColumn("batch", F.lit(batch_id)).repartition(1), batch_id)
        _publish(verdicts, batch_id, os.path.join(root, VERDICT_TABLE), keys)

    return process


def _judge(
    counts: DataFrame,
    steps: DataFrame,
    config: DataFrame,
    first_poll: dt.datetime | None,
    last_poll: dt.datetime | None,
    close_delay_minutes: int,
    keys: tuple[str, ...],
) -> DataFrame:
    """Verdicts of the closing polls in ``[first_poll, last_poll]``; none before the first feed row."""
    if first_poll is not None:
        # Polls from here on look back at most to midnight of the day before.
        since = F.col("ts") >= ntz(midnight(first_poll.date()) - dt.timedelta(days=1))
        counts, steps = counts.where(since), steps.where(since)
    due = polls.closing_polls(counts, close_delay_minutes)
    reached = F.lit(last_poll is not None and first_poll is not None)
    if last_poll is not None and first_poll is not None:
        reached = F.col("poll_ts").between(ntz(first_poll), ntz(last_poll))
    state = polls.state_from_increments(counts, steps, due.where(reached), close_delay_minutes, keys)
    judged = polls.judged_on_close(polls.judge_polls(state, config, keys=keys), close_delay_minutes)
    return anomaly.described_verdicts(judged, config, keys)


def _publish(verdicts: BatchTable, batch_id: int, path: str, keys: tuple[str, ...]) -> None:
    """Replace the dates on which this batch gave verdicts, whole."""
    dates = verdicts.slice(batch_id).select(F.to_date("ts").alias("date")).distinct()
    rows = _newest(verdicts.upto(batch_id), keys).withColumn("date", F.to_date("ts")).join(dates, "date", "left_semi")
    (
        rows.drop("batch")
        .repartition("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def start_alert_stream(
    spark: SparkSession,
    tables_dir: str,
    close_delay_minutes: int = CLOSE_DELAY_MINUTES,
    output_dir: str | None = None,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    keys: tuple[str, ...] = (),
):
    """Start the alert job as a long-running stream; returns the ``StreamingQuery``.

    Buckets are judged as soon as a feed row has arrived at or after their closing
    poll, and again if messages land later. ``keys`` (such as ``("os",)``) judge every segment's series.
    """
    root, config = _prepare(spark, tables_dir, close_delay_minutes, output_dir, keys)
    return _writer(spark, tables_dir, root, config, close_delay_minutes, max_files_per_trigger, keys).trigger(
        processingTime=processing_time
    ).start()


def _prepare(spark: SparkSession, tables_dir: str, close_delay_minutes: int, output_dir: str | None, keys):
    if not 0 <= close_delay_minutes < 15:
        raise ValueError("close_delay_minutes must lie in [0, 15)")
    job = "alert_stream" + "".join(f"_by_{k}" for k in keys)
    root = output_dir or job_folder(spark, job, tables_dir)
    return root, _config(spark, tables_dir).cache()


def _writer(spark, tables_dir, root, config, close_delay_minutes, max_files_per_trigger, keys=()):
    return (
        stream_events(spark, tables_dir, max_files_per_trigger)
        .writeStream.foreachBatch(_batch_step(root, config, close_delay_minutes, keys))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )


def run_alert_stream(
    spark: SparkSession,
    tables_dir: str,
    close_delay_minutes: int = CLOSE_DELAY_MINUTES,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    keys: tuple[str, ...] = (),
) -> str:
    """Process every event landed so far and stop; a rerun resumes where this one ended."""
    root, config = _prepare(spark, tables_dir, close_delay_minutes, output_dir, keys)
    query = _writer(spark, tables_dir, root, config, close_delay_minutes, max_files_per_trigger, keys)
    query.trigger(availableNow=True).start().awaitTermination()
    config.unpersist()
    return root


def published_alerts(spark: SparkSession, root: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """The alerts of the stream that keeps its tables in ``root``, each ``(keys..., metric, ts)`` once."""
    verdicts = read_if_written(spark, os.path.join(root, VERDICT_TABLE))
    if verdicts is None:
        segments = "".join(f"{k} string, " for k in keys)
        return spark.createDataFrame(
            [], segments + "metric string, ts timestamp_ntz, label string, value double, deviation_label string"
        )
    return verdicts.where("is_alert").select(*keys, *STREAM_ALERT_COLUMNS)


def alert_stream_job(
    spark: SparkSession,
    tables_dir: str,
    close_delay_minutes: int = CLOSE_DELAY_MINUTES,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the streaming alert job over the landed events and return the alert table."""
    root = run_alert_stream(spark, tables_dir, close_delay_minutes, output_dir, max_files_per_trigger)
    return published_alerts(spark, root)


def alert_stream_job_by_os(
    spark: SparkSession,
    tables_dir: str,
    close_delay_minutes: int = CLOSE_DELAY_MINUTES,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The streaming alert job per device OS (NULL is its own platform); returns its alert table."""
    root = run_alert_stream(
        spark, tables_dir, close_delay_minutes, output_dir, max_files_per_trigger, keys=("os",)
    )
    return published_alerts(spark, root, ("os",))
