"""What the 15-minute alert run sees at each poll instant, computed for many polls at once.

The alert run at instant ``p`` reads only rows that have arrived by then
(``ingested_at <= p``), builds the bucket series from yesterday's midnight up
to the bucket still filling, and judges the last row. Re-running that for
every poll of a month would rescan the events thousands of times. Instead:

1. Each row gets its *arrival poll* ``v``: the first poll of the grid
   ``offset + k * 15 min`` at or after ``ingested_at``. Rows are reduced to
   increments per ``(bucket, v)`` (row, like, view and message counts) and,
   for the distinct-user metrics, to the first arrival poll of every
   ``(bucket, user)``. Both are hash aggregations with map-side combining, so
   a hot user or a hot bucket is collapsed before the shuffle.
2. Every bucket holding feed rows is paired with the requested polls whose
   alert range contains it (at most 192). The increments are added up to each
   pair with a running sum partitioned by bucket; a bucket's value at ``p`` is
   everything that had arrived by ``p``.
3. Per poll only the last ``n + n // 2 + 1`` non-empty buckets can influence
   the verdict on the last one, so the series are cut to that length before
   the detector runs on ``(poll, metric)`` partitions.

The work after step 1 is bounded by the number of buckets times 192, whatever
the event volume. Segment ``keys`` (such as the device OS) give every segment
its own series and verdicts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import bucket_start, ceil_to_grid, is_exact_action, ntz, ratio, round_even
from feedpulse.operators import anomaly
from feedpulse.operators.timeframe import BUCKET

# Bucket metrics the poll state carries; the detector judges those enabled in the configuration.
POLL_METRICS = ["dau", "likes", "views", "ctr", "sent", "messenger_users"]
COUNT_COLUMNS = ["feed_rows", "likes", "views", "sent"]


def _minutes(m: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(m))


def _days(d: int) -> Column:
    return F.make_dt_interval(F.lit(d))


def poll_grid(spark, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Every 15 minutes from ``first`` to ``last`` inclusive, as ``poll_ts``."""
    steps = int((last - first) / BUCKET)
    return spark.range(0, max(steps + 1, 0)).select(
        (ntz(first) + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("id") * 15).cast("int"))).alias("poll_ts")
    )


def arrival_counts(
    feed: DataFrame,
    messages: DataFrame,
    offset_minutes: int = 0,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    seen_by: dt.datetime | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per ``(keys..., ts, v)``: feed rows, likes, views and messages with a receiver first visible at poll ``v``.

    ``start``/``end`` bound the event time and ``seen_by`` the arrival time;
    both reach the Parquet scan. ``keys`` are segment columns of both tables.
    """
    feed = _bounded(feed, start, end, seen_by)
    messages = _bounded(messages, start, end, seen_by)
    zero = F.lit(0).cast("long")
    f = feed.groupBy(*keys, _ts(), _arrival(offset_minutes)).agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_if(is_exact_action(F.col("action"), "like")).alias("likes"),
        F.count_if(is_exact_action(F.col("action"), "view")).alias("views"),
        zero.alias("sent"),
    )
    m = messages.groupBy(*keys, _ts(), _arrival(offset_minutes)).agg(
        zero.alias("feed_rows"), zero.alias("likes"), zero.alias("views"), F.count("receiver_id").alias("sent")
    )
    return _ever_visible(f.unionByName(m))


def _ever_visible(df: DataFrame) -> DataFrame:
    # A bucket is in the alert range of polls before midnight two days after its date only; rows
    # arriving later are never seen by any poll of it (1970 clocks, stragglers days late).
    return df.where(F.col("v") < F.to_date("ts").cast("timestamp_ntz") + _days(2))


def arrival_users(
    feed: DataFrame,
    messages: DataFrame,
    offset_minutes: int = 0,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    seen_by: dt.datetime | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per ``(kind, keys..., ts, user_id)``: the first poll ``v`` at which the user is visible in the bucket."""
    parts = []
    for kind, rows in (("feed", feed), ("message", messages)):
        rows = _bounded(rows, start, end, seen_by).where(F.col("user_id").isNotNull())
        parts.append(
            rows.groupBy(F.lit(kind).alias("kind"), *keys, _ts(), "user_id").agg(
                F.min(ceil_to_grid(F.col("ingested_at"), 15, offset_minutes)).alias("v")
            )
        )
    return _ever_visible(parts[0].unionByName(parts[1]))


def _bounded(df: DataFrame, start, end, seen_by) -> DataFrame:
    cond = F.col("time").isNotNull()
    if start is not None:
        cond = cond & (F.col("time") >= ntz(start))
    if end is not None:
        cond = cond & (F.col("time") < ntz(end))
    if seen_by is not None:
        cond = cond & (F.col("ingested_at") <= ntz(seen_by))
    return df.where(cond)


def _ts() -> Column:
    return bucket_start(F.col("time")).alias("ts")


def _arrival(offset_minutes: int) -> Column:
    return ceil_to_grid(F.col("ingested_at"), 15, offset_minutes).alias("v")


def state_at_polls(
    counts: DataFrame, users: DataFrame, polls: DataFrame, offset_minutes: int = 0, keys: Sequence[str] = ()
) -> DataFrame:
    """Bucket metrics as visible at each poll, for the buckets of that poll's alert range.

    ``counts`` and ``users`` are increments from :func:`arrival_counts` and
    :func:`arrival_users` (several batches of them may be unioned; users are
    reduced to their earliest arrival here). ``polls`` holds ``poll_ts`` on the
    grid of ``offset_minutes``. Returns ``keys..., poll_ts, ts, feed_rows, dau,
    likes, views, ctr, sent, messenger_users`` for buckets holding at least one
    visible feed row.
    """
    return state_from_increments(counts, new_user_counts(users, keys), polls, offset_minutes, keys)


def new_user_counts(users: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``(keys..., ts, v)``: users first visible in the bucket at poll ``v``, feed and messenger apart."""
    first_seen = users.groupBy("kind", *keys, "ts", "user_id").agg(F.min("v").alias("v"))
    return first_seen.groupBy(*keys, "ts", "v").agg(
        F.count_if(F.col("kind") == "feed").alias("dau"),
        F.count_if(F.col("kind") == "message").alias("messenger_users"),
    )


def state_from_increments(
    counts: DataFrame, new_users: DataFrame, polls: DataFrame, offset_minutes: int = 0, keys: Sequence[str] = ()
) -> DataFrame:
    """As :func:`state_at_polls`, from count increments and per-poll new-user counts."""
    zero = F.lit(0).cast("long")
    measures = [*COUNT_COLUMNS, "dau", "messenger_users"]
    increments = (
        counts.select(*keys, "ts", F.col("v").alias("at"), *COUNT_COLUMNS, zero.alias("dau"), zero.alias("messenger_users"))
        .unionByName(
            new_users.select(
                *keys, "ts", F.col("v").alias("at"), *[zero.alias(c) for c in COUNT_COLUMNS], "dau", "messenger_users"
            )
        )
        .withColumn("poll_ts", F.lit(None).cast("timestamp_ntz"))
    )
    # Bucket ts lies in the alert range of the polls from ts + 15 min up to midnight two days after its
    # date. Pairs are made only for buckets with feed rows, then matched to the requested polls.
    ts = F.col("ts")
    first = ts + _minutes(15 + offset_minutes)
    last = F.to_date(ts).cast("timestamp_ntz") + _days(2) - _minutes(15 - offset_minutes)
    buckets = counts.where(F.col("feed_rows") > 0).select(*keys, "ts").distinct()
    pairs = buckets.select(*keys, "ts", F.explode(F.sequence(first, last, _minutes(15))).alias("poll_ts")).join(
        polls.select("poll_ts").distinct(), "poll_ts"
    )
    grid = pairs.select(*keys, "ts", F.col("poll_ts").alias("at"), *[zero.alias(c) for c in measures], "poll_ts")
    # Running sums per bucket in arrival order; RANGE includes every increment arriving at the poll itself.
    running = (
        Window.partitionBy(*keys, "ts").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = increments.unionByName(grid).select(
        *keys, "ts", "poll_ts", *[F.sum(c).over(running).alias(c) for c in measures]
    )
    visible = summed.where(F.col("poll_ts").isNotNull() & (F.col("feed_rows") > 0))
    return visible.select(
        *keys,
        "poll_ts",
        "ts",
        "feed_rows",
        "dau",
        "likes",
        "views",
        ratio(F.col("likes"), F.col("views")).alias("ctr"),
        "sent",
        "messenger_users",
    )


def judge_polls(
    state: DataFrame, params: DataFrame, metrics: Sequence[str] = POLL_METRICS, keys: Sequence[str] = ()
) -> DataFrame:
    """Verdict on the last bucket of every poll's series (per ``keys``), per metric of ``params``.

    Returns ``keys..., poll_ts, metric, ts, value, prev, up, down, is_alert,
    deviation_pct, deviation_label``.
    """
    sizes = [int(r[0]) for r in params.select(F.max("n")).collect() if r[0] is not None]
    n = sizes[0] if sizes else 1
    keep = n + n // 2 + 1
    series_keys = [*keys, "poll_ts"]
    recent = Window.partitionBy(*series_keys).orderBy(F.col("ts").desc())
    tail = state.withColumn("_pos", F.row_number().over(recent)).where(F.col("_pos") <= keep).drop("_pos")
    series = anomaly.metric_series_long(tail, [*series_keys, "ts"], list(metrics))
    judged = anomaly.latest(anomaly.replay(series, params, keys=series_keys), keys=series_keys)
    return judged.select(
        *series_keys, "metric", "ts", "value", "prev", "up", "down", "is_alert", "deviation_pct", "deviation_label"
    )


def closing_polls(counts: DataFrame, close_delay_minutes: int, last_poll: Column | None = None) -> DataFrame:
    """The poll that judges each bucket once it has closed: ``ts + 15 min + close_delay``.

    Only buckets with a feed row visible by then are judged; ``last_poll``
    (a column expression) caps the polls that take place.
    """
    p = F.col("ts") + _minutes(15 + close_delay_minutes)
    due = counts.where((F.col("feed_rows") > 0) & (F.col("v") <= p)).select(p.alias("poll_ts")).distinct()
    if last_poll is not None:
        due = due.where(F.col("poll_ts") <= last_poll)
    return due


def judged_on_close(judged: DataFrame, close_delay_minutes: int) -> DataFrame:
    """Keep the verdicts whose last bucket is the one that closed just before the poll."""
    return judged.where(F.col("ts") == F.col("poll_ts") - _minutes(15 + close_delay_minutes))


def first_alerts(judged: DataFrame, config: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each alerting ``(keys..., metric, ts)`` once, at its earliest poll, with label and 3-decimal value."""
    hits = judged.where(F.col("is_alert"))
    first = hits.groupBy(*keys, "metric", "ts").agg(
        F.min_by(F.struct("poll_ts", "value", "deviation_label"), F.col("poll_ts")).alias("_first")
    )
    labels = anomaly.sized_side(config.select("metric", "label"))
    return first.join(labels, "metric").select(
        *keys,
        "metric",
        "ts",
        F.col("_first.poll_ts").alias("first_poll_ts"),
        "label",
        round_even(F.col("_first.value"), 3).alias("value"),
        F.col("_first.deviation_label").alias("deviation_label"),
    )
