"""The feed and messenger tables read as one stream.

A table is either a folder of Parquet files (how landing tables grow) or a
single Parquet file; a file stream source needs a folder, so a single file is
read from its folder through a file-name filter. Both streams are projected to
one shape and tagged with ``kind`` ('feed' or 'message') before the union, so
downstream operators see a single stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.tables import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA, table_path

EVENT_COLUMNS = ["kind", "user_id", "action", "receiver_id", "time", "ingested_at", "os"]


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet table at ``path`` under the declared ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_events(
    spark: SparkSession,
    tables_dir: str,
    max_files_per_trigger: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> DataFrame:
    """Feed actions and messages as one stream: ``kind, user_id, action, receiver_id, time, ingested_at, os``.

    ``prepare`` is applied to each source by itself, as a watermark of its own must be.
    """
    feed = stream_table(spark, table_path(tables_dir, "feed_actions"), FEED_ACTIONS_SCHEMA, max_files_per_trigger)
    messages = stream_table(
        spark, table_path(tables_dir, "message_actions"), MESSAGE_ACTIONS_SCHEMA, max_files_per_trigger
    )
    f = feed.select(
        F.lit("feed").alias("kind"),
        "user_id",
        "action",
        F.lit(None).cast("long").alias("receiver_id"),
        "time",
        "ingested_at",
        "os",
    )
    m = messages.select(
        F.lit("message").alias("kind"),
        "user_id",
        F.lit(None).cast("string").alias("action"),
        F.col("reciever_id").alias("receiver_id"),
        "time",
        "ingested_at",
        "os",
    )
    return prepare(f).unionByName(prepare(m))


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed rows and message rows of a tagged event frame, in the shapes the batch operators take."""
    feed = events.where(F.col("kind") == "feed").select("user_id", "action", "time", "ingested_at", "os")
    messages = events.where(F.col("kind") == "message").select("user_id", "receiver_id", "time", "ingested_at", "os")
    return feed, messages
