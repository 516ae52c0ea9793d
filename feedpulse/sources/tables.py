"""Table loads under declared schemas.

Each event table is read from Parquet, its schema is checked against the
declaration before any output is produced (a missing column or a column of
another type fails the job), extra columns are dropped, and the typed rows are
handed on unchanged: no trimming, re-casing or NULL filling. Selecting only the
declared columns lets Catalyst prune every column a query does not use, and
filters on ``time`` reach the scan as ``PushedFilters``.

The messenger table spells its receiver column ``reciever_id``; loads rename it
to ``receiver_id`` so no operator repeats the misspelling.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows whose event time lies more than this after their arrival are from the future.
FUTURE_TOLERANCE_MINUTES = 5
# Rows whose event time lies more than this before their arrival are stale.
STALE_AFTER_DAYS = 30

FEED_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

MESSAGE_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("reciever_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

APP_USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("registered_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

MONITORED_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it under another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Fail unless every declared column exists with its declared type; keep only those."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_declared(spark: SparkSession, path: str, declared: T.StructType, table: str) -> DataFrame:
    """Read Parquet at ``path`` and validate it against ``declared`` (footer metadata only)."""
    return check_schema(spark.read.parquet(path), declared, table)


def _bad_time(time: Column, ingested_at: Column) -> Column:
    future = time > ingested_at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(FUTURE_TOLERANCE_MINUTES))
    stale = time < ingested_at - F.make_dt_interval(F.lit(STALE_AFTER_DAYS))
    return time.isNull() | F.coalesce(future | stale, F.lit(False))


def flag_feed_rows(feed: DataFrame) -> DataFrame:
    """Add ``bad_time`` and ``bad_action`` flags to typed feed rows; flagged rows are kept."""
    action = F.col("action")
    return feed.withColumn("bad_time", _bad_time(F.col("time"), F.col("ingested_at"))).withColumn(
        "bad_action", action.isNull() | ~action.isin("view", "like")
    )


def flag_message_rows(messages: DataFrame) -> DataFrame:
    """Add the ``bad_time`` flag to typed message rows; flagged rows are kept."""
    return messages.withColumn("bad_time", _bad_time(F.col("time"), F.col("ingested_at")))


def load_feed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed actions: ``user_id, post_id, action, time, ingested_at, os, source``."""
    return read_declared(spark, table_path(tables_dir, "feed_actions"), FEED_ACTIONS_SCHEMA, "feed_actions")


def load_message_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed messages with the receiver renamed: ``user_id, receiver_id, time, ingested_at, os, source``."""
    df = read_declared(
        spark, table_path(tables_dir, "message_actions"), MESSAGE_ACTIONS_SCHEMA, "message_actions"
    )
    return df.withColumnRenamed("reciever_id", "receiver_id")


def load_app_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered users, one row per ``user_id``."""
    return read_declared(spark, table_path(tables_dir, "app_users"), APP_USERS_SCHEMA, "app_users")


def load_monitored_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert configuration: which metrics are checked, their labels and band parameters."""
    return read_declared(
        spark, table_path(tables_dir, "monitored_metrics"), MONITORED_METRICS_SCHEMA, "monitored_metrics"
    )


DECLARED_SCHEMAS = {
    "feed_actions": FEED_ACTIONS_SCHEMA,
    "message_actions": MESSAGE_ACTIONS_SCHEMA,
    "app_users": APP_USERS_SCHEMA,
    "monitored_metrics": MONITORED_METRICS_SCHEMA,
}


def load_catalog_table(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Catalog table ``name`` validated as ``table`` (one of :data:`DECLARED_SCHEMAS`).

    For deployments where the event tables are registered in a metastore
    rather than read from a folder; the messenger receiver is renamed as in
    :func:`load_message_actions`.
    """
    df = check_schema(spark.table(name), DECLARED_SCHEMAS[table], table)
    return df.withColumnRenamed("reciever_id", "receiver_id") if table == "message_actions" else df
