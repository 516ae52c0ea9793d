"""Ad-hoc SQL over the validated tables.

The jobs are DataFrame code, but analysts ask questions in SQL. These helpers
register the four tables, validated and with the receiver column renamed, as
session views under their own names and run SQL text against them with named
parameters (``:day``), so values are bound, not pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources.tables import load_app_users, load_feed_actions, load_message_actions, load_monitored_metrics

VIEW_LOADERS = {
    "feed_actions": load_feed_actions,
    "message_actions": load_message_actions,
    "app_users": load_app_users,
    "monitored_metrics": load_monitored_metrics,
}


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register every table of ``tables_dir`` as a temporary view; returns the view names."""
    for name, load in VIEW_LOADERS.items():
        load(spark, tables_dir).createOrReplaceTempView(name)
    return list(VIEW_LOADERS)


def run_sql(spark: SparkSession, tables_dir: str, text: str, args: dict | None = None) -> DataFrame:
    """Run ``text`` over the registered views with named parameters ``args``."""
    register_views(spark, tables_dir)
    return spark.sql(text, args=args or None)
