"""Declared schemas and validated loads of the event and configuration tables."""

from feedpulse.sources.tables import (
    APP_USERS_SCHEMA,
    DECLARED_SCHEMAS,
    FEED_ACTIONS_SCHEMA,
    MESSAGE_ACTIONS_SCHEMA,
    MONITORED_METRICS_SCHEMA,
    SchemaMismatch,
    check_schema,
    load_app_users,
    load_catalog_table,
    load_feed_actions,
    load_message_actions,
    load_monitored_metrics,
    read_declared,
    table_path,
)

from feedpulse.sources.views import register_views, run_sql

__all__ = [
    "APP_USERS_SCHEMA",
    "DECLARED_SCHEMAS",
    "FEED_ACTIONS_SCHEMA",
    "MESSAGE_ACTIONS_SCHEMA",
    "MONITORED_METRICS_SCHEMA",
    "SchemaMismatch",
    "check_schema",
    "load_app_users",
    "load_catalog_table",
    "load_feed_actions",
    "load_message_actions",
    "load_monitored_metrics",
    "read_declared",
    "register_views",
    "run_sql",
    "table_path",
]
