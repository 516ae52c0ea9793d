import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["feed_actions", "message_actions", "app_users", "monitored_metrics", "events"]


def _builder():
    return (
        SparkSession.builder.master("local[8]")
        .appName("feedpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )


@pytest.fixture(scope="session")
def spark():
    session = _builder().getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # The shared checkpoint folder is a static setting: a cluster names it; tests bring their own.
        session.stop()
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session = _builder().config("spark.checkpoint.dir", folder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
