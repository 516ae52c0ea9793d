"""Where jobs publish their tables when no output folder is given.

Published tables and streaming checkpoints must live on storage every
executor and every restart of the driver can reach. The cluster names that
shared folder in ``spark.checkpoint.dir``; jobs read it from the session and
never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "feedpulse"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the cluster names none.

    ``spark.checkpoint.dir`` is read first; a folder set on the context with
    ``setCheckpointDir`` is the fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs publish tables and keep streaming "
            "checkpoints under that shared folder, so set it or pass an output folder"
        )
    return root


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """``<shared root>/feedpulse/<job>/<tag of the input folder>``: one home per job and input."""
    home = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(home.encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), PACKAGE_FOLDER, job, tag)
