"""Reading input tables and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.plans.storage import shared_root


ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
}


def record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """``rows`` as an Arrow batch with the columns of ``schema``, written as Spark writes it."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    arrays = [pa.array(c, ARROW[kind]) for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``, on any store that Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under ``spark.checkpoint.dir``, which all executors share."""
    return f"{shared_root(spark).rstrip('/')}/feedpulse-llm/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then start from files that survive a lost executor, and what is
    expensive above this point runs once.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Named so that no column of a caller's table is overwritten.
OWN_ID = "_feedpulse_id"


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``OWN_ID``, a whole number that different texts never share.

    It is ``doc_id`` where that names each row. If ids are missing or repeated, each pair
    of ``doc_id`` and ``text`` gets a number, ascending with ``doc_id``; NULL comes last.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(OWN_ID, F.col("doc_id").cast("long"))
    pairs = docs.select(F.col("doc_id").alias("_feedpulse_doc"), F.sha2("text", 256).alias("_feedpulse_text")).distinct()
    pairs = pairs.orderBy(F.asc_nulls_last("_feedpulse_doc"), "_feedpulse_text").withColumn(OWN_ID, F.monotonically_increasing_id())
    same = F.col("doc_id").eqNullSafe(F.col("_feedpulse_doc")) & F.sha2("text", 256).eqNullSafe(F.col("_feedpulse_text"))
    return written(docs.join(written(pairs, "ids"), same).drop("_feedpulse_doc", "_feedpulse_text"), "identified")
