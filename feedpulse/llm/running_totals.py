"""Running totals over groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000


def bucket_count(rows: int) -> int:
    """Enough buckets that one holds about ``ROWS_PER_BUCKET`` rows of the table."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def with_running_total(
    df: DataFrame, key: str, bucket: Column, order: list[str], value: Column, name: str
) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over earlier rows of the same ``key``.

    Rows are ordered by ``bucket``, then by ``order``. Only rows of one key and
    bucket are sorted together; totals of whole buckets are added from an
    aggregate. ``df`` is read twice, so it should be a written table. ``key``
    must not be NULL.
    """
    df = df.withColumns({"_bucket": bucket, "_value": value})
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        df.groupBy(key, "_bucket")
        .agg(F.sum("_value").alias("_sum"))
        .select(key, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    )
    return (
        df.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(totals, [key, "_bucket"])
        .withColumn(name, F.col("_earlier") + F.col("_inside"))
        .drop("_bucket", "_value", "_earlier", "_inside")
    )
