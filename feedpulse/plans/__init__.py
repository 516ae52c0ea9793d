"""Runnable queries and jobs over a folder of Parquet tables.

Every function here takes ``(spark, tables_dir, ...)`` with keyword parameters
that default to the evaluation instants of the bundled sample history, reads
the tables it needs through ``feedpulse.sources`` and returns a DataFrame.
Jobs also publish their results to tables under the session's shared
checkpoint folder (``spark.checkpoint.dir``) unless given an output folder.
"""
