"""Operators that turn a crawl of raw documents into training data: filtering, near-duplicate and
passage removal, mixing, packing, sharding, archives, token accounting and vector search.

Each operator takes and returns DataFrames; the functions of ``(spark, tables_dir)`` apply one to a whole table.
"""
