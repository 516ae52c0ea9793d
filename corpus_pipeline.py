"""From raw documents to packed training sequences, in stages that each write their result.

    run(spark, tables_dir)

applies the stages to ``documents`` in turn. Every stage reads the files its
predecessor wrote under ``spark.checkpoint.dir``, so a stage can be repeated
without those before it.
"""

from pyspark.sql import functions as F

from feedpulse.llm.fertility_rules import keep_good_documents
from feedpulse.llm.overlap_join import one_of_each_group
from feedpulse.llm.packing import pack_documents
from feedpulse.llm.source_mixing import mixed_documents, tempered_weights
from feedpulse.llm.suffix_dedup import without_repeated_passages
from feedpulse.llm.tables import read_table, written


def quality_rules(spark, docs, tables_dir):
    """Documents that pass the length, repetition and token rules."""
    return keep_good_documents(docs)


def near_duplicates(spark, docs, tables_dir):
    """One document of each group that shares four fifths of its 5-word shingles."""
    return one_of_each_group(docs)


def repeated_passages(spark, docs, tables_dir):
    """Documents without the passages that an earlier one has."""
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark, docs, tables_dir):
    """Documents taken so that small sources weigh more than their size; some are taken repeatedly."""
    return mixed_documents(docs, tempered_weights(docs))


def packing(spark, docs, tables_dir):
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark, tables_dir):
    """The packed sequences made from all documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
