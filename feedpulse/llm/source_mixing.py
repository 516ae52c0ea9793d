"""Mixing sources to target weights by weighted fair queueing, in DataFrame operations only.

Every source is a queue of shuffled documents. A document's virtual finish time
is the number of words its source has served by then, divided by the source's
weight; a document counts as served when half of it is, so that a long one at the
end of the budget is taken or left, whichever comes nearer to the target. Taking all documents in order of finish time until the
budget is spent gives each source its share; a queue that ends early leaves its
share to the others. A source may be served several times over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.running_totals import bucket_count, with_running_total
from feedpulse.llm.tables import read_table, written

MAX_PASSES = 3


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """A weight for each source: ``weights`` in turn over the sources in code-point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return docs.select("source").distinct().select("source", turn.alias("weight"))


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """A weight for each source: its words to the power ``exponent``, which lifts small sources."""
    words = F.greatest(F.sum(word_count()), F.lit(1))
    return docs.groupBy("source").agg(F.pow(words, F.lit(exponent)).alias("weight"))


def _source_key(source: str = "source") -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _targets(sizes: DataFrame, weights: DataFrame, budget: int | None, passes: int) -> DataFrame:
    """Per source: its size, weight and target.

    The target is ``weight * level``, at most ``passes`` times the size, with the
    one level at which the targets add up to the budget.
    """
    per_source = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    keyed = weights.select(_source_key().alias("key"), F.col("weight").cast("double").alias("weight"))
    per_source = per_source.join(keyed, "key").withColumn("most", passes * F.col("source_size"))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    total = F.lit(budget) if budget is not None else F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("most").over(by_ratio), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0))
    level = left / sharing
    return (
        per_source.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.col("most"))))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget: int | None = None,
    passes: int = MAX_PASSES,
    seed: int = 0,
    carried: list[str] | None = None,
) -> DataFrame:
    """Each document with ``times``, how often the mix takes it (0 to ``passes``).

    ``weights``: one positive weight per source; sources without one are left out.
    ``budget``: words of the mix, by default those of all documents. Returns the
    ``carried`` columns in ``document``, and ``size``, ``source_size``, ``target``, ``times``.
    The shuffle depends on ``seed`` and ``doc_id`` alone, so reruns agree. NULL
    source is a source of its own, NULL text has no words, repeated rows count each,
    a source without any word is taken once, and an empty table gives an empty mix.
    """
    size = word_count() if size is None else size
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    base = docs.select(
        F.struct(*(carried or ["doc_id"])).alias("document"), "doc_id",
        _source_key().alias("key"), size.alias("size"), shuffled.alias("turn"),
    )
    base = written(base, "mix")
    rows = base.count()
    targets = written(_targets(base, weights, budget, passes), "mix-targets")
    buckets = bucket_count(rows)
    queued = with_running_total(
        base, "key", F.pmod(F.col("turn"), F.lit(buckets)), ["turn", "doc_id", "size"], F.col("size"), "before"
    ).join(targets, "key")

    def finish(served_passes) -> Column:
        return (served_passes * F.col("source_size") + F.col("before") + F.col("size") / 2) / F.col("weight")

    cut = _budget_cut(queued, finish, budget, passes, rows)
    times = sum((F.when(finish(F.lit(i)) <= F.lit(cut), 1).otherwise(0) for i in range(passes)), F.lit(0))
    times = F.when(F.col("source_size") == 0, F.lit(1)).otherwise(times)
    return queued.select("document", "size", "source_size", "target", times.alias("times"))


def _budget_cut(queued: DataFrame, finish, budget: int | None, passes: int, rows: int) -> float:
    """The finish time at which the documents taken in global order have spent the budget.

    The order is cut into ranges of finish time; ranges are added up first, and
    only the one in which the budget ends is sorted.
    """
    ranges = max(16, int(rows**0.5))
    slim = queued.select(
        "size", "source_size", "weight", "before", "target", "level",
        F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("served"),
    ).select("size", "level", finish(F.col("served")).alias("finish"))
    # Without any word in the table there is nothing to share out, and every target is 0.
    slim = slim.where(F.col("level") > 0)
    slim = slim.withColumn("range", F.least(F.floor(F.col("finish") / F.col("level") * ranges), F.lit(2 * ranges)))
    per_range = slim.groupBy("range").agg(F.sum("size").alias("size"))
    spent = F.sum("size").over(Window.orderBy("range"))
    goal = budget if budget is not None else queued.agg(F.sum("size")).first()[0]
    last = per_range.withColumn("spent", spent).where(F.col("spent") >= F.lit(goal)).orderBy("range").first()
    if last is None:  # every document is taken as often as allowed
        return float("inf")
    inside = slim.where(F.col("range") == last["range"]).groupBy("finish").agg(F.sum("size").alias("size"))
    spent = F.lit(last["spent"] - last["size"]) + F.sum("size").over(Window.orderBy("finish"))
    cut = inside.withColumn("spent", spent).where(F.col("spent") <= F.lit(goal)).agg(F.max("finish")).first()[0]
    return cut if cut is not None else last["range"] / ranges * queued.agg(F.max("level")).first()[0]


def mixed_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    mixed = mix_sources(docs, weights, carried=docs.columns, **options).where("times > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 1, 2, 3 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, cycling_weights(docs)).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )
