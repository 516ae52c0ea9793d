"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes carries the texts as they were (deleted, or before an update)
and as they are (inserted, or after an update). The first count negatively, the
second positively, so totals are sums over all committed batches and nothing is
ever recounted. A batch counts once, however often it is applied.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.vocabularies import byte_bpe

KEYS = ["source", "lang", "tokenizer"]
TOTALS = ["docs", "tokens", "chars"]
SIGNS = {"insert": 1, "update_postimage": 1, "delete": -1, "update_preimage": -1}
DELTAS = "source string, lang string, tokenizer string, docs long, tokens long, chars long, batch_id string, attempt string"
COMMITS = "batch_id string, attempt string"


def token_count(tokenizer_dir: str | None = None) -> Column:
    """Tokens of ``text`` under the vocabulary that ``tokenizer`` names; a NULL text or tokenizer has none."""

    def count(texts: pa.Array, names: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), names.to_pylist(), strict=True)
        return pa.array([len(byte_bpe(tokenizer_dir, name).ids(text)) if text and name else 0 for text, name in pairs], pa.int64())

    count.__annotations__ = {"texts": pa.Array, "names": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "long")("text", "tokenizer")


class TokenRollups:
    """Rollups stored in ``folder``: one small row per key and batch, and one row per commit.

    An interrupted batch leaves rows that no commit names; they are never counted,
    and the batch can be applied again.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_dir: str | None = None):
        self.spark, self.folder, self.tokenizer_dir = spark, folder.rstrip("/"), tokenizer_dir

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Count a batch; False if it was committed before.

        ``changes`` has ``change`` (a key of ``SIGNS``), ``source``, ``lang``,
        ``tokenizer`` and ``text``. NULL sources, languages and tokenizers are groups of
        their own; without a tokenizer, documents and characters count but no tokens.
        Repeated rows count each, and an empty batch commits nothing but its id. A NULL or
        unknown ``change`` fails the batch before anything is stored.
        """
        if not self._table("commits", COMMITS).where(F.col("batch_id") == batch_id).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        sign = F.element_at(F.create_map(*[F.lit(x) for pair in SIGNS.items() for x in pair]), F.col("change"))
        known = F.coalesce(F.col("change").isin(*SIGNS), F.lit(False))
        refused = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("NULL")))).cast("int")
        sign = F.when(known, sign).otherwise(refused)
        counted = changes.select(
            *KEYS, sign.alias("docs"), (sign * token_count(self.tokenizer_dir)).alias("tokens"),
            (sign * F.coalesce(F.length("text"), F.lit(0))).alias("chars"),
        )
        deltas = counted.groupBy(*KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in TOTALS])
        marked = deltas.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)})
        marked.coalesce(1).write.mode("append").parquet(f"{self.folder}/deltas")
        commit = self.spark.createDataFrame([(batch_id, attempt)], COMMITS)
        commit.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents, tokens and characters of each key that still has documents."""
        commits = self._table("commits", COMMITS).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        deltas = self._table("deltas", DELTAS).join(commits, ["batch_id", "attempt"], "left_semi")
        return deltas.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS]).where("docs != 0 OR tokens != 0")
