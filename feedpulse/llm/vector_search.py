"""Exact top-k search by inner product, pruned by vector length.

Vectors are dealt out by length, so that a task holds one range of lengths, and
inside a task they are taken in short runs from long to short. Each query knows a
score that its k-th result reaches at least. For a run this turns into a cosine
that a vector must reach: above 1 the whole run is skipped for the query; if the
cosine is high, vectors whose coordinate along the query's largest one is too far
off are skipped; the rest are multiplied out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import read_table, written

TOP = 5
QUERY_BLOCK = 4_000
RUN = 1_024
COORDINATE_COSINE = 0.9
EXACT = 2.0**53
FOUND = "query_id long, vec_id long, score long"


def matrix(vectors: list | np.ndarray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-number rows, exact; those beyond 64 bits stop at the largest long."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if not width or not a.size or not b.size:
        return np.zeros((len(a), len(b)), dtype=np.int64)
    if np.abs(a).max() * np.abs(b).max() * width < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    limit = np.iinfo(np.int64)
    return np.clip(np.dot(whole(a), whole(b).T), limit.min, limit.max).astype(np.int64)


class Queries:
    """One block of queries with, for each, a score that its k-th best result reaches at least."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, top: int):
        self.ids, self.rows, self.top = ids, rows, top
        self.length = np.sqrt((rows**2).sum(1))
        self.focus = np.abs(rows).argmax(1) if rows.shape[1] else np.zeros(len(rows), np.int64)
        self.reached = np.full(len(ids), -np.inf)
        if len(ids) > top:  # the other queries are candidates too
            scores = products(rows, rows).astype(float)
            scores[ids[:, None] == ids] = -np.inf
            self.reached = np.partition(scores, -top, axis=1)[:, -top]

    def search(self, ids: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query ids, vector ids and scores of what can still be among the results; longest vectors first."""
        length = np.sqrt((rows**2).sum(1))
        order = np.argsort(-length, kind="stable")
        ids, rows, length = ids[order], rows[order], length[order]
        for at in range(0, len(ids), RUN):
            some, run, longest = ids[at : at + RUN], rows[at : at + RUN], length[at]
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = self.reached / (self.length * longest)
            # A margin of 1e-9 keeps rounding from skipping a tie.
            alive = ~(cosine > 1 + 1e-9) | (self.reached <= 0)
            close = alive & (cosine >= COORDINATE_COSINE) & (run.shape[1] > 0)
            for picked, pairs in ((np.flatnonzero(alive & ~close), None), (np.flatnonzero(close), True)):
                if len(picked):
                    yield from self._verify(picked, some, run, length[at : at + RUN], cosine[picked] if pairs else None)

    def _verify(self, picked, ids, rows, length, cosine):
        near = np.ones((len(picked), len(ids)), dtype=bool)
        if cosine is not None and rows.shape[1] > self.focus[picked].max():
            mine = self.rows[picked, self.focus[picked]] / self.length[picked]
            theirs = rows[:, self.focus[picked]].T / np.maximum(length, 1e-300)
            best = mine[:, None] * theirs + np.sqrt(np.maximum(0, 1 - mine**2))[:, None] * np.sqrt(np.maximum(0, 1 - theirs**2))
            near = best >= cosine[:, None] - 1e-9
        used = near.any(0)
        scores = products(self.rows[picked], rows[used])
        hit = near[:, used] & (scores >= self.reached[picked][:, None]) & (self.ids[picked][:, None] != ids[used])
        q, v = np.nonzero(hit)
        yield self.ids[picked][q], ids[used][v], scores[q, v]
        if scores.shape[1] >= self.top:
            seen = np.where(hit, scores.astype(float), -np.inf)
            self.reached[picked] = np.maximum(self.reached[picked], np.partition(seen, -self.top, axis=1)[:, -self.top])


def _search(ids, rows, top: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    queries = Queries(ids, rows, top)
    for batch in batches:
        if batch.num_rows:
            there = matrix([np.asarray(v) for v in batch.column(1).to_pylist()])
            for found in queries.search(batch.column(0).to_numpy(), there):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and whole-number ``vector`` (array of doubles).
    Every row but those with the query's own id is a candidate; ties go to the
    smaller id, and a query with fewer candidates gets them all. Rows whose id or
    vector is NULL, or that hold a NULL, NaN or infinite component, take no part;
    missing components count as 0. Queries are taken in blocks of bounded size.
    """
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    held = vectors.where(sound & F.col("vec_id").isNotNull()).select("vec_id", "vector", length.alias("length"), is_query.alias("is_query"))
    held = written(held.repartitionByRange(F.desc("length"), "vec_id"), "vectors")
    candidates = held.select("vec_id", "vector")
    queries = held.where("is_query").select("vec_id", "vector").distinct()
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        ids = np.array([r["vec_id"] for r in rows], dtype=np.int64)
        some = candidates.mapInArrow(functools.partial(_search, ids, matrix([r["vector"] for r in rows]), top), FOUND)
        found = some if found is None else found.union(some)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, with components in 256ths."""

    def whole(x: Column) -> Column:
        # Larger numbers are whole already. NaN, which Spark ranks above all numbers, and infinities stay as they are.
        return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)

    vector = F.transform("embedding", lambda x: whole(x.cast("double") * 256))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", vector.alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)
