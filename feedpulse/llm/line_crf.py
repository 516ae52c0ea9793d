"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its features describe the line and its neighbours, and
the chain lets a line's label lean on the labels around it. A document's score is
the mean probability that its lines are good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import text_arrays as ta
from feedpulse.llm.tables import read_table, record_batch

# Most labelled documents that a model is fitted on.
SAMPLE = 6_000
STEPS = 250
RATE = 0.1
DECAY = 1e-3
GOOD_FROM = 0.3
CLASSES = np.zeros((256, 5), dtype=np.float32)  # letters, capitals, digits, other ASCII signs, bytes above ASCII
for _i in range(256):
    _c = chr(_i)
    CLASSES[_i] = [_c.isalpha() and _i < 128, 65 <= _i < 91, 48 <= _i < 58, 32 < _i < 127 and not _c.isalnum(), _i > 127]
OWN = 13
FEATURES = 3 * OWN + 3
LINES = "n_lines int, features binary, quality int"


class Lines(NamedTuple):
    """Lines with a word of a run of texts: document, length in bytes, features."""

    row: np.ndarray
    length: np.ndarray
    features: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Shape of each line: sizes, byte classes, repeated words; then the same of the lines before and after."""
    words = ta.Segments(data, offsets, ta.IS_SPACE)
    lines = ta.Segments(data, offsets, ta.IS_NEWLINE)
    line = np.searchsorted(lines.start, words.start, side="right") - 1
    used, line = np.unique(line, return_inverse=True)
    n, row, length = len(used), lines.row[used], lines.length[used]
    if not n:
        return Lines(row, length, np.empty((0, FEATURES), np.float32))
    count = np.bincount(line, minlength=n)
    repeated = np.zeros(len(line), dtype=bool)
    repeated[1:] = (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])
    distinct = np.bincount(line[np.unique(ta.spread(words.hash, line), return_index=True)[1]], minlength=n)
    _, which, copies = np.unique(ta.spread(lines.hash[used], row), return_inverse=True, return_counts=True)
    ends = np.append(lines.start[used], 0)[:n] + length
    classes = np.stack([np.append(0, np.cumsum(CLASSES[data, k], dtype=np.float64)) for k in range(5)], 1)
    share = (classes[ends] - classes[lines.start[used]]) / length[:, None]
    single = np.bincount(line, words.length == 1, minlength=n)
    own = np.column_stack([
        np.log1p(length), np.log1p(count), np.bincount(line, words.length, minlength=n) / count / 8, share,
        np.bincount(line, repeated, minlength=n) / count, distinct / count, single / count, copies[which] > 1,
        share[:, 3] * length / count,
    ]).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = row[1:] == row[:-1]
    before[1:][joined], after[:-1][joined] = own[:-1][joined], own[1:][joined]
    first, last = np.append(True, ~joined), np.append(~joined, True)
    return Lines(row, length, np.column_stack([own, before, after, first, last, np.ones(n)]).astype(np.float32))


class Chain:
    """Two states, bad (0) and good (1): line weights for good against bad, and weights of each step."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray, mean: np.ndarray, scale: np.ndarray, prior: float):
        self.weights, self.steps, self.mean, self.scale, self.prior = weights, steps, mean, scale, prior

    def marginals(self, features: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and of each pair of labels with the line before."""
        good = ((features - self.mean) / self.scale) @ self.weights
        emit = np.stack([np.zeros_like(good), good], 1)
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.empty(0, int)
        size = np.diff(np.append(starts, len(row)))
        order = np.argsort(-size, kind="stable")
        starts, size = starts[order], size[order]
        ahead, behind = emit.copy(), np.zeros_like(emit)
        active = [starts[: np.searchsorted(-size, -t)] + t for t in range(int(size.max(initial=0)))]
        for at in active[1:]:  # all documents that are long enough take a step at once
            ahead[at] = emit[at] + np.logaddexp.reduce(ahead[at - 1][:, :, None] + self.steps, axis=1)
        for at in reversed(active[1:]):
            behind[at - 1] = np.logaddexp.reduce(self.steps + (emit[at] + behind[at])[:, None, :], axis=2)
        both = ahead + behind
        total = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.flatnonzero(np.append(False, row[1:] == row[:-1])) if len(row) else np.empty(0, int)
        pair = ahead[inner - 1][:, :, None] + self.steps + (emit[inner] + behind[inner])[:, None, :]
        return np.exp(both[:, 1] - total), np.exp(pair - total[inner, None, None])

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Length-weighted share of good lines; the share of good documents where there is no line."""
        n, lines = len(offsets) - 1, line_features(data, offsets)
        good, _ = self.marginals(lines.features, lines.row)
        length = np.bincount(lines.row, lines.length, minlength=n)
        total = np.bincount(lines.row, lines.length * good, minlength=n)
        return np.clip(np.where(length > 0, total / np.maximum(length, 1), self.prior), 0, 1)


def fit_chain(features: np.ndarray, row: np.ndarray, quality: np.ndarray) -> Chain:
    """Maximise the likelihood of the labels, each line having its document's, by gradient steps.

    ``quality`` has a label per line. Each document weighs the same, whatever its length.
    """
    prior = float(quality[np.unique(row, return_index=True)[1]].mean()) if len(row) else 0.5
    mean = features.mean(0) if len(row) else np.zeros(FEATURES)
    scale = features.std(0) + 1e-3 if len(row) else np.ones(FEATURES)
    mean[-1], scale[-1] = 0, 1
    chain = Chain(np.zeros(FEATURES), np.zeros((2, 2)), mean, scale, prior)
    if not len(row):
        return chain
    x = (features - mean) / scale
    size = np.bincount(row)
    weight = 1 / size[row] / np.count_nonzero(size)
    inner = np.flatnonzero(np.append(False, row[1:] == row[:-1]))
    seen = np.zeros((len(inner), 2, 2))
    seen[np.arange(len(inner)), quality[inner], quality[inner]] = 1
    first, second = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, STEPS + 1):
        good, pair = chain.marginals(features, row)
        up = np.append(x.T @ (weight * (quality - good)), np.tensordot(weight[inner], seen - pair, 1))
        up -= DECAY * np.append(chain.weights, chain.steps)
        first, second = 0.9 * first + 0.1 * up, 0.99 * second + 0.01 * up**2
        move = RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        chain.weights = chain.weights + move[:FEATURES]
        chain.steps = chain.steps + move[FEATURES:].reshape(2, 2)
    return chain


def _labelled_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        quality = batch.column(1).to_pylist()
        for at, data, offsets in ta.slices(batch.column(0)):
            lines = line_features(data, offsets)
            cuts = np.searchsorted(lines.row, np.arange(len(offsets)))
            yield record_batch(
                [(int(b - a), lines.features[a:b].tobytes(), quality[at + i]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))],
                LINES,
            )


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain:
    """Fit the chain on at most ``sample`` labelled documents, drawn by their ids.

    Rows without a label of 0 or 1 are left out, and a document labelled twice has
    the lower label. Without any labels every score is 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
    found = [r for r in rows.mapInArrow(_labelled_lines, LINES).collect() if r["n_lines"]]
    size = [r["n_lines"] for r in found]
    features = np.frombuffer(b"".join(r["features"] for r in found), np.float32).reshape(-1, FEATURES)
    quality = np.repeat(np.array([r["quality"] for r in found], dtype=np.int64), size)
    return fit_chain(features.astype(np.float64), np.repeat(np.arange(len(found)), size), quality)


def quality_score(chain: Chain, text: str = "text") -> Column:
    """The score of a text, 0 to 1; NULL and empty texts get the share of good documents in training."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(chain.scores(d, o) for _, d, o in ta.slices(texts))]))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt without the fifth of the labels that is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    chain = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(chain).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
