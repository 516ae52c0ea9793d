"""Packing documents into training sequences whose source mixture stays on target throughout.

Every source is a queue of tokens. Windows of a fixed number of tokens are filled
by deficit round-robin: each source serves its share of a window, and what
rounding leaves over is owed to it in the next one. Because a queue's service up
to any window has a closed form, each task places its own documents, and the
deficits carry over from task to task without any of them waiting.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import read_table, record_batch, written
from feedpulse.llm.vocabularies import byte_bpe

VOCABULARY = "byte_bpe_50k"
SEQUENCE = 1024
WINDOW_SEQUENCES = 64
END = 0
ROWS_OUT = 2_000

ENCODED = "doc_id long, source string, part int, before long, n_tokens long, ids binary"
PIECES = (
    "doc_id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class RoundRobin:
    """Which token of which source's queue stands where in the packed stream.

    ``queues``: tokens of each source. ``shares``: target proportions, by default
    those of the queues; an exhausted source leaves its share to the others.
    """

    def __init__(self, queues: Mapping[str | None, int], window: int, shares: Mapping[str | None, float] | None = None):
        self.place = {s: i for i, s in enumerate(sorted(queues, key=lambda s: (s is None, s or "")))}
        self.tokens = np.array([queues[s] for s in self.place], dtype=np.int64)
        self.rate = np.array([float((shares or queues)[s]) for s in self.place])
        self.window = window
        self.windows = -(-int(self.tokens.sum()) // window)
        # Service time at which each queue ends, and all tokens served by then.
        self.ends = np.append(0.0, np.unique(self.tokens / self.rate))
        self.served = np.array([np.minimum(self.tokens, self.rate * t).sum() for t in self.ends])
        self.boundary = functools.lru_cache(maxsize=10_000)(self._boundary)

    def _boundary(self, window: int) -> np.ndarray:
        """Tokens of each queue served before ``window``: entitlements rounded down, the rest carried."""
        if window >= self.windows:
            return self.tokens
        time = np.interp(window * self.window, self.served, self.ends)
        return np.minimum(self.tokens, (self.rate * time).astype(np.int64))

    def window_of(self, queue: int, position: int) -> int:
        window = int(np.interp(position / self.rate[queue], self.ends, self.served)) // self.window
        while self.boundary(window)[queue] > position:
            window -= 1
        while self.boundary(window + 1)[queue] <= position:
            window += 1
        return window

    def runs(self, source: str | None, position: int, length: int) -> Iterator[tuple[int, int]]:
        """Stream position and length of the consecutive runs that a stretch of a queue falls into."""
        queue, end = self.place[source], position + length
        window = self.window_of(queue, position)
        while position < end:
            here, there = self.boundary(window), self.boundary(window + 1)
            run = min(end, int(there[queue])) - position
            if run > 0:
                ahead = int(here.sum() + (there[:queue] - here[:queue]).sum())
                yield ahead + position - int(here[queue]), run
                position += run
            window += 1


def _encode(tokenizer_dir: str | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token ids of each document, ended by id 0, and its place in its source's queue within the task."""
    bpe, part, served = byte_bpe(tokenizer_dir, VOCABULARY), TaskContext.get().partitionId(), {}
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_OUT):
            rows = []
            for doc_id, source, text in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_OUT).columns), strict=True):
                ids = np.append(bpe.ids(text), END).astype("<u2")
                before = served.get(source, 0)
                served[source] = before + len(ids)
                rows.append((doc_id, source, part, before, len(ids), ids.tobytes()))
            yield record_batch(rows, ENCODED)


def _place(
    queues: Mapping[str | None, int],
    window: int,
    shares: Mapping[str | None, float] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Cut each document where its turn or a sequence ends."""
    schedule, rows = RoundRobin(queues, window, shares), []
    for batch in batches:
        for doc_id, source, queued, tokens, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            start, ids = 0, np.frombuffer(ids, dtype="<u2").astype("<u4")
            for at, run in schedule.runs(source, queued, tokens):
                while run:
                    length = min(run, SEQUENCE - at % SEQUENCE)
                    piece = ids[start : start + length].tobytes()
                    rows.append((doc_id, source, start, length, piece, tokens, at // SEQUENCE, at % SEQUENCE))
                    start, at, run = start + length, at + length, run - length
            if len(rows) >= ROWS_OUT:
                yield record_batch(rows, PIECES)
                rows = []
    yield record_batch(rows, PIECES)


def pack_documents(
    docs: DataFrame,
    shares: Mapping[str | None, float] | None = None,
    tokenizer_dir: str | None = None,
    window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """Pieces of documents laid out gapless in sequences of 1024 tokens; only the last one is shorter.

    Each document is its token ids followed by id 0, so a NULL or empty text is one
    token. ``ids`` holds a piece's ids as little-endian 32-bit numbers. ``shares``
    gives a positive target proportion for each source (NULL is one), by default
    that of its tokens. Repeated rows are packed each; an empty table gives no piece.
    One total per source passes through the driver.
    """
    encoded = docs.select(F.col("doc_id").cast("long"), "source", "text").mapInArrow(
        functools.partial(_encode, tokenizer_dir), ENCODED
    )
    encoded = written(encoded, "tokens")
    tokens = encoded.groupBy("source", "part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per source and task; written, so that Spark knows its size and need not move the tokens to join it.
    parts = tokens.select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("earlier")
    )
    parts = written(parts, "token-counts")
    queues = {r["source"]: r["tokens"] for r in tokens.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))
    queued = encoded.join(parts, same).select(
        "doc_id", "source", (F.col("earlier") + F.col("before")).alias("queued"), "n_tokens", "ids"
    )
    return queued.mapInArrow(functools.partial(_place, queues, window_sequences * SEQUENCE, shares), PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed at the corpus's own mixture, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
