"""Removal of passages that an earlier document already has, by an index of sampled suffixes.

Every 50-byte string is represented by one of its positions: that of the smallest
8-byte gram in it. Only suffixes at such positions are indexed, about one in 20.
Equal strings pick equal positions, so no match is missed.

The suffixes are dealt out by the 29 or 30 bytes around the gram that all their
strings have in common. In each share, every incoming batch is a sorted
array of its own; arrays are scanned against each other while they merge, and
merge only when of similar size, so that the levels grow geometrically. A
suffix stands for all the 50-byte strings that picked it. Where the same strings
stand together in an earlier document, all are settled at once. Where only some of
them do, at the ends of a match, the strings are compared one by one.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import text_arrays as ta
from feedpulse.llm.tables import OWN_ID, read_table, record_batch, with_own_ids, written

MATCH = 50
GRAM = 8
# Strings that start at least this far before their gram share the bytes between; the others share what follows it.
AHEAD = 21
DOCS_PER_SHARE = 16_000
# Slices of text whose suffixes are dealt out together, so that rows stay long.
SLICES_DEALT = ta.SLICE_BYTES // ta.SHORT_SLICE_BYTES
STRETCHED = "_feedpulse_stretches"
KEPT = "_feedpulse_kept"
HIGH = np.uint64(0xFFFFFFFF00000000)

SUFFIXES = "share int, docs binary, counts binary, start binary, width binary, key binary"
STRETCHES = "doc_id long, start int, width int, settled boolean"
REDUCED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


class Suffixes(NamedTuple):
    """Strings that start at ``start .. start + width - 1`` of a document, under one key."""

    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    width: np.ndarray

    def pick(self, which: np.ndarray) -> Suffixes:
        return Suffixes(*(column[which] for column in self))

    def packed(self) -> Suffixes:
        """The same in the narrowest types, as an index keeps millions of them."""
        return Suffixes(self.key, self.doc, self.start.astype(np.uint32), self.width.astype(np.uint8))


NOTHING = Suffixes(*(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64)))


def _joined(a: np.ndarray, b: np.ndarray, at: int) -> np.ndarray:
    """Hashes of strings made of one hashed in ``a`` and, ``at`` bytes later, one hashed in ``b``."""
    n = max(0, min(len(a), len(b) - at))
    out = a[:n] * ta.BASE
    out ^= out >> np.uint64(29)
    out += b[at : at + n]
    return out


def _fingerprints(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of the 8, 16 and ``MATCH`` bytes from each position on."""
    power = {1: ta.BYTE_VALUES[data]}
    for n in (1, 2, 4, 8, 16):
        power[2 * n] = _joined(power[n], power[n], n)
    return {8: power[8], 16: power[16], MATCH: _joined(power[32], _joined(power[16], power[2], 16), 32)}


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, doc: np.ndarray) -> Suffixes:
    """The suffixes that represent all 50-byte strings of a run of texts.

    The upper half of a key is the hash of what its strings have in common, the
    lower half that of all of them together.
    """
    hashes = _fingerprints(data)
    gram, string = hashes[GRAM], hashes[MATCH]
    if len(string) == 0:
        return NOTHING
    reach, n = MATCH - GRAM + 1, 1
    smallest = (ta.mix64(gram) & HIGH) | np.arange(len(gram), dtype=np.uint64)
    while 2 * n <= reach:
        smallest, n = np.minimum(smallest[:-n], smallest[n:]), 2 * n
    smallest = np.minimum(smallest[: len(smallest) - (reach - n)], smallest[reach - n :])[: len(string)]
    position, at = (smallest & ~HIGH).astype(np.int64), np.arange(len(string))
    ahead = position - at >= AHEAD
    whole = at + MATCH <= np.repeat(offsets[1:], np.diff(offsets))[: len(string)]
    new = (position[1:] != position[:-1]) | (ahead[1:] != ahead[:-1])
    first = np.flatnonzero(whole & np.append(True, new | ~whole[:-1]))
    last = np.flatnonzero(whole & np.append(new | ~whole[1:], True))
    begin, common = np.where(ahead[first], position[first] - AHEAD, position[first]), hashes[16]
    shared = ta.mix64(common[begin] * ta.BASE ^ common[begin + np.where(ahead[first], AHEAD + GRAM, MATCH - AHEAD + 1) - 16])
    strings = ta.mix64(string[first] * ta.BASE ^ ta.mix64(string[last]) + (last - first).astype(np.uint64))
    row = np.searchsorted(offsets, first, side="right") - 1
    key = (ta.mix64(shared + ahead[first]) & HIGH) | (strings >> np.uint64(32))
    return Suffixes(key, doc[row], first - offsets[row], last - first + 1)


class Levels:
    """Sorted arrays of suffixes, each at least twice as long as the next.

    ``known`` collects suffixes that an earlier document has under the same key.
    They leave the index, as the earlier one answers for them.
    """

    def __init__(self):
        self.arrays: list[Suffixes] = []
        self.known: list[Suffixes] = []

    def _scan(self, *parts: Suffixes) -> Suffixes:
        both = Suffixes(*map(np.concatenate, zip(*parts, strict=True)))
        both = both.pick(np.lexsort((both.doc, both.key)))
        if not len(both.key):
            return both
        first = np.append(True, both.key[1:] != both.key[:-1])
        repeated = both.doc > both.doc[first][np.cumsum(first) - 1]
        self.known.append(both.pick(repeated))
        return both.pick(~repeated)

    def add(self, batch: Suffixes) -> None:
        batch = self._scan(batch)
        while self.arrays and len(self.arrays[-1].key) < 2 * len(batch.key):
            batch = self._scan(self.arrays.pop(), batch)
        self.arrays.append(batch)

    def close(self) -> tuple[Suffixes, Suffixes]:
        """All levels in one, and the suffixes known from earlier documents."""
        nothing = NOTHING.packed()
        while len(self.arrays) > 1:
            self.arrays.append(self._scan(self.arrays.pop(), self.arrays.pop()))
        index = self.arrays.pop() if self.arrays else nothing
        return index, Suffixes(*map(np.concatenate, zip(nothing, *self.known, strict=True)))


def _dealt(parts: list[Suffixes], shares: int) -> pa.RecordBatch:
    """One row per share, with documents stored once for all their suffixes in it."""
    found = Suffixes(*map(np.concatenate, zip(*parts, strict=True)))
    share = (ta.mix64(found.key >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    found, share = found.pick(order), share[order]
    cuts = np.searchsorted(share, np.arange(shares + 1))
    rows = []
    for i in np.flatnonzero(np.diff(cuts)):
        part = found.pick(slice(cuts[i], cuts[i + 1]))
        runs = np.flatnonzero(np.append(True, part.doc[1:] != part.doc[:-1]))
        counts = np.diff(np.append(runs, len(part.doc)))
        columns = (part.doc[runs], counts.astype("<u4"), part.start.astype("<u4"), part.width.astype("u1"), part.key)
        rows.append((int(i), *(c.tobytes() for c in columns)))
    return record_batch(rows, SUFFIXES)


def _gathered(table: pa.Table) -> tuple[Suffixes, Suffixes]:
    levels = Levels()
    for row in table.select(["docs", "counts", "start", "width", "key"]).to_batches():
        for docs, counts, start, width, key in zip(*(c.to_pylist() for c in row.columns), strict=True):
            doc = np.repeat(np.frombuffer(docs, np.int64), np.frombuffer(counts, "<u4"))
            found = Suffixes(np.frombuffer(key, np.uint64), doc, np.frombuffer(start, "<u4"), np.frombuffer(width, "u1"))
            levels.add(found.packed())
    return levels.close()


def _stretches(*parts: tuple[Suffixes, bool]) -> pa.Table:
    columns = [np.concatenate([p.doc for p, _ in parts])]
    columns += [np.concatenate([getattr(p, c) for p, _ in parts]).astype(np.int32) for c in ("start", "width")]
    columns.append(np.concatenate([np.full(len(p.doc), settled) for p, settled in parts]))
    return pa.table(columns, names=["doc_id", "start", "width", "settled"])


def _sample(shares: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc = batch.column(0).to_numpy()
        for some in itertools.batched(ta.slices(batch.column(1), ta.SHORT_SLICE_BYTES), SLICES_DEALT):
            yield _dealt([sampled_suffixes(data, offsets, doc[at:]) for at, data, offsets in some], shares)


def _match_suffixes(table: pa.Table) -> pa.Table:
    """Settled suffixes, and those that have bytes in common with other strings of another document."""
    index, known = _gathered(table)
    gram = index.key >> np.uint64(32)
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])) if len(gram) else np.empty(0, np.int64)
    if len(first):
        several = np.minimum.reduceat(index.doc, first) != np.maximum.reduceat(index.doc, first)
        index = index.pick(np.repeat(several, np.diff(np.append(first, len(gram)))))
    return _stretches((known, True), (index, False))


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and width of the stretches listed in each row."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    inner = lists.flatten()
    row = np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
    return row, *(inner.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))


def _single_strings(shares: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of the open suffixes under its own key."""
    for batch in batches:
        doc, (row, start, width) = batch.column(0).to_numpy(), _listed(batch.column(2))
        for at, data, offsets in ta.compressed_slices(batch.column(1)):
            here = slice(*np.searchsorted(row, (at, at + len(offsets) - 1)))
            count = width[here]
            owner = np.repeat(row[here], count)
            position = np.repeat(start[here] - np.cumsum(count) + count, count) + np.arange(count.sum())
            key = ta.mix64(_fingerprints(data)[MATCH][offsets[owner - at] + position])
            yield _dealt([Suffixes(key, doc[owner], position, np.ones(len(key), np.int64))], shares)


def _match_strings(table: pa.Table) -> pa.Table:
    return _stretches((_gathered(table)[1], True))


def _covered(data: np.ndarray, offsets: np.ndarray, row: np.ndarray, start: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Which bytes lie in a string that starts in one of the stretches."""
    begin = offsets[row] + start
    change = np.bincount(begin, minlength=len(data) + 1)
    change -= np.bincount(begin + width + MATCH - 1, minlength=len(data) + 1)
    return np.cumsum(change)[:-1] > 0


def _cut(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """What is left of each text without its stretches."""
    (row, start, width), left = _listed(stretches), []
    for at, data, offsets in ta.slices(texts, ta.SHORT_SLICE_BYTES):
        here = slice(*np.searchsorted(row, (at, at + len(offsets) - 1)))
        kept = ~_covered(data, offsets, row[here] - at, start[here], width[here])
        cuts, data = np.append(0, np.cumsum(kept))[offsets], data[kept].tobytes()
        left += [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.array(left, pa.binary())


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the settled stretches out of each text."""
    for batch in batches:
        doc, (row, start, width) = batch.column(0).to_pylist(), _listed(batch.column(2))
        for at, data, offsets in ta.compressed_slices(batch.column(1)):
            here = slice(*np.searchsorted(row, (at, at + len(offsets) - 1)))
            gone = _covered(data, offsets, row[here] - at, start[here], width[here])
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = offsets[1:-1][offsets[1:-1] < len(data)]
            opens[edges] = gone[edges]
            removed, spans = (np.diff(np.append(0, np.cumsum(flags))[offsets]) for flags in (gone, opens))
            left, size = data[~gone].tobytes(), np.diff(offsets)
            cuts = np.append(0, np.cumsum(size - removed))
            yield record_batch(
                [
                    (doc[at + i], int(size[i]), int(removed[i]), int(spans[i]), left[cuts[i] : cuts[i + 1]])
                    for i in range(len(size))
                ],
                REDUCED,
            )


def _per_document(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "width")).alias("stretches"))


def _with_stretches(docs: DataFrame, stretches: DataFrame, how: str) -> DataFrame:
    packed = docs.mapInArrow(ta.compress, ta.COMPRESSED)
    return packed.join(_per_document(stretches), "doc_id", how).select("doc_id", "text", "stretches")


def _repeated_stretches(docs: DataFrame) -> DataFrame:
    """Where in each document of ``docs`` (``doc_id, text``) strings start that an earlier one has."""
    shares = max(1, -(-docs.count() // DOCS_PER_SHARE))
    sampled = docs.where("doc_id IS NOT NULL").mapInArrow(functools.partial(_sample, shares), SUFFIXES)
    matched = written(sampled.groupBy("share").applyInArrow(_match_suffixes, STRETCHES), "suffixes")
    unsettled = _with_stretches(docs, matched.where("NOT settled"), "inner")
    strings = unsettled.mapInArrow(functools.partial(_single_strings, shares), SUFFIXES)
    edges = strings.groupBy("share").applyInArrow(_match_strings, STRETCHES)
    return matched.where("settled").union(edges)


def _ids_and_texts(docs: DataFrame, name: str) -> DataFrame:
    return docs.select(F.col(name).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``kept`` bytes of each text after removing what documents with a smaller ``doc_id`` have.

    A byte goes if a 50-byte string over it also starts in a document with a smaller
    id; matches never cross documents, and all are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``.
    Texts are taken as UTF-8 bytes; NULL is empty, and texts below 50 bytes stay whole.
    ``doc_id`` names a document: repeated rows get equal results and don't reduce each
    other. A text without ``doc_id`` has no place in the order and stays whole. An
    empty table gives an empty result.
    """
    docs = _ids_and_texts(docs, "doc_id")
    return _with_stretches(docs, _repeated_stretches(docs), "left").mapInArrow(_reduce, REDUCED)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with reduced texts; documents of which nothing but white space is left are dropped.

    A character that is cut in two by the end of a removed run goes as a whole.
    Different texts under one ``doc_id`` count as documents of their own.
    """
    columns = docs.columns
    docs = with_own_ids(docs).withColumn(OWN_ID, F.when(F.col("doc_id").isNotNull(), F.col(OWN_ID)))
    stretches = _per_document(_repeated_stretches(_ids_and_texts(docs, OWN_ID)))
    # The whole rows move once, with what is to be cut out of them.
    joined = docs.join(stretches.select(F.col("doc_id").alias(OWN_ID), F.col("stretches").alias(STRETCHED)), OWN_ID, "left")
    repeats = F.col(STRETCHED).isNotNull()
    # Only texts with something to cut go to Python. A column of its own, marked so that the last filter doesn't cut again.
    kept = F.arrow_udf(_cut, "binary").asNondeterministic()(F.when(repeats, F.col("text")), F.col(STRETCHED))
    shorter = F.replace(F.make_valid_utf8(F.col(KEPT).cast("string")), F.lit("�"), F.lit(""))
    texts = joined.withColumn(KEPT, kept).withColumn("text", F.when(repeats, shorter).otherwise(F.col("text")))
    return texts.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*columns)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as sizes and a checksum."""
    reduced = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return reduced.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
