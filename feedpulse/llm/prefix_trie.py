"""The prefix trie of a table of conversations: which beginnings they share, and what that saves.

Conversations become paths of turn hashes; equal ones are counted as one. The
paths are sorted and dealt in ranges, and each range is entered, middle first,
into a ternary search tree whose keys are the range's own small turn numbers. One
walk from the last node to the first adds up members, leaves and savings.

A beginning shared with the neighbouring range lies on the range's first or last
path. Nodes there stay open: both paths go on, with what was added up along them,
as the input of the next round. Every round leaves two paths of a range, so a
few rounds end with a single range, in which all nodes close.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tables import record_batch, written

HASH = 16
RANGE = 4_000
IDS_PER_ROW = 4_096
NOBODY = np.iinfo(np.int64).max

# What is known at each depth of a path: conversations counted so far, their smallest id, closed
# leaves, savings and children below, bytes of the turn, and the hash of the ids that end here.
STATE = np.dtype([(c, "<i8") for c in ("convs", "least", "leaves", "saved", "children", "size")] + [("ends", "u1", 32)])
NO_ENDS = hashlib.sha256().hexdigest()

PATHS = "conv_id long, path binary, sizes binary"
FOUND = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, path binary, state binary"
)
COLUMNS = [
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turn hashes and sizes of each conversation, whose turns arrive in order."""
    out = []
    for conv_id, turns in itertools.groupby(_rows(batches), key=lambda r: r[0]):
        turns = [(turn, size) for _, turn, size in turns if turn is not None]
        sizes = np.array([size for _, size in turns], dtype="<i8")
        out.append((conv_id, b"".join(turn for turn, _ in turns), sizes.tobytes()))
        if len(out) == 5_000:
            yield record_batch(out, PATHS)
            out = []
    yield record_batch(out, PATHS)


def _items(rows: Iterator[tuple]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each distinct path once, with its conversations counted at its end. Their ids arrive in ascending pieces."""
    for path, pieces in itertools.groupby(rows, key=lambda r: r[0]):
        ends, convs, least = hashlib.sha256(), 0, None
        for _, sizes, ids, n, first in pieces:
            ends.update((ids if least is None else "," + ids).encode())
            convs, least = convs + n, first if least is None else least
        state = np.zeros(len(path) // HASH + 1, STATE)
        state["least"], state["size"][1:] = NOBODY, np.frombuffer(sizes, "<i8")
        state[-1]["convs"], state[-1]["least"] = convs, least
        state[-1]["ends"] = np.frombuffer(ends.digest(), "u1")
        yield path, state


class SearchTree:
    """A ternary search tree over sequences of turn numbers; node 0 is the empty beginning."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.below = [0], [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        for column, value in (
            (self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1),
            (self.lower, 0), (self.higher, 0), (self.below, 0),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> list[int]:
        """The nodes of a sequence, from the empty beginning on; missing ones are added."""
        nodes = [0]
        for turn in turns:
            links, at = self.below, nodes[-1]
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.lower if turn < self.turn[at] else self.higher
            if not links[at]:
                links[at] = self._add(turn, nodes[-1])
            nodes.append(links[at])
        return nodes


def _middle_first(n: int) -> Iterator[int]:
    """0 to n - 1 so that inserting sorted keys in this order keeps a search tree balanced."""
    spans = [(0, n)]
    while spans:
        low, high = spans.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(middle + 1, high), (low, middle)]


def _merge(items: list[tuple[bytes, np.ndarray]], first_round: bool, last_round: bool) -> Iterator[tuple]:
    """Close the nodes of one range; unless this is the ``last_round``, those on its first and last path stay open."""
    paths = [[path[i : i + HASH] for i in range(0, len(path), HASH)] for path, _ in items]
    hashes = sorted({turn for path in paths for turn in path})
    number = {turn: i for i, turn in enumerate(hashes)}
    tree, nodes_of = SearchTree(), {}
    for i in _middle_first(len(items)):
        nodes_of[i] = tree.insert([number[turn] for turn in paths[i]])
    n_nodes = len(tree.turn)
    total = {c: np.zeros(n_nodes, np.int64).tolist() for c in ("convs", "leaves", "saved", "children", "size")}
    least, ends = [NOBODY] * n_nodes, [None] * n_nodes
    for i, (_, state) in enumerate(items):
        nodes = nodes_of[i]
        for column, sums in total.items():
            for node, value in zip(nodes, state[column].tolist(), strict=True):
                if value:
                    sums[node] = value if column == "size" else sums[node] + value
        for node, first, hashed in zip(nodes, state["least"].tolist(), state["ends"], strict=True):
            least[node] = min(least[node], first)
            if hashed.any():
                ends[node] = hashed
    spines = [] if last_round else [nodes_of[0], nodes_of[len(items) - 1]][: len(items)]
    is_open = set().union(*spines)
    convs, leaves, saved, children = (total[c] for c in ("convs", "leaves", "saved", "children"))
    # Nodes were added after their parents, so going backwards meets every child before its parent.
    for node in range(n_nodes - 1, -1, -1):
        if node in is_open:
            continue
        leaves[node] += not children[node]
        saved[node] += (convs[node] - 1) * total["size"][node]
        if node:
            parent = tree.parent[node]
            for sums in (convs, leaves, saved):
                sums[parent] += sums[node]
            children[parent] += 1
            least[parent] = min(least[parent], least[node])

    # Open nodes, and those that once were, are known by the hash of the way to them.
    names = {0: b""}

    def name(node: int) -> bytes:
        way = []
        while node not in names:
            way.append(node)
            node = tree.parent[node]
        for step in reversed(way):
            names[step] = hashlib.sha256(names[tree.parent[step]] + hashes[tree.turn[step]]).digest()
        return names[way[0] if way else node]

    for node in range(n_nodes):
        if node not in is_open:
            parent = tree.parent[node]
            waits = parent in is_open
            yield (
                least[node], tree.depth[node], None if waits or not node else least[parent], convs[node],
                children[node], leaves[node], saved[node], NO_ENDS if ends[node] is None else ends[node].tobytes().hex(),
                None if first_round else name(node), name(parent) if waits else None, None, None,
            )
    handed_on = set()
    for i, nodes in zip((0, len(items) - 1), spines):
        state = np.zeros(len(nodes), STATE)
        state["least"], state["size"] = NOBODY, [total["size"][node] for node in nodes]
        for depth, node in enumerate(nodes):
            if node not in handed_on:
                handed_on.add(node)
                for column, sums in (*total.items(), ("least", least)):
                    state[column][depth] = sums[node]
                if ends[node] is not None:
                    state["ends"][depth] = ends[node]
        yield (*[None] * 10, items[i][0], state.tobytes())


def _round(size: int, first: bool, last: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _rows(batches)
    items = _items(rows) if first else ((path, np.frombuffer(state, STATE)) for path, state in rows)
    while part := list(items if last else itertools.islice(items, size)):
        found = _merge(part, first, last)
        while out := list(itertools.islice(found, 5_000)):
            yield record_batch(out, FOUND)


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, range_size: int = RANGE) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest that begins so and ``parent_conv_id`` that of the beginning
    one turn shorter; ``n_convs, n_children, n_leaves`` count conversations, longer beginnings
    by one turn, and beginnings under this one that nothing continues; ``saved_tokens`` are the
    bytes that storing shared turns once saves from here on; ``ends_sha256`` is the hash of the
    comma-joined ids of the conversations that end here.

    Turns are taken by number, NULL first, equal numbers in the order of their hashes; repeated
    rows are turns of their own. NULL roles and texts are empty. ``conv_ids`` adds
    conversations without turns. Without any conversation there is no node. The hashes of
    one conversation's turns must fit into a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)
    steps = turns.select(
        F.col("conv_id").cast("long"), F.substring(F.unhex(key), 1, HASH).alias("hash"),
        F.octet_length(text).cast("long").alias("size"), F.col("turn").cast("long"),
    )
    if conv_ids is not None:
        nothing = [F.lit(None).cast("binary"), F.lit(0).cast("long"), F.lit(None).cast("long")]
        steps = steps.union(conv_ids.select(F.col("conv_id").cast("long"), *nothing))
    ordered = steps.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "hash")
    paths = ordered.select("conv_id", "hash", "size").mapInArrow(_paths, PATHS)
    # Copies of a conversation meet here: up to 4096 ids become one row before they are brought together.
    ids = F.sort_array(F.collect_list("conv_id"))
    counted = paths.groupBy("path", "sizes", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("piece")).agg(
        F.array_join(ids.cast("array<string>"), ",").alias("ids"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")
    )
    ranges = counted.repartitionByRange("path").sortWithinPartitions("path", "piece")
    found = written(
        ranges.select("path", "sizes", "ids", "n", "first").mapInArrow(functools.partial(_round, range_size, True, False), FOUND), "trie"
    )
    nodes = found
    while still_open := found.where("path IS NOT NULL").count():
        last = still_open <= range_size
        open_paths = found.where("path IS NOT NULL").select("path", "state")
        open_paths = open_paths.coalesce(1) if last else open_paths.repartitionByRange("path")
        found = written(
            open_paths.sortWithinPartitions("path").mapInArrow(functools.partial(_round, range_size, False, last), FOUND), "trie"
        )
        nodes = nodes.union(found)
    nodes = nodes.where("path IS NULL")
    root = nodes.where("depth = 0").select("conv_id").first()
    # Children of the root need no join, and would all meet in one task there. Others that closed before
    # their parent look it up among the nodes that were open once.
    of_root = F.lit(root and root["conv_id"]).cast("long")
    known = F.coalesce("parent_conv_id", F.when(F.col("depth") == 1, of_root))
    nodes = nodes.withColumn("parent_conv_id", known)
    waits = F.col("parent_conv_id").isNull() & (F.col("depth") > 0)
    opened = nodes.where("node IS NOT NULL").select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    late = nodes.where(waits).join(opened, "parent").withColumn("parent_conv_id", F.col("found"))
    return nodes.where(~waits).select(*COLUMNS).union(late.select(*COLUMNS))
