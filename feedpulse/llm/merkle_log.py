"""A Merkle manifest of a document table: one hash that vouches for every row, and proofs for single rows.

Documents are leaves, ordered by id within their source. Runs of three nodes are
hashed into one until a source has a single node; the sources' nodes are
hashed together in the same way, ordered by source.

Leaves are dealt in aligned blocks of 3^7. A builder goes through its block once
and appends every node to a log as it is completed, children before parents. In
such a postorder log the node at ``level`` whose last leaf is number ``e`` stands at
``level + e + e // 3 + e // 9 + ...``, so siblings are found by arithmetic. The
blocks' own nodes are the leaves of the next tier, until one is left.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedpulse.llm.running_totals import with_running_total
from feedpulse.llm.tables import written

ARITY = 3
BLOCK_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LOG_COLUMNS = "tree string, block long, n_leaves long, nodes array<string>, node string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(**changed: Column) -> Column:
    """Hash of a document's fields, each with its length in bytes; ``changed`` gives other values for some."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def log_position(level: int, last_leaf: int) -> int:
    """Where a node stands in the postorder log of its block."""
    position = level
    while last_leaf:
        position += last_leaf
        last_leaf //= ARITY
    return position


def _last_leaf(level: int, index: int, n_leaves: int) -> int:
    return min((index + 1) * ARITY**level, n_leaves) - 1


def _run(level: int, index: int, n_leaves: int) -> range:
    """Indexes of the nodes at ``level`` that are hashed together with node ``index``."""
    width = -(-n_leaves // ARITY**level)
    first = index - index % ARITY
    return range(first, min(first + ARITY, width))


def _height(block_levels: int, block: int, n_leaves: int) -> int:
    """Levels above the leaves. Only a tree's first block can be its only one, and then ends at its single node."""
    if block:
        return block_levels
    height = 0
    while ARITY**height < n_leaves:
        height += 1
    return height


def postorder_log(leaves: list[str], height: int) -> list[str]:
    """All nodes over ``leaves`` in the order in which they are completed."""
    log, n = [], len(leaves)
    for last, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(1, height + 1):
            if (last + 1) % ARITY**level and last + 1 != n:
                break
            children = _run(level - 1, last // ARITY ** (level - 1), n)
            log.append(digest("".join(log[log_position(level - 1, _last_leaf(level - 1, c, n))] for c in children)))
    return log


def _build(block_levels: int, key: tuple, rows: pa.Table) -> pa.Table:
    tree, block = (k.as_py() for k in key)
    leaves = [leaf for _, leaf in sorted(zip(rows["index"].to_pylist(), rows["node"].to_pylist(), strict=True))]
    log = postorder_log(leaves, _height(block_levels, block, len(leaves)))
    return pa.table({
        "tree": [tree], "block": pa.array([block], pa.int64()), "n_leaves": pa.array([len(leaves)], pa.int64()),
        "nodes": [log], "node": [log[-1]],
    })


def _paths(block_levels: int, rows: pa.Table, logs: pa.Table) -> pa.Table:
    """``rows`` with the hashes to put ``before`` and ``after`` a node at each level up to the root."""
    log, n = logs["nodes"][0].as_py(), logs["n_leaves"][0].as_py()
    above = logs["before"][0].as_py(), logs["after"][0].as_py()
    levels = []
    for level in range(_height(block_levels, logs["block"][0].as_py(), n)):
        at = lambda i, level=level: log[log_position(level, _last_leaf(level, i, n))]
        runs = [(i, _run(level, i, n)) for i in range(-(-n // ARITY**level))]
        levels.append([("".join(map(at, range(r[0], i))), "".join(map(at, range(i + 1, r[-1] + 1)))) for i, r in runs])
    inside = [i % ARITY**block_levels for i in rows["index"].to_pylist()]
    for side, name in enumerate(("before", "after")):
        paths = [[nodes[i // ARITY**k][side] for k, nodes in enumerate(levels)] + above[side] for i in inside]
        rows = rows.append_column(name, pa.array(paths, pa.list_(pa.string())))
    return rows


def _numbered(rows: DataFrame, tree: Column, *order: str) -> DataFrame:
    """``rows`` written with ``tree`` and ``index``, their number within it, without sorting a tree in one task."""
    rows = rows.withColumn("tree", tree).repartitionByRange("tree", *order)
    rows = written(rows.withColumn("part", F.spark_partition_id()), "merkle-leaves")
    return with_running_total(rows, "tree", F.col("part"), list(order), F.lit(1), "index").drop("part")


class Manifest:
    """The logs of all tiers over a table of documents.

    ``carried`` columns of the documents, which must not have the names used
    here, are kept for :meth:`proofs`. Repeated rows are leaves of their own;
    documents with equal or missing ids are ordered by their hashes, NULL first.
    An empty table has no root.
    """

    def __init__(self, docs: DataFrame, *carried: str, block_levels: int = BLOCK_LEVELS):
        self.block_levels = block_levels
        # A NULL source comes first, and differs from an empty one.
        tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
        rows = docs.select("doc_id", "source", *carried, leaf_hash().alias("node"))
        self.leaves = _numbered(rows, tree, "doc_id", "node")
        self.tiers: list[tuple[DataFrame, DataFrame]] = []
        top = self._built(self.leaves)
        self.subroots = top.select("tree", F.col("node").alias("subroot"))
        # The sources' nodes are the leaves of one more tree.
        sources = top.select(F.col("tree").alias("below_tree"), F.col("block").alias("below_block"), "node")
        root = self._built(_numbered(sources, F.lit(""), "below_tree")).select("node").first()
        self.root: str | None = root and root["node"]

    def _built(self, nodes: DataFrame) -> DataFrame:
        """Add tiers over ``nodes`` until each tree has a single block, and return those blocks' logs."""
        levels = self.block_levels
        while True:
            blocks = nodes.withColumn("block", F.floor(F.col("index") / ARITY**self.block_levels))
            logs = blocks.select("tree", "block", "index", "node").groupBy("tree", "block").applyInArrow(
                lambda key, rows: _build(levels, key, rows), LOG_COLUMNS
            )
            logs = written(logs, "merkle-log")
            self.tiers.append((blocks, logs))
            if logs.where("block > 0").isEmpty():
                return logs
            nodes = logs.select(
                "tree", F.col("block").alias("index"), "node", F.col("tree").alias("below_tree"),
                F.col("block").alias("below_block"),
            )

    def proofs(self) -> DataFrame:
        """Per leaf: ``doc_id, source``, the carried columns, its hash ``node``, ``subroot``, and ``before`` and
        ``after``: at each level up to the root, the joined hashes of the siblings on either side."""
        hashes = ArrayType(StringType())
        nothing, path = F.array().cast(hashes), [StructField("before", hashes), StructField("after", hashes)]
        above, levels = None, self.block_levels
        for tier, (nodes, logs) in reversed(list(enumerate(self.tiers))):
            if above is None:
                logs = logs.withColumns({"before": nothing, "after": nothing})
            else:
                logs = logs.join(above, ["tree", "block"])
            if tier == 0:
                nodes = nodes.join(self.subroots, "tree")
            paths = nodes.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(
                lambda rows, log: _paths(levels, rows, log), StructType([*nodes.schema, *path])
            )
            if tier:
                above = written(paths.select(
                    F.col("below_tree").alias("tree"), F.col("below_block").alias("block"), "before", "after"
                ), "merkle-paths")
        return paths.drop("tree", "block", "index")


def proof_hash() -> Column:
    """One hash of all siblings in a proof, level by level."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), ""), 256)


def folded(node: Column) -> Column:
    """The root that follows from ``node`` and the siblings of a proof; equal to the manifest's only if nothing changed."""
    return F.aggregate(
        F.arrays_zip("before", "after"), node, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256)
    )
