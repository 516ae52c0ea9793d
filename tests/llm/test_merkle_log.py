"""The manifest against a tree that is hashed level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from feedpulse.llm.merkle_log import Manifest, folded, leaf_hash, log_position, postorder_log, proof_hash


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(nodes) > 1:
        nodes = [H("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        out.append(nodes)
    return out


def siblings(tree, at):
    found = []
    for nodes in tree[:-1]:
        run = range(at - at % 3, min(at - at % 3 + 3, len(nodes)))
        found += [nodes[i] for i in run if i != at]
        at //= 3
    return found


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return H("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def test_every_node_stands_where_the_formula_says():
    for n in range(1, 100):
        leaves = [str(i) for i in range(n)]
        tree = levels(leaves)
        log = postorder_log(leaves, len(tree) - 1)
        assert len(log) == sum(map(len, tree))
        for level, nodes in enumerate(tree):
            for i, node in enumerate(nodes):
                assert log[log_position(level, min((i + 1) * 3**level, n) - 1)] == node


DOCS = "doc_id long, source string, lang string, n_chars long, text string, index string, part string"


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest_and_proofs_equal_a_plain_tree(spark, block_levels):
    rows = [(i * 7 % 101, "hot", "en", i, "line\n" * (i % 3)) for i in range(100)]
    rows += [(None, None, None, None, None), (5, None, "de", 1, "é"), (5, None, "de", 1, "é"), (1, "", "", 0, ""), (1, "ä", None, 2, "x")]
    rows += [(i, f"s{i}", None, None, "a\nb") for i in range(12)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)
    docs = docs.withColumn("received", leaf_hash(text=F.replace("text", F.lit("\n"), F.lit(""))))
    # Small blocks make several tiers of a few rows.
    manifest = Manifest(docs, "received", block_levels=block_levels)
    got = manifest.proofs().select(
        "doc_id", "source", "node", "subroot", proof_hash(), folded(F.col("node")), folded(F.col("received"))
    ).collect()

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[source] = levels([leaf(*r) for r in own])
    top = levels([trees[s][-1][0] for s in sources])
    assert manifest.root == top[-1][0]
    want = []
    for number, source in enumerate(sources):
        for at, node in enumerate(trees[source][0]):
            proof = H("".join(siblings(trees[source], at) + siblings(top, number)))
            want.append((source, node, trees[source][-1][0], proof))
    assert sorted((tuple(r)[1:5] for r in got), key=repr) == sorted(want, key=repr)
    assert all(r[5] == manifest.root for r in got)
    changed = {leaf(*r) for r in rows if "\n" in (r[4] or "")}
    assert all((r[6] != manifest.root) == (r["node"] in changed) for r in got)


def test_an_empty_table_has_no_root(spark):
    manifest = Manifest(spark.createDataFrame([], DOCS))
    assert manifest.root is None and manifest.proofs().count() == 0
