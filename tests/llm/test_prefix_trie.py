"""The trie against one that is counted beginning by beginning."""

import hashlib
import random

import pytest

from feedpulse.llm.prefix_trie import COLUMNS, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, size int"


def plain_trie(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        below[node] = leaves, saved + sum(below[c][1] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def chats():
    """Made-up chats of few different turns, many of them copies, with a long one, NULLs and repeated rows."""
    random.seed(8)
    chats = {c: [("u", random.choice("abé")) for _ in range(random.randint(1, 7))] for c in range(400)}
    chats |= {c: chats[3] for c in range(9_000, 9_300)}
    chats |= {c: [("u", "a")] * (c - 500) for c in (560, 590, 591)}
    chats[-5] = [("", ""), ("", "x"), ("", "x")]
    return chats


@pytest.mark.parametrize("range_size", [3, 50, 4_000])
def test_trie_equals_a_plain_one(spark, chats, range_size):
    rows = [(c, t, role or None, text or None, "p", 1) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    silent = spark.createDataFrame([(1_000,), (1_001,), (3,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS), silent, range_size)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie({**chats, 1_000: [], 1_001: []})


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
