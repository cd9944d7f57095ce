"""The prefix trie against plain dictionaries of beginnings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from mercato.llm import prefix_trie

RANDOM = random.Random(3)


def plain(conversations):
    """Every node of the trie of {conv_id: [(role, text)]}, from sets of members."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    kids = defaultdict(list)
    for node in members:
        if node:
            kids[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in kids[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[k] for k in kids[node])
    ends = lambda node: ",".join(str(i) for i in members[node] if len(conversations[i]) == len(node))
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(kids[n]), leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    )


def found(spark, conversations, parts=3):
    rows = [(c, t, *turn, "clash") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(parts)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(tuple(r) for r in prefix_trie.trie_digests(table, ids).fillna(-1, ["parent_conv_id"]).select(names).collect())


@pytest.mark.parametrize("ranges, fan", [(1, 64), (4, 64), (13, 2)])
def test_equal_to_plain_dictionaries(spark, monkeypatch, ranges, fan):
    monkeypatch.setattr(prefix_trie, "FAN", fan)
    monkeypatch.setattr(prefix_trie, "COLUMNS", 3)
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    made = {}
    for i in range(300):
        turns = [("user" if d % 2 else "assistant", RANDOM.choice(["a", "b c", "d  e f", ""])) for d in range(RANDOM.choice([0, 1, 2, 3, 5, 9]))]
        made[RANDOM.randint(0, 10**12)] = turns
        if i % 3 == 0:  # a large group of equal conversations
            made[i] = [("user", "hello there"), ("assistant", "good day"), ("user", "x"), ("user", "x")]
    made[-5] = made[0] + [("user", "on")] * 40
    try:
        assert found(spark, made) == plain(made)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)


def test_shared_turns_of_sorted_conversations():
    rows = [RANDOM.choices(range(3), k=RANDOM.choice([0, 1, 15, 16, 17, 40])) for _ in range(60)] + [[1] * n for n in (16, 33, 16, 64, 40, 32)]
    order, shared = prefix_trie.sort_turns(np.array([t for r in rows for t in r]), np.array([len(r) for r in rows]))
    ordered = [rows[i] for i in order]
    assert ordered == sorted(rows)
    for a, b, n in zip(ordered, ordered[1:], shared[1:]):
        assert a[:n] == b[:n] and (len(a) == n or len(b) == n or a[n] != b[n])


def test_missing_values_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 1, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (None, 0, "user", "x"), (2, 1, "user", "b")]
    nodes = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, schema)).nodes.collect()}
    assert nodes == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}
    assert prefix_trie.trie_digests(spark.createDataFrame([], schema)).count() == 0
