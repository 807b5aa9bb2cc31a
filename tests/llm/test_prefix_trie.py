"""The trie of conversations' turns, against one built node by node."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from pingsmith.llm.prefix_trie import find_close, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def built(conversations):
    members, children = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (n - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(members[node]), len(node), parent, n, len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_turns", [1, 9, 200_000])
def test_equals_a_trie_built_node_by_node(spark, shard_turns):
    # Made-up turns: few different ones, so that many conversations share beginnings or are equal.
    chosen = random.Random(shard_turns)
    said = [("user", "a"), ("user", "b"), ("assistant", "é"), ("", "")]
    conversations = {c: chosen.choices(said, k=chosen.choice([0, 1, 1, 2, 3, 12])) for c in range(300)}
    rows = [(c, n, role or None, text or None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    chosen.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    got = prefix_trie(turns, spark.range(300).withColumnRenamed("id", "conv_id"), shard_turns)
    assert sorted(map(tuple, got.collect()), key=repr) == built(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 2, "user", "last"), (1, 2, "user", "last"), (None, 1, "user", "nobody's")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], TURNS + ", depth int")
    said = [("user", "first"), ("user", "last"), ("user", "last")]
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=repr) == built({1: said})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_closing_parentheses():
    chosen, row, depth = random.Random(5), [], 0
    while len(row) < 3000 or depth:
        opens = depth == 0 or (len(row) < 3000 and chosen.random() < 0.55)
        row.append(opens)
        depth += 1 if opens else -1
    stack, closes = [], {}
    for i, opens in enumerate(row):
        if opens:
            stack.append(i)
        else:
            closes[stack.pop()] = i
    places = np.array(sorted(closes))
    assert find_close(np.array(row), places).tolist() == [closes[i] for i in places.tolist()]
