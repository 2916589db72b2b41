import hashlib
import random

import numpy as np
import pytest

from tarmac.llm.prefixes import SlotTable, conversation_prefixes


def nodes_of(conversations):
    """The trie built in plain Python: node to its numbers."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        kept = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), kept,
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("block, shard", [(1024, 200_000), (2, 5)])
def test_trie_equals_one_built_by_hand(spark, block, shard):
    """Made-up conversations that share beginnings, some of them whole, some without turns."""
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé", ""])) for _ in range(rng.choice([0, 1, 2, 3, 7]))] for c in range(60)}
    rows = [(c, t, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    got = conversation_prefixes(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"), block, shard)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(nodes_of(conversations), key=repr)


def test_repeated_rows_and_long_texts(spark):
    rows = [(5, None, "user", "x" * 2_000_000), (5, 1, "user", "b"), (5, 1, "user", "b"), (3, 0, "user", "x" * 2_000_000)]
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in conversation_prefixes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {(3, 0): (2, 2_000_000), (3, 1): (2, 2_000_000), (5, 2): (1, 0), (5, 3): (1, 0)}


def test_no_conversations(spark):
    assert conversation_prefixes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_slots_are_distinct_and_checked():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**63, 2**63 - 1, (2, 20_000))
    a[:500] = 7  # keys that differ in one half only
    table = SlotTable(np.concatenate([a, a[:100]]), np.concatenate([b, b[:100]]))
    assert sorted(table.slots(a, b)) == list(range(20_000))
    assert (table.slots(a, b + 1) == -1).all()
    assert (SlotTable(a[:0], b[:0]).slots(a, b) == -1).all()
