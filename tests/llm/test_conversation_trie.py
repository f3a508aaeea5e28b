import hashlib

import numpy as np
import pytest

from reelvec.llm import conversation_trie as CT

COLUMNS = "conv long, turn long, role string, text string, key string, path string"


def plain_trie(conversations):
    """Nodes of {id: [(role, text), ...]} from every prefix of every conversation."""
    nodes = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(c)

    def below(prefix):
        return [p for p in nodes if p[:len(prefix)] == prefix]

    found = []
    for prefix, members in nodes.items():
        ends = [str(c) for c in sorted(members) if len(conversations[c]) == len(prefix)]
        children = [p for p in below(prefix) if len(p) == len(prefix) + 1]
        found.append((
            min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else -1, len(members), len(children),
            sum(not any(len(q) == len(p) + 1 for q in below(p)) for p in below(prefix)),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below(prefix) if p),
            hashlib.sha256(",".join(ends).encode()).hexdigest() if ends else ""))
    return sorted(found)


def trie(table):
    found = CT.prefix_trie(table).collect()
    return sorted(tuple("" if x is None and n == 7 else -1 if x is None else x for n, x in enumerate(r)) for r in found)


@pytest.mark.parametrize("batch", ["3", "1000"])
def test_nodes_equal_those_of_all_prefixes(spark, batch):
    """Made-up turns of few kinds, so that conversations share beginnings, end inside others and repeat."""
    random = np.random.default_rng(5)
    talks = {int(c): [(str(random.choice(["user", "bot"])), "é" * int(random.integers(0, 3)))
                      for _ in range(random.integers(1, 6))] for c in random.permutation(150) - 20}
    talks |= {1000 + n: [("user", "a")] * 30 for n in range(40)}  # one conversation many times
    talks[2000] = [("user", "a")] * 90
    rows = [(c, n, role, text, "x", "y") for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        table = spark.createDataFrame([(int(c), int(n), *map(str, rest)) for c, n, *rest in rows], COLUMNS)
        got = trie(CT.ordered_turns(table, "conv", "turn", "role", "text"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == plain_trie(talks)


def test_odd_turns(spark):
    """Made-up rows without number, role, text or conversation, and conversations without turns."""
    rows = [(1, None, None, "first", None, None), (1, 0, "a", None, None, None), (2, 0, "a", "", None, None),
            (2, None, "", "first", None, None), (None, 0, "a", "lost", None, None)]
    table = CT.ordered_turns(spark.createDataFrame(rows, COLUMNS), "conv", "turn", "role", "text")
    assert trie(table) == plain_trie({1: [("", "first"), ("a", "")], 2: [("", "first"), ("a", "")]})
    empty = table.selectExpr("conversation", "slice(turns, 1, 0) as turns")
    assert trie(empty) == plain_trie({1: [], 2: []})
    assert trie(table.limit(0)) == []
