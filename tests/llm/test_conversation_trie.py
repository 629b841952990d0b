"""The prefix trie of conversations against a plain trie in memory."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from lexflow.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, key string"


def plain_trie(turns, ids):
    """Every node's figures, from all beginnings of all conversations."""
    said = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {i: [x[2:] for x in sorted(s)] for i, s in said.items()}
    members, children = defaultdict(list), defaultdict(list)
    for i, s in said.items():
        for d in range(len(s) + 1):
            members[tuple(s[:d])].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(i) for i in sorted(members[node]) if len(said[i]) == len(node))
        out[(min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
             leaves[node], saved[node], sha256(ends.encode()).hexdigest())] += 1
    return out


def test_equals_a_plain_trie(spark):
    rng = np.random.default_rng(11)  # made-up turns, few of them different, so that many beginnings are shared
    turns = [(conv, turn, "user" if turn % 2 == 0 else "assistant", f"says {rng.integers(0, 1 + turn)} here")
             for conv in range(300) for turn in range(rng.integers(0, 7))]
    turns += [(conv, 0, "user", "hello") for conv in range(1000, 1400)]  # a third of all are the same
    turns += [(2000, None, None, None), (2000, 1, "user", ""), (2001, None, "", ""), (2001, 5, "user", None),
              (2002, 1, "use", "r"), (2003, 1, "user", ""), (2004, 3, "user", "twice"), (2004, 4, "user", "twice")]
    turns += [(3000 + i, turn, "user", f"long talk {turn}") for i, n in enumerate((60, 60, 90, 200)) for turn in range(n)]
    turns += [(3004, turn, "user", f"long talk {turn if turn < 150 else 0}") for turn in range(170)]
    ids = [*range(300), *range(3000, 3005), *range(1000, 1400), *range(2000, 2006)]
    rows = spark.createDataFrame([(*t, 7, "x") for t in turns] + [(None, 0, "user", "of nobody", 7, "x")], TURNS)
    convs = spark.createDataFrame([(i,) for i in [*ids, ids[0]]], "conv_id long")
    assert Counter(map(tuple, prefix_trie(rows.repartition(5), convs).collect())) == plain_trie(turns, ids)


def test_only_conversations_with_turns_unless_listed(spark):
    rows = spark.createDataFrame([(4, 0, "user", "one two", 0, ""), (3, 0, "user", "one two", 0, "")], TURNS)
    out = [tuple(r)[:7] for r in prefix_trie(rows).orderBy("depth").collect()]
    assert out == [(3, 0, None, 2, 1, 1, 2), (3, 1, 3, 2, 0, 1, 2)]
    assert prefix_trie(rows.limit(0)).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(rows.limit(0), rows.select("conv_id")).collect()] == [(3, 0, None, 2, 0, 1, 0)]
