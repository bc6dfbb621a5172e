"""The trie of conversation beginnings against a plain one, over made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from reviewlens.llm.prefix_trie import prefix_trie


def plain(convs):
    members, children = defaultdict(set), defaultdict(set)
    for c, path in convs.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
            if d:
                children[path[:d - 1]].add(path[:d])
    out = {}
    for path in sorted(members, key=len, reverse=True):
        under = [out[c] for c in children[path]]
        ends = ",".join(str(c) for c in sorted(convs) if convs[c] == path)
        words = len(path[-1][1].split()) if path else 0
        out[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                     len(under), sum(u[5] for u in under) or 1,
                     (len(members[path]) - 1) * words + sum(u[6] for u in under), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("most_turns", [1, 50, 5000])
def test_nodes_of_containers_of_any_size(spark, most_turns):
    rng = random.Random(2)
    convs = {}
    for c in range(250):
        # A third begins with the same 40 turns, many are equal, one is long.
        start = [("user", f"hello {i}") for i in range(40)] if c % 3 == 0 else []
        convs[c - 5] = tuple(start + [(rng.choice(["user", "assistant"]), rng.choice(["a b", "c", ""]))
                                      for _ in range(rng.randint(0 if c % 3 else 1, 5))])
    convs[7000] = tuple(("user", str(i)) for i in range(3000))
    rows = [(c, i, role or None, text or None, 1) for c, path in convs.items() for i, (role, text) in enumerate(path)]
    # Unordered turns, and a column named like one of the result.
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)],
                                  "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*convs, None]], "conv_id long")
    got = prefix_trie(turns, ids, most_turns).collect()
    assert sorted(map(tuple, got), key=str) == plain(convs)


def test_few_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    (root,) = prefix_trie(turns, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_leaves) == (4, 0, None, 1)
