"""The conversation tree against a direct count of shared openings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from quarry.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string, title string"


def by_hand(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Nodes as tuples in the order of the operator's columns."""
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^ \t-\r]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in ids if len(convs[c]) == len(path))
        rows.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids),
                  sum(len(p) == len(path) + 1 for p in below), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_match_a_direct_count_over_many_shards(spark):
    rng = random.Random(3)
    # Made-up chat turns.
    pool = [("user", "hi there"), ("assistant", "hello\tyou \n"), ("user", ""), ("user", "a b c")]
    convs = {c: [rng.choice(pool[:2 + c % 3]) for _ in range(rng.choice([0, 1, 2, 2, 5]))]
             for c in range(-3, 150)}
    convs[7] = pool * 40
    rows = [(c, i, r or None, t or None, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = tree.conversation_tree(spark.createDataFrame(rows, SCHEMA), ids, shard_turns=20)
    assert {tuple(r) for r in got.collect()} == by_hand(convs)


def test_null_turns_come_first_and_repeated_rows_are_turns(spark):
    rows = [(1, 2, "user", "b", None), (1, None, "user", "a", None), (2, 0, "user", "a", None),
            (2, 1, "user", "b", None), (2, 1, "user", "b", None), (None, 0, "user", "lost", None)]
    got = tree.conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    a, b = ("user", "a"), ("user", "b")
    assert {tuple(r) for r in got} == by_hand({1: [a, b], 2: [a, b, b]})


def test_no_conversations_no_nodes(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
