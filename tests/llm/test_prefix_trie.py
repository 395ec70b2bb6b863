"""The prefix trie against one built with dictionaries."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from pitwall.llm.prefix_trie import conversation_paths, prefix_trie


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                 leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _rows(df) -> list[tuple]:
    return [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in df.collect()]


def test_trie_equals_one_of_dictionaries(spark):
    # Made-up dialogues: few different turns, a long one, many copies of one, some without turns.
    pick = random.Random(4)
    said = [("user", "hi"), ("user", "hé 𝄞"), ("assistant", "hi"), ("", ""), ("user", "x" * 50)]
    made = {k: [pick.choice(said) for _ in range(pick.randint(0, 7))] for k in range(-20, 400)}
    made |= {k: [said[0]] * 40 for k in range(1000, 1200)}
    made |= {2000: [said[0]] * 700, 2001: [said[0]] * 32 + [said[1]] * 20, 2002: [said[0]] * 16}
    turns = spark.createDataFrame([(c, k, *t) for c, ts in made.items() for k, t in enumerate(ts)],
                                  "conv_id long, turn long, role string, text string").repartition(7)
    paths = conversation_paths(turns)
    absent = spark.createDataFrame([(c,) for c, ts in made.items() if not ts], "conv_id long")
    paths = paths.unionByName(absent.join(paths.limit(1).select(F.slice("path", 1, 0).alias("path"))))
    expected = _plain(made)
    for shard_turns in (1 << 20, 300):
        found = _rows(prefix_trie(paths, shard_turns))
        assert len(found) == len(expected)
        assert set(found) == expected


def test_odd_turns(spark):
    # Made-up turns: null roles, texts, numbers and ids, a repeated turn, a column named as a result.
    rows = [(1, None, None, "late", 5), (1, 0, "user", None, 5), (1, 0, "user", None, 5), (None, 1, "user", "lost", 5),
            (2, None, "", "late", 5), (2, 1, "user", "", 5)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, depth int")
    plain = {1: [("", "late"), ("user", ""), ("user", "")], 2: [("", "late"), ("user", "")]}
    assert set(_rows(prefix_trie(conversation_paths(turns)))) == _plain(plain)
    assert _rows(prefix_trie(conversation_paths(turns.limit(0)))) == []
    only = conversation_paths(turns).select("conv_id", F.slice("path", 1, 0).alias("path"))
    assert set(_rows(prefix_trie(only))) == _plain({1: [], 2: []})
