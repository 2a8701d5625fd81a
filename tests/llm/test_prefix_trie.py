"""The prefix trie, against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from harvestkit.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, a string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes of the trie, from every beginning of every conversation."""
    members, children, leaves, saved = (defaultdict(list), *(defaultdict(int) for _ in range(3)))
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, depth == len(turns)))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * words
    ends = {node: hashlib.sha256(",".join(str(c) for c, whole in ids if whole).encode()).hexdigest() for node, ids in members.items()}
    return sorted((ids[0][0], len(node), members[node[:-1]][0][0] if node else None, len(ids), children[node], leaves[node], saved[node], ends[node])
                  for node, ids in members.items())


@pytest.mark.parametrize("most_cells", [8, 1 << 26])  # a sketch that proves almost nothing, and one that proves much
def test_trie_holds_every_beginning(spark, most_cells):
    # Conversations are made up for the test.
    draw = random.Random(5)
    logs = {c: [(draw.choice("ua"), draw.choice(["", "a b", "c"])) for _ in range(draw.randrange(6))] for c in range(60)}
    logs |= {100 + c: [("u", "same first"), ("a", "same answer")] + [("u", f"own {c}")] * (c % 3) for c in range(40)}
    long = [("u", f"turn {n}") for n in range(60)]  # more turns than one block
    logs |= {200: long, 201: long[:40] + [("a", "other end")], 202: []}
    rows = [(c, 3 * n if n or c % 2 else None, role or None, text or None, "clash", "clash") for c, turns in logs.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no conversation", "", "")], TURNS).repartition(5)
    conversations = spark.createDataFrame([(c,) for c in [*logs, 202, None]], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, conversations, most_cells, block_turns=25).collect())) == plain_trie(logs)


def test_one_conversation_and_none(spark):
    # The conversation is made up for the test. Its repeated row counts as a turn.
    turns = spark.createDataFrame([(7, 1, "u", "hello there", "", "")] * 2, TURNS)
    assert sorted(map(tuple, prefix_trie(turns).collect())) == plain_trie({7: [("u", "hello there")] * 2})
    assert prefix_trie(turns.where("turn > 1")).collect() == []
