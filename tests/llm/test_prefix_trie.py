"""The conversation trie against one built node by node, on conversations made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from hearth.llm import prefix_trie
from tests.llm.frames import split

SCHEMA = "conv_id bigint, turn int, role string, text string, id string"


def made_up_turns(rnd: random.Random) -> list[tuple]:
    """Few distinct turns, so that openings are shared; a group of copies, a long conversation, nulls and repeated rows."""
    rows = []
    for conv in range(-3, 120):
        for turn in range(rnd.randint(1, 6)):
            rows.append((conv * 7, turn if turn else None, rnd.choice(["user", None]), rnd.choice(["", None, "a b", "c  d\ne"]), "x"))
    rows += [(1000 + i, t, "user", f"copy {t}", "x") for i in range(60) for t in range(3)]
    rows += [(5000, t, "user", f"turn {t % 5}", "x") for t in range(300)] + [(5001, 1, "user", "same", "x")] * 3
    rnd.shuffle(rows)
    return rows


def expected_nodes(sequences: dict[int, tuple]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    children: dict[tuple, int] = {}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(found) - 1) * node[-1][1] if node else 0
    return {(
        min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children.get(node, 0), leaves[node], saved[node],
        sha256(",".join(str(c) for c in sorted(found) if len(sequences[c]) == len(node)).encode()).hexdigest(),
    ) for node, found in members.items()}


@pytest.mark.parametrize("shard, cells", [(50_000, 1 << 20), (10, 40), (1, 1)])
def test_nodes_match_a_plain_trie(spark, monkeypatch, shard, cells):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(prefix_trie, "MATRIX_CELLS", cells)
    rows = made_up_turns(random.Random(4))
    sequences = prefix_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA)).cache()
    turnless = spark.createDataFrame([(9000, None), (9001, [])], prefix_trie.SEQUENCES)
    got = [tuple(r) for r in prefix_trie.prefix_trie(spark, sequences.unionByName(turnless)).collect()]
    assert len(got) == len(set(got))
    held = {r.conv_id: tuple((t.id, t.words) for t in r.turns) for r in sequences.collect()}
    assert set(got) == expected_nodes(held | {9000: (), 9001: ()})


def test_turns_in_order(spark):
    rows = made_up_turns(random.Random(8))
    got = {r.conv_id: [t.words for t in r.turns] for r in prefix_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[5000] == [2] * 300 and got[5001] == [1, 1, 1]
    for conv in range(0, 40):
        own = sorted((r for r in rows if r[0] == conv * 7), key=lambda r: (r[1] is not None, r[1]))
        assert got[conv * 7] == [len(split(r[3])) for r in own]


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark, prefix_trie.turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0
