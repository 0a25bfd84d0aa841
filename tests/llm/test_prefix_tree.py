"""The tree of shared conversation beginnings against a brute-force tree.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import zlib

import pytest

from airlayer.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows: list[tuple]) -> list[tuple]:
    original = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            original[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(found)] for conv, found in original.items()}
    rebuilt = {}
    for conv in turns:
        head = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = tuple(turns.get(conv - conv % 5, [])[:head] + turns[conv][head:])
    members = collections.defaultdict(list)
    for conv in sorted(rebuilt):
        for depth in range(len(rebuilt[conv]) + 1):
            members[rebuilt[conv][:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node],
            saved[node], hashlib.sha256(",".join(str(c) for c in convs if rebuilt[c] == node).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def made_up_turns() -> list[tuple]:
    rows = [
        (conv, turn, "user" if turn % 2 else None, f"{'shared' if turn < 4 else conv // 10} é {turn}", "x")
        for conv in [*range(30), 57, 58, 5000, 9001]
        for turn in range(conv % 13)
    ]
    rows += [(7, 3, "user", "a repeated turn", None)] * 3 + [(8, None, "user", "no number", None), (8, None, None, None, None)]
    return rows + [(None, 1, "user", "no conversation", None), (-3, -400, "user", "below zero", None), (11, 2, "", "", None)]


@pytest.mark.parametrize("band", [2, 16])
def test_tree_against_brute_force(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_tree, "BAND", band)
    monkeypatch.setattr(prefix_tree, "TURN_BITS", 2)
    monkeypatch.setattr(prefix_tree, "ID_BITS", 2)
    rows = made_up_turns()
    found = prefix_tree.conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_very_long_conversations_and_empty_tables(spark):
    rows = [(conv, turn, "user", f"{min(turn, 270 + conv)}", None) for conv in (1, 2, 3) for turn in range(300)]
    found = prefix_tree.conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)
    assert prefix_tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
