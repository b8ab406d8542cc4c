"""The conversation trie against one built in plain dictionaries."""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha256

import pytest

from eventide.llm import conversation_trie as trie


def by_hand(rows: list[tuple]) -> set[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    for c, turns in sorted(own.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
             sha256(",".join(str(c) for c in convs if len(own[c]) == len(node)).encode()).hexdigest()) for node, convs in members.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_by_hand(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{tables_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    got = trie.conversation_trie_query(spark, tables_dir).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == by_hand([tuple(r) for r in rows])


def test_long_conversations_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(trie, "STRETCH", 4)
    # Made-up chats: long ones that part late, copies, beginnings of others, nulls, repeated turns.
    rows = [(c, t, "user", f"{t}" if t < 60 + c else f"{t} {c}") for c in range(3) for t in range(100)]
    rows += [(c, t, None, "é") for c in range(10, 30) for t in range(9)] + [(40, t, None, "é") for t in range(16)]
    rows += [(50, None, None, None), (50, None, "a", None), (50, 1, "a", "b"), (50, 1, "a", "b"), (None, 1, "a", "b"), (51, 3, "", "")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, depth int")
    got = trie.conversation_trie(table)
    assert {tuple(r) for r in got.collect()} == by_hand(rows)
    assert trie.conversation_trie(table.limit(0)).count() == 0


def test_conversations_without_turns_belong_to_the_root(spark):
    table = spark.createDataFrame([(2, 0, "user", "ab")], "conv_id long, turn int, role string, text string")
    got = trie.conversation_trie(table, spark.createDataFrame([(1,), (2,)], "conv_id long")).collect()
    assert {tuple(r) for r in got} == {(1, 0, None, 2, 1, 1, 0, sha256(b"1").hexdigest()), (2, 1, 1, 1, 0, 1, 0, sha256(b"2").hexdigest())}
