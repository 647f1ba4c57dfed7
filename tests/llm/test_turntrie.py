"""The trie of conversation beginnings against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tracemill.llm import turntrie
from tracemill.llm.turntrie import DoubleArray, collected_turns, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, saved string"


def expected(rows: list[tuple[int, list | None]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv, turns in rows:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
        ends.setdefault(path, []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}

    def below(p):
        return [p] + [x for q in children[p] for x in below(q)]

    out = []
    for p, convs in members.items():
        nodes = below(p)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in nodes if q)
        text = ",".join(map(str, sorted(ends.get(p, [])))).encode()
        out.append((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), len(children[p]),
                    sum(not children[q] for q in nodes), saved, hashlib.sha256(text).hexdigest()))
    return sorted(out, key=repr)


def made_up_conversations(seed: int) -> list[tuple]:
    """Conversations made up for the test; many begin alike, some are equal or have no turns."""
    pick = random.Random(seed)
    turns = [(r, t) for r in ("user", "assistant", None) for t in ("é", "yes", "no", None, "long " * 9)]
    rows = [(i * 7 % 401, [pick.choice(turns[: 2 + d]) for d in range(pick.choice([0, 1, 2, 3, 6]))]) for i in range(200)]
    common = [("user", "hi"), ("assistant", "hello")]
    rows += [(1000 + i, common) for i in range(90)] + [(2000 + i, common + [("user", str(i))]) for i in range(40)]
    return rows + [(5000, None), (5001, [("user", str(i)) for i in range(60)])]


@pytest.mark.parametrize("shard_turns", [1 << 18, 40])
def test_nodes_are_those_of_a_dictionary(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(turntrie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(turntrie, "PIECE_BYTES", 50)
    rows = made_up_conversations(shard_turns)
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    assert sorted(map(tuple, prefix_nodes(table).collect()), key=repr) == expected(rows)


def test_equal_conversations_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(turntrie, "SHARD_TURNS", 20)
    rows = [(i, [("user", "same"), ("assistant", "same")]) for i in range(100)] + [(100, [("user", "other")])]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).coalesce(1)
    assert sorted(map(tuple, prefix_nodes(table).collect()), key=repr) == expected(rows)


def test_no_conversations(spark):
    table = spark.createDataFrame([(None, [("user", "no id")], "", "")], SCHEMA)
    assert prefix_nodes(table).collect() == prefix_nodes(table.limit(0)).collect() == []


def test_turns_are_collected_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 1, "user", None), (2, 0, "system", "x")]
    found = collected_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == {
        1: [("", "a"), ("user", ""), ("user", ""), ("user", "c")], 2: [("system", "x")]
    }


def test_sequences_are_packed_without_collisions():
    pick = np.random.default_rng(3)
    rows = sorted(tuple(pick.integers(0, 30, pick.integers(0, 7)).tolist()) for _ in range(4000))
    trie = DoubleArray(np.array([t for r in rows for t in r]), np.array([len(r) for r in rows]))
    reached = {}
    for depth, (which, at) in enumerate(trie.walk(), 1):
        for i, slot in zip(which.tolist(), at.tolist()):
            assert reached.setdefault(slot, rows[i][:depth]) == rows[i][:depth]
    assert len(reached) == len({r[:d] for r in rows for d in range(1, len(r) + 1)})
    assert len(trie.check) < 2 * len(reached) + 100
