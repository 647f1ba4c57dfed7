"""Shared beginnings of conversations as a trie over turns, with totals for each node.

Conversations are sorted by their turns and cut into shards, so conversations
that begin alike lie side by side and a very common beginning spans several
shards instead of one task. Each shard numbers its distinct turns and packs its
trie into two arrays: the child of node ``s`` over turn ``t`` is slot
``BASE[s] + t``, and ``CHECK`` of that slot is ``s``. Walking and folding these arrays gives
the totals of all nodes. Only nodes on the border between two shards can occur in
several; a shard counts what its predecessor doesn't have, so their totals are
plain sums, taken by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tracemill.operators.common import snapshot

SHARD_TURNS = 1 << 18
KEY = 16  # bytes that identify a turn
PIECE_BYTES = 8 << 10  # of a list of ids that is hashed over shards
TRIES = 64  # places tried for a node's children before they go to the end
SHARDS = "task int, part int, ids array<bigint>, turns binary, path binary, sizes binary, first binary, last binary"
NODES = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved long, ends_sha256 string, task int, part int, ends array<binary>"
)
TOTALS = ("n_convs", "n_children", "n_leaves", "saved")
RESULT = ("conv_id", "depth", "parent_conv_id", *TOTALS, "ends_sha256")


def collected_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (``role``, ``text``) of each conversation of a table of turns.

    Turns are ordered by ``turn``, missing numbers first, and equal numbers by role
    and text. Null roles and texts count as empty.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return rows.select("conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted conversations of about ``SHARD_TURNS`` turns, one row each."""
    task, part, held = TaskContext.get().partitionId(), 0, []

    def row() -> pa.RecordBatch:
        ids, path, sizes = (pa.concat_arrays([b[c] for b in held]) for c in ("conv_id", "path", "sizes"))
        path = path.to_pylist()
        values = {
            "task": task, "part": part, "ids": ids.to_pylist(), "path": b"".join(path), "first": path[0], "last": path[-1],
            "turns": np.array([len(p) // KEY for p in path], "<i8").tobytes(), "sizes": sizes.flatten().to_numpy().astype("<i8").tobytes(),
        }
        schema = pa.schema([("task", pa.int32()), ("part", pa.int32()), ("ids", pa.list_(pa.int64())), *((n, pa.binary()) for n in ("turns", "path", "sizes", "first", "last"))])
        return pa.RecordBatch.from_pylist([values], schema)

    for batch in batches:
        if not batch.num_rows:
            continue
        before = np.cumsum([len(p.as_py()) // KEY + 1 for p in batch["path"]])
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(before, (before[i - 1] if i else 0) + SHARD_TURNS, "right")))
            held.append(batch.slice(i, j - i))
            i = j
            if sum(len(b["sizes"].flatten()) + b.num_rows for b in held) >= SHARD_TURNS:
                yield row()
                part, held = part + 1, []
    if held:
        yield row()


@F.pandas_udf(IntegerType())
def common_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of turns that two paths begin with in common; -1 if one is missing."""

    def count(x: bytes | None, y: bytes | None) -> int:
        if x is None or y is None:
            return -1
        size = min(len(x), len(y))
        differ = np.flatnonzero(np.frombuffer(x, np.uint8, size) != np.frombuffer(y, np.uint8, size))
        return (int(differ[0]) if len(differ) else size) // KEY

    return pd.Series([count(x, y) for x, y in zip(a, b, strict=True)], dtype="int32")


class DoubleArray:
    """A trie over ``turns``, the turn numbers of sorted sequences with ``lengths`` turns each."""

    def __init__(self, turns: np.ndarray, lengths: np.ndarray):
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        parents, children = self._edges(turns)
        # Turns are numbered as they appear from the root on, so the children of a node are close together.
        known, first, of = np.unique(children, return_index=True, return_inverse=True)
        number = np.empty(len(known), np.int64)
        number[np.argsort(first)] = np.arange(len(known))
        children = number[of]
        self.turns = number[np.searchsorted(known, turns)]
        self._pack(parents, children)

    def _edges(self, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Node and next turn of every edge, level by level; nodes have the number of their edge plus one."""
        at, parents, children, n = np.zeros(len(self.lengths), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, turns.dtype)], 0
        for depth in range(int(self.lengths.max(initial=0))):
            rows = np.flatnonzero(self.lengths > depth)
            node, turn = at[rows], turns[self.starts[rows] + depth]
            new = np.append(True, (node[1:] != node[:-1]) | (turn[1:] != turn[:-1]))
            at[rows] = n + np.cumsum(new)
            parents.append(node[new])
            children.append(turn[new])
            n += int(new.sum())
        return np.concatenate(parents), np.concatenate(children)

    def _pack(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Give the children of each node free slots at a common offset from their turn numbers."""
        order = np.lexsort((children, parents))
        begin = np.flatnonzero(np.append(True, np.diff(parents[order]) != 0)) if len(order) else np.zeros(0, np.int64)
        count = np.diff(np.append(begin, len(order)))
        slot, taken = np.zeros(len(parents) + 1, np.int64), np.zeros(2 * len(parents) + 2, bool)
        taken[0], low, top = True, 1, 1
        for b, n in zip(begin[count > 1].tolist(), count[count > 1].tolist()):
            edges = order[b : b + n]
            away = children[edges] - children[edges[0]]
            if top + TRIES + away[-1] >= len(taken):
                taken = np.append(taken, np.zeros(len(taken) + TRIES + int(away[-1]), bool))
            window = min(top + 1, low + 64 * TRIES)
            places = low + np.flatnonzero(~taken[low:window])[:TRIES]
            place = next((p for p in places.tolist() if not taken[p + away].any()), top)
            if place == top:  # free slots before are left to nodes with one child
                low = min(top, int(places[-1]) + 1 if len(places) else window)
            slot[edges + 1] = place + away
            taken[place + away] = True
            top = max(top, place + int(away[-1]) + 1)
        single = order[begin[count == 1]] + 1
        free = np.flatnonzero(~taken[:top])[: len(single)]
        slot[single] = np.concatenate([free, np.arange(top, top + len(single) - len(free))])
        size = int(slot.max()) + 1
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[slot[1:]] = slot[parents]
        self.base[slot[parents]] = slot[1:] - children

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1: the sequences that reach it and the slots they are at."""
        at = np.zeros(len(self.lengths), np.int64)
        for depth in range(int(self.lengths.max(initial=0))):
            rows = np.flatnonzero(self.lengths > depth)
            after = self.base[at[rows]] + self.turns[self.starts[rows] + depth]
            if (self.check[after] != at[rows]).any():
                raise AssertionError("a sequence left the trie it was packed into")
            at[rows] = after
            yield rows, after


def _ids_text(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _shard_nodes(row: dict) -> pa.RecordBatch:
    """All nodes of a shard's trie; those on its borders with a key, and counted for what is new here."""
    ids, lengths = np.array(row["ids"], np.int64), np.frombuffer(row["turns"], "<i8").astype(np.int64)
    turns, sizes = np.frombuffer(row["path"], f"V{KEY}"), np.frombuffer(row["sizes"], "<i8").astype(np.int64)
    halves = turns.view("<u8").reshape(-1, 2)
    order = np.lexsort(halves.T)
    new = np.append(True, (halves[order][1:] != halves[order][:-1]).any(1)) if len(order) else np.zeros(0, bool)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    trie = DoubleArray(number, lengths)
    n = len(trie.check)
    conv, members, weight, depth = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    conv[0], members[0], levels, end = ids.min(), len(ids), [], np.zeros(len(ids), np.int64)
    first, last = [0], [0]
    for k, (rows, at) in enumerate(trie.walk(), 1):
        np.minimum.at(conv, at, ids[rows])
        np.add.at(members, at, 1)
        weight[at], depth[at], end[rows] = sizes[trie.starts[rows] + k - 1], k, at
        levels.append(np.unique(at))
        first += at[:1].tolist() if rows[0] == 0 else []
        last += at[-1:].tolist() if rows[-1] == len(ids) - 1 else []
    saved, leaves, children = (members - 1) * weight, np.zeros(n, np.int64), np.bincount(trie.check[trie.check >= 0], minlength=n)
    leaves[children == 0] = 1
    for nodes in reversed(levels):
        np.add.at(saved, trie.check[nodes], saved[nodes])
        np.add.at(leaves, trie.check[nodes], leaves[nodes])

    # The first nodes of the first path were counted by an earlier shard.
    seen = np.array(first[: row["before"] + 1], np.int64)
    if len(seen):
        saved[seen] += np.cumsum(weight[seen][::-1])[::-1]
        children[seen[:-1]] -= 1
        leaves[seen] -= int(row["ended"])
    keys: dict[int, bytes] = {}
    for path, shared, nodes in ((row["first"], row["before"], first), (row["last"], row["after"], last)):
        digest = hashlib.md5(usedforsecurity=False)
        for k in range(shared + 1):
            digest.update(path[(k - 1) * KEY : k * KEY] if k else b"")
            keys[nodes[k]] = digest.digest()

    order = np.lexsort((ids, end))
    cuts = np.flatnonzero(np.append(True, np.diff(end[order]) != 0))
    texts = {int(end[order[a]]): _ids_text(ids[order[a:b]]) for a, b in zip(cuts, np.append(cuts[1:], len(order)))}
    used = np.flatnonzero(trie.check >= 0).tolist()
    used.append(0)
    above = trie.check[used]
    pieces = {s: [texts[s][i : i + PIECE_BYTES] for i in range(0, len(texts[s]), PIECE_BYTES)] for s in keys if s in texts}
    return pa.RecordBatch.from_pydict({
        "key": pa.array([keys.get(s) for s in used], pa.binary()),
        "parent_key": pa.array([keys.get(p) for p in above.tolist()], pa.binary()),
        "conv_id": conv[used], "depth": depth[used],
        "parent_conv_id": pa.array(conv[above], mask=above < 0),
        "n_convs": members[used], "n_children": children[used], "n_leaves": leaves[used], "saved": saved[used],
        "ends_sha256": pa.array([None if s in keys else hashlib.sha256(texts.get(s, b"")).hexdigest() for s in used], pa.string()),
        "task": pa.array([row["task"]] * len(used), pa.int32()), "part": pa.array([row["part"]] * len(used), pa.int32()),
        "ends": pa.array([pieces.get(s) for s in used], pa.list_(pa.binary())),
    })


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's sorted pieces; pieces of different shards are joined by a comma."""
    key, shard, digest = None, None, None

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for k, task, part, text in zip(*(batch[c].to_pylist() for c in ("key", "task", "part", "text")), strict=True):
            if k != key:
                if key is not None:
                    yield found()
                key, digest = k, hashlib.sha256()
            elif (task, part) != shard:
                digest.update(b",")
            shard = (task, part)
            digest.update(text)
    if key is not None:
        yield found()


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the ``conversations`` (``conv_id``, ``turns``).

    A node of depth d is a sequence of d turns (``role``, ``text``), the root the
    empty one; its members are the conversations that begin with it. Columns:
    ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, the smallest
    member of the node one turn shorter, null for the root; ``n_convs``, members;
    ``n_children``; ``n_leaves``, nodes without children below or at the node; ``saved``,
    the bytes of text that members share and a cache would spare, summed over the
    nodes below and the node; ``ends_sha256``, the SHA-256 of the ids, in ascending order and joined by
    commas, of the members that have no further turn.

    ``turns`` may be empty or null, which counts as empty. Rows without ``conv_id``
    are left out; an empty table has no node. The turns of one conversation take 24
    bytes each in one task; their texts are read once and never moved.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))

    def key(turn):  # the length keeps role and text apart
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))

    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, key), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long")).alias("sizes"),
    )
    paths = snapshot(paths, "conversation-paths")
    paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    shards = snapshot(paths.mapInArrow(_shards, SHARDS), "trie-shards")

    # One small row for each shard, so their order needs no more than one task.
    order = Window.orderBy("task", "part")
    borders = shards.select("task", "part", "first", "last").withColumns(
        {"previous": F.lag("last").over(order), "next": F.lead("first").over(order)}
    )
    borders = borders.select(
        "task", "part", common_turns("previous", "first").alias("before"), common_turns("last", "next").alias("after"),
        (F.octet_length("previous") / KEY).cast("int").alias("length"),
    ).withColumn("ended", F.coalesce(F.col("length") == F.col("before"), F.lit(False))).drop("length")
    nodes = shards.join(F.broadcast(borders), ["task", "part"]).mapInArrow(
        lambda batches: (_shard_nodes(row) for batch in batches for row in batch.to_pylist()), NODES
    )
    nodes = snapshot(nodes, "trie-nodes")

    bordering = nodes.where("key is not null")
    merged = bordering.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        *(F.sum(c).alias(c) for c in TOTALS),
    )
    pieces = bordering.select("key", "task", "part", F.posexplode("ends").alias("piece", "text"))
    digests = pieces.repartition("key").sortWithinPartitions("key", "task", "part", "piece").mapInArrow(_hashed, "key binary, ends_sha256 string")
    merged = merged.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
    merged = snapshot(merged, "trie-borders")

    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").select("parent_key", *(c for c in RESULT if c != "parent_conv_id"))
    below = below.unionByName(merged.where("depth > 0").drop("key")).join(parents, "parent_key")
    root = merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return inner.where("parent_key is null").select(*RESULT).unionByName(below.select(*RESULT)).unionByName(root.select(*RESULT))
