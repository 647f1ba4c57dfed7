"""Pack tokenized documents into sequences of a fixed capacity by best-fit decreasing.

Items are taken from the longest to the shortest and each goes into the open
sequence with the least room that still holds it; a segment tree over the
remaining capacities finds that sequence in logarithmic time. Because items of
one length are interchangeable, the plan is made from the number of items of
each length alone: it has a few thousand rows at any corpus size, and every
document then finds its place by its rank among the items of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.llm.textbytes import chunks, text_buffers
from tracemill.llm.tokens import forget_pieces, piece_encoder
from tracemill.operators.common import snapshot

PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"
PIECE_DIGESTS = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, nth long"


class CapacityTree:
    """Segment tree over remaining capacities; finds the smallest one in use from a bound on."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.size)

    def add(self, room: int, by: int) -> None:
        i = room + self.size
        while i:
            self.used[i] += by
            i >>= 1

    def tightest(self, length: int) -> int | None:
        i = length + self.size
        if self.used[i]:
            return length
        while i > 1:
            if i % 2 == 0 and self.used[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.used[2 * i] else 2 * i + 1
                return i - self.size
            i >>= 1
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Places for ``counts[length]`` items of each length.

    A row ``(length, low, high, sequence, per_sequence, offset)`` puts the items
    with rank ``low <= rank < high`` among those of their length into
    consecutive sequences from ``sequence`` on, ``per_sequence`` into each,
    beginning at ``offset``. Equal steps for equal sequences are one row.
    """
    tree = CapacityTree(capacity)
    open_at: dict[int, list[tuple[int, int]]] = {}
    plan, made = [], 0

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            open_at.setdefault(room, []).append((first, n))
            tree.add(room, 1)

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        left, low = counts[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first, n = made, -(-left // (capacity // length))
                made += n
            else:
                first, n = open_at[room].pop()
                tree.add(room, -1)
            # A sequence that took one item is now the tightest, so it is filled up first.
            fit, at = room // length, capacity - room
            full = min(n, left // fit)
            for sequences, each in ((full, fit), (1, left - full * fit)):
                if sequences and each and n and left:
                    each = min(each, fit)
                    plan.append((length, low, low + sequences * each, first, each, at))
                    keep(room - each * length, first, sequences)
                    low, left = low + sequences * each, left - sequences * each
                    first, n = first + sequences, n - sequences
            keep(room, first, n)
    return plan


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each document followed by ``end_id``, and the borders of the documents."""
    return np.insert(ids, np.cumsum(counts), end_id), np.concatenate([[0], np.cumsum(counts + 1)])


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int, digest: bool):
    seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
    for batch in batches:
        data, offsets = text_buffers(batch["text"])
        for i, j in chunks(offsets, 1 << 21):
            at = offsets[i : j + 1] - offsets[i]
            ids, counts = piece_encoder(path).encode(data[offsets[i] : offsets[j]], at)
            ids, borders = with_end(ids, counts, end_id)
            sizes = np.diff(borders)
            n = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            first = sizes - (n - 1) * capacity
            start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[doc])
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            raw, begin = memoryview(ids.astype("<u4").tobytes()), borders[:-1][doc] + start
            spans = [raw[4 * a : 4 * b] for a, b in zip(begin, begin + length, strict=True)]
            content = pa.array([zlib.crc32(x) for x in spans], pa.int64()) if digest else pa.array([bytes(x) for x in spans], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(i, j - i).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int32()), content, pa.array(np.full(len(doc), part), pa.int32()), pa.array(nth)],
                names=["doc_id", "piece", "start", "length", "ids_crc32" if digest else "ids", "part", "nth"],
            )
    forget_pieces()  # the next task may run in another worker, and each would keep its own


def _plan_table(plan: list[tuple[int, ...]]) -> pa.Table:
    """The plan as an Arrow table, which Spark reads without starting Python workers."""
    columns = np.array(plan, np.int64).reshape(-1, 6).T
    return pa.table(dict(zip(("length", "low", "high", "first", "each", "at"), columns, strict=True)))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, digest: bool = False
) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document
    is its ids from the file ``tokenizer`` followed by ``end_id``, so null and
    empty texts are one id long. Only documents longer than ``capacity`` are
    cut, the first piece being the shorter one. ``ids`` holds little-endian
    unsigned 32-bit ids; with ``digest`` their CRC-32 ``ids_crc32`` stands in
    its place. Repeated rows and null ids are packed as documents of their own.
    """
    pieces = snapshot(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            lambda batches: _cut(batches, tokenizer, capacity, end_id, digest),
            PIECE_DIGESTS if digest else PIECES,
        ),
        "pieces",
    )
    spark = docs.sparkSession
    in_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in in_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = F.broadcast(
        spark.createDataFrame(_plan_table(best_fit_plan(counts, capacity)))
    )
    parts_before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = in_part.select("length", "part", F.coalesce(F.sum("n").over(parts_before), F.lit(0)).alias("before"))
    rank = F.col("nth") + F.col("before")
    return (
        pieces.join(before, ["length", "part"])
        .withColumn("nth", rank)
        .join(plan, (pieces["length"] == plan["length"]) & F.col("nth").between(F.col("low"), F.col("high") - 1))
        .select(
            "doc_id", "piece", "start", pieces["length"].cast("long").alias("length"), "ids_crc32" if digest else "ids",
            (F.col("first") + F.expr("(nth - low) div each")).alias("sequence_id"),
            (F.col("at") + (F.col("nth") - F.col("low")) % F.col("each") * pieces["length"]).alias("offset"),
        )
    )
