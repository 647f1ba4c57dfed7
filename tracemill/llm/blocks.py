"""Corpus-wide counts for the distinct keys of each block of documents.

Documents are dealt into blocks of a few MB. Every block asks about each of its
distinct 64-bit keys (hashes of words, word n-grams or byte strings) once; the
questions of all blocks are brought together by key, answered, and the answers
go back to the blocks. A key therefore reaches a task at most once per block, so
no frequent key makes a task large, and nothing is gathered or broadcast.
Questions travel as sorted differences, a few bytes per key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.textbytes import U64, pack, release_memory, unpack
from tracemill.llm.tokens import forget_pieces

BLOCK_BYTES = 2 << 20  # of the planner's size estimate, about 4 MB of text
BUCKET_KEYS = 1 << 20
MAX_ROW_BYTES = 64 << 10
SLICES = 8
QUESTIONS = "kind int, bucket int, block int, n int, keys binary, amounts binary"
ANSWERS = "kind int, bucket int, block int, n int, answers binary"


@dataclass(frozen=True)
class Blocks:
    """Documents with a ``block`` number, how many blocks there are, and the estimated size in bytes.

    ``docs`` are dealt by block, ``rows`` are the same where they were read.
    """

    docs: DataFrame
    rows: DataFrame
    count: int
    size: int

    def buckets(self, keys_per_byte: float) -> int:
        return max(12, int(2 * self.size * keys_per_byte) // BUCKET_KEYS + 1)


def _range_of(borders: np.ndarray) -> Callable:
    def find(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids.fillna(-(2**63)).to_numpy(np.int64), "right").astype(np.int32))

    return F.pandas_udf(find, "int")


def into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, by_range: bool = False, **columns: Column) -> Blocks:
    """Deal ``doc_id`` and ``text`` (and further named columns) into blocks of ``block_bytes``.

    With ``by_range`` the blocks are ranges of ``doc_id`` in ascending order.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *(c.alias(name) for name, c in columns.items()),
    )
    # The planner knows the size of stored tables; reading all texts to add up their lengths
    # would cost as much as a whole pass. Estimates of joins can be far too high, rows can't.
    size = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    size = min(size, docs.count() * MAX_ROW_BYTES)
    count = max(1, -(-size // block_bytes))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int")
    if by_range and count > 1:
        shares = [k / count for k in range(1, count)]
        borders = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * count))).first()[0]
        block = _range_of(np.array(borders or [], np.int64))(F.col("doc_id"))
    elif by_range:
        block = F.lit(0)
    rows = docs.withColumn("block", block)
    return Blocks(rows.repartition(max(count // 2, 12), "block"), rows, count, size)


def questions(block: int, kind: int, keys: np.ndarray, amounts: np.ndarray | None, buckets: int) -> pa.RecordBatch:
    """Rows that ask about the sorted distinct ``keys``; ``amounts`` is what the block adds to each."""
    forget_pieces()
    bucket = ((keys >> U64(32)) * U64(buckets)) >> U64(32)
    cuts = np.flatnonzero(np.diff(bucket, prepend=U64(2**63))) if len(keys) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(keys))
    spans = list(zip(cuts.tolist(), ends.tolist(), strict=True)) if len(keys) else []
    return pa.RecordBatch.from_arrays(
        [
            pa.array([kind] * len(spans), pa.int32()),
            pa.array(bucket[cuts].astype(np.int32)),
            pa.array([block] * len(spans), pa.int32()),
            pa.array([b - a for a, b in spans], pa.int32()),
            pa.array([pack(np.diff(keys[a:b], prepend=U64(0))) for a, b in spans], pa.binary()),
            pa.array([b"" if amounts is None else pack(amounts[a:b]) for a, b in spans], pa.binary()),
        ],
        names=["kind", "bucket", "block", "n", "keys", "amounts"],
    )


def summed(keys: np.ndarray, amounts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Answer each key with the sum of its amounts over all blocks."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    out = np.empty(len(keys), U64)
    out[order] = np.repeat(np.add.reduceat(amounts[order], first), np.diff(np.append(first, len(keys))))
    return out


def seen_earlier(keys: np.ndarray, amounts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Answer 1 where a block with a smaller number asks about the key, too."""
    order = np.lexsort((blocks, keys))
    ranked = keys[order]
    out = np.empty(len(keys), U64)
    out[order] = np.concatenate([[False], ranked[1:] == ranked[:-1]])
    return out


def replies(table: pa.Table, answer: Callable) -> pa.Table:
    """Answers to the questions of all blocks about the keys of one bucket."""
    sizes = table["n"].to_numpy()
    rows = list(zip(sizes, table["keys"], table["amounts"], strict=True))
    keys = np.concatenate([np.cumsum(unpack(k.as_py(), n), dtype=U64) for n, k, _ in rows])
    amounts = np.concatenate([unpack(a.as_py(), n) for n, _, a in rows])  # zeros where none were sent
    blocks, found = np.repeat(table["block"].to_numpy(), sizes), np.empty(len(keys), U64)
    for part in range(SLICES):  # equal keys are in one slice; sorting needs many times its memory
        at = np.flatnonzero(keys % U64(SLICES) == part)
        if len(at):
            found[at] = answer(keys[at], amounts[at], blocks[at])
    ends = np.cumsum(sizes)
    packed = [pack(found[b - n : b]) for n, b in zip(sizes, ends, strict=True)]
    release_memory()
    kept = table.select(["kind", "bucket", "block", "n"])
    return kept.append_column("answers", pa.array(packed, pa.binary()))


def answered(asked: DataFrame, answer: Callable) -> DataFrame:
    """Bring the questions of all blocks together by key and answer them."""
    return asked.groupBy("kind", "bucket").applyInArrow(lambda table: replies(table, answer), ANSWERS)


def answers_of(table: pa.Table, kind: int) -> np.ndarray:
    """Answers to a block's questions of one kind, in the order of its sorted keys."""
    rows = sorted(
        (b, n, a) for k, b, n, a in zip(*(table[c].to_pylist() for c in ("kind", "bucket", "n", "answers")), strict=True) if k == kind
    )
    return np.concatenate([np.zeros(0, U64), *(unpack(a, n) for _, n, a in rows)])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    ranked = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return ranked[first], np.diff(np.append(first, len(keys))).astype(U64)


def in_order(table: pa.Table) -> pa.Table:
    """A block's documents in an order that does not depend on how they arrived."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
