"""Token files: documents as frequency-ranked ids in byte-aligned variable-length coding.

Every id is replaced by its rank, 0 for the most frequent, and stored in one to
four bytes. Two bits per id give its length; they stand apart from the ids, in
control bytes for four ids each, so a reader finds all lengths by one table
lookup per control byte. A file is a Parquet folder with one row per document in
ascending ``doc_id`` order, beside a small folder with the id of each rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm.packing import with_end
from tracemill.llm.textbytes import chunks, text_buffers
from tracemill.llm.tokens import piece_encoder
from tracemill.operators.common import snapshot

# Lengths of the four ids that each control byte describes.
LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def encode_ranks(ranks: np.ndarray, borders: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and id bytes of each document ``ranks[borders[i]:borders[i + 1]]``."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]].tobytes()
    sizes = np.diff(borders)
    groups = -(-sizes // 4)
    at = np.concatenate([[0], np.cumsum(groups)])
    slots = np.zeros(int(at[-1]) * 4, np.uint8)
    slots[np.arange(len(ranks)) + np.repeat(4 * at[:-1] - borders[:-1], sizes)] = code
    control = (slots.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes()
    ends = np.concatenate([[0], np.cumsum(code.astype(np.int64) + 1)])[borders]
    return (
        [control[a:b] for a, b in zip(at[:-1], at[1:], strict=True)],
        [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)],
    )


def decode_ranks(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ranks of all documents, whose control bytes and id bytes follow one another."""
    groups = -(-sizes // 4)
    slots = np.arange(int(sizes.sum())) + np.repeat(4 * (np.cumsum(groups) - groups) - (np.cumsum(sizes) - sizes), sizes)
    length = LENGTHS[control].ravel()[slots].astype(np.int64)
    start = np.cumsum(length) - length
    ranks, data = data[start].astype(np.uint32), np.concatenate([data, np.zeros(3, np.uint8)])
    for k in (1, 2, 3):
        more = np.flatnonzero(length > k)
        if len(more):
            ranks[more] |= data[start[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _rows(doc_ids: pa.Array, sizes, control, data, **more) -> pa.RecordBatch:
    columns = {"doc_id": doc_ids, "n_tokens": pa.array(sizes, pa.int64()), "control": pa.array(control, pa.binary()), "data": pa.array(data, pa.binary())}
    return pa.RecordBatch.from_pydict(columns | more)


def _tokenize(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Documents coded by plain ids, then one row with the task's count of each id."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        text, offsets = text_buffers(batch["text"])
        for i, j in chunks(offsets, 1 << 21):
            ids, counts = piece_encoder(path).encode(text[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            ids, borders = with_end(ids, counts, end_id)
            found = np.bincount(ids, minlength=len(seen))
            found[: len(seen)] += seen
            seen = found
            yield _rows(batch["doc_id"].slice(i, j - i), np.diff(borders), *encode_ranks(ids, borders), used=pa.nulls(j - i, pa.binary()))
    if len(seen):
        yield _rows(pa.nulls(1, pa.int64()), [-1], [None], [None], used=pa.array([seen.astype("<i8").tobytes()], pa.binary()))


def _batch_ranks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sizes = batch["n_tokens"].to_numpy()
    return decode_ranks(text_buffers(batch["control"])[0], text_buffers(batch["data"])[0], sizes), sizes


def _rerank(batches: Iterator[pa.RecordBatch], rank: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            ids, sizes = _batch_ranks(batch)
            yield _rows(batch["doc_id"], sizes, *encode_ranks(rank[ids], np.concatenate([[0], np.cumsum(sizes)])))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the part of the file and the number of ids before each document in that part."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = before + np.cumsum(batch["n_tokens"].to_numpy())
        start = np.concatenate([[before], ends[:-1]]) if len(ends) else ends
        before = int(ends[-1]) if len(ends) else before
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(ends), part), pa.int32()), pa.array(start, pa.int64())],
            names=[*batch.schema.names, "part", "part_start"],
        )


CODED = "doc_id long, n_tokens long, control binary, data binary"


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for x in batch["used"].drop_null():
            new = np.frombuffer(x.as_py(), "<i8")
            a, b = (new, total) if len(new) >= len(total) else (total, new)
            total = a.copy()
            total[: len(b)] += b
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], names=["id", "n"])


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) into a new token file.

    Null and empty texts hold ``end_id`` only, which ends every document. Equal
    ids of documents and null ids, which come first, are written as they are.
    """
    coded = snapshot(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            lambda batches: _tokenize(batches, tokenizer, end_id), f"{CODED}, used binary"
        ),
        "token-ids",
    )
    # One row per id of the vocabulary at most, so the ranks fit into any task.
    used = coded.where("n_tokens < 0").select("used").mapInArrow(_id_counts, "id long, n long")
    used = sorted(used.groupBy("id").agg(F.sum("n").alias("n")).collect(), key=lambda r: (-r["n"], r["id"]))
    ids = np.array([r["id"] for r in used], np.int64)
    rank = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank[ids] = np.arange(len(ids))
    spark = docs.sparkSession
    spark.createDataFrame([(k, int(i)) for k, i in enumerate(ids)], "rank long, id long").coalesce(1).write.parquet(os.path.join(path, "ranks"))
    (
        coded.where("n_tokens >= 0").drop("used")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")  # finding the ranges reads ids only
        .mapInArrow(lambda batches: _rerank(batches, rank), CODED)
        .mapInArrow(_place, f"{CODED}, part int, part_start long")
        .write.parquet(os.path.join(path, "documents"))
    )


def _decode(batches: Iterator[pa.RecordBatch], ids: np.ndarray, digest: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        ranks, sizes = _batch_ranks(batch)
        raw, ends = memoryview(ids[ranks].astype("<u4").tobytes()), 4 * np.cumsum(sizes)
        spans = [raw[a:b] for a, b in zip(ends - 4 * sizes, ends, strict=True)]
        content = pa.array([zlib.crc32(x) for x in spans], pa.int64()) if digest else pa.array([bytes(x) for x in spans], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["start"], batch["n_tokens"], content],
            names=["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"],
        )


def read_token_file(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of a file.

    ``ids`` holds little-endian unsigned 32-bit ids; with ``digest`` their
    CRC-32 ``ids_crc32`` stands in its place.
    """
    ranks = spark.read.parquet(os.path.join(path, "ranks")).orderBy("rank").collect()
    ids = np.array([r["id"] for r in ranks], np.uint32)
    docs = spark.read.parquet(os.path.join(path, "documents"))
    totals = docs.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r["n"] for r in totals)])
    before = F.broadcast(  # one row per part of the file
        spark.createDataFrame([(r["part"], int(s)) for r, s in zip(totals, starts)], "part int, before long")
    )
    return (
        docs.join(before, "part")
        .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "control", "data")
        .mapInArrow(
            lambda batches: _decode(batches, ids, digest),
            "doc_id long, start long, n_tokens long, " + ("ids_crc32 long" if digest else "ids binary"),
        )
    )
