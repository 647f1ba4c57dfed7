"""Exact k-means over integer vectors that are stored as codes into subvector dictionaries.

Vectors are encoded once: for each part of the table and each block of
neighbouring dimensions, the distinct subvectors form a dictionary, and every
vector keeps only its code. Nothing is lost or approximated. In each round the
squared distance of every dictionary entry to every centroid is computed once; a
vector's distance is the sum of the entries its codes name. Sums for the new
centroids are taken the same way, by counting codes. All arithmetic is on
integers, so the result does not depend on the order or number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.operators.common import snapshot

CHUNK_ROWS = 1 << 14  # vectors that share their dictionaries
LARGEST = 1 << 27  # integers beyond this are clipped, so that distances stay exact
ENCODED = "ids array<bigint>, sizes binary, entries binary, codes binary"

Block = tuple[np.ndarray, np.ndarray]  # distinct subvectors, and the code of each vector


@dataclass(frozen=True)
class Clustering:
    """``vectors`` with ``vec_id, cluster, distance``; ``centroids`` with ``cluster, centroid``."""

    vectors: DataFrame
    centroids: DataFrame


def _joined(left: Block, right: Block) -> Block:
    """The dictionary of two neighbouring blocks taken as one."""
    pairs, codes = np.unique(left[1] * len(right[0]) + right[1], return_inverse=True)
    return np.hstack([left[0][pairs // len(right[0])], right[0][pairs % len(right[0])]]), codes


def _work(blocks: list[Block]) -> int:
    """Steps that one round takes: a product per dictionary value and a look-up per code."""
    return sum(words.size + len(codes) for words, codes in blocks)


def dictionaries(values: np.ndarray) -> list[Block]:
    """Blocks of dimensions, as wide as repeated subvectors make worthwhile."""
    blocks = []
    for column in values.T:
        words, codes = np.unique(column, return_inverse=True)
        blocks.append((words[:, None], codes))
    while len(blocks) > 1:
        wider = [_joined(a, b) for a, b in zip(blocks[::2], blocks[1::2])] + blocks[len(blocks) // 2 * 2 :]
        if _work(wider) >= _work(blocks):
            break
        blocks = wider
    return blocks


def _packed(ids: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    blocks = dictionaries(values)
    sizes = np.array([words.shape for words, _ in blocks], "<i4")
    entries = b"".join(words.astype("<i4").tobytes() for words, _ in blocks)
    codes = np.array([codes for _, codes in blocks], "<u2" if sizes[:, 0].max() <= 1 << 16 else "<u4")
    lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
    columns = [lists, *(pa.array([x], pa.binary()) for x in (sizes.tobytes(), entries, codes.tobytes()))]
    return pa.RecordBatch.from_arrays(columns, names=["ids", "sizes", "entries", "codes"])


def _encode(batches: Iterator[pa.RecordBatch], scale: float, dimensions: int) -> Iterator[pa.RecordBatch]:
    ids, values = [], []
    for batch in batches:
        components = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
        for i in range(0, len(components), CHUNK_ROWS):
            ids.append(batch["vec_id"].slice(i, CHUNK_ROWS))
            whole = np.floor(components[i : i + CHUNK_ROWS] * scale)
            values.append(np.clip(whole, -LARGEST, LARGEST).astype(np.int64))
            if sum(map(len, ids)) >= CHUNK_ROWS:
                yield _packed(pa.concat_arrays(ids), np.concatenate(values))
                ids, values = [], []
    if sum(map(len, ids)):
        yield _packed(pa.concat_arrays(ids), np.concatenate(values))


def _blocks(row: dict) -> list[Block]:
    """The blocks that ``_packed`` stored in a row."""
    sizes = np.frombuffer(row["sizes"], "<i4").reshape(-1, 2).astype(np.int64)
    entries, at, words = np.frombuffer(row["entries"], "<i4").astype(np.int64), 0, []
    for count, width in sizes:
        words.append(entries[at : at + count * width].reshape(count, width))
        at += count * width
    kind = "<u2" if sizes[:, 0].max() <= 1 << 16 else "<u4"
    return list(zip(words, np.frombuffer(row["codes"], kind).reshape(len(sizes), -1), strict=True))


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smallest of equals) and the squared distance."""
    total, first = np.zeros((len(blocks[0][1]), len(centroids)), np.int64), 0
    for words, codes in blocks:
        part = centroids[:, first : first + words.shape[1]]
        total += ((words[:, None, :] - part[None]) ** 2).sum(2)[codes]
        first += words.shape[1]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per cluster the number of vectors (``dimension`` -1) and the sum of each component."""
    count, dimensions = centroids.shape
    total = np.zeros((count, dimensions + 1), np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            blocks, first = _blocks(row), 1
            cluster = nearest(blocks, centroids)[0]
            total[:, 0] += np.bincount(cluster, minlength=count)
            for words, codes in blocks:
                used = np.bincount(cluster * len(words) + codes, minlength=count * len(words)).reshape(count, -1)
                total[:, first : first + words.shape[1]] += used @ words
                first += words.shape[1]
    cluster, dimension = np.divmod(np.arange(total.size, dtype=np.int32), dimensions + 1)
    yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(dimension - 1), pa.array(total.ravel())], names=["cluster", "dimension", "total"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            cluster, distance = nearest(_blocks(row), centroids)
            columns = [pa.array(row["ids"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: float = 1024.0, dimensions: int = 64
) -> Clustering:
    """Group ``vectors`` (``vec_id``, ``embedding``; other columns are ignored) around centroids.

    Vectors with another number of components than ``dimensions``, or with one
    that is null or not finite, are left out. Components become ``floor(scale * x)``,
    clipped at 2**27. The first centroids are the vectors whose ``seed:vec_id``
    has the smallest SHA-256, so fewer vectors than ``clusters`` give fewer
    centroids. Each round moves every centroid that has vectors to the floor of
    their mean. Equal distances go to the smaller number. Repeated rows and rows
    without an id count as vectors of their own; an empty table gives no clusters.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    kept = kept.where((F.size("embedding") == dimensions) & finite)
    encoded = snapshot(kept.mapInArrow(lambda batches: _encode(batches, scale, dimensions), ENCODED), "encoded-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "embedding").limit(clusters).select("embedding").collect()
    centroids = np.array([r["embedding"] for r in first], np.float64).reshape(-1, dimensions)
    centroids = np.clip(np.floor(centroids * scale), -LARGEST, LARGEST).astype(np.int64)
    if len(centroids):
        for _ in range(rounds):
            sums = encoded.mapInArrow(lambda batches, c=centroids: _sums(batches, c), "cluster int, dimension int, total long")
            sums = sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect()
            total = np.zeros((len(centroids), dimensions + 1), np.int64)
            for r in sums:
                total[r["cluster"], r["dimension"] + 1] = r["total"]
            filled = total[:, 0] > 0
            centroids = centroids.copy()
            centroids[filled] = total[filled, 1:] // total[filled, :1]
    found = encoded.mapInArrow(lambda batches: _assigned(batches, centroids), "vec_id long, cluster int, distance long")
    named = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return Clustering(snapshot(found, "clusters"), named)


def cluster_digests(clustering: Clustering) -> DataFrame:
    """Each vector with the distances summed over its cluster and over all, and its centroid's SHA-256.

    A sum too large for a long is null.
    """
    sums = clustering.vectors.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    sums = {r["cluster"]: int(r["total"]) for r in sums.collect()}  # one row per cluster

    def as_long(total: int) -> int | None:
        return total if total < 1 << 63 else None

    totals = [(k, as_long(n), as_long(sum(sums.values()))) for k, n in sorted(sums.items())]
    totals = clustering.vectors.sparkSession.createDataFrame(totals, "cluster int, cluster_inertia long, inertia long")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    clusters = F.broadcast(totals.join(clustering.centroids.select("cluster", digest.alias("centroid_sha256")), "cluster"))
    return clustering.vectors.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
