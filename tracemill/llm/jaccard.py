"""Documents that share most of their word n-grams, as groups of linked documents.

The join is the product of the sparse document-by-n-gram matrix with its
transpose, computed in blocks. Three exact bounds keep it small. A partner must
share at least the threshold's part of a document's n-grams, so documents with
fewer n-grams found elsewhere drop out. Linked documents share one of their
rarest n-grams, so only documents joined through such n-grams meet in a block.
Pairs in a block are dropped when their sizes or overlap are below the bound.
Documents with equal sets count once, and a block returns a spanning forest of
its links instead of all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.llm.blocks import QUESTIONS, answered, answers_of, distinct, in_order, into_blocks, questions, summed
from tracemill.llm.components import connected_components
from tracemill.llm.textbytes import U64, gram_hashes, mix, text_buffers, word_hashes
from tracemill.operators.common import snapshot

BLOCK_ROWS = 1000  # distinct sets in each side of a matrix block


def shingle_sets(text: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``n``-word shingles, and the size of each set.

    A text with fewer words has its whole word sequence as its only shingle.
    """
    words, counts = word_hashes(*text_buffers(text))
    ends = np.cumsum(counts)
    grams = np.concatenate([gram_hashes(words, n), np.zeros(min(n - 1, len(words)), U64)])
    last = np.zeros(len(words), bool)
    for k in range(1, n):
        last[(ends - k)[counts >= k]] = True
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        start = ends[i] - counts[i]
        grams[start] = mix(gram_hashes(words[start : ends[i]], counts[i]) + U64(counts[i]))[0]
        last[start] = False
    grams, sizes = grams[~last], np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    ends = np.cumsum(sizes)
    for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[(ends - sizes)[sizes > 0]] = True
    return grams[new], np.diff(np.concatenate([[0], np.cumsum(new)])[np.concatenate([[0], ends])])


def _candidates(table: pa.Table, answers: pa.Table, n: int, percent: int) -> pa.Table:
    """Set sizes of all documents; the set itself, rarest n-gram first, where it may have a partner."""
    table = in_order(table)
    grams, sizes = shingle_sets(table["text"], n)
    found = answers_of(answers, 0)[np.searchsorted(distinct(grams)[0], grams)]
    ends = np.cumsum(sizes)
    shared = np.diff(np.concatenate([[0], np.cumsum(found > 1)])[np.concatenate([[0], ends])])
    set_ids, sets = [None] * len(sizes), [None] * len(sizes)
    for i in np.flatnonzero((sizes > 0) & (100 * shared >= percent * sizes)):
        a, b = ends[i] - sizes[i], ends[i]
        set_ids[i] = int.from_bytes(hashlib.blake2b(grams[a:b].tobytes(), digest_size=8).digest(), "little", signed=True)
        order = np.lexsort((grams[a:b], found[a:b]))
        alone = int((found[a:b] == 1).sum())
        sets[i] = np.concatenate([[U64(alone)], grams[a:b][order]]).astype("<u8").tobytes()
    return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(set_ids, pa.int64()), "grams": pa.array(sets, pa.binary())})


def _rare(batches, percent: int):
    """The rarest n-grams of each set: any partner has one of them among its own rarest."""
    for batch in batches:
        ids, grams = [np.zeros(0, np.int64)], [np.zeros(0, U64)]
        for set_id, data in zip(batch["set_id"].to_pylist(), batch["grams"], strict=True):
            values = np.frombuffer(data.as_buffer(), "<u8")
            size = len(values) - 1
            prefix = size - -(-percent * size // 100) + 1
            rare = values[1 + int(values[0]) : 1 + prefix]  # n-grams found nowhere else lead nowhere
            ids.append(np.full(len(rare), set_id))
            grams.append(rare)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(grams).view(np.int64))], names=["set_id", "gram"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each two sets: the incidence matrix times its transpose."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = count[columns] > 1
    rows, columns = rows[useful], (np.cumsum(count > 1) - 1)[columns[useful]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 1024
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        total += part @ part.T
    return total.astype(np.int64)


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links of one block as edges from each set to the first set that it is joined to."""
    ids = table["set_id"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), "<u8")[1:] for x in table["grams"]]
    sizes, common = np.array([len(s) for s in sets]), overlaps(sets)
    np.fill_diagonal(common, sizes)
    union = sizes[:, None] + sizes[None, :] - common
    link = 100 * common >= percent * union
    label, old = np.arange(len(ids)), None
    while old is None or (label != old).any():
        old, label = label, np.where(link, label[None, :], len(ids)).min(1)
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"a": ids[moved], "b": ids[label[moved]]})


def jaccard_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``n``-word shingles (A-Z
    lowered) have at least ``percent`` hundredths of their union in common.
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and
    empty texts have no shingles and stay alone. Only ``doc_id`` and ``text``
    are read, so other columns may have any name.
    """
    blocks = into_blocks(docs)
    buckets = blocks.buckets(0.15)

    def ask(table: pa.Table) -> pa.Table:
        keys, amounts = distinct(shingle_sets(table["text"], n)[0])
        return pa.Table.from_batches([questions(table["block"][0].as_py(), 0, keys, amounts, buckets)])

    replies = answered(blocks.docs.groupBy("block").applyInArrow(ask, QUESTIONS), summed)
    sized = snapshot(
        blocks.docs.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
            lambda table, answers: _candidates(table, answers, n, percent), "doc_id long, n_shingles long, set_id long, grams binary"
        ),
        "shingle-sets",
    )
    alone = sized.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    near = sized.where("set_id is not null")
    sets = snapshot(near.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("grams").alias("grams")), "distinct-sets")

    rare = sets.select("set_id", "grams").mapInArrow(lambda b: _rare(b, percent), "set_id long, gram long")
    hubs = rare.groupBy("gram").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    touching = rare.join(hubs, "gram").where("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    clusters = snapshot(connected_components(touching).withColumnRenamed("node", "set_id"), "clusters")
    parts = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))

    # Sets of a large cluster are dealt into parts, and each two parts meet in one block.
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    members = (
        clusters.join(parts, "component").join(sets, "set_id")
        .select("component", "set_id", "grams", "parts", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .where("parts = 1 or own != other")
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    links = members.select("component", "low", "high", "set_id", "grams").groupBy("component", "low", "high").applyInArrow(
        lambda table: _linked(table, percent), "a long, b long"
    )
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    groups = sets.select("set_id", "doc_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return alone.union(
        near.select("doc_id", "n_shingles", "set_id").join(groups.join(first, "component").select("set_id", "component_id"), "set_id")
        .select("doc_id", "n_shingles", "component_id")
    )
