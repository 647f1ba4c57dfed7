"""Find benchmark items inside documents of any length, with Spark expressions only.

An item is found when a document has at least ``percent`` hundredths of its
distinct five-word shingles. The item may then miss only a few of them, so among
a slightly larger number of its shingles with the smallest hashes, its MinHash
signature, at least one is in the document, however long that is. Items are
partitioned by size, and each partition has the signature length that its
largest items need. Documents that hold a signature value are verified by exact
shingle containment. An item of fewer than five words is one shingle of its own
length, and is found where a document has just these words in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.operators.common import snapshot

WORDS = 5
_SPACE = r"[\x20\x09-\x0D]+"


def _words(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the ``words`` of the lower-cased texts."""
    words = F.filter(F.split(F.lower("text"), _SPACE), lambda w: w != "")
    # The one-element generator keeps the planner from splitting the text anew for every shingle.
    return rows.select(*keys, F.explode(F.array(words)).alias("words"))


def _shingled(rows: DataFrame, key: str, n: int = WORDS) -> DataFrame:
    """One row per ``n``-word shingle of the lower-cased texts, as its hash."""
    hashes = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(F.col("words"), i + k) for k in range(1, n))),
    )
    return _words(rows, key).select(key, F.explode(hashes).alias("shingle"))


def _short_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Items of one to four words found in documents; None if there is no such item."""
    sized = _words(benchmark, "item_id", "text").where(F.size("words").between(1, WORDS - 1))
    sized = snapshot(sized.select("item_id", "text", F.size("words").alias("n")).distinct(), "short-items")
    found = None
    for n in sorted(r["n"] for r in sized.select("n").distinct().collect()):
        items = _shingled(sized.where(F.col("n") == n), "item_id", n).distinct()
        part = _shingled(docs, "doc_id", n).join(items, "shingle").select("doc_id", "item_id").distinct()
        found = part if found is None else found.unionByName(part)
    return None if found is None else found.distinct().select("doc_id", "item_id", F.lit(1).cast("long").alias("n_shingles"), F.lit(1).cast("long").alias("n_shared"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_shared`` for each item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Null texts and texts without words hold
    nothing, and such items are never found. Equal ids count as one document or
    item, and rows without an id are left out.
    """
    docs, benchmark = docs.select("doc_id", "text"), benchmark.select("item_id", "text")
    items = _shingled(benchmark, "item_id").distinct()
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    items = snapshot(items.join(sizes, "item_id"), "benchmark-shingles")
    largest = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    signature = largest - F.ceil(largest * percent / 100) + 1
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))
    signatures = items.withColumn("place", place).where(F.col("place") <= signature).select("item_id", "shingle")

    candidates = snapshot(_shingled(docs, "doc_id").join(signatures, "shingle").select("doc_id", "item_id").distinct(), "candidates")
    held = _shingled(docs.join(candidates.select("doc_id").distinct(), "doc_id"), "doc_id")
    shared = held.join(items, "shingle").join(candidates, ["doc_id", "item_id"], "left_semi")
    long_items = (
        shared.groupBy("doc_id", "item_id", "n_shingles").agg(F.countDistinct("shingle").alias("n_shared"))
        .where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
    )
    short_items = _short_items(docs, benchmark)
    return long_items if short_items is None else long_items.unionByName(short_items)
