"""Jobs over a folder of corpus tables; each takes ``(spark, tables folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm.centroids import cluster_digests, cluster_vectors
from tracemill.llm.contamination import find_benchmark_items
from tracemill.llm.jaccard import jaccard_groups
from tracemill.llm.linear import quality_scores
from tracemill.llm.packing import pack_documents
from tracemill.llm.perplexity import quality_rules
from tracemill.llm.personal import KINDS, find_personal_data, spans_text
from tracemill.llm.substrings import remove_repeated_strings
from tracemill.llm.suffixtree import score_texts
from tracemill.llm.tokenfile import read_token_file, write_token_file
from tracemill.llm.tokens import tokenizer_path
from tracemill.llm.toxicity import toxicity_scores
from tracemill.session import RECOMMENDED_CONF, work_path

GOOD_FROM = 0.3  # quality score from which a text counts as good
TOXIC_FROM = 0.5  # toxicity score from which a text counts as toxic


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table of the folder. Whole texts are sent to Python in smaller batches than Spark's usual ones, unless the session says otherwise."""
    if spark.conf.get(BATCH_ROWS, None) in (None, "10000"):
        spark.conf.set(BATCH_ROWS, RECOMMENDED_CONF[BATCH_ROWS])
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(folds: int) -> Column:
    """Number of a document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a suffix tree learnt from six of seven folds."""
    return score_texts(table(spark, tables, "documents"), fold(7) != 2)


def token_file(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as one token file and list what it holds, read back."""
    path = work_path(spark, "token-file")
    write_token_file(table(spark, tables, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_file(spark, path, digest=True)


def unrepeated_texts(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier one has."""
    kept = remove_repeated_strings(table(spark, tables, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return pack_documents(table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"), digest=True)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group of each document under links of 80 % common five-word shingles."""
    return jaccard_groups(table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules(table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity"
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return find_benchmark_items(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def _verdicts(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four of five folds."""
    labels = table(spark, tables, "labels").where(fold(5) != 0)
    return _verdicts(quality_scores(table(spark, tables, "documents"), labels), GOOD_FROM)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of four of five folds."""
    labels = table(spark, tables, "labels").where(fold(5) != 0)
    return _verdicts(toxicity_scores(table(spark, tables, "documents"), labels), TOXIC_FROM)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every embedding after ten rounds, with the distances summed over each cluster and over all."""
    return cluster_digests(cluster_vectors(table(spark, tables, "embeddings")))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: how much the fixed patterns find, and all spans."""

    def number_of(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(table(spark, tables, "documents"))
    return found.select("doc_id", *map(number_of, KINDS), F.sha2(spans_text("base").cast("binary"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))
