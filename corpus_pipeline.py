"""Clean a document table for training and pack it into sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables folder)``
and works on everything the stage before it kept; all but the last return the
columns of ``documents``. ``run`` stores every stage's result in the shared
checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tracemill.llm.contamination import find_benchmark_items
from tracemill.llm.jaccard import jaccard_groups
from tracemill.llm.jobs import TOXIC_FROM, fold, table
from tracemill.llm.packing import pack_documents
from tracemill.llm.substrings import remove_repeated_strings
from tracemill.llm.tokens import tokenizer_path
from tracemill.llm.toxicity import toxicity
from tracemill.operators.common import snapshot


ROW, LEFT, LEAK, CUT, ABSENT = "_row", "_left_text", "_leaked_text", "_cut", "_absent"


@F.pandas_udf(StringType())
def whole_characters(data: pd.Series) -> pd.Series:
    """Text of UTF-8 bytes without those that are no character."""
    return data.map(lambda b: bytes(b).decode("utf-8", "ignore"), na_action="ignore")


# Spark would decode all texts once more for a filter on them, in further Python workers.
whole_characters = whole_characters.asNondeterministic()


def with_own_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows and the column that tells them apart: ``doc_id``, or a stored number if ids are missing or repeated."""
    doubtful = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if doubtful.limit(1).count() == 0:
        return docs, "doc_id"
    return snapshot(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered"), ROW


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it judges each row by its text alone."""
    score = toxicity(docs, table(spark, tables, "labels").where(fold(5) != 0))
    return docs.where(score(F.col("text").cast("string")) < TOXIC_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; texts without words all stay."""
    rows, key = with_own_ids(docs)
    groups = jaccard_groups(rows.select(F.col(key).alias("doc_id"), "text"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key))
    return rows.join(others, key, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go.

    Bytes of a character that was cut in two are dropped. The other columns travel
    with the texts, so no text is sent a second time to join them.
    """
    others = F.struct(F.col("text").isNull().alias(ABSENT), *(c for c in docs.columns if c != "text"))
    cut = F.size("removed") > 0
    left = remove_repeated_strings(docs.select("doc_id", "text", others.alias(ROW)), key=ROW).select(
        ROW, cut.alias(CUT), F.when(cut, whole_characters(F.when(cut, F.col("kept")))).when(~F.col(ROW)[ABSENT], F.col("kept").cast("string")).alias(LEFT)
    )
    return left.where(f"not {CUT} or {LEFT} != ''").select(*(
        F.col(LEFT).alias(c) if c == "text"
        else F.when(F.col(CUT), F.char_length(LEFT).cast("long")).otherwise(F.col(ROW)[c]).alias(c) if c == "n_chars"
        else F.col(ROW)[c].alias(c)
        for c in docs.columns
    ))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark; equal texts are judged as one, whatever their ids."""
    text = F.xxhash64("text")
    leaks = find_benchmark_items(docs.select(text.alias("doc_id"), "text"), table(spark, tables, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias(LEAK)).distinct(), text == F.col(LEAK), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048, with the token ids."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = snapshot(stage(spark, docs, tables), name)
    return docs
