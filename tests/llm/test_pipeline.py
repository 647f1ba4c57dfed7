"""The cleaning pipeline, stage by stage, over tables made for the test and over the small tables."""

from __future__ import annotations

import gc
import os

import numpy as np
import pytest
from plain import ODD_TEXTS, documents, made_up_texts
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = "é ü ß " * 20  # 50-byte strings of it begin and end inside characters


@pytest.fixture
def tables(spark, scratch) -> str:
    """Made-up documents: odd texts, copies, shared passages, a benchmark item and insults."""
    texts = ODD_TEXTS + made_up_texts(21, 60)
    item = " ".join(f"question{i}" for i in range(30))
    texts += [f"x{PASSAGE}y", f"other start {PASSAGE}z", f"{texts[20]} {item}", *(f"clean words {i} idiotic fool{i} idiotic" for i in range(30))]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    bad = F.col("text").contains("idiotic").cast("int")
    docs.where("text is not null").select("doc_id", (1 - bad).alias("quality"), bad.alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_keep_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).persist()
        assert docs.columns == columns, name
        kept[name] = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    assert len(kept["toxicity"]) == rows - 30
    assert not any("idiotic" in (t or "") for t in kept["toxicity"].values())
    last = kept["benchmark_leaks"]
    assert any("question3" in (t or "") for t in kept["repeated_passages"].values())
    assert not any("question3" in (t or "") for t in last.values())
    assert sum("é ü ß é ü" in (t or "") for t in last.values()) == 1
    assert not any("�" in (t or "") for t in last.values())


def test_rows_without_or_with_repeated_ids_stay_as_they_are(spark, scratch):
    """The texts are made up for this test; U+FFFD is in them as they came."""
    passage = "a passage that is long enough to be found in both of the texts "
    texts = [(None, "no id"), (None, "none here"), (7, "one row"), (7, "other row"), (7, "other row"), (8, "kept \ufffd sign"), (9, passage), (10, f"\ufffd{passage}end")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts], "doc_id long, text string, n_chars long")
    found = [tuple(r) for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()]
    wanted = [(i, t, len(t)) for i, t in texts[:-1]] + [(10, "\ufffdend", 4)]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_rows_without_or_with_repeated_ids_go_like_others(spark, tables):
    """Toxic, copied and leaked texts, made up for this test, under missing and repeated ids."""
    item = spark.read.parquet(f"{tables}/benchmark.parquet").first()["text"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    copy, toxic = "one text that several rows of this table hold", "clean words 3 idiotic fool3 idiotic"
    texts = [copy, copy, toxic, f"and {item}", "short and clean"]
    rows = [(i, t, len(t)) for i in (None, 5) for t in texts] + [(None, None, None), (None, "", 0)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").repartition(3)
    clean = corpus_pipeline.drop_toxic(spark, docs.select("doc_id", "text", "n_chars").union(odd), tables)
    assert clean.where(F.col("text") == toxic).count() == 0 and clean.where(F.col("text") == copy).count() == 4
    single = corpus_pipeline.keep_one_of_each_group(spark, odd, tables)
    assert sorted(str(r["text"]) for r in single.collect()) == sorted(["", "None", copy, toxic, f"and {item}", "short and clean"])
    left = corpus_pipeline.drop_benchmark_leaks(spark, odd, tables)
    assert left.columns == odd.columns and left.count() == len(rows) - 2 and left.where(F.contains("text", F.lit(item))).count() == 0


def test_pipeline_over_no_documents(spark, tables, scratch):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0


def test_whole_pipeline_packs_what_is_left(spark, small_tables):
    packed = corpus_pipeline.run(spark, small_tables)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert 0 < packed.select("doc_id").distinct().count() <= spark.read.parquet(os.path.join(small_tables, "documents.parquet")).count()


def test_cutting_passages_decodes_once_and_joins_nothing(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, tables)
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "Join" not in plan


def test_freed_memory_goes_back_to_the_system_after_a_full_collection():
    def used() -> int:
        with open("/proc/self/status") as status:
            return next(int(line.split()[1]) for line in status if line.startswith("RssAnon")) >> 10

    arrays = [np.ones(1 << 17) for _ in range(200)]  # 1 MB each
    last = arrays.pop()  # what lies below it is not freed by itself
    arrays.clear()
    before = used()
    gc.collect()
    assert before - used() > 100
    assert last.all()
