"""Language-model scores, quality rules and classifiers: exact measures, and accuracy on held-out rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from plain import ODD_TEXTS, documents, made_up_texts, words
from pyspark.sql import functions as F

from tracemill.llm.jobs import fold
from tracemill.llm.linear import quality_scores
from tracemill.llm.perplexity import ORDER, kneser_ney, quality_rules
from tracemill.llm.suffixtree import score_texts
from tracemill.llm.toxicity import pattern_votes, toxicity_scores

END = None


@pytest.fixture
def large_tables(medium_tables) -> str:
    return os.path.join(os.path.dirname(medium_tables), "sf0.1")


def test_base_score_and_counts(spark):
    texts = ODD_TEXTS + made_up_texts(11)
    symbols = {i: [*words(t, lower=True), END] for i, t in enumerate(texts, 1)}
    seen = Counter(w for i, s in symbols.items() if i % 4 for w in s)
    total = sum(seen.values())
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = symbols[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] % 4 == 0, len(own), total)
        assert r["n_known"] == sum(seen[w] > 0 for w in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
        assert r["score"] < 0


def test_chances_of_different_texts_stay_below_one(spark):
    """Texts that differ in what follows a common context exclude each other."""
    learnt = ["a b c"] * 9 + ["a b d"] * 4 + ["x b e"] * 5 + ["c d"] * 3 + ["f"]
    texts = learnt + ["a b", *(f"a b {w}" for w in ("a", "b", "c", "d", "e", "f", "x", "unknown"))]
    scores = score_texts(documents(spark, texts), F.col("doc_id") <= len(learnt)).where("held_out").collect()
    assert 0 < sum(10 ** r["score"] for r in scores) < 1


def test_tree_beats_single_words_on_held_out_texts(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    r = score_texts(docs, fold(7) != 2).where("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert r["score"] > 0.9 * r["base"]


def measures(text: str | None) -> tuple[int, ...]:
    text, found = text or "", words(text)
    windows = Counter(zip(found, found[1:], found[2:]))
    repeated = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if words(line)]
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_of_quality_rules(spark):
    texts = ODD_TEXTS + made_up_texts(12) + ["a b\n\n a b\na b\n", "$$\n$$\n \n \n", "no end\nno end"]
    for r in quality_rules(documents(spark, texts)).collect():
        wanted = measures(texts[r["doc_id"] - 1])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == wanted
        assert r["base_failed"] == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0])
        assert not (r["base_failed"] and r["kept"])


@pytest.fixture
def judged_junk(spark, medium_tables):
    """Verdicts over the small tables with texts made up for this test: random letters, copies of them, shuffled characters."""
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").select("doc_id", "text", "lang")
    random = np.random.default_rng(1)
    junk = [" ".join("".join(random.choice(list("qxzjkvwpf"), 6)) for _ in range(80)) for _ in range(6)]
    real = [r["text"] for r in docs.where("lang = 'en' and length(text) between 900 and 3000").orderBy("doc_id").limit(5).collect()]
    junk += [junk[0]] * 19 + ["".join(random.permutation(list(t))) for t in real]
    rows = docs.union(spark.createDataFrame([(-k, t, "en") for k, t in enumerate(junk, 1)], docs.schema))
    return quality_rules(rows).where("not base_failed").select("doc_id", "log_perplexity", "kept").collect()


def test_random_letters_and_shuffled_characters_are_less_fluent_and_go(judged_junk):
    usual = [r["log_perplexity"] for r in judged_junk if r["doc_id"] >= 0]
    strange = [r for r in judged_junk if r["doc_id"] < 0]
    assert len(strange) >= 28 and not any(r["kept"] for r in strange)
    assert min(r["log_perplexity"] for r in strange) > np.quantile(usual, 0.95)
    assert np.mean([r["kept"] for r in judged_junk if r["doc_id"] >= 0]) > 0.9


def test_looking_up_by_blocks_gives_the_same(spark, monkeypatch):
    from tracemill.llm import perplexity

    docs = documents(spark, ODD_TEXTS + made_up_texts(5, 80))
    shared = sorted(map(tuple, quality_rules(docs).collect()))
    monkeypatch.setattr(perplexity, "SHARED_GRAMS", -1)
    asked = sorted(map(tuple, quality_rules(docs).collect()))
    for a, b in zip(shared, asked, strict=True):
        assert a[:6] == b[:6] and a[7:] == b[7:] and abs(a[6] - b[6]) < 1e-4


def test_random_letters_and_order_raise_perplexity_in_every_script(spark):
    """The texts are made up for this test."""
    random = np.random.default_rng(3)
    vocabulary = ["молоко", "дорога", "вечер", "письмо", "сторона", "город"]
    sentence = " ".join(vocabulary)
    letters = list("".join(vocabulary))
    gibberish = " ".join("".join(random.choice(letters, len(w))) for w in vocabulary * 12)
    shuffled = " ".join(random.permutation(vocabulary * 12))
    texts = [" ".join([sentence] * (12 + k)) for k in range(40)] + [gibberish, shuffled]  # different, so both halves have some
    found = {r["doc_id"]: r["log_perplexity"] for r in quality_rules(documents(spark, texts)).collect()}
    assert found[41] > 2 * found[1] and found[42] > 1.2 * found[1]


def test_kneser_ney_sums_to_one(spark):
    random = np.random.default_rng(2)
    grams = {"".join(random.choice(list("abcdéж "), ORDER)): int(random.integers(1, 9)) for _ in range(3000)}
    rows = kneser_ney(spark.createDataFrame(list(grams.items()), "gram string, n long")).collect()
    chance = Counter()
    for r in rows:
        chance[r["gram"][:-1]] += r["chance"]
    assert len(rows) == len(grams) and 0 < max(chance.values()) <= 1 + 1e-6


def accuracy(scores, labels, label: str, least: float) -> tuple[float, float]:
    """Share of held-out label-1 rows found, and of the found rows that have label 1."""
    rows = scores.join(labels.where(F.col(label).isNotNull()), "doc_id").where(fold(5) == 0).select("score", label).collect()
    right = sum(r["score"] >= least and r[label] == 1 for r in rows)
    return right / max(sum(r[label] == 1 for r in rows), 1), right / max(sum(r["score"] >= least for r in rows), 1)


@pytest.mark.parametrize(("scorer", "label", "least"), [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)])
def test_held_out_labels_are_found(spark, large_tables, scorer, label, least):
    docs, labels = (spark.read.parquet(f"{large_tables}/{t}.parquet") for t in ("documents", "labels"))
    found, right = accuracy(scorer(docs, labels.where(fold(5) != 0)), labels, label, least)
    assert found > 0.85 and right > 0.9


def test_harmless_words_that_begin_like_insults(spark):
    """The texts are made up for this test."""
    insults, plain = ["pathetic", "worthless", "loser", "disgusting"], made_up_texts(21, 400)
    learnt = [f"{t} {insults[i % 4]} {insults[(i // 4 + i + 1) % 4]}" if i % 8 < 4 else t for i, t in enumerate(plain)]
    new = ["the path is worth it lose the disguise on the paths worth a loss", "a pathetic and worthless loser"]
    labels = spark.createDataFrame([(i, int(i % 8 < 4)) for i in range(len(learnt))], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(documents(spark, learnt + new, 0), labels).collect()}
    assert scores[len(learnt)] < 0.5 < scores[len(learnt) + 1]


def test_patterns_need_no_lexicon():
    """The texts are made up for this test."""
    texts = ["you st*pid thing", "GO AWAY NOW", "what?!?", "you are a complete fool!", "noooo", "just get lost", "Thank you. It is 5 % of 3 * 4 in the USA", ""]
    assert (pattern_votes(pa.array(texts)).sum(1) > 0).tolist() == [True] * 6 + [False] * 2


@pytest.mark.parametrize("scorer", [quality_scores, toxicity_scores])
def test_scores_without_labels_and_of_odd_texts(spark, scorer):
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (3, None, None), (999, 1, 1)], "doc_id long, quality int, toxic int")
    docs = documents(spark, ODD_TEXTS)
    for given in (labels, labels.limit(0)):
        rows = scorer(docs, given).collect()
        assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    assert scorer(docs.limit(0), labels).collect() == []


def test_empty_tables(spark):
    none = documents(spark, [None]).limit(0)
    assert quality_rules(none).collect() == []
    assert score_texts(none, F.lit(True)).collect() == []
    assert {r["score"] for r in score_texts(documents(spark, ODD_TEXTS), F.lit(False)).collect()} == {0.0}
