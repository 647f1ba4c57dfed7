"""Scores of the suffix tree against a plain tree that counts every context in dictionaries."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tracemill.llm import suffixtree as tree


def plain_scores(texts: list[tuple[int, str | None, bool]]) -> dict[int, float]:
    """log10 probability of each ``(id, text, learn)``."""
    symbols = {i: [*(text or "").lower().split(), None] for i, text, _ in texts}  # None ends a text
    grams: Counter = Counter()
    for i, _, learn in texts:
        for n in range(1, tree.DEPTH + 2):
            grams.update(tuple(symbols[i][k : k + n]) for k in range(len(symbols[i]) - n + 1) if learn)
    words = {g: c for g, c in grams.items() if len(g) == 1}
    total, once = sum(words.values()), max(sum(c == 1 for c in words.values()), 1)
    states, single = set(), defaultdict(int)
    for gram, seen in grams.items():
        context = gram[:-1]
        if context:
            single[context] += seen == 1
            expected = grams[context] * grams[gram[1:]] / (grams[context[1:]] if context[1:] else total)
            if grams[context] >= tree.MIN_COUNT and seen > expected and seen * math.log(seen / expected) - (seen - expected) >= tree.MIN_DEVIANCE:
                states.update(context[k:] for k in range(len(context)))
    out = {}
    for i, line in symbols.items():
        out[i] = 0.0
        for k, word in enumerate(line):
            unseen = once / (total + once)
            chance = (1 - unseen) * grams[word,] / total if grams[word,] else unseen
            for n in range(1, min(k, tree.DEPTH) + 1):
                context = tuple(line[k - n : k])
                if context in states:
                    escape = min(tree.ESCAPE + (1 - tree.ESCAPE) * single[context] / grams[context], 1)
                    chance = (1 - escape) * grams[(*context, word)] / grams[context] + escape * chance
            out[i] += math.log10(chance)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_scores_equal_those_of_a_plain_tree(spark, seed):
    pick = random.Random(seed)
    words = "ab cd ef gh".split()
    texts = [(i, " ".join(pick.choices(words, k=pick.randrange(40))), i % 3 != 0) for i in range(60)]
    # The word after "cd" depends on the one that stands five places before it.
    texts += [(100 + i, f"{'xy'[i % 2]} ab ab ab cd {'pq'[i % 2]} {pick.choice(words)}", i % 5 != 0) for i in range(200)]
    texts += [(400, None, True), (401, "", False), (402, "never seen Words", False), (403, "AB " * 300, True)]
    want = plain_scores(texts)
    docs = spark.createDataFrame(texts, "doc_id long, text string, learn boolean").repartition(3)
    got = {r["doc_id"]: r["score"] for r in tree.score_texts(docs, F.col("learn")).collect()}
    assert got == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_contexts_of_more_than_two_words_count(spark):
    texts = [(i, f"{'xy'[i % 2]} ab ab ab cd {'pq'[i % 2]}", i < 200) for i in range(202)] + [(900, "x ab ab ab cd q", False)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, learn boolean")
    got = {r["doc_id"]: r["score"] for r in tree.score_texts(docs, F.col("learn")).collect()}
    assert got[200] > got[900] + 0.5


def bytes_on_disk(spark) -> int:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(os.path.getsize(os.path.join(at, name)) for folder in folders for at, _, names in os.walk(str(folder)) for name in names)


def test_exchanged_data_stays_small(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(5000)]  # made up for the test
    often = [1 / (k + 1) for k in range(len(words))]
    texts = [(i, " ".join(pick.choices(words, often, k=400)), i % 7 != 0) for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, learn boolean")
    before = bytes_on_disk(spark)
    scored = tree.score_texts(docs, F.col("learn"))
    assert len(scored.collect()) == len(texts)
    assert bytes_on_disk(spark) - before < 3.5 * sum(len(text) for _, text, _ in texts)
