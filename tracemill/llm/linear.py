"""Logistic regression over hashed word n-grams with follow-the-regularised-leader updates.

Tokens are runs of letters and digits or runs of other characters, so ``word!!``
is two tokens. Features are the distinct tokens and token pairs of a text; a
token that repeats the one before it gives a feature of its own. The first-order
penalty leaves most weights at zero, so a score is a short sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tracemill.llm.textbytes import SPACE, U64, chunks, gram_hashes, mix, prefix_hashes, span_hashes, text_buffers
from tracemill.llm.tokens import forget_pieces

BITS = 20
SAMPLE = 12_000  # most labelled rows that a model is fitted on
_KIND = np.full(256, 2, np.uint8)  # 0 space, 1 letters, digits and all beyond ASCII, 2 others
_KIND[SPACE] = 0
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_AGAIN = U64(0x1F83D9ABFB41BD6B)


def token_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all tokens."""
    kind = _KIND[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    at = np.flatnonzero(change)
    solid = kind[at[:-1]] > 0
    return at[:-1][solid], at[1:][solid]


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, repetitions included, and the text that each belongs to."""
    start, end = token_spans(data, offsets)
    words, borders = mix(span_hashes(prefix_hashes(data), start, end)), np.searchsorted(start, offsets)
    owner = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    pairs, again = gram_hashes(words, 2), np.flatnonzero(words[1:] == words[:-1])
    pairs[again] = _AGAIN
    inside = owner[1:] == owner[:-1] if len(owner) else np.zeros(0, bool)
    every = np.concatenate([words, pairs[inside]]) >> U64(64 - BITS)
    return every.astype(np.int64), np.concatenate([owner, owner[1:][inside]])


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 4, alpha: float = 0.5, l1: float = 1.0, l2: float = 1.0) -> np.ndarray:
    """Weights per feature, the last one for the constant; ``labels`` may be probabilities."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], 1 << BITS)
            w = -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / alpha + l2) * (np.abs(z[at]) > l1)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - sigma * w
            n[at] += gradient**2
    return (-(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / alpha + l2) * (np.abs(z) > l1)).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Texts and labels of at most ``size`` labelled rows, those whose ids have the smallest hashes."""
    chosen = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows["text"], rows["label"].to_numpy().astype(np.float64)


def feature_rows(text: pa.ChunkedArray, extract: Callable = features) -> list[np.ndarray]:
    """Sorted distinct features of each text."""
    data, offsets = text_buffers(text)
    out: list[np.ndarray] = []
    for i, j in chunks(offsets):
        every, owner = extract(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        pairs = np.unique((owner << BITS) | every)
        out += np.split(pairs & ((1 << BITS) - 1), np.searchsorted(pairs >> BITS, np.arange(1, j - i)))
    return out


def probability(weights: np.ndarray, extract: Callable = features) -> Callable[[Column | str], Column]:
    """Function of a text column that gives the probability of label 1; null counts as empty."""

    def run(text: pa.Array) -> pa.Array:
        forget_pieces()
        data, offsets = text_buffers(text)
        total = np.full(len(offsets) - 1, float(weights[-1]))
        for i, j in chunks(offsets):
            every, owner = extract(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            heavy = np.flatnonzero(weights[every])
            pairs = np.unique((owner[heavy] << BITS) | every[heavy])
            total[i:j] += np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], minlength=j - i)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return F.arrow_udf(run, DoubleType())


def score(docs: DataFrame, weights: np.ndarray, extract: Callable = features) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), probability(weights, extract)(F.col("text").cast("string")).alias("score"))


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """Probability that each text has ``label`` 1, learnt from ``labels`` (``doc_id`` and ``label``).

    Only texts are inputs. The model is fitted on at most ``sample`` labelled
    rows; null and empty texts get the score of a text without features. Without
    labelled rows every score is 0.5.
    """
    text, wanted = labelled_sample(docs, labels, label, sample)
    return score(docs, fit(feature_rows(text), wanted))
