"""Toxicity scores from weak supervision: many voters, a label model, a linear classifier.

Voters look for words of a lexicon or for a pattern, such as shouting or masked
letters, and vote toxic or not. Words count as a whole. A beginning of five letters
or more counts beside them only if toxic texts have several words with it: it then
covers forms never seen, while ``worthless`` alone says nothing about ``worth``. An
entry that occurs again in a text is one of its own. The lexicon comes from labelled texts: entries
that toxic texts have far more often than others, dealt into several small
lexicons. The given label is one more, fallible voter. A generative model estimates
how often each voter is right, and which voters agree more than their accuracies
explain; those share their weight. Its posterior labels train a linear classifier.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.linear import BITS, SAMPLE, feature_rows, fit, labelled_sample, probability, token_spans
from tracemill.llm.textbytes import U64, chunks, mix, prefix_hashes, span_hashes, text_buffers

BEGINNINGS = (5, 6, 7)  # characters of a longer word that may stand for all its forms
MIN_FORMS = 3  # different words of toxic texts that share a beginning, at least
LEXICONS = 12
MIN_TEXTS = 4  # labelled toxic texts that a lexicon word occurs in, at least
MIN_RATIO = 20.0  # times as frequent in toxic texts as in others, at least
MIN_SURPRISE = 5.0  # standard errors by which a word's texts must be more toxic than others
AGAIN = 1 << (BITS - 1)  # added to the number of an entry that occurs again
MIN_SHARE = 0.2  # of the most telling word's surprise; copied and very long texts make many words look telling
PATTERNS = [re.compile(p) for p in (
    rb"(?i)\b[a-z]+[*@#$%]+[a-z]+\b",  # letters masked by signs
    rb"\b[A-Z]{2,}(?:[ ,.!?]+[A-Z]{2,}){2}\b",  # shouting
    rb"[!?]{3}",
    rb"(?i)([a-z])\1{3}",  # stretched words
    rb"(?i)\byou(?:'re| are)? (?:an? |all |such |so |little |absolute |complete )*(?:[a-z]+ )?[a-z]+!",  # names called
    rb"(?i)\b(?:shut up|go to hell|drop dead|get lost|(?:kill|hang) yourself|(?:i|we) hate (?:you|them))\b",
)]


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, then of the beginnings of longer ones; the text and the word of each."""
    start, end = token_spans(data, offsets)
    owner = np.searchsorted(offsets, start, "right") - 1
    hashes = prefix_hashes(data, lower=True)
    words = mix(span_hashes(hashes, start, end))
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * max(BEGINNINGS))
    first = np.searchsorted(characters, start)
    keys, of = [words], [np.arange(len(words))]
    for n in BEGINNINGS:
        cut = characters[first + n]
        longer = np.flatnonzero(cut < end)
        keys.append(mix(span_hashes(hashes, start[longer], cut[longer]) + U64(n)))
        of.append(longer)
    at = np.concatenate(of)
    return np.concatenate(keys), owner[at], words[at]


def _distinct_pairs(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Index of one of each kind of pair."""
    return np.unique(mix(keys + mix(others + U64(1))), return_index=True)[1]


def vocabulary(text: pa.ChunkedArray) -> np.ndarray:
    """Sorted hashes of the words and beginnings that at least ``MIN_TEXTS`` of the texts have."""
    data, offsets = text_buffers(text)
    by_text, by_word = [np.zeros(0, U64)], [np.zeros((2, 0), U64)]
    for i, j in chunks(offsets):
        keys, owner, words = word_keys(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        by_text.append(keys[_distinct_pairs(keys, owner.astype(U64))])
        by_word.append(np.stack([keys, words])[:, _distinct_pairs(keys, words)])
    found, n = np.unique(np.concatenate(by_text), return_counts=True)
    keys, words = np.concatenate(by_word, axis=1)
    one = _distinct_pairs(keys, words)
    forms = np.bincount(np.searchsorted(found, keys[one]), minlength=len(found))
    whole = np.isin(found, words)
    common = np.flatnonzero((n >= MIN_TEXTS) & (whole | (forms >= MIN_FORMS)))
    return np.sort(found[common[np.argsort(-n[common], kind="stable")][:AGAIN]])


def entries(known: np.ndarray) -> Callable:
    """Extractor of the ``known`` words and beginnings by their numbers, and by others where they occur again."""
    maybe = np.zeros(1 << 22, bool)
    maybe[known >> U64(42)] = True

    def extract(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, owner, _ = word_keys(data, offsets)
        likely = np.flatnonzero(maybe[keys >> U64(42)])
        keys, owner = keys[likely], owner[likely]
        number = np.searchsorted(known, keys)
        right = np.flatnonzero(known[np.minimum(number, len(known) - 1)] == keys) if len(known) else number
        once, n = np.unique((owner[right] << BITS) | number[right], return_counts=True)
        every = np.concatenate([once, once[n > 1] + AGAIN])
        return every & ((1 << BITS) - 1), every >> BITS

    return extract


def lexicon(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features that mark toxic texts."""
    clean, bad = telling_counts(rows, toxic)
    ratio = (bad / max(toxic.sum(), 1)) / ((clean + 0.5) / max((1 - toxic).sum(), 1))
    return np.flatnonzero((bad >= MIN_TEXTS) & (ratio >= MIN_RATIO) & telling(clean, bad, toxic))


def telling_counts(rows: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many texts without and with toxicity have each feature; labels may be probabilities."""
    every = np.concatenate([np.zeros(0, np.int64), *rows])
    bad = np.bincount(every, np.repeat(toxic, [len(r) for r in rows]), minlength=1 << BITS)
    return np.bincount(every, minlength=1 << BITS) - bad, bad


def surprise(clean: np.ndarray, bad: np.ndarray, prior: float) -> np.ndarray:
    """Standard errors between the toxic share of each feature's texts and that of all texts."""
    texts = np.maximum(clean + bad, 1)
    return (bad - texts * prior) / np.sqrt(texts * max(prior * (1 - prior), 1e-6))


def telling(clean: np.ndarray, bad: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Where a feature tells toxic texts from others about as well as the best one does."""
    found = surprise(clean, bad, toxic.mean() if len(toxic) else 0.0)
    return found >= max(MIN_SURPRISE, MIN_SHARE * found.max())


def votes(rows: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """One column per voter: a word of each lexicon, and two, three and five words of any."""
    found = [np.intersect1d(r, words, assume_unique=True) for r in rows]
    out = np.zeros((len(rows), LEXICONS + 3))
    for i, f in enumerate(found):
        out[i, f % LEXICONS] = 1
        out[i, LEXICONS:] = [len(f) >= k for k in (2, 3, 5)]
    return out


def pattern_votes(text: pa.ChunkedArray) -> np.ndarray:
    """One column per pattern: whether each text has it."""
    data, offsets = text_buffers(text)
    texts = (data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True))
    return np.array([[p.search(t) is not None for p in PATTERNS] for t in texts], float).reshape(-1, len(PATTERNS))


def posterior(cast: np.ndarray, patterns: np.ndarray, toxic: np.ndarray, prior: float, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, by expectation maximisation over voters and labels.

    The weight of a voter is divided by the number of voters that it is
    correlated with inside both classes.
    """
    cast = np.column_stack([cast, toxic])
    # Patterns get a say once it is known how often toxic and other texts have them.
    # One voter alone, the label included, may be wrong. Doubt must stay small: most texts are clean.
    chance = np.where(cast.sum(1) >= 2, 0.99, 0.001)
    cast = np.column_stack([cast, patterns])
    weight = np.ones(cast.shape[1])
    for _ in range(rounds):
        rates = [(cast * p[:, None]).sum(0) + 0.1 for p in (chance, 1 - chance)]
        sums = [chance.sum() + 1, (1 - chance).sum() + 1]
        hit, false = (r / s for r, s in zip(rates, sums, strict=True))
        rest = cast - (chance[:, None] * hit + (1 - chance)[:, None] * false)
        spread = np.sqrt((rest**2).mean(0)) + 1e-9
        related = np.abs((rest.T @ rest) / len(cast) / np.outer(spread, spread))
        by_accident = 2 / np.sqrt(max(min(chance.sum(), (1 - chance).sum()), 1))
        weight = 1 / np.maximum((related > 0.3 + by_accident).sum(0), 1)
        evidence = cast * np.log(hit / false) + (1 - cast) * np.log((1 - hit) / (1 - false))
        chance = 1 / (1 + np.exp(-np.clip(evidence @ weight + np.log(prior / (1 - prior)), -30, 30)))
    return chance


def classifier(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Weights fitted to probable labels, over the features that tell toxic texts from others."""
    useful = telling(*telling_counts(rows, toxic), toxic)
    return fit([r[useful[r]] for r in rows], toxic)


def learn(text: pa.ChunkedArray, toxic: np.ndarray) -> tuple[Callable, np.ndarray]:
    """Extractor of the entries that matter, and their weights, from labelled texts."""
    extract = entries(vocabulary(text.filter(pa.array(toxic > 0))))
    rows = feature_rows(text, extract)
    words = lexicon(rows, toxic)
    if not len(words):
        weights = np.zeros((1 << BITS) + 1, np.float32)
        weights[-1] = -30
        return extract, weights
    prior = min(max(toxic.mean(), 0.001), 0.999)
    return extract, classifier(rows, posterior(votes(rows, words), pattern_votes(text), toxic, prior))


def toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> Callable[[Column | str], Column]:
    """Function of a text column that gives the probability that a text is toxic.

    ``labels`` (``doc_id`` and ``label``) gives the lexicon and the share of toxic
    texts; at most ``sample`` of its rows are used. Only texts are inputs. Null
    and empty texts get the score of a text without words; without labelled
    toxic texts every score is 0.
    """
    extract, weights = learn(*labelled_sample(docs, labels, label, sample))
    return probability(weights, extract)


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score``, the ``toxicity`` of its text, for every row of ``docs``."""
    score = toxicity(docs, labels, label, sample)(F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), score.alias("score"))
