"""Log-probabilities of texts under a probabilistic suffix tree over words.

A state of the tree is a context of up to ``DEPTH`` words. A context is kept when
some word follows it far more often than its shorter suffix predicts: the
Poisson deviance of the count must pass a threshold. Keeping a context keeps its
suffix. Each word is predicted from the longest kept context before it. A state
leaves a part of its probability to its suffix state: the share of its words
that followed it once only, and a constant, since copied texts make contexts
look more certain than they are. The root, the empty context, knows every
training word and one symbol for all others, which gets the probability of
words seen once.

The tree grows with the corpus, so it is never brought together: each block of
documents asks for the counts and states that its own texts need. Contexts grow
word by word, and only those that occur often enough to be states grow on. A
sequence that no other block has is counted where it stands, with all longer
ones that contain it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.blocks import ANSWERS, QUESTIONS, answers_of, in_order, into_blocks, questions, replies, summed
from tracemill.llm.textbytes import U64, gathered, gram_hashes, pack, text_buffers, word_hashes

DEPTH = 5  # words in the longest context
STEPS = 3  # sequences longer than this are asked about in one pass over the texts, shorter ones length by length
MIN_COUNT = 4  # occurrences below which a context is never a state
MIN_DEVIANCE = 8.0  # a chance of about one in ten thousand per word that follows
ESCAPE = 0.2  # least part of a state's probability that its suffix state distributes
END = U64(0x5DEECE66D1CE4E5B)  # stands for the end of a text
_GATHERED = 64 << 20  # bytes of texts that are compressed together, block by block
_DOCS = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("learn", pa.bool_())])
_SIZES = -1  # kind of the answers that tell the size of the vocabulary
_STATES = 100  # added to the kind of a question about contexts as states
_ASKING = U64(24)  # bits for the number of blocks below a sum
_ASKING_MASK = U64((1 << 24) - 1)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each block as compressed Arrow streams, a third smaller on disk than the rows."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    for table in gathered(batches, _GATHERED):
        docs, block = table.select(_DOCS.names).cast(_DOCS).combine_chunks(), table["block"].to_numpy()
        order = np.argsort(block, kind="stable")
        first = np.flatnonzero(np.diff(block[order], prepend=-1))
        streams = []
        for rows in np.split(order, first[1:]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, _DOCS, options=options) as stream:
                stream.write_table(docs.take(pa.array(rows)))
            streams.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(block[order[first]], pa.int32()), pa.array(streams, pa.binary())], names=["block", "docs"])


def _docs(table: pa.Table) -> pa.Table:
    """Documents of a block that ``_compressed`` wrote."""
    return in_order(pa.concat_tables([_DOCS.empty_table(), *(pa.ipc.open_stream(d.as_buffer()).read_all() for d in table["docs"])]))


@dataclass
class _Grams:
    """Distinct sequences of one length in a block; ``counts`` and ``own`` have one more element for no sequence."""

    place: np.ndarray  # of the sequence that ends at each symbol; -1 if its count does not matter
    keys: np.ndarray
    seen: np.ndarray  # occurrences in the block's training texts
    local: np.ndarray  # whether other blocks cannot have learnt it, since a part of it is ``own``
    counts: np.ndarray | None = None  # occurrences in all training texts
    own: np.ndarray | None = None  # whether no other block has it, or no training text at all


class _Texts:
    """Symbols of a block's texts, and the training counts of sequences of up to ``lengths`` of them."""

    def __init__(self, table: pa.Table, answers: pa.Table | None, lengths: int) -> None:
        words, counts = word_hashes(*text_buffers(table["text"]))
        self.symbols, self.sizes = np.insert(words, np.cumsum(counts), END), counts + 1
        self.before = np.arange(len(self.symbols)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.learnt = np.repeat(table["learn"].to_numpy(zero_copy_only=False), self.sizes)
        self.levels: list[_Grams] = []
        if answers is not None:
            self.total, self.known, self.once = answers_of(answers, _SIZES).reshape(-1, 3).sum(0).tolist()
        for n in range(lengths):
            grams = self.grams(n)
            found = 2 * grams.seen + U64(1)
            found[~grams.local] = answers_of(answers, n)
            grams.counts, grams.own = np.append(found >> U64(1), U64(0)), np.append((found & U64(1) > 0) | (found == 0), False)
            self.levels.append(grams)

    def grams(self, n: int) -> _Grams:
        """The sequences of a symbol after ``n`` others that may occur often enough to be a state."""
        matters, part = self.before >= n, min(n, STEPS) - 1
        if n:
            enough = self.counts(part) >= MIN_COUNT
            for k in range(1, n - part + 1):
                matters[k:] &= enough[:-k]
        last = np.flatnonzero(matters)
        keys = self.symbols[last] if n == 0 else gram_hashes(self.symbols, n + 1)[last - n]
        order = np.argsort(keys)
        keys, last = keys[order], last[order]
        new = np.diff(keys, prepend=~keys[:1]) != 0
        first = np.flatnonzero(new)
        place = np.full(len(self.symbols), -1, np.int32)
        place[last] = np.cumsum(new) - 1
        seen = np.bincount(place[last[self.learnt[last]]], minlength=len(first)).astype(U64)
        local = np.zeros(len(first), bool)
        if n:
            for k in range(n - part + 1):
                local |= self.levels[part].own[self.levels[part].place[last[first] - k]]
        return _Grams(place, keys[first], seen, local)

    def counts(self, n: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Training count of each symbol (of those ``at`` some places) with the ``n`` before it; 0 if it does not matter."""
        return self.levels[n].counts[self.levels[n].place[at]].astype(np.float64)

    def contexts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions after ``n`` symbols that occur often enough to be a state, and the places of those symbols."""
        place = self.levels[n - 1].place[:-1]
        at = np.flatnonzero((self.levels[n - 1].counts[place] >= MIN_COUNT) & (self.before[1:] >= n))
        return at + 1, place[at]

    def states(self) -> list[np.ndarray]:
        """What the block knows of each context: twice the words seen once after it, and 1 if it diverges from its suffix."""
        out, longer = [], np.zeros(len(self.symbols), bool)
        for n in range(DEPTH, 0, -1):
            at, place = self.contexts(n)
            seen, context, shorter = self.counts(n, at), self.counts(n - 1, at - 1), self.counts(n - 1, at)
            among = np.full(len(at), self.total) if n == 1 else self.counts(n - 2, at - 1)
            expected = np.maximum(context * (shorter / np.maximum(among, 1)), 1e-9)
            deviance = seen * np.log(np.maximum(seen, 1e-9) / expected) - (seen - expected)
            longer[at] |= (seen > expected) & (deviance >= MIN_DEVIANCE)  # a longer state keeps its suffix
            known = 2 * np.bincount(place[self.learnt[at] & (seen == 1)], minlength=len(self.levels[n - 1].keys)).astype(U64)
            known[place[longer[at]]] |= U64(1)
            out.append(known)
        return out[::-1]


def _counted(keys: np.ndarray, amounts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Twice the sum of each key's amounts, and 1 if one block only asks about it."""
    sums = summed(keys, (amounts << _ASKING) + U64(1), blocks)
    return 2 * (sums >> _ASKING) + (sums & _ASKING_MASK == 1)


def _judged(keys: np.ndarray, amounts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Twice the sum of the upper bits of each key's amounts, and 1 if the lowest bit of any is set."""
    sums = summed(keys, (amounts >> U64(1) << _ASKING) + (amounts & U64(1)), blocks)
    return 2 * (sums >> _ASKING) + (sums & _ASKING_MASK > 0)


def _word_counts(table: pa.Table, blocks: int) -> pa.Table:
    """Answers about single words; every block also learns how many tokens, distinct ones and such seen once there are."""
    sizes = np.zeros(3, U64)

    def count(keys: np.ndarray, amounts: np.ndarray, asking: np.ndarray) -> np.ndarray:
        found = _counted(keys, amounts, asking)
        counts = found[np.unique(keys, return_index=True)[1]] >> U64(1)
        sizes[:] += np.array([counts.sum(), (counts > 0).sum(), (counts == 1).sum()], U64)
        return found

    answers = replies(table, count)
    told = [[_SIZES] * blocks, [table["bucket"][0].as_py()] * blocks, range(blocks), [3] * blocks, [pack(sizes)] * blocks]
    return pa.concat_tables([answers, pa.table([pa.array(c, f.type) for c, f in zip(told, answers.schema, strict=True)], schema=answers.schema)])


def _state_answers(asked: pa.Table, judged: pa.Table) -> pa.Table:
    """Answers about contexts, whose keys are those of the questions ``asked`` about them as sequences."""
    if not len(judged):  # the longest sequences are no contexts
        return asked.slice(0, 0).drop_columns("amounts").rename_columns({"keys": "answers"})
    asked, judged = asked.sort_by("block"), judged.sort_by("block")
    answers = replies(asked.set_column(asked.column_names.index("amounts"), "amounts", judged["amounts"]), _judged)
    kinds = pa.array(answers["kind"].to_numpy() + _STATES, pa.int32())
    return answers.set_column(0, "kind", kinds)


def _score(table: pa.Table, answers: pa.Table) -> pa.Table:
    texts = _Texts(table, answers, DEPTH + 1)
    total, once, sizes = texts.total, max(texts.once, 1), texts.sizes
    words = texts.counts(0)
    unseen = once / (total + once)
    chance = np.where(words > 0, (1 - unseen) * words / max(total, 1), unseen if total else 1.0)
    for n, states in enumerate(texts.states(), 1):
        grams = texts.levels[n - 1]
        states[~grams.local] = answers_of(answers, _STATES + n - 1)
        at, place = texts.contexts(n)
        state = states[place] & U64(1) > 0
        at, place = at[state], place[state]
        context = grams.counts[place].astype(np.float64)
        escape = np.minimum(ESCAPE + (1 - ESCAPE) * (states[place] >> U64(1)) / context, 1)
        chance[at] = (1 - escape) * texts.counts(n, at) / context + escape * chance[at]
    starts = np.cumsum(sizes) - sizes
    base = np.log10((words + 1) / (total + texts.known + 1))
    return pa.table({
        "doc_id": table["doc_id"], "held_out": pa.array(~table["learn"].to_numpy(zero_copy_only=False)),
        "n_tokens": pa.array(sizes, pa.int64()), "n_known": pa.array(np.add.reduceat((words > 0).astype(np.int64), starts)),
        "train_tokens": pa.array(np.full(len(sizes), total, np.int64)),
        "base_score": pa.array(np.add.reduceat(base, starts)), "score": pa.array(np.add.reduceat(np.log10(chance), starts)),
    })


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
JUDGED = "kind int, bucket int, block int, n int, amounts binary"


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) by a tree learnt from the rows with ``learn``.

    A-Z are lowered. The tokens of a text are its words and one end, so null and
    empty texts have one token. ``base_score`` sums the log10 of add-one
    unigram probabilities, ``score`` is the tree's log10 probability of the
    text; both share one vocabulary, the training tokens and one symbol for all
    unknown words. ``n_known`` counts the tokens seen in training. Without
    training rows the one symbol is certain and scores are 0.
    """
    blocks = into_blocks(docs, learn=F.coalesce(learn, F.lit(False)))
    count, buckets = blocks.count, blocks.buckets(0.2)

    # Each exchange is named by its columns and number of partitions, so that Spark writes it once
    # and reads it again wherever later steps need the same texts, questions or answers.
    def by_block(rows: DataFrame) -> DataFrame:
        return rows.repartition(max(count // 2, 12), "block")

    def by_key(rows: DataFrame) -> DataFrame:
        return rows.repartition(max(buckets // 2, 12), "kind", "bucket")

    texts = by_block(blocks.rows.mapInArrow(_compressed, "block int, docs binary")).groupBy("block")

    def ask(table: pa.Table, answers: pa.Table | None, lengths: range) -> pa.Table:
        block, rows = (table if answers is None else answers)["block"][0].as_py(), []
        known = _Texts(_docs(table), answers, lengths[0])
        for n in lengths:
            grams = known.grams(n)
            asked = ~grams.local
            rows.append(questions(block, n, grams.keys[asked], grams.seen[asked], buckets))
        return pa.Table.from_batches(rows)

    def ask_after(lengths: range) -> Callable:
        return lambda table, answers: ask(table, answers, lengths)

    def ask_states(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, rows = _Texts(_docs(table), answers, DEPTH + 1), []
        for n, state in enumerate(known.states()):
            asked = ~known.levels[n].local
            rows.append(questions(answers["block"][0].as_py(), n, known.levels[n].keys[asked], state[asked], buckets))
        return pa.Table.from_batches(rows).drop_columns("keys")

    asked = by_key(texts.applyInArrow(lambda table: ask(table, None, range(1)), QUESTIONS))
    answers = by_block(asked.groupBy("kind", "bucket").applyInArrow(lambda table: _word_counts(table, count), ANSWERS))
    for lengths in [*(range(n, n + 1) for n in range(1, STEPS)), range(STEPS, DEPTH + 1)]:
        longer = by_key(texts.cogroup(answers.groupBy("block")).applyInArrow(ask_after(lengths), QUESTIONS))
        found = longer.groupBy("kind", "bucket").applyInArrow(lambda table: replies(table, _counted), ANSWERS)
        asked, answers = asked.union(longer), answers.union(by_block(found))
    states = by_key(texts.cogroup(answers.groupBy("block")).applyInArrow(ask_states, JUDGED)).groupBy("kind", "bucket")
    judged = by_block(asked.groupBy("kind", "bucket").cogroup(states).applyInArrow(_state_answers, ANSWERS))
    return texts.cogroup(answers.union(judged).groupBy("block")).applyInArrow(lambda table, found: _score(_docs(table), found), SCORES)
