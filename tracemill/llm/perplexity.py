"""Quality rules for texts, with a perplexity band for each language.

The language model is a modified Kneser-Ney model over the characters of the
texts as they stand, white space included, so n-grams reach from word to word and
every script has its own. Texts are dealt into two halves by their content, and each
half is judged by the model of the other, since a model that has counted a text
takes even random letters for certain. Spark counts the n-grams and derives
their probabilities. They are looked up in sorted arrays of hashes: as long as these
are small, every task has them all; beyond that, each block of documents asks for
those that its own texts need. Both ways give the same result. A text is rejected if
its perplexity lies far outside the range that is usual for its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.llm.blocks import QUESTIONS, answered, answers_of, into_blocks, questions, summed
from tracemill.llm.textbytes import U64, chunks, gathered, gram_hashes, mix, prefix_hashes, span_hashes, text_buffers, unpack, word_spans
from tracemill.operators.common import snapshot

ORDER = 5
STEPS = 1 << 20  # into which a unit of log10 probability is divided to travel as an integer
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BAND = 4.0  # how many times as far from the median as nine tenths of the texts on that side
SHARED_GRAMS = 4_000_000  # up to which every task gets all probabilities, 12 bytes each
COUNTED_BYTES = 16 << 20  # of text whose n-grams a task counts before it hands them on
HALVES = np.array([0, 0x5851F42D4C957F2D], U64)  # set the n-grams of the two halves apart
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def gram_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``ORDER`` characters inside a text, and the text."""
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    start, end = characters[:-ORDER], characters[ORDER:]
    owner = np.searchsorted(offsets, start, "right") - 1
    inside = np.flatnonzero(end <= offsets[owner + 1])
    return start[inside], end[inside], owner[inside]


def _keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix(span_hashes(prefix_hashes(data), start, end))


def _distinct_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of all n-grams, how often each occurs, and start and end of one of each."""
    keys, counts, spans = [np.zeros(0, U64)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
    for i, j in chunks(offsets):
        part = data[offsets[i] : offsets[j]]
        start, end, _ = gram_spans(part, offsets[i : j + 1] - offsets[i])
        found, first, n = np.unique(_keys(part, start, end), return_index=True, return_counts=True)
        keys.append(found)
        counts.append(n)
        spans.append(np.column_stack([start[first], end[first]]) + offsets[i])
    found, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64), np.concatenate(spans)[first]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of every few MB of text with their counts in the texts of either half."""
    for table in gathered(batches, COUNTED_BYTES):
        for half in (0, 1):
            data, offsets = text_buffers(table.filter(pc.equal(table["half"], half))["text"])
            _, counts, spans = _distinct_grams(data, offsets)
            raw, none = data.tobytes(), np.zeros(len(counts), np.int64)
            columns = [pa.array([raw[a:b] for a, b in spans.tolist()], pa.binary()), *map(pa.array, (none, counts) if half else (counts, none))]
            yield pa.RecordBatch.from_arrays(columns, names=["gram", "n0", "n1"])


def kneser_ney(grams: DataFrame) -> DataFrame:
    """``gram`` and ``chance``, the probability of its last character given the others.

    ``grams`` has each n-gram of ``ORDER`` characters once, with its count ``n``. A
    count of 0 asks for the probability of an n-gram that the model has not seen.
    """
    levels = [grams]
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters before them
        shorter = levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
        levels.append(snapshot(shorter, f"grams-{order}"))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        often = dict(level.groupBy(F.least("n", F.lit(5)).alias("n")).count().collect())
        seen = [max(often.get(k, 0), 1) for k in (1, 2, 3, 4)]
        y = seen[0] / (seen[0] + 2 * seen[1])
        cut = [min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.1), most) for k, most in ((1, 0.9), (2, 1.8), (3, 2.7))]
        off = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        context = Window.partitionBy(F.expr(f"substring(gram, 1, {order - 1})"))
        total = F.sum("n").over(context)
        parts = level.select(
            "gram", F.when(total > 0, F.greatest(F.col("n") - off, F.lit(0.0)) / total).otherwise(0.0).alias("own"),
            F.when(total > 0, F.sum(off).over(context) / total).otherwise(1.0).alias("freed"), F.expr("substring(gram, 2)").alias("suffix"),
        )
        if lower is None:
            parts = parts.withColumn("backed", F.lit(1 / max(sum(often.values()), 1)))
        else:
            parts = parts.join(lower.select(F.col("gram").alias("suffix"), F.col("chance").alias("backed")), "suffix")
        lower = parts.select("gram", (F.col("own") + F.col("freed") * F.col("backed")).alias("chance"))
    return lower


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Where a key occurs twice or more."""
    _, kind, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[kind] > 1


def _measures(data: np.ndarray, offsets: np.ndarray, halves: np.ndarray, keys: np.ndarray, logs: np.ndarray) -> list[np.ndarray]:
    """Per text: words, characters in them, symbols, repeated lines and words, n-grams, their log10 sum."""
    n = len(offsets) - 1
    start, end = word_spans(data, offsets)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8) > 0
    borders = np.searchsorted(start, offsets)
    owner = np.repeat(np.arange(n), np.diff(borders))

    cut = np.zeros(len(data) + 1, bool)
    cut[1:][data == 0x0A] = True
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    first, last = cuts[:-1], cuts[1:].copy()
    last -= data[last - 1] == 0x0A if len(last) else 0
    full = np.searchsorted(start, last) > np.searchsorted(start, first)
    first, last = first[full], last[full]
    line_owner = np.searchsorted(offsets, first, "right") - 1
    lines = mix(span_hashes(prefix_hashes(data), first, last)) + mix(line_owner.astype(U64) + U64(1))
    new_lines = np.bincount(line_owner[np.unique(lines, return_index=True)[1]], minlength=n)

    twice = np.zeros(len(start), bool)
    first, last, of = gram_spans(data, offsets)
    grams = np.bincount(of, minlength=n)
    wanted = _keys(data, first, last) ^ HALVES[halves[of]] if len(of) else np.zeros(0, U64)
    order = np.argsort(wanted)  # looking up sorted keys is many times faster
    chance = np.bincount(of[order], logs[np.searchsorted(keys, wanted[order])], minlength=n) if len(of) else np.zeros(n)
    if len(start):
        hashes = _keys(data, start, end)
        triple = np.flatnonzero(owner[2:] == owner[:-2])
        again = triple[_repeats(gram_hashes(hashes, 3)[triple] + mix(owner[triple].astype(U64) + U64(1)))] if len(triple) else triple
        for k in range(3):
            twice[again + k] = True
    return [
        np.diff(borders), total(in_word & ((data & 0xC0) != 0x80)), total(SYMBOLS[data]),
        np.bincount(line_owner, minlength=n) - new_lines, np.bincount(owner, twice, minlength=n).astype(np.int64), grams, chance,
    ]


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_grams")


def quality_rules(docs: DataFrame, band: float = BAND) -> DataFrame:
    """``doc_id``, the measures of each text, ``log_perplexity``, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. A
    text fails the base rules with fewer than 50 words or if more than half of
    its words lie in three-word windows that it repeats; null and empty texts do.
    Of the others, those inside their language's perplexity band are kept; a
    missing language has a band of its own.
    """
    half = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(2)).cast("int").alias("half")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = docs.select("text", half).mapInArrow(_count, "gram binary, n0 long, n1 long")
    counts = counts.groupBy(F.col("gram").cast("string").alias("gram")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    counts = snapshot(counts, "grams")
    model = None
    for own, other in ((0, 1), (1, 0)):
        judged = counts.where(f"n{own} > 0").select("gram")
        chances = kneser_ney(counts.select("gram", F.col(f"n{other}").alias("n"))).join(judged, "gram", "left_semi").withColumn("half", F.lit(own))
        model = chances if model is None else model.unionByName(chances)
    model = snapshot(model, "gram-chances")

    def tell(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["gram"])
            keys = _keys(data, offsets[:-1], offsets[1:]) ^ HALVES[batch["half"].to_numpy()]
            order = np.argsort(keys)
            amounts = np.rint(-STEPS * np.log10(batch["chance"].to_numpy())).astype(U64)
            yield questions(-1, 0, keys[order], amounts[order], buckets)

    def measured_texts(table: pa.Table | pa.RecordBatch, keys: np.ndarray, logs: np.ndarray) -> list:
        data, offsets = text_buffers(table["text"])
        halves = table["half"].to_numpy()
        parts = [_measures(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], halves[i:j], keys, logs) for i, j in chunks(offsets)]
        found = [np.concatenate(x) for x in zip(*parts, strict=True)]
        return [table["doc_id"], table["lang"], *(pa.array(x, pa.int64()) for x in found[:-1]), pa.array(-found[-1] / np.maximum(found[-2], 1))]

    names = ["doc_id", "lang", *MEASURES, "log_perplexity"]
    schema = "doc_id long, lang string, " + ", ".join(f"{m} long" for m in MEASURES) + ", log_perplexity double"
    if model.count() <= SHARED_GRAMS:
        rows = model.mapInArrow(lambda batches: tell(batches, 1), QUESTIONS).select("n", "keys", "amounts").collect()
        keys = np.concatenate([np.zeros(0, U64), *(np.cumsum(unpack(r["keys"], r["n"]), dtype=U64) for r in rows)])
        logs = np.concatenate([np.zeros(0, U64), *(unpack(r["amounts"], r["n"]) for r in rows)]) / np.float32(-STEPS)
        order = np.argsort(keys)
        arrays = docs.sparkSession.sparkContext.broadcast((keys[order], logs[order].astype(np.float32)))

        def measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays(measured_texts(batch, *arrays.value), names=names)

        measured = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"), half).mapInArrow(measure_all, schema)
    else:
        blocks = into_blocks(docs, lang=F.col("lang"), half=half)
        texts, buckets = blocks.docs.groupBy("block"), blocks.buckets(0.05)

        def wanted(table: pa.Table) -> np.ndarray:
            parts = (_distinct_grams(*text_buffers(table.filter(pc.equal(table["half"], k))["text"]))[0] ^ HALVES[k] for k in (0, 1))
            return np.sort(np.concatenate(list(parts)))

        def ask(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches([questions(table["block"][0].as_py(), 0, wanted(table), None, buckets)])

        def measure(table: pa.Table, answers: pa.Table) -> pa.Table:
            return pa.table(measured_texts(table, wanted(table), answers_of(answers, 0) / -STEPS), names=names)

        # The model answers as one more block, the only one that adds something to a key.
        told = model.mapInArrow(lambda batches: tell(batches, buckets), QUESTIONS)
        answers = answered(texts.applyInArrow(ask, QUESTIONS).union(told), summed).where("block >= 0")
        measured = texts.cogroup(answers.groupBy("block")).applyInArrow(measure, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = snapshot(measured.withColumn("base_failed", failed), "measures")
    low, middle, high = (F.col("q")[k] for k in range(3))
    bands = (
        measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of"))
        .agg(F.percentile_approx("log_perplexity", [0.1, 0.5, 0.9], 10_000).alias("q"))
        .select("of", (middle - band * (middle - low)).alias("lower"), (middle + band * (high - middle)).alias("upper"))
    )
    usual = F.col("log_perplexity").between(F.col("lower"), F.col("upper"))
    return measured.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", *MEASURES[:-1], "log_perplexity", "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept")
    )
