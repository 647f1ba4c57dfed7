"""Personal data in texts: fixed patterns, and a semi-Markov random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
They fail where entities touch, since a pattern runs on into its neighbour, and
where one is written in another way. There a conditional random field over
whole segments decides: every run of up to ``MAX_TOKENS`` tokens that could be an
entity is scored by features of the whole span (its shape, digits, checksum and what
stands beside it), and dynamic programming chooses the best boundaries and kinds
together. What the patterns find always stays.

The field is learnt from the texts themselves: from a bounded sample of places
where the patterns are certain, also put side by side, and rewritten without country code.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 2000  # places in texts that the field is learnt from
MAX_TOKENS = 16  # of one entity
PASSES = 60  # over the sample
PENALTY = 0.02  # on squared weights

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Places where a number or an address may be; white space never joins two lines.
_NUMBERS = re.compile(r"(?:\+|\()?[0-9](?:[ ().+-]{0,3}[0-9])++")
_BEFORE_AT = re.compile(r"[^\s<>()\[\]{},;:\"'|]+\Z")
_AFTER_AT = re.compile(r"[^\s<>()\[\]{},;:\"'|]+")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)

Span = tuple[int, int, int]  # start, end, number of the kind
SPANS = "array<struct<kind:string,start:int,end:int>>"


def passes_checksum(digits: str) -> bool:
    """Whether the last digit is the check digit of the others (Luhn)."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in even)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")  # where the next address may begin
    while at >= 0:
        own = text[free:at]
        name = len(own) - len(own.rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if name else None
        free = at + 1
        if host:
            yield at - name, host.end(), 0
            free = host.end()
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """All that the patterns find, by start and kind; matches of one kind never overlap."""
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(map(_small, m.group().split("."))):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m.group())
            if 12 <= len(digits) <= 19 and passes_checksum(digits):
                found.append((*m.span(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _places(text: str) -> Iterator[tuple[int, int]]:
    """Where entities may be, in order; an entity lies in one place as a whole."""
    for m in _NUMBERS.finditer(text):
        if m.end() - m.start() >= 7 and len(_NOT_DIGIT.sub("", m.group())) >= 7:
            yield m.span()
    at = text.find("@")
    while at >= 0:
        name, host = _BEFORE_AT.search(text[max(0, at - 64) : at]), _AFTER_AT.match(text, at + 1, at + 256)
        if name and host:
            yield at - len(name.group()), host.end()
        at = text.find("@", host.end() if host else at + 1)


def _side(text: str, at: int) -> str:
    if not 0 <= at < len(text) or text[at].isspace():
        return "none"
    return "word" if text[at].isalnum() else "sign"


def _number_features(text: str, start: int, end: int, sides: str) -> Iterator[tuple[int, list[str]]]:
    span = text[start:end]
    groups = _NOT_DIGIT.split(span.strip("+("))
    digits = "".join(groups)
    if not 7 <= len(digits) <= 19:
        return
    shape = re.sub("[0-9]+", lambda m: str(min(len(m.group()), 9)), span)
    common = [sides, f"digits {len(digits)}", f"plus {span[0] == '+'}", f"shape {shape}"]
    if len(groups) == 4 and span.count(".") == 3 and len(span) == len(digits) + 3:
        yield 1, [*common, f"small {all(map(_small, groups))}"]
    if len(digits) >= 12 and not set(span) - set("0123456789 -"):
        yield 2, [*common, f"sum {passes_checksum(digits)}", f"sum {passes_checksum(digits)} {sides}"]
    if len(digits) <= 15 and span.count("(") == span.count(")"):
        yield 3, [*common, f"groups {len(groups)}", f"plus {span[0] == '+'} groups {len(groups)}"]


def _address_features(text: str, start: int, end: int, sides: str) -> list[str]:
    name, _, host = text[start:end].partition("@")
    ending = host.rpartition(".")[2]
    return [
        sides, f"dots {min(host.count('.'), 3)}", f"ending {ending.isalpha()} {min(len(ending), 5)}",
        f"double {'..' in host or '@' in host}", f"long {len(name) > 1}",
    ]


def segments(text: str, start: int, end: int, taken: bytes) -> tuple[int, list[tuple[int, int, int, int, int, list[str]]]]:
    """Number of tokens of a place, and its possible entities without characters marked in ``taken``.

    An entity has its first token, the token after it, kind, start, end and features.
    """
    tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(text, start, end)]
    found = []
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            b = tokens[j][1]
            if not text[b - 1].isalnum() or taken.find(1, a, b) >= 0:
                continue
            sides = f"beside {_side(text, a - 1)} {_side(text, b)}"
            if "@" in text[a:b]:
                found.append((i, j + 1, 0, a, b, ["email", *(f"0 {f}" for f in _address_features(text, a, b, sides))]))
            elif text[b - 1].isdigit() and not text[a].isalpha():
                found += ((i, j + 1, k, a, b, [KINDS[k], *(f"{k} {f}" for f in fs)]) for k, fs in _number_features(text, a, b, sides))
    return len(tokens), found


def best_segments(size: int, entities: list, weights: dict[str, float]) -> list[Span]:
    """The entities with the greatest sum of scores that do not overlap; other tokens score 0."""
    ending: dict[int, list] = {}
    for e in entities:
        ending.setdefault(e[1], []).append((sum(weights.get(f, 0.0) for f in e[5]), e))
    best, choice = [0.0] * (size + 1), [None] * (size + 1)
    for j in range(1, size + 1):
        best[j] = best[j - 1]
        for score, e in ending.get(j, ()):
            if best[e[0]] + score > best[j]:
                best[j], choice[j] = best[e[0]] + score, e
    out, j = [], size
    while j:
        e = choice[j]
        out += [] if e is None else [(e[3], e[4], e[2])]
        j = j - 1 if e is None else e[0]
    return out[::-1]


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _likelihoods(size: int, entities: list[tuple[int, int]], scores: list[float]) -> list[float]:
    """Probability of each entity, over all ways to segment the tokens."""
    ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
    ending, starting = [[] for _ in range(size + 1)], [[] for _ in range(size + 1)]
    for (i, j), s in zip(entities, scores, strict=True):
        ending[j].append((i, s))
        starting[i].append((j, s))
    for j in range(1, size + 1):
        ahead[j] = ahead[j - 1]
        for i, s in ending[j]:
            ahead[j] = _log_add(ahead[j], ahead[i] + s)
    for i in range(size - 1, -1, -1):
        behind[i] = behind[i + 1]
        for j, s in starting[i]:
            behind[i] = _log_add(behind[i], behind[j] + s)
    return [math.exp(ahead[i] + s + behind[j] - ahead[size]) for (i, j), s in zip(entities, scores, strict=True)]


def learn_weights(examples: list[tuple[str, list[Span]]], passes: int = PASSES) -> dict[str, float]:
    """Weights that make the given spans of each example likely among all segmentations."""
    number: dict[str, int] = {}
    rows, cases = [], []
    for text, spans in examples:
        size, entities = segments(text, 0, len(text), b"")
        cases.append((size, [e[:2] for e in entities], len(rows)))
        rows += [([number.setdefault(f, len(number)) for f in e[5]], (e[3], e[4], e[2]) in spans) for e in entities]
    if not rows:
        return {}
    owner = np.repeat(np.arange(len(rows)), [len(fs) for fs, _ in rows])
    features, true = np.array([f for fs, _ in rows for f in fs]), np.array([t for _, t in rows], float)
    weights, steps = np.zeros(len(number)), np.full(len(number), 1e-8)
    for _ in range(passes):
        scores = np.bincount(owner, weights[features], len(rows)).tolist()
        likely = [p for size, entities, at in cases for p in _likelihoods(size, entities, scores[at : at + len(entities)])]
        slope = np.bincount(features, (true - likely)[owner], len(number)) - PENALTY * weights
        steps += slope**2
        weights += 0.5 * slope / np.sqrt(steps)
    return {f: float(weights[k]) for f, k in number.items()}


def _strings(column: pa.Array) -> Iterator[str]:
    return (x.as_py() or "" for x in column)


def _certain_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places with at most one number's digits, with a character on each side, for learning."""
    for batch in batches:
        found = set()
        for text in _strings(batch["text"]):
            for a, b in _places(text):
                if b - a < 100 and len(_NOT_DIGIT.sub("", text[a:b])) <= 19:
                    found.add((text[a - 1 : a] if a else "", text[a:b], text[b : b + 1]))
        yield pa.RecordBatch.from_pydict({"place": pa.array(["".join(x) for x in sorted(found)], pa.string())})


def _examples(places: list[str]) -> list[tuple[str, list[Span]]]:
    """The places with what the patterns find there, neighbours put together, and phones without country code."""
    plain = [(p, pattern_spans(p)) for p in places]
    plain = [(p, s) for p, s in plain if all(a[1] <= b[0] for a, b in zip(s, s[1:]))]
    entities = [(p[a:b], k) for p, s in plain for a, b, k in s]
    pairs = []
    for (a, k), (b, m) in zip(entities, entities[1:] + entities[:1]):
        pairs.append((f"{a} {b}", [(0, len(a), k), (len(a) + 1, len(a) + 1 + len(b), m)]))
    local = [re.sub(r"\A\+[0-9]+[ .-]*", "", p) for p, k in entities if k == 3]
    return plain + pairs + [(p, [(0, len(p), 3)]) for p in local if p]


def _marked(size: int, spans: list[Span]) -> bytearray:
    """A 1 for each character within a span, a 0 for all others."""
    out = bytearray(size)
    for a, b, _ in spans:
        out[a:b] = b"\1" * (b - a)
    return out


def _found(batches: Iterator[pa.RecordBatch], weights: dict[str, float]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans]

    for batch in batches:
        base, every = [], []
        for text in _strings(batch["text"]):
            spans, more, taken = pattern_spans(text), [], b""
            for place in _places(text):
                taken = taken or _marked(len(text), spans)
                if taken.find(0, *place) >= 0:
                    new = best_segments(*segments(text, *place, taken), weights)
                    for a, b, _ in new:
                        taken[a:b] = b"\1" * (b - a)
                    more += new
            base.append(named(spans))
            every.append(named(sorted(spans + more, key=lambda s: (s[0], s[2]))))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(base, kind), pa.array(every, kind)], names=["doc_id", "base", "spans"])


def find_personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``base`` (what the patterns find) and ``spans`` (all) for every row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. A span has its kind,
    start and end (exclusive), counted in characters. Null and empty texts have
    none. The field is learnt from at most ``sample`` different places of all
    texts; without any it adds nothing. Rows are judged one by one, so
    repeated rows and missing ids stay as they are. A text must fit a task.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    places = texts.select("text").mapInArrow(_certain_places, "place string").distinct()
    places = places.orderBy(F.xxhash64("place"), "place").limit(sample).collect()
    weights = learn_weights(_examples([r["place"] for r in places]))
    return texts.mapInArrow(partial(_found, weights=weights), f"doc_id long, base {SPANS}, spans {SPANS}")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
