"""Personal data: the fixed patterns against plain regular expressions, the random field on made-up texts.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re

from plain import ODD_TEXTS, documents

from tracemill.llm.personal import KINDS, _likelihoods, best_segments, find_personal_data, passes_checksum, pattern_spans, spans_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checksum(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text: str | None) -> list[tuple[int, int, int]]:
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 12 <= len(digits) <= 19 and checksum(digits), "phone": 9 <= len(digits) <= 15,
            }
            out += [(m.start(), k, m.end())] if good[kind] else []
    return [(a, b, k) for a, k, b in sorted(out)]


def card(pick: random.Random) -> str:
    body = "".join(pick.choices("0123456789", k=15))
    return next(body + d for d in "0123456789" if passes_checksum(body + d))


def made_up_entity(pick: random.Random, kind: str) -> str:
    if kind == "email":
        return f"user.{pick.randrange(99)}@host{pick.randrange(9)}.example.org"
    if kind == "ip":
        return ".".join(str(pick.randrange(256)) for _ in range(4))
    return card(pick) if kind == "card" else f"+1 ({pick.randrange(200, 999)}) 555-{pick.randrange(10**4):04}"


def made_up_notes(pick: random.Random, n: int) -> list[str]:
    """Texts with one entity each, and numbers that are none."""
    texts = [f"write to {made_up_entity(pick, pick.choice(KINDS))} about it" for _ in range(n)]
    return texts + [f"token {pick.getrandbits(160):040x} in version 2.{i}, order {pick.randrange(10**7, 10**8)}" for i in range(n)]


def test_patterns_agree_with_regular_expressions():
    pick = random.Random(2)
    pieces = ["a@b.c", "@", ".", "..", "1", "25", "300", "1.2.3.4", "+1", "+", " ", "-", "(", ")", "x_", "%", "é", "\n", "4111111111111111", "555-0100"]
    for _ in range(20000):
        text = "".join(pick.choices(pieces, k=pick.randrange(1, 14)))
        assert pattern_spans(text) == expected(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "a.b" * 10**5 + "@", "+1" + "." * 10**6, "1." * 10**5):
        pattern_spans(text)


def test_segmentation_is_the_best_and_likelihoods_sum_all():
    pick = random.Random(7)
    for _ in range(40):
        size = pick.randrange(1, 7)
        spans = [(i, j) for i in range(size) for j in range(i + 1, min(size, i + 3) + 1) if pick.random() < 0.6]
        scores = [pick.uniform(-2, 2) for _ in spans]
        entities = [(i, j, n % 4, i, j, [str(n)]) for n, (i, j) in enumerate(spans)]
        ways = [
            w for n in range(len(spans) + 1) for w in itertools.combinations(range(len(spans)), n)
            if all(spans[a][1] <= spans[b][0] or spans[b][1] <= spans[a][0] for a, b in itertools.combinations(w, 2))
        ] if len(spans) < 12 else []
        if not ways:
            continue
        total = [math.exp(sum(scores[k] for k in w)) for w in ways]
        likely = [sum(t for w, t in zip(ways, total) if k in w) / sum(total) for k in range(len(spans))]
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(_likelihoods(size, spans, scores), likely))
        best = max(ways, key=lambda w: sum(scores[k] for k in w))
        found = best_segments(size, entities, {str(n): s for n, s in enumerate(scores)})
        assert sorted(found) == sorted((*spans[k], k % 4) for k in best)


def test_field_parts_entities_that_the_patterns_run_together(spark):
    pick = random.Random(11)
    joined = []
    for _ in range(60):
        kinds = [pick.choice(["card", "phone"]), pick.choice(["card", "ip", "phone"])]
        joined.append((kinds, [made_up_entity(pick, k) for k in kinds]))
    texts = [f"see {' '.join(parts)} there" for _, parts in joined]
    clean = [f"built {pick.getrandbits(160):040x} on 12.10.2021, lot {pick.randrange(10**7, 10**8)}" for _ in range(60)]
    rows = find_personal_data(documents(spark, texts + clean + ODD_TEXTS + made_up_notes(pick, 300))).collect()
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in rows}
    right = 0
    for i, (kinds, parts) in enumerate(joined, 1):
        second = 4 + len(parts[0]) + 1
        right += found[i] == [(kinds[0], 4, 4 + len(parts[0])), (kinds[1], second, second + len(parts[1]))]
    assert right >= 54
    base = {r["doc_id"]: [(s["start"], s["end"], KINDS.index(s["kind"])) for s in r["base"]] for r in rows}
    all_texts = texts + clean + ODD_TEXTS
    assert all(base[i] == expected(t) for i, t in enumerate(all_texts, 1))
    assert sum(len(found[i]) - len(base[i]) for i in range(61, 121)) <= 3
    assert all(set(map(tuple, r["base"])) <= set(map(tuple, r["spans"])) for r in rows)


def test_no_personal_data_and_no_rows(spark):
    found = find_personal_data(documents(spark, ODD_TEXTS)).select(spans_text("spans")).collect()
    assert [r[0] for r in found] == [""] * len(ODD_TEXTS)
    assert find_personal_data(documents(spark, [None]).limit(0)).collect() == []
