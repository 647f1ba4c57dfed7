"""Plain Python versions of the corpus operators' rules, and rows to try them on."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = {c: c + 32 for c in range(0x41, 0x5B)}
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Two words", "a b c d", "a b c d", "Über   漢字 \U0001f600 straße", "x" * 5000,
    "same line\nsame line\n\nsame line", "A B C D E F A B C D E F", "a b c d e f a b c d e f", "tab\tand\x0bfeed\x0c<b> & $5 #1 | 100%",
]


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return WORD.findall(text.translate(CAPITALS) if lower else text)


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    found = words(text, lower=True)
    if not found:
        return set()
    return {tuple(found[i : i + n]) for i in range(max(len(found) - n + 1, 1))}


def made_up_texts(seed: int, n: int = 60) -> list[str]:
    """Random texts made up for tests: some repeat a common passage or differ from another in a few words."""
    pick = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "Nu", "sé") for b in ("ra", "to", "vi", "del", "x", "")]
    passage = " ".join(pick.choices(vocabulary, k=25))
    texts: list[str] = []
    for i in range(n):
        new = pick.choices(vocabulary, k=pick.choice([3, 12, 40, 120]))
        if texts and i % 3 == 0:
            new = pick.choice(texts).split(" ")
            for _ in range(pick.choice([0, 0, 1, 2, 5])):
                new[pick.randrange(len(new))] = pick.choice(vocabulary)
        elif i % 5 == 0:
            new.insert(len(new) // 2, passage)
        texts.append(" ".join(new))
    return texts


def documents(spark, texts: list[str | None], first: int = 1):
    """A table with the texts, and columns whose names operators also use inside."""
    rows = [(first + i, t, "xx", "made-up", 7, 1, 2, "k", 0.5, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, block int, n int, keys string, score double, length int"
    )
