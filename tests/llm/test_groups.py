"""Near-duplicate groups, repeated strings and benchmark items against plain Python."""

from __future__ import annotations

import hashlib

import pytest
from plain import ODD_TEXTS, documents, made_up_texts, shingles

from tracemill.llm.contamination import find_benchmark_items
from tracemill.llm.jaccard import jaccard_groups
from tracemill.llm.substrings import remove_repeated_strings


def expected_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_follow_every_link(spark, seed):
    texts = ODD_TEXTS + made_up_texts(seed, 90)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups(documents(spark, texts)).collect()}
    assert found == expected_groups(dict(enumerate(texts, 1)))


def test_large_group_is_split_into_matrix_blocks(spark, monkeypatch):
    from tracemill.llm import jaccard

    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 4)
    base = " ".join(f"w{i}" for i in range(200)).split(" ")
    # Each text differs from the one before in one more word, so the last is linked to the first over others only.
    texts = [" ".join(["new"] * 0 + [f"v{k}" if k < 4 * i else w for k, w in enumerate(base)]) for i in range(30)]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups(documents(spark, texts)).collect()}
    assert found == expected_groups(dict(enumerate(texts, 1)))


def test_long_words_of_two_letters_differ(spark):
    word = "a"
    while len(word) < 4096:  # made up: each half is the other with its letters swapped
        word += word.translate({97: 98, 98: 97})
    other = word.translate({97: 98, 98: 97})
    texts = [word, other, f"{word} b c d e f", f"{other} b c d e f", f"{word} {other} {other} {word} {word} {other} {word} {other} {other}"]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups(documents(spark, texts)).collect()}
    assert found == expected_groups(dict(enumerate(texts, 1)))


def expected_rest(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, bytes, list[tuple[int, int]]]]:
    earlier: set[bytes] = set()
    out = {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        strings = [data[k : k + length] for k in range(len(data) - length + 1)]
        gone = [False] * len(data)
        for k, s in enumerate(strings):
            if s in earlier:
                gone[k : k + length] = [True] * length
        earlier.update(strings)
        begins = [k for k in range(len(data)) if gone[k] and (k == 0 or not gone[k - 1])]
        ends = [k + 1 for k in range(len(data)) if gone[k] and (k + 1 == len(data) or not gone[k + 1])]
        out[i] = (len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), list(zip(begins, ends, strict=True)))
    return out


@pytest.mark.parametrize("block_bytes", [2 << 20, 3000])
def test_repeated_strings_go(spark, monkeypatch, block_bytes):
    from tracemill.llm import substrings

    monkeypatch.setattr(substrings, "BLOCK_BYTES", block_bytes)
    texts = ODD_TEXTS + made_up_texts(5, 80) + ["ab" * 300, "ab" * 100 + "c", "x" * 49, "x" * 50]
    found = {
        r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), [(s["start"], s["end"]) for s in r["removed"]])
        for r in remove_repeated_strings(documents(spark, texts)).collect()
    }
    assert found == expected_rest(dict(enumerate(texts, 1)), 50)


def test_benchmark_items_inside_long_documents(spark):
    texts = made_up_texts(8, 40)
    items = [" ".join(t.split(" ")[5:35]) for t in texts[:20]] + [None, "", "Two words", "b c D", "one", "one missing", texts[1], "Not in any of these texts at all"]
    broken = [t.replace("ka", "other", 1) for t in items[:10] if t]
    docs = ODD_TEXTS + texts + [f"{' '.join(texts)} {b} end" for b in broken]
    benchmark = spark.createDataFrame([(i, t, 3) for i, t in enumerate(items)], "item_id long, text string, n_shingles int")
    found = {(r["doc_id"], r["item_id"]): (r["n_shingles"], r["n_shared"]) for r in find_benchmark_items(documents(spark, docs), benchmark).collect()}

    expected = {}
    held = {n: {i: {s for s in shingles(t, n) if len(s) == n} for i, t in enumerate(docs, 1)} for n in range(1, 6)}
    for k, item in enumerate(items):
        wanted = shingles(item)
        for i, s in held[max(map(len, wanted), default=5)].items():
            if wanted and 100 * len(wanted & s) >= 80 * len(wanted):
                expected[i, k] = (len(wanted), len(wanted & s))
    assert found == expected
    assert len(expected) > 20 and {k for _, k in expected} >= {items.index(t) for t in ("Two words", "b c D", "one")}


def test_empty_tables(spark):
    none = documents(spark, [None]).limit(0)
    assert jaccard_groups(none).collect() == []
    assert remove_repeated_strings(none).collect() == []
    benchmark = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert find_benchmark_items(none, benchmark).collect() == []
    assert find_benchmark_items(documents(spark, ODD_TEXTS), benchmark.limit(0)).collect() == []


def test_kept_bytes_have_the_digest_of_the_text_without_repeats(spark):
    row = remove_repeated_strings(documents(spark, ["only text"])).first()
    assert hashlib.sha256(row["kept"]).hexdigest() == hashlib.sha256(b"only text").hexdigest()
