"""Token files and packed sequences against the tokenizers library itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from plain import ODD_TEXTS, documents, made_up_texts
from tokenizers import Tokenizer

from tracemill.llm.packing import best_fit_plan, pack_documents
from tracemill.llm.textbytes import text_buffers
from tracemill.llm.tokenfile import decode_ranks, encode_ranks, read_token_file, write_token_file
from tracemill.llm.tokens import PieceEncoder, tokenizer_path

# Strings at which tokenizers split in special ways.
TRICKY = [
    "it's we'll I'VE don't 'quoted' ''", "a  b   c\n\n\nd \n e\t\tf \r\n g", "x y   z 　w\u0085v", "3.14 1,000 a1b2 <|endoftext|> </w>",
    "a <|endoftext|> b", "a  <|endoftext|>  \n<|startoftext|><|endoftext|>.", "x<|ENDOFTEXT|> <|endoftext|", "|><|endoftext|>'s",
    "end. Next!? (really) [yes]{no}\n- item\n* item", "İstanbul ΣΣ ﬁn é 가", " lead", "trail ", "\x1c\x1d\x00\x7f", "the the\nthe\n the",
]


def ids_of(name: str, texts: list[str | None], end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    import pyarrow as pa

    pick = random.Random(3)
    parts = [p for t in TRICKY for p in t.split(" ")] + [" ", "  ", "\n", "\t", "'s", "<|endoftext|>", "<|endof", "text|>", " ", "a", "B", "9", ".", "é"]
    texts = [t or "" for t in ODD_TEXTS] + TRICKY + ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(3000)]
    ids, counts = PieceEncoder(tokenizer_path(name)).encode(*text_buffers(pa.array(texts)))
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    for text, got, wanted in zip(texts, found, ids_of(name, texts, 0), strict=True):
        assert got == wanted[:-1], text


def test_variable_length_coding_round_trip():
    ranks = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5], np.uint32)
    borders = np.array([0, 1, 1, 6, 10])
    control, data = encode_ranks(ranks, borders)
    joined = [np.frombuffer(b"".join(x), np.uint8) for x in (control, data)]
    assert decode_ranks(*joined, np.diff(borders)).tolist() == ranks.tolist()
    assert [len(d) for d in data] == [1, 0, 1 + 1 + 2 + 2 + 3, 3 + 4 + 4 + 1]


def test_token_file_round_trip(spark, scratch):
    texts = ODD_TEXTS + TRICKY + made_up_texts(4)
    path = f"{scratch}/tokens"
    write_token_file(documents(spark, texts).repartition(5), path, tokenizer_path("word_bpe_49k.json"))
    rows = sorted(read_token_file(spark, path).collect(), key=lambda r: r["doc_id"])
    wanted, start = ids_of("word_bpe_49k.json", texts, 1), 0
    assert len(rows) == len(texts)
    for row, ids in zip(rows, wanted, strict=True):
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(capacity - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_plan_needs_as_few_sequences_as_item_by_item_best_fit(seed):
    pick = random.Random(seed)
    lengths = [pick.randint(1, pick.choice([10, 60, 100])) for _ in range(400)]
    plan = best_fit_plan({x: lengths.count(x) for x in set(lengths)}, 100)
    used: dict[int, list[tuple[int, int]]] = {}
    for length, low, high, first, each, at in plan:
        for r in range(high - low):
            used.setdefault(first + r // each, []).append((at + r % each * length, length))
    assert sorted(x for s in used.values() for _, x in s) == sorted(lengths)
    for items in used.values():
        items.sort()
        assert [at for at, _ in items] == [sum(x for _, x in items[:k]) for k in range(len(items))]
        assert sum(x for _, x in items) <= 100
    assert len(used) == plain_best_fit(lengths, 100)


def test_packed_documents(spark):
    texts = ODD_TEXTS + made_up_texts(6, 50)
    docs = documents(spark, texts).repartition(4)
    rows = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=128).collect()
    wanted = dict(enumerate(ids_of("byte_bpe_50k.json", texts, 0), 1))
    pieces: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert pieces.keys() == wanted.keys()
    for doc_id, of_doc in pieces.items():
        of_doc.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in of_doc] == list(range(len(of_doc)))
        assert [i for r in of_doc for i in np.frombuffer(r["ids"], "<u4").tolist()] == wanted[doc_id]
        assert [r["start"] for r in of_doc] == [sum(q["length"] for q in of_doc[:k]) for k in range(len(of_doc))]
        assert all(r["length"] == 128 for r in of_doc[1:])
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128
    assert len(sequences) == plain_best_fit([r["length"] for r in rows], 128)


def test_empty_tables(spark, scratch):
    none = documents(spark, [None]).limit(0)
    assert pack_documents(none, tokenizer_path("byte_bpe_50k.json")).collect() == []
    write_token_file(none, f"{scratch}/none", tokenizer_path("word_bpe_49k.json"))
    assert read_token_file(spark, f"{scratch}/none").collect() == []
