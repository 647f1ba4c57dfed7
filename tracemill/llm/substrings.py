"""Remove long byte strings that an earlier document already has.

Finding equal strings is the work of a suffix array sorted only to the needed
depth, by bucket-pointer refinement: positions start in buckets of equal 8-byte
strings, and a bucket is refined by sorting on the bucket identifiers of later
offsets, which earlier refinements have already made longer. Three facts make
this work on any corpus size:

- Equal strings of ``length`` bytes hold the same smallest 16-byte hash at the
  same place. Neighbouring strings mostly share it and form a run. Only runs
  that agree in the hash and in some bytes beside it can share strings.
- Documents are dealt into blocks in ``doc_id`` order. A run that an earlier
  block has with the same content goes as a whole.
- Other related runs begin, end or differ inside a copied passage. Their
  strings are positions of the block's suffix array; a string is compared with
  the other blocks once, by its 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemill.llm.blocks import QUESTIONS, answered, answers_of, distinct, in_order, into_blocks, questions, seen_earlier
from tracemill.llm.textbytes import U64, chunks, mix, prefix_hashes, span_hashes, text_buffers

GRAM = 16
COVERED, MIXED = U64(1), U64(2)  # what is known of a run after the blocks have been compared
MAX_CONTENTS = 8  # different runs of one hash that a block tells apart; of more, every string is compared
ANY = U64(0)  # marks of such runs
_PLACE = U64(0xFFFFFFFF)
BLOCK_BYTES = 1 << 19  # smaller than usual, since sorting needs many times the memory of the text


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All ``length``-byte strings inside one text, by the place of their smallest 16-byte hash.

    Neighbouring strings mostly share it, so they come as runs: first start,
    number of strings, hash, and marks of the bytes around the hashed ones. Two
    strings can only be equal if their runs agree in the hash and in the bytes
    before it or after it, up to half of what a string has besides.
    """
    out, half = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(0, U64))], (length - GRAM + 1) // 2
    for i, j in chunks(offsets):
        part, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        if len(part) < length:
            continue
        begin, sums = np.arange(len(part) - GRAM + 1), prefix_hashes(part)
        grams = mix(span_hashes(sums, begin, begin + GRAM))
        # Of equal hashes in a string the first one counts, so a run has a single place.
        ranked = (grams & ~_PLACE) | begin.astype(U64)
        place = (_sliding(ranked, length - GRAM + 1, np.minimum) & _PLACE).astype(np.int64)
        inside = np.ones(len(place), bool)
        for end in at[1:-1][at[1:-1] < len(place) + length]:
            inside[max(0, end - length + 1) : end] = False
        inside = np.flatnonzero(inside)
        place = place[inside]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        start, size, place = inside[first], np.diff(np.append(first, len(inside))), place[first]
        end = start + size + length - 1
        before, after = place - half, place + GRAM + half
        content = (mix(span_hashes(sums, start, end)) >> U64(24)) | U64(1)
        left = _mark(span_hashes(sums, np.maximum(before, 0), place + GRAM), start <= before)
        right = _mark(span_hashes(sums, place, np.minimum(after, len(part))), after <= end)
        # Smallest hashes are small; mixed again, they spread evenly over the buckets.
        out.append((start + offsets[i], size, mix(grams[place]), content << U64(24) | left << U64(12) | right))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _mark(hashes: np.ndarray, there: np.ndarray) -> np.ndarray:
    """12-bit mark of each hash, 0 where the run does not reach that far."""
    return np.where(there, mix(hashes) % U64(4095) + U64(1), U64(0))


def _related(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether another run with the same key agrees in the bytes before or after the hashed ones."""
    out = np.zeros(len(keys), bool)
    for mark in (marks >> U64(12) & U64(4095), marks & U64(4095)):
        pairs = keys + mark * U64(0xA24BAED4963EE407)
        order = np.argsort(pairs)
        same = np.diff(pairs[order]) == 0
        found = np.zeros(len(keys), bool)
        found[order[1:]] = same
        found[order[:-1]] |= same
        out |= found & (mark > 0)
    return out


def _contents(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of key and marks of a block's runs, sorted, and the pair of each run.

    A key with more than ``MAX_CONTENTS`` different runs gives one pair, marked ``ANY``.
    """
    order = np.lexsort((marks, keys))
    new_key = np.diff(keys[order], prepend=U64(0)) != 0
    new_key[:1] = True
    new = new_key | (np.diff(marks[order], prepend=U64(0)) != 0)
    key = np.cumsum(new_key) - 1
    many = (np.bincount(key[new], minlength=1) > MAX_CONTENTS)[key]
    new &= new_key | ~many
    of = np.empty(len(keys), np.int64)
    of[order] = np.cumsum(new) - 1
    return keys[order][new], np.where(many, ANY, marks[order])[new], of


def _refined(ids: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Split the buckets ``ids`` by the identifiers ``later`` of the strings that follow.

    A bucket of one position cannot be split, so only the others are sorted.
    """
    size = np.bincount(ids)
    active = np.flatnonzero(size[ids] > 1)
    if not len(active):
        return ids
    pairs = (ids[active].astype(U64) << U64(32)) | later[active].astype(U64)
    _, split = np.unique(pairs, return_inverse=True)
    out = ids + (int(split.max()) + 1)
    out[active] = split
    return np.unique(out, return_inverse=True)[1] if int(out.max()) >= 2**31 else out


def string_buckets(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Bucket of each ``length``-byte string (16 to 64 bytes) from ``starts``; equal strings share one."""
    needed = np.zeros(len(data) + 1, np.int32)
    np.add.at(needed, starts, 1)
    np.add.at(needed, starts + length - 7, -1)
    places = np.flatnonzero(np.cumsum(needed) > 0)
    where = np.zeros(len(data), np.int32)
    where[places] = np.arange(len(places))
    eight = np.zeros(len(places), U64)
    for k in range(8):
        eight = (eight << U64(8)) | data[places + k]
    ids, depth = np.unique(eight, return_inverse=True)[1], 8
    while depth < length:
        step = min(depth, length - depth)
        # Positions too close to the end of their run keep a shorter string; no start needs them.
        ids = _refined(ids, ids[where[np.minimum(places + step, places[-1])]])
        depth += step
    return ids[where[starts]]


def _first_of(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first string of each bucket, and each string's bucket as a dense number."""
    _, first, inverse = np.unique(buckets, return_index=True, return_inverse=True)
    return first, inverse


def _expanded(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start of every string of the given runs."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _fates(keys: np.ndarray, marks: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """``COVERED`` where an earlier block has the very run, ``MIXED`` where a different one may share strings."""
    order = np.lexsort((blocks, marks, keys))
    ranked, content = keys[order], marks[order]
    new = np.ones(len(keys), bool)
    new[1:] = (ranked[1:] != ranked[:-1]) | (content[1:] != content[:-1])
    found = np.full(len(keys), COVERED)
    found[new] = np.where(_related(ranked[new], content[new]), MIXED, U64(0))
    mixed = np.isin(ranked, ranked[content == ANY]) & (new | (content == ANY))
    found[mixed] = MIXED
    out = np.empty(len(keys), U64)
    out[order] = found
    return out


def _runs_by_fate(table: pa.Table, answers: pa.Table, length: int):
    """Texts of a block, its runs, the answer about each, and whether the block has a related one."""
    data, offsets = text_buffers(table["text"])
    starts, sizes, keys, marks = window_runs(data, offsets, length)
    return data, offsets, starts, sizes, answers_of(answers, 0)[_contents(keys, marks)[2]], _related(keys, marks)


def _string_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of the string of each length from each of the ascending ``starts``."""
    out, step = np.empty(len(starts), U64), 1 << 18
    for base in range(0, len(data), step):
        a, b = np.searchsorted(starts, [base, base + step])
        if b > a:
            at = starts[a:b] - base
            end = at + lengths[a:b]
            out[a:b] = mix(span_hashes(prefix_hashes(data[base : base + int(end.max())]), at, end))
    return out


def _kept(table: pa.Table, answers: pa.Table, length: int, key: str | None) -> pa.Table:
    table = in_order(table)
    data, offsets, starts, sizes, fate, related = _runs_by_fate(table, answers, length)
    cover = np.zeros(len(data) + 1, np.int32)
    covered = fate == COVERED
    np.add.at(cover, starts[covered], 1)
    np.add.at(cover, starts[covered] + sizes[covered] + length - 1, -1)
    open_runs = (fate == MIXED) | (related & ~covered)
    asked = np.repeat((fate == MIXED)[open_runs], sizes[open_runs])
    starts = _expanded(starts[open_runs], sizes[open_runs])
    if len(starts):
        first, bucket = _first_of(string_buckets(data, starts, length))
        ids = table["doc_id"].to_numpy(zero_copy_only=False)
        owner = np.searchsorted(offsets, starts, "right") - 1
        hashes = _string_hashes(data, starts, np.full(len(starts), length))
        before = np.zeros(len(first), bool)
        known = asked[first]
        before[known] = answers_of(answers, 1)[np.searchsorted(distinct(hashes[asked])[0], hashes[first[known]])] > 0
        repeated = starts[before[bucket] | (ids[owner[first]][bucket] < ids[owner])]
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + length, -1)
    removed = np.cumsum(cover[:-1]) > 0
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    begins = np.flatnonzero(removed & (border[:-1] | ~np.concatenate([[False], removed[:-1]])))
    ends = np.flatnonzero(removed & (border[1:] | ~np.concatenate([removed[1:], [False]]))) + 1
    left = np.concatenate([[0], np.cumsum(~removed)])[offsets]
    cuts = np.searchsorted(begins, offsets).astype(np.int32)
    doc_start = offsets[np.searchsorted(offsets, begins, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(begins - doc_start), pa.array(ends - doc_start)], names=["start", "end"])
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[~removed]))])
    return pa.table({
        "doc_id": table["doc_id"], "n_bytes": pa.array(np.diff(offsets), pa.int64()),
        "kept": kept.cast(pa.binary()), "removed": pa.ListArray.from_arrays(pa.array(cuts), spans),
        **({key: table[key]} if key else {}),
    })


def remove_repeated_strings(docs: DataFrame, length: int = 50, key: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are UTF-8 bytes; null counts as empty. A byte goes if a ``length``-byte
    string over it also starts in a document with a smaller ``doc_id``, judged on
    the texts as they came. ``kept`` holds the other bytes, ``removed`` the
    maximal runs removed, as ``start`` and ``end`` in the text. Rows with equal
    or null ids do not remove each other's strings. The column ``key``, which may
    be a struct of several, is handed through if given.
    """
    blocks = into_blocks(docs, BLOCK_BYTES, by_range=True, **({key: F.col(key)} if key else {}))
    texts = blocks.docs.groupBy("block")
    buckets = blocks.buckets(0.1)

    def ask_keys(table: pa.Table) -> pa.Table:
        _, _, keys, marks = window_runs(*text_buffers(in_order(table)["text"]), length)
        keys, marks, _ = _contents(keys, marks)
        return pa.Table.from_batches([questions(table["block"][0].as_py(), 0, keys, marks, buckets)])

    def ask_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        data, _, starts, sizes, fate, _ = _runs_by_fate(in_order(table), answers, length)
        starts = _expanded(starts[fate == MIXED], sizes[fate == MIXED])
        keys = distinct(_string_hashes(data, starts, np.full(len(starts), length)))[0]
        return pa.Table.from_batches([questions(block, 1, keys, None, buckets)])

    places = answered(texts.applyInArrow(ask_keys, QUESTIONS), _fates)
    strings = answered(texts.cogroup(places.groupBy("block")).applyInArrow(ask_strings, QUESTIONS), seen_earlier)
    schema = StructType.fromDDL("doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
    return texts.cogroup(places.union(strings).groupBy("block")).applyInArrow(
        lambda table, answers: _kept(table, answers, length, key), StructType([*schema, *([docs.schema[key]] if key else [])])
    )
