"""Vectorised word handling over the UTF-8 bytes of many texts at once.

All functions work on one ``(data, offsets)`` pair: the concatenated bytes of a
batch of texts and the start of each text in it, as Arrow stores them. Words
are maximal runs of bytes outside U+0020 and U+0009-U+000D; since bytes of
multi-byte characters are never white space, whole characters stay together.
Words are represented by 64-bit hashes, so no Python object is made per word.
"""

from __future__ import annotations

import contextlib
import ctypes
import gc
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Let glibc keep small freed arrays for the next batch instead of returning their pages to the
# system: faulting them in again costs more than the arithmetic done on them.
with contextlib.suppress(OSError, AttributeError):
    ctypes.CDLL(None).mallopt(-1, 16 << 20)  # M_TRIM_THRESHOLD
    ctypes.CDLL(None).mallopt(-3, 8 << 20)  # M_MMAP_THRESHOLD

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15 | 5
_CHUNK = 1 << 18  # small enough that the arrays made from it reuse the same memory


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0xA24BAED4963EE407))
_LOWER_VALUES = _BYTE_VALUES[LOWER]
_PLACES = mix(np.arange(1, 65, dtype=U64) * U64(0x9FB21C651E98DF25)) | U64(1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base, U64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=U64))
    return out[0], out[1]


def text_buffers(text: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each (one more than texts); null counts as empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks() if text.num_chunks != 1 else text.chunk(0)
    if isinstance(text, pa.ChunkedArray):
        text = pa.concat_arrays(text.chunks) if text.num_chunks else pa.array([], pa.string())
    text = pc.fill_null(text.cast(pa.large_binary()), b"")
    if len(text) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = _CHUNK):
    """Ranges of whole texts of about ``size`` bytes each (more only where one text is longer)."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = j


def release_memory() -> None:
    """Give memory that a worker has freed back to the system; other workers and Spark share it."""
    with contextlib.suppress(OSError, AttributeError):
        pa.default_memory_pool().release_unused()
        ctypes.CDLL(None).malloc_trim(0)


def _after_collection(phase: str, info: dict[str, int]) -> None:
    if phase == "stop" and info["generation"] == 2:
        release_memory()


# Spark's Python workers take turns and collect all garbage after each task. Without this, every
# idle worker would hold the memory of its last task, several times what the running ones need.
gc.callbacks.append(_after_collection)


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Batches put together to tables of about ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def prefix_hashes(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which ``span_hashes`` derives the hash of any byte span in one step."""
    size = max(_CHUNK * 2, 1 << int(len(data) + 1).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * power[: len(data)], out=sums[1:])
    return sums, inverse


def span_hashes(hashes: tuple[np.ndarray, np.ndarray], start, end) -> np.ndarray:
    """Unmixed 64-bit content hash of each span ``[start, end)``, equal wherever the bytes are."""
    sums, inverse = hashes
    return (sums[end] - sums[start]) * inverse[start]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never reach over the border of two texts."""
    inside = ~SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | border[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | border[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


@lru_cache(maxsize=1)
def _place_values(size: int) -> np.ndarray:
    return mix(np.arange(1, size + 1, dtype=U64) * U64(0xC2B2AE3D27D4EB4F)) | U64(1)


def _whole_word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """Hash of each word, with an unrelated factor for every place in it.

    ``span_hashes`` multiplies by powers of one number, whose differences end in
    zeros: some long words of two letters would have the same hash.
    """
    longest = int((end - start).max(initial=0))
    factors = _place_values(max(1 << 10, 1 << longest.bit_length()))
    inside = np.flatnonzero(~SPACE[data])
    ends = np.cumsum(end - start)
    begins = ends - (end - start)
    place = np.arange(len(inside)) - np.repeat(begins, end - start)
    sums = np.zeros(len(inside) + 1, U64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data[inside]] * factors[place], out=sums[1:])
    return mix(sums[ends] - sums[begins])


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z lowered if asked) and the number of words of each text."""
    out, counts = [np.zeros(0, U64)], np.zeros(len(offsets) - 1, np.int64)
    for i, j in chunks(offsets):
        part, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        if len(part):
            start, end = word_spans(part, at)
            out.append(_whole_word_hashes(part, start, end, lower))
            counts[i:j] = np.diff(np.searchsorted(start, at))
    return np.concatenate(out), counts


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; shorter than ``words`` by ``n - 1``."""
    size = max(len(words) - n + 1, 0)
    total = np.zeros(size, U64)
    for k in range(n):
        total += words[k : k + size] * _PLACES[k]
    return mix(total)


def owners(counts: np.ndarray) -> np.ndarray:
    """Index of the text that each of its ``counts`` elements belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers by byte planes without the planes that are all zero."""
    values = np.ascontiguousarray(values, dtype="<u8")
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, size: int) -> np.ndarray:
    """The ``size`` integers that ``pack`` wrote."""
    out = np.zeros((size, 8), np.uint8)
    if size and len(data):
        planes = np.frombuffer(data, np.uint8).reshape(-1, size)
        out[:, : len(planes)] = planes.T
    return out.view("<u8").ravel().astype(U64, copy=False)
