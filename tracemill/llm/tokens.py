"""Fast token ids from a public tokenizer: every distinct piece of text is encoded once.

A byte-level or word-level BPE tokenizer first splits a text by fixed rules and
then encodes each part by itself. The batch is cut at places where those rules
always split: before the last space or line break of a run that other
characters follow, after it if it is a line break, and between a letter and ASCII
punctuation. Strings that the tokenizer file adds to the vocabulary, such as an end
mark, have an id of their own and split a text before all other rules; they are pieces
by themselves, and what lies between them is cut like separate texts. Each distinct piece goes through the ``tokenizers`` library once per worker, and the
ids are put together with array operations.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from tracemill.llm.textbytes import SPACE, U64, chunks, mix, prefix_hashes, release_memory, span_hashes

# Bytes that may begin white space beyond ASCII, or be white space to a tokenizer alone.
_MAYBE_SPACE = SPACE.copy()
_MAYBE_SPACE[[0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_PUNCTUATION = np.zeros(256, bool)  # without the apostrophe, which begins contractions
_PUNCTUATION[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) != "'"]] = True
MAX_PIECES = 1_000_000  # distinct pieces that a worker remembers
MAX_IDS = 16_000_000  # ids of all pieces after which it forgets them
_SLOTS = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which the texts can be cut without changing their ids; borders included."""
    cut = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    last = ~_MAYBE_SPACE[after] & ((before == 0x20) | (before == 0x0A))  # of a run of white space
    last[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False  # what follows there is another text
    cut[: len(data) - 1] = last
    cut[1 : len(data)] |= last & (before == 0x0A)
    cut[1 : len(data)] |= _LETTER[before] & _PUNCTUATION[after]
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes batches of texts; remembers the ids of the pieces it has seen.

    ``known`` maps a piece's hash to its number; ``tags`` and ``slots`` are a
    direct-mapped cache in front of it that numpy reads without a loop.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        longest_first = sorted((t.content.encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        # Added strings that are sought in normalized text, or depend on what is beside them, forbid all cuts.
        self.whole = any(t.normalized or t.lstrip or t.rstrip or t.single_word for t in added)
        # If the tokenizer lowers all letters first, pieces that differ only in A-Z are one.
        self.lower = "Lowercase" in str(self.tokenizer.normalizer)
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.tags, self.slots = np.zeros(_SLOTS, U64), np.zeros(_SLOTS, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.sizes = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int32)

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        flat = np.fromiter((i for x in encoded for i in x), np.uint32, int(sizes.sum()))
        n, m = len(self.known), len(pieces)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + m > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.starts[n : n + m] = self.used + np.cumsum(sizes) - sizes
        self.sizes[n : n + m] = sizes
        self.used += len(flat)
        self.known.update(zip(hashes, range(n, n + m), strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        parts, counts = [np.zeros(0, np.uint32)], np.zeros(len(offsets) - 1, np.int64)
        for i, j in chunks(offsets):
            part, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            if len(part):
                ids, counts[i:j] = self._encode(part, at)
                parts.append(ids)
        return np.concatenate(parts), counts

    def _borders(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Borders of all pieces, and the numbers of the pieces that are added strings."""
        text, none = data.tobytes(), np.zeros(0, np.int64)
        if self.whole:
            return np.unique(offsets), none
        if not self.added.search(text):
            return cuts(data, offsets), none
        texts = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        first, last = np.array([m.span() for a, b in texts for m in self.added.finditer(text, a, b)], np.int64).reshape(-1, 2).T
        borders = cuts(data, np.unique(np.concatenate([offsets, first, last])))
        inside = np.searchsorted(first, borders, "left") > np.searchsorted(last, borders, "right")
        borders = borders[~inside]
        return borders, np.searchsorted(borders, first)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        borders, added = self._borders(data, offsets)
        start, end = borders[:-1], borders[1:]
        if len(self.known) + len(start) > MAX_PIECES or self.used > MAX_IDS:
            self.clear()
        hashes = mix(span_hashes(prefix_hashes(data, self.lower and not self.whole), start, end))
        hashes[added] = ~hashes[added]  # the same letters in capitals are ordinary text
        hashes |= U64(1)
        at = (hashes >> U64(40)).astype(np.int64) & (_SLOTS - 1)
        number = self.slots[at]
        missing = np.flatnonzero(self.tags[at] != hashes)
        if len(missing):
            number[missing] = self._numbers(data, hashes[missing], start[missing], end[missing])
            self.tags[at[missing]] = hashes[missing]
            self.slots[at[missing]] = number[missing]
        sizes = self.sizes[number].astype(np.int64)
        ends = np.cumsum(sizes)
        index = np.arange(int(ends[-1])) + np.repeat(self.starts[number] - (ends - sizes), sizes)
        totals = np.concatenate([[0], ends])[np.searchsorted(borders, offsets)]
        return self.ids[index], np.diff(totals)

    def _numbers(self, data: np.ndarray, hashes, start, end) -> np.ndarray:
        """Numbers of the pieces, after encoding those that are new."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        get, keys = self.known.get, distinct.tolist()
        numbers = np.fromiter((get(h, -1) for h in keys), np.int64, len(keys))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            text, n = data.tobytes(), len(self.known)
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
            self._learn(distinct[new].tolist(), [text[a:b].decode("utf-8", "replace") for a, b in spans])
            numbers[new] = np.arange(n, n + len(new))
        return numbers[inverse]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer file."""
    return PieceEncoder(path)


def forget_pieces() -> None:
    """Drop the encoders of a worker that has gone on to other work."""
    if piece_encoder.cache_info().currsize:
        piece_encoder.cache_clear()
        release_memory()
