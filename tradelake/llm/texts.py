"""Words of whole texts as numpy arrays, one block of Arrow rows at a time.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  A NULL text
has no words.  Word and window hashes have 64 bits; over ``n`` distinct windows
about ``n**2 / 2**65`` pairs collide by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are taken together until they hold this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: 1: letters a to z, 2: signs other than the apostrophe.
_KIND = np.array([1 if 97 <= c <= 122 else 2 if chr(c) in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~" else 0 for c in range(256)], np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, 2 * BLOCK_BYTES), _powers(_INVERSE, 2 * BLOCK_BYTES)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; spans ascend and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        low, piece = starts[at], data[starts[at] : ends[to - 1]]
        powers, inverses = _POWERS, _INVERSES
        if len(piece) > len(powers):
            powers, inverses = _powers(_BASE, len(piece)), _powers(_INVERSE, len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * powers[: len(piece)], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[s]) * inverses[np.minimum(s, len(piece) - 1)] + (e - s).astype(np.uint64))
        at = to
    return out


class Words:
    """The words of a block of texts that lie back to back in ``data``.

    ``bounds`` are the texts' byte offsets and the end; ``starts`` and ``ends``
    the words' byte ranges; ``first`` the index of each text's first word, and
    the number of words.  Words also end where ``edge`` is set.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, edge: np.ndarray | None = None):
        self.data, self.bounds = data, bounds
        edge = np.zeros(len(data) + 1, bool) if edge is None else edge
        edge[bounds] = True
        space = _SPACE[data]
        begins, stops = ~space, ~space
        begins[1:] &= space[:-1] | edge[1:-1]
        stops[:-1] &= space[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Each word's text, as its index in the block."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``length`` words of one text."""
        left = self.first[1:][self.text_of] - np.arange(len(self))
        at = np.flatnonzero(left >= length)
        return at, window_hashes(self.hashes, length)[at]

    def lower(self) -> Words:
        """The words in lower case (A to Z)."""
        return Words(_LOWER[self.data], self.bounds)

    def pieces(self) -> Words:
        """The words in lower case (A to Z), cut between letters and signs, which leaves fewer different ones."""
        data = _LOWER[self.data]
        kind = _KIND[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = kind[1:] + kind[:-1] == 3
        return Words(data, self.bounds, edge)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of the words' values over each text."""
        return np.bincount(self.text_of, values, len(self.counts)) if len(self) else np.zeros(len(self.counts))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


class KnownWords:
    """Numbers the words of one block after another by their hashes.

    A word displaces one with the same low bits of the hash, and gets a new
    number when it comes again, so memory is fixed.
    """

    def __init__(self, taken: int = 0):
        """Numbers begin after ``taken``."""
        self.n = taken
        self.hashes, self.numbers = np.zeros(1 << 21, np.uint64), np.zeros(1 << 21, np.int32)
        self.hashes[0] = 1  # no word's place is empty

    def __len__(self) -> int:
        return self.n

    def number(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, and where each word that is new stands, in the order of their numbers."""
        codes, distinct = pd.factorize(words.hashes)
        place = distinct & np.uint64(len(self.hashes) - 1)
        at, new = self.numbers[place], self.hashes[place] != distinct
        at[new] = np.arange(self.n, self.n + new.sum())
        self.n += int(new.sum())
        self.numbers[place[new]] = at[new]
        self.hashes[place[new]] = distinct[new]
        some = np.empty(len(distinct), np.int64)
        some[codes] = np.arange(len(codes))
        return at[codes], some[new]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``hashes[i : i + length]`` for each i; those that pass the end mean nothing."""
    out = np.zeros(len(hashes), np.uint64)
    for k in range(min(length, len(hashes))):
        out *= np.uint64(_BASE)
        out[: len(hashes) - k] += hashes[k:]
    return mix(out)


def remainder(doc_id: str | Column, of: int) -> Column:
    """The crc32 of the id as text modulo ``of``, by which documents are held out; 0 without an id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % of, F.lit(0))


def words_of(texts: pa.Array) -> Words:
    """The words of some texts; NULL is an empty one."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Words(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Rows of Arrow batches, a block at a time, with the words of ``column``."""
    for part in (batch.slice(i, 512) for batch in batches for i in range(0, len(batch), 512)):
        ends = np.cumsum(pc.fill_null(pc.binary_length(part.column(column)), 0).to_numpy())
        at = 0
        while at < len(part):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_BYTES, "right")))
            rows = part.slice(at, to - at)
            yield rows, words_of(rows.column(column))
            at = to
