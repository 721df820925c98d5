"""Packing token ids of documents into training sequences of one length.

Documents are taken in groups as a task reads them.  A document's whole
sequences are cut off first; what is left of the group's documents is divided
over windows by Karmarkar-Karp differencing, which merges the two partial
partitions with the largest spread, largest sums against smallest, until one is
left with near-equal windows.  Whenever a window exceeds its capacity, the
documents are divided anew over more windows, so all of them fit uncut.  The
emptiest windows are then taken apart to fill the small gaps of the others, and
what remains of them goes into sequences that are powers of two long, which
trainers take without padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import blocks
from .token_files import slices
from .tokens import encoder, read_vocabulary

CAPACITY = 4096
#: Documents that are packed together, and tokens after which a group ends earlier.
GROUP, GROUP_TOKENS = 2048, 1 << 22

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def karmarkar_karp(sizes: np.ndarray, k: int) -> np.ndarray:
    """Each item's window, 0 to k - 1, such that the windows' sums are near-equal."""
    sums = {i: np.concatenate([[s], np.zeros(k - 1, np.int64)]) for i, s in enumerate(sizes.tolist())}
    heap = [(-s, i) for i, s in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        at = len(sizes) + len(merges)
        merges.append((a, b, order))
        sums[at] = merged - merged[-1]
        heapq.heappush(heap, (-int(sums[at][0]), at))
    window = np.zeros(len(sizes), np.int64)
    places = {len(sizes) + len(merges) - 1: np.arange(k)}  # from a merge's positions to windows
    for at in range(len(sizes) + len(merges) - 1, -1, -1):
        where = places.pop(at, np.arange(k))
        if at < len(sizes):
            window[at] = where[0]
            continue
        a, b, order = merges[at - len(sizes)]
        places[a] = np.empty(k, np.int64)
        places[a][order] = where
        places[b] = places[a][::-1]
    return window


def fitting_windows(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's window and the windows' sums, none above ``capacity``, which no item exceeds."""
    k, more = -(-int(sizes.sum()) // capacity), 1
    while True:
        window = karmarkar_karp(sizes, k)
        sums = np.bincount(window, sizes, k).astype(np.int64)
        if sums.max() <= capacity:
            return window, sums
        k, more = min(k + more, len(sizes)), 2 * more  # a window for each item always fits


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) that hold every token of the documents once."""
    pieces, sequences = [], 0
    rest = lengths % capacity
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[doc] - rest[doc]), capacity):
            pieces.append((doc, start, capacity, sequences, 0))
            sequences += 1
    items = np.flatnonzero(rest)
    full = int(rest.sum()) // capacity
    places, filled, over = np.zeros(len(items), np.int64), [0] * full, []
    if full:
        window, sums = fitting_windows(rest[items], capacity)
        places = np.argsort(np.argsort(-sums, kind="stable"))[window]  # the fullest windows become sequences
    for doc, place in zip(items.tolist(), places.tolist(), strict=True):
        start, length = int(lengths[doc] - rest[doc]), int(rest[doc])
        if place < full:
            pieces.append((doc, start, length, sequences + place, filled[place]))
            filled[place] += length
        else:
            over.append((doc, start, length))
    room = [(sequences + place, n, capacity) for place, n in enumerate(filled) if n < capacity]
    sequences += full
    left = sum(x[2] for x in over) - sum(top - n for _, n, top in room)
    while left > 0:  # further sequences, each as long as the highest power of two that is left
        top = min(capacity, 1 << (left.bit_length() - 1))
        room.append((sequences, 0, top))
        sequences, left = sequences + 1, left - top
    room.reverse()
    for doc, start, length in over:
        while length:
            sequence, n, top = room.pop()
            fits = min(length, top - n)
            pieces.append((doc, start, fits, sequence, n))
            start, length = start + fits, length - fits
            if n + fits < top:
                room.append((sequence, n + fits, top))
    return np.array(pieces, np.int64).reshape(-1, 5)


def cut_ids(ids: np.ndarray, begin: np.ndarray, length: np.ndarray) -> pa.Array:
    """Binary values that hold the pieces of ``ids``, copied as numbers: Arrow never frees memoryviews that it made values of."""
    pieces = [ids[b:e] for b, e in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
    return slices(np.concatenate(pieces).astype("<u4", copy=False), length)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document's whole text, packed into sequences.

    One row per piece: the document's id and number of tokens, the piece's
    ``start`` among them and its ``length``, ``sequence_id`` with the
    ``offset`` there, and ``ids`` as little-endian unsigned 32-bit integers.
    A NULL or empty text has its end token alone; rows that repeat a ``doc_id``
    are packed one by one; an empty table gives no rows.  Columns other than
    ``doc_id`` and ``text`` are ignored.  A task keeps one group of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, held, sequence = encoder(vocabulary).encode, [], TaskContext.get().partitionId() << 32

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            doc_ids = pa.concat_arrays([h[0] for h in held])
            ids, lengths = (np.concatenate([h[i] for h in held]) for i in (1, 2))
            held.clear()
            doc, start, length, number, offset = pack(lengths, capacity).T
            begin = (np.cumsum(lengths) - lengths)[doc] + start
            columns = [doc_ids.take(pa.array(doc)), start, length, lengths[doc], sequence + number, offset, cut_ids(ids, begin, length)]
            sequence += int(number.max()) + 1
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], NAMES)

        for rows, words in blocks(batches):
            held.append((rows.column("doc_id").cast(pa.int64()), *encode(words)))
            if sum(len(h[0]) for h in held) >= GROUP or sum(len(h[1]) for h in held) >= GROUP_TOKENS:
                yield packed()
        if held:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


NAMES = [column.split()[0] for column in SCHEMA.split(", ")]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the documents packed into sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
