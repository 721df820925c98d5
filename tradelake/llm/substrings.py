"""Removing passages that an earlier document has already.

Windows of words are searched level by level, each twice as long as the one
before.  Of the windows inside each longer one only the one with the lowest hash
counts, which equal longer windows share.  Those found once are out; the others
are extended, until the full length is reached or none is left.  Then the
earliest document of each full window is found, and later ones lose the words
that it covers.

All windows of a text that an earlier document has whole are repeated, so such
copies take no part in the search.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .filters import bit_filter, maybe_in
from .groups import with_group
from .repetition import covered_words
from .storage import discard, store
from .texts import Words, blocks, mix

WINDOW = 13
#: Shorter windows are too common to tell texts apart.
SHORTEST = 7

_PLACES = "places_to_cut"
#: Stands for every window of a text in place of a first word.
_WHOLE = 0xFFFFFFFF


def levels(length: int) -> list[int]:
    """Lengths of windows, each half of the next, up to ``length``."""
    out = [length]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def lowest_inside(words: Words, short: int, length: int, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window, and the lowest hash of the ``short`` ones in it, without windows that hold a dead one."""
    at, hashes = words.windows(short)
    lowest, span = np.zeros(len(words), np.uint64), 1
    lowest[at] = np.where(alive[at], hashes, np.uint64(0))
    while span < length - short + 1:
        step = min(span, length - short + 1 - span)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        span += step
    left = words.first[1:][words.text_of] - np.arange(len(words))
    at = np.flatnonzero(left >= length)
    at = at[lowest[at] > 0]
    return at, lowest[at]


def surviving(words: Words, lengths: list[int], repeated: list[np.ndarray]) -> np.ndarray:
    """Whether a window that may be repeated starts at each word, by the filters of all shorter levels."""
    alive = np.ones(len(words), bool)
    for (short, length), found in zip(pairwise(lengths), repeated, strict=False):
        at, lowest = lowest_inside(words, short, length, alive)
        alive = np.zeros(len(words), bool)
        alive[at] = maybe_in(found, lowest)
    return alive


def whole_copies(known: DataFrame) -> tuple[np.ndarray, DataFrame, list[str]]:
    """A filter of the ``own`` hashes of each text's earliest rows, and ``doc_id`` and ``place`` of its later ones,
    and the folders that these are read from."""
    rows, rows_path = store(known.select("doc_id", F.xxhash64("text").alias("key"), F.shiftright(F.crc32("text"), 1).alias("sum")), "text_keys")
    texts, texts_path = store(rows.groupBy("key", "sum").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("count")), "texts")
    later = with_group(rows, texts.where("first < last").drop("last"), ["key", "sum"]).where("doc_id > first")
    place = F.shiftleft("sum", 32).bitwiseOR(F.lit(_WHOLE))
    return bit_filter(texts.select(F.xxhash64("key", "first"))), later.select("doc_id", place.alias("place")), [rows_path, texts_path]


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``places`` of windows that an earlier document has too.

    A place holds the first word in its low 32 bits, and above them 31 bits of
    the text's checksum, which tell rows with one ``doc_id`` apart.
    """
    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    earliest_rows, copies, paths = whole_copies(known)
    known = known.withColumn("own", F.xxhash64(F.xxhash64("text"), "doc_id"))

    def originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a copy that the filter lets pass is searched like other texts
            yield batch.filter(pa.array(maybe_in(earliest_rows, batch.column("own").to_numpy().view(np.uint64))))

    lengths, repeated = levels(length), []
    for short, longer in pairwise(lengths):

        def lowest(batches: Iterator[pa.RecordBatch], short=short, longer=longer, before=tuple(repeated)) -> Iterator[pa.RecordBatch]:
            for _, words in blocks(originals(batches)):
                at, hashes = lowest_inside(words, short, longer, surviving(words, lengths, before))
                once = ~pd.Series(mix(hashes + words.text_of[at].astype(np.uint64))).duplicated().to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(hashes[once].view(np.int64))], ["part"])

        counts = known.mapInArrow(lowest, "part long").groupBy("part").count()
        repeated.append(bit_filter(counts.where("count > 1").select("part")))
        if not repeated[-1].any():
            break  # no candidate survives, so none of the longer windows does

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(originals(batches)):
            at, hashes = words.windows(length)
            use = surviving(words, lengths, repeated)[at]
            at, hashes = at[use], hashes[use]
            text = words.text_of[at]
            place = checksums(words)[text] << 32 | at - words.first[text]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), rows.column("doc_id").take(pa.array(text)), pa.array(place)], ["window", "doc_id", "place"])

    windows, path = store(known.mapInArrow(full, "window long, doc_id long, place long"), "windows")
    every = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.count("*").alias("count"))
    shared, shared_path = store(every.where("earliest < latest").drop("latest"), "shared_windows")
    later = with_group(windows, shared, ["window"]).where("doc_id > earliest").select("doc_id", "place")
    found, _ = store(later.union(copies).groupBy("doc_id").agg(F.collect_list("place").alias("places")), "repeated_windows")
    for read in (path, shared_path, *paths):
        discard(docs.sparkSession, read)
    return found


def checksums(words: Words) -> np.ndarray:
    data = memoryview(words.data)
    return np.array([zlib.crc32(data[a:b]) >> 1 for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)], np.int64)


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """``docs`` without the words covered by a window that starts in a document with a smaller ``doc_id`` too.

    Adds ``n_words`` and ``n_removed``.  What is left of a text keeps its white
    space; the space after removed words goes with them.  Windows are judged on
    the texts as given.  NULL texts, texts of fewer than ``length`` words and
    rows without ``doc_id`` stay as they are; rows that repeat a ``doc_id`` are
    not earlier than each other.
    """
    docs = docs.drop("n_words", "n_removed", _PLACES)
    names = docs.columns
    found = repeated_windows(docs, length).select(F.col("doc_id").alias("cut_doc_id"), F.col("places").alias(_PLACES))
    joined = docs.join(found, F.col("doc_id") == F.col("cut_doc_id"), "left").drop("cut_doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            texts, removed = rows.column("text").to_pylist(), np.zeros(len(rows), np.int64)
            places = rows.column(_PLACES)
            sums = checksums(words) if places.null_count < len(rows) else None
            for i in np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False)).tolist():
                place = places[i].values.to_numpy()
                starts = place[place >> 32 == sums[i]] & 0xFFFFFFFF
                if (starts == _WHOLE).any():
                    starts = np.arange(words.counts[i] - length + 1)
                gone = covered_words(int(words.counts[i]), starts, length)
                removed[i] = gone.sum()
                if removed[i]:
                    texts[i] = cut_words(words, i, gone)
            columns = [pa.array(texts, pa.string()) if name == "text" else rows.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts.astype(np.int64)), pa.array(removed)], [*names, "n_words", "n_removed"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "n_words long, n_removed long"])
    return joined.mapInArrow(cut, schema)


def cut_words(words: Words, text: int, gone: np.ndarray) -> str:
    """The text without some of its words and the white space after them."""
    first, end = words.first[text], words.bounds[text + 1]
    nexts = np.append(words.starts[first + 1 : first + len(gone)], end)
    keep = np.ones(end - words.bounds[text], bool)
    change = np.zeros(len(keep) + 1, np.int64)
    change[words.starts[first : first + len(gone)][gone] - words.bounds[text]] += 1
    change[nexts[gone] - words.bounds[text]] -= 1
    keep = np.cumsum(change[:-1]) == 0
    return words.data[words.bounds[text] : end][keep].tobytes().decode(errors="replace")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them an earlier document has, and a digest of the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
