"""Repeated passages inside a text, found with a suffix array of its words.

The longest prefix that a suffix shares with a neighbour in the suffix array is
the longest passage that starts there and occurs again.  Together these cover
every maximal repeated passage; a text is refused when they cover too much of
it or one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .texts import Words, blocks, hash_spans, mix

#: Shorter repeats are ordinary phrases.
MIN_REPEAT = 6
MAX_COVERED = 0.4
#: No kept text repeats more words than this in a row.
MAX_REPEAT = 150

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, covered double, longest_repeat long"
)

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, how many words from it on occur again elsewhere in its text."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    # A word of one text never equals one of another, so no match leaves its text.
    rank = np.append(pd.factorize(mix(words.hashes + words.text_of.astype(np.uint64)))[0] + 1, 0)
    levels, active, step = [rank], np.arange(n), 1
    order = np.argsort(rank[:n], kind="stable")
    rank = np.zeros(n + 1, np.int64)
    rank[order] = _group_starts(levels[0][order]) + 1
    levels = [rank]
    while True:
        sizes = np.bincount(rank[active], minlength=n + 2)
        active = active[sizes[rank[active]] > 1]
        if not len(active):
            break
        key = rank[active] * (n + 1) + rank[np.minimum(active + step, n)]
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        group = rank[active]
        starts = _group_starts(group)
        rank = rank.copy()
        rank[active] = group + _group_starts(key) - starts
        levels.append(rank)
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n] - 1] = np.arange(n)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = np.flatnonzero(levels[level][a] == levels[level][b])
        common[same] += 1 << level
        a[same], b[same] = np.minimum(a[same] + (1 << level), n), np.minimum(b[same] + (1 << level), n)
        # past the end a position has rank 0, which no other one has
    out = np.zeros(n, np.int64)
    out[suffixes[:-1]] = common
    out[suffixes[1:]] = np.maximum(out[suffixes[1:]], common)
    return out


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For each of some sorted values, where the first equal one stands."""
    new = np.empty(len(values), bool)
    new[:1] = True
    new[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def covered_words(n: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Which of ``n`` words lie in at least one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def base_counts(words: Words) -> list[np.ndarray]:
    """Code points in words, symbols, repeated lines and words in repeated three-word windows, by text."""
    data, bounds = words.data, words.bounds
    in_words = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = words.per_text(in_words[words.ends] - in_words[words.starts])
    symbols = np.diff(np.concatenate([[0], np.cumsum(_SYMBOL[data])])[bounds])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([bounds[1:], breaks]))
    text_of = np.searchsorted(bounds[1:], line_ends, "left")
    full = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends, text_of = line_starts[full], line_ends[full], text_of[full]
    lines = mix(hash_spans(data, line_starts, line_ends) + text_of.astype(np.uint64))
    repeated = np.bincount(text_of[pd.Series(lines).duplicated().to_numpy()], minlength=len(words.counts))

    at, windows = words.windows(3)
    again = pd.Series(mix(windows + words.text_of[at].astype(np.uint64))).duplicated(keep=False).to_numpy()
    return [chars, symbols, repeated, words.per_text(covered_words(len(words), at[again], 3))]


def repetition(docs: DataFrame) -> DataFrame:
    """Counts and verdict on every whole text.

    ``base_failed`` marks texts of fewer than 50 words and those of which over
    half the words lie in repeated three-word windows.  ``covered`` is the share
    of words in repeated passages of six words or more, ``longest_repeat`` the
    length of the longest.  NULL and empty texts have no words and fail; each
    of several rows with one ``doc_id`` is judged by itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            n = words.counts
            chars, symbols, lines, repeated = base_counts(words)
            repeats = longest_repeats(words)
            long = np.flatnonzero(repeats >= MIN_REPEAT)
            share = words.per_text(covered_words(len(words), long, repeats[long])) / np.maximum(n, 1)
            longest = np.zeros(len(n), np.int64)
            np.maximum.at(longest, words.text_of, repeats)
            failed = (n < 50) | (100 * repeated > 50 * n)
            kept = ~failed & (share <= MAX_COVERED) & (longest <= MAX_REPEAT)
            columns = [n, chars, symbols, lines, repeated]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *(pa.array(c.astype(np.int64)) for c in columns), pa.array(failed), pa.array(kept), pa.array(share), pa.array(longest)], [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict for every document."""
    return repetition(spark.read.parquet(f"{data_dir}/documents.parquet"))
