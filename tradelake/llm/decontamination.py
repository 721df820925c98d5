"""Finding benchmark items in documents, also with some words changed.

The CGK embedding turns edit distance into Hamming distance: it walks over the
words, writes the current one at every step and moves on or stays as a random
bit of that word says, so two walks fall into step again after an edit.  A key
samples a few steps of a walk.  Walks start at every word of the items and of
the documents; several walks with bits of their own make sure that an item is
met.  Where keys agree, the whole item is aligned and its edits are counted.
Items too short for a walk are looked up by all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .texts import Words, blocks, mix

#: Part of an item's words that may be added, left out or replaced.
MAX_EDITS = 0.2
#: Shorter items can't be told from ordinary phrases once edited, so they count only as they are.
MIN_WORDS = 8
#: Steps of each walk that its key samples.
SAMPLED = [(0, 1, 3, 5, 8), (0, 2, 4, 7, 9), (0, 2, 3, 6, 8), (0, 1, 4, 6, 7), (0, 3, 5, 6, 9), (0, 2, 5, 7, 8)]
#: Bytes of items that are searched for in one pass over the documents, about.
PART_BYTES = 4 << 20
#: Cells of the tables that some alignments take together; a longer item is aligned on its own.
CELLS = 1 << 20

MATCHES = "doc_id long, item_id long, first_word long, n_words long, edits long"


class Items:
    """Benchmark items and the keys of their walks."""

    def __init__(self, ids: list[int], texts: list[str]):
        data = [t.encode() for t in texts]
        words = Words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])).lower()
        self.ids, self.length = np.array(ids, np.int64), words.counts
        self.words, self.first = words.hashes, words.first
        self.short = {}  # length: hashes of all words of the items that have it, in order, and the items
        for length in np.unique(self.length[(self.length > 0) & (self.length < MIN_WORDS)]).tolist():
            at, hashes = words.windows(length)
            whole = self.length[words.text_of[at]] == length
            order = np.argsort(hashes[whole])
            self.short[length] = hashes[whole][order], words.text_of[at[whole]][order]
        place = np.arange(len(words)) - words.first[words.text_of]
        start = np.flatnonzero(self.length[words.text_of] >= MIN_WORDS)
        end = words.first[1:][words.text_of]
        self.keys, self.maybe = [], []
        for walk in range(len(SAMPLED)):
            at, found, steps = start, start, []
            key = np.zeros(len(at), np.uint64)
            for step in range(SAMPLED[walk][-1] + 1):
                if step in SAMPLED[walk]:
                    key = mix(key + words.hashes[at])
                    steps.append(key)
                nexts = at + move(words.hashes[at], walk, step)
                inside = nexts < end[found]  # a walk that leaves the item has no key
                at, found, key = nexts[inside], found[inside], key[inside]
            order = np.argsort(key)
            self.keys.append((key[order], words.text_of[found[order]], place[found[order]]))
            self.maybe.append([_seen(k) for k in steps])

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and the word of the block where the item would begin."""
        h, out = words.hashes, []
        common = np.flatnonzero(self.maybe[0][0][mix(h) & _MASK])
        for walk, sampled in enumerate(SAMPLED):
            start = at = common
            key = mix(h[at])
            for step in range(1, sampled[-1] + 1):
                at = np.minimum(at + move(h[at], walk, step - 1), len(h) - 1)
                if step in sampled:
                    key = mix(key + h[at])
                    use = self.maybe[walk][sampled.index(step)][key & _MASK]
                    start, at, key = start[use], at[use], key[use]
            keys, item, place = self.keys[walk]
            of, hit = _matches(keys, key)
            out.append(np.stack([words.text_of[start[of]], item[hit], start[of] - place[hit]]))
        for length, (keys, item) in self.short.items():
            at, hashes = words.windows(length)
            of, hit = _matches(keys, hashes)
            text, item = words.text_of[at[of]], item[hit]
            _, once = np.unique(text * len(self.ids) + item, return_index=True)
            out.append(np.stack([text, item, at[of]])[:, once])
        found = np.concatenate(out, axis=1)
        # A text must have room for the item.
        found = found[:, words.counts[found[0]] >= (1 - MAX_EDITS) * self.length[found[1]]]
        # Starts that differ by a few words give one alignment.
        longest = self.length.max(initial=0)
        near = (found[2] + longest) // apart(self.length[found[1]])
        _, once = np.unique((found[0] * len(self.ids) + found[1]) * (len(h) + longest + 1) + near, return_index=True)
        return tuple(found[:, once])

    def search(self, words: Words) -> tuple[np.ndarray, ...]:
        """Text, item, first word in the text and edits of each text's best match with each item."""
        words = words.lower()
        text, item, start = self.candidates(words) if len(words) else (np.zeros(0, np.int64),) * 3
        order = np.argsort(self.length[item], kind="stable")  # items of about one length are aligned together
        text, item, start = text[order], item[order], start[order]
        edits, at = np.zeros(len(text), np.int64), 0
        while at < len(text):
            to = at + int(np.searchsorted(self.length[item[at:]] * np.arange(1, len(item) - at + 1), CELLS // 4, "right"))
            part = slice(at, max(at + 1, to))
            edits[part] = self.align(words, text[part], item[part], start[part])
            at = part.stop
        near = np.flatnonzero(edits <= MAX_EDITS * self.length[item])
        near = near[np.lexsort((start[near], edits[near], item[near], text[near]))]
        _, best = np.unique(text[near] * max(1, len(self.ids)) + item[near], return_index=True)
        near = near[best]
        return text[near], item[near], np.maximum(start[near] - words.first[text[near]], 0), edits[near]

    def align(self, words: Words, text: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Fewest edits that make the item a run of words that begins around ``start``."""
        length = self.length[item]
        longest = length.max(initial=0)
        slack = int(longest * MAX_EDITS) + int(apart(longest))
        place = start[:, None] + np.arange(-slack, longest + slack)
        inside = (place >= words.first[text][:, None]) & (place < words.first[text + 1][:, None])
        region = np.where(inside, words.hashes[np.clip(place, 0, len(words) - 1)], np.uint64(0))
        place = np.arange(longest)
        items = np.where(place < length[:, None], self.words[np.minimum(self.first[item][:, None] + place, len(self.words) - 1)], np.uint64(0))
        # A word of the item that isn't near its place costs an edit.
        near = np.zeros(items.shape, bool)
        for shift in range(2 * slack + 1):
            near |= items == region[:, shift : shift + longest]
        missing = length - (near & (place < length[:, None])).sum(axis=1)
        out, open_ = length.copy(), np.flatnonzero(missing <= MAX_EDITS * length)
        items, region, length = items[open_], region[open_], length[open_]
        # Edits up to each word of the item, by how far the text is ahead of it.
        ahead = np.arange(2 * slack + 1, dtype=np.int32)
        row = np.zeros((len(open_), len(ahead)), np.int32)
        for i in range(length.max(initial=0)):
            following = row + (items[:, i][:, None] != region[:, i : i + len(ahead)])
            following[:, :-1] = np.minimum(following[:, :-1], row[:, 1:] + 1)
            row = np.minimum.accumulate(following - ahead, axis=1) + ahead
            done = length == i + 1
            out[open_[done]] = row[done].min(axis=1)
        return out


def apart(length: np.ndarray) -> np.ndarray:
    """Words by which starts of items of this length must differ to be aligned each on its own."""
    return np.maximum(4, length // 100)


_MASK = np.uint64((1 << 18) - 1)


def _seen(keys: np.ndarray) -> np.ndarray:
    out = np.zeros(int(_MASK) + 1, bool)
    out[keys & _MASK] = True
    return out


def move(hashes: np.ndarray, walk: int, step: int) -> np.ndarray:
    """Whether a walk leaves each word at this step: 0 or 1."""
    return (hashes >> np.uint64(walk * 10 + step) & np.uint64(1)).astype(np.int64)


def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of equal hashes in ``wanted`` and in the sorted ``keys``."""
    low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
    of = np.repeat(np.arange(len(wanted)), high - low)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(high - low) - high + low, high - low) + low[of]


def _parts(benchmark: DataFrame) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= PART_BYTES:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item in it, with the words and edits of the best match.

    An item is there if at most a fifth of its words are edited; case and white
    space don't count.  NULL and empty texts hold nothing;
    items of fewer than eight words must be there without edits; rows that
    repeat a ``doc_id`` are searched one by one.
    """

    def searched(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, words in blocks(batches):
                text, item, start, edits = items.search(words)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()).take(pa.array(text)), *map(pa.array, (items.ids[item], start, items.length[item], edits))], [c.split()[0] for c in MATCHES.split(", ")])

        return docs.select("doc_id", "text").mapInArrow(run, MATCHES)

    out = docs.sparkSession.createDataFrame([], MATCHES)
    for items in _parts(benchmark):
        out = out.union(searched(items))
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, by the rule of ``find_items``."""

    def clean(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, words in blocks(batches):
                keep = np.ones(len(rows), bool)
                keep[items.search(words)[0]] = False
                yield rows.filter(pa.array(keep))

        return run

    for items in _parts(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
