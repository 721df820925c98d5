"""Near-duplicate documents by BagMinHash signatures.

A document is the bag of its five-word shingles.  Every shingle brings Poisson
processes of points over time and over the signature's components, one for each
dyadic range of its count; a component's value is its first point, so two
documents agree in a component with the probability of their weighted Jaccard
similarity.  Most shingles end before their first point.  Documents that agree
in a band of components are compared with the most typical of them, shingle by
shingle, and what that leaves open is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .filters import bit_filter, maybe_in
from .storage import discard, store
from .texts import Words, blocks, mix, words_of

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, all bands fail to match with a probability of 0.0002.
BANDS, ROWS = 16, 4
#: Texts that are compared with as many others at a time, about, and characters after which it is fewer.
BLOCK, BLOCK_LENGTH = 256, 1 << 20


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle's text and hash; a shorter text is one shingle."""
    at, hashes = words.windows(SHINGLE)
    texts = words.text_of[at]
    for n in range(1, SHINGLE):
        if (words.counts == n).any():
            at, short = words.windows(n)
            use = words.counts[words.text_of[at]] == n
            texts, hashes = np.concatenate([texts, words.text_of[at[use]]]), np.concatenate([hashes, short[use]])
    return texts, hashes


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(texts: np.ndarray, hashes: np.ndarray, n_texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """A row of first points for each text; infinite for texts without shingles."""
    codes, _ = pd.factorize(mix(hashes + texts.astype(np.uint64)))
    count = np.bincount(codes)
    some = np.empty(len(count), np.int64)
    some[codes] = np.arange(len(codes))
    texts_, hashes_ = texts[some], hashes[some]
    out = np.full((n_texts, size), np.inf)
    total = np.bincount(texts, minlength=n_texts)
    # The range of counts (2**(k-1), 2**k] has a process of its own; k = 0 is the first.
    parts = [(np.arange(len(count)), 0)]
    while (more := parts[-1][0][count[parts[-1][0]] > 1 << parts[-1][1]]).size:
        parts.append((more, parts[-1][1] + 1))
    item = np.concatenate([p for p, _ in parts])
    level = np.concatenate([np.full(len(p), k) for p, k in parts])
    width = np.where(level, 1 << np.maximum(level - 1, 0), 1)
    state = mix(hashes_[item] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    text, weight = texts_[item], count[item]
    limit = (np.log(size) + 5) / np.maximum(total, 1)
    while True:
        time, at, point = np.zeros(len(item)), np.arange(len(item)), 0
        while len(at):
            point += 1
            h = mix(state[at] + np.uint64(point))
            time = time - np.log(_uniform(h)) / (size * width[at])
            early = time <= limit[text[at]]
            at, h, time = at[early], mix(h[early]), time[early]
            place = np.where(level[at], width[at] + 1 + (h >> np.uint64(32)).astype(np.int64) % width[at], 1)
            use = place <= weight[at]
            np.minimum.at(out, (text[at[use]], (h[use] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size), time[use])
        short = np.isinf(out).any(axis=1) & (total > 0)
        if not short.any():
            return out
        limit = np.where(short, limit * 2, 0)
        use = short[text]
        item, level, width, state, text, weight = (x[use] for x in (item, level, width, state, text, weight))


def band_hashes(signature: np.ndarray) -> np.ndarray:
    values = mix(signature.view(np.uint64)).reshape(len(signature), BANDS, ROWS)
    out = np.zeros(values.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out + values[:, :, k])
    return out


def similarity(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    n = len(a)
    words = words_of(pa.concat_arrays([a, b]))
    texts, hashes = shingles(words)
    pair, second = texts % n, texts >= n
    codes, _ = pd.factorize(mix(hashes + pair.astype(np.uint64)))
    counts = np.stack([np.bincount(codes[~second], minlength=codes.max(initial=-1) + 1), np.bincount(codes[second], minlength=codes.max(initial=-1) + 1)])
    of = np.empty(counts.shape[1], np.int64)
    of[codes] = pair
    return np.bincount(of, counts.min(axis=0), n) / np.maximum(np.bincount(of, counts.max(axis=0), n), 1)


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of text keys ``a`` and ``b`` with the ``similarity`` of the texts and the ``length`` of ``a``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):  # a few MB of text at a time
                size = np.cumsum(batch.column("size")[at:].to_numpy())
                part = batch.slice(at, max(1, int(np.searchsorted(size, 4_000_000))))
                at += len(part)
                alike = pa.array(similarity(part.column("text_a"), part.column("text_b")))
                yield pa.RecordBatch.from_arrays([*part.select(["a", "b", "length"]).columns, alike], ["a", "b", "length", "similarity"])

    a, b = (texts.select(F.col("key").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    joined = pairs.join(a, "a").join(b, "b")
    length, size = F.length("text_a").cast("long"), (F.length("text_a") + F.length("text_b")).cast("long")
    return joined.select("a", "b", "text_a", "text_b", length.alias("length"), size.alias("size")).mapInArrow(run, "a long, b long, length long, similarity double")


def open_blocks(near: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Blocks of texts to compare: those that aren't tied to their hub, and those of the hub that may be like them.

    ``near`` has the ``similarity`` of each text ``key`` to a ``hub``, its
    ``length`` and its present ``root``.  As 1 - similarity is a distance, the
    distances of two like texts from the hub differ by 1 - ``threshold`` at most.
    A hub's texts are dealt into rings of that width, and only those of one ring
    or of neighbouring ones are compared.  Hubs whose texts are one class already
    are left out.
    """
    near = near.withColumn("ring", F.floor((1 - F.col("similarity")) / (1 - threshold + 1e-9)))  # tied texts are in ring 0
    n_blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("length") / BLOCK_LENGTH))
    rings = near.groupBy("hub", "ring").agg(F.min("root").alias("low"), F.max("root").alias("high"), n_blocks.alias("blocks"))
    split = rings.groupBy("hub").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("hub")
    members = near.join(rings.join(split, "hub").select("hub", "ring", "blocks"), ["hub", "ring"]).join(texts, "key")
    blocked = members.withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    text = F.struct("key", "root", "text")
    every = blocked.groupBy("hub", "ring", "block").agg(F.collect_list(text).alias("members")).drop("block")
    loose = blocked.where(F.col("similarity") < threshold).groupBy("hub", F.col("ring").alias("at"), "block").agg(F.collect_list(text).alias("loose")).drop("block")
    # Loose texts of the ring before have been compared with this one already.
    return loose.join(every, "hub").where("ring BETWEEN at AND at + 1 OR ring = 0 AND at = 1").select("loose", "members")


def link_blocks(pairs: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that connect what is alike between two blocks of texts, without those that add nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                left, right = (batch.column(c)[row].values for c in ("loose", "members"))
                n, keys, roots = len(left), *(np.concatenate([x.field(c).to_numpy() for x in (left, right)]) for c in ("key", "root"))
                x, y = np.nonzero(similarities(pa.concat_arrays([left.field("text"), right.field("text")]), n) >= threshold)
                group, found = {}, []
                for i, j in zip(x.tolist(), (y + n).tolist(), strict=True):
                    a, b = (_top(group, int(roots[k])) for k in (i, j))
                    if a != b:
                        group[a] = b
                        found.append((keys[i], keys[j]))
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def _top(group: dict[int, int], node: int) -> int:
    while node in group:
        node = group[node]
    return node


def similarities(texts: pa.Array, n: int) -> np.ndarray:
    """Weighted Jaccard similarities of the first ``n`` texts with each of the others."""
    text, hashes = shingles(words_of(texts))
    total = np.bincount(text, minlength=len(texts)).astype(np.float32)
    # The k-th time that a text has a shingle is an item of its own, so bags become sets.
    items = pd.DataFrame({"text": text, "hash": hashes})
    items["time"] = items.groupby(["text", "hash"]).cumcount()
    code = pd.factorize(mix(hashes + items["time"].to_numpy(np.uint64)))[0]
    common = np.zeros((n, len(texts) - n), np.float32)
    order = np.argsort(code, kind="stable")
    for low in range(0, code.max(initial=-1) + 1, 4096):  # a few items at a time
        at = order[slice(*np.searchsorted(code[order], [low, low + 4096]))]
        held = np.zeros((len(texts), 4096), np.float32)
        held[text[at], code[at] - low] = 1
        common += held[:n] @ held[n:].T
    return common / np.maximum(total[:n, None] + total[n:] - common, 1)


def texts_of(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """``key`` and ``text`` of the ``rows`` of ``keyed``, given by ``key`` and ``doc_id``.

    A filter leaves out nearly all other rows where they are, so their texts
    aren't shuffled.
    """
    own = F.xxhash64("key", "doc_id")
    wanted = bit_filter(rows.select(own))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            use = maybe_in(wanted, batch.column("own").to_numpy().view(np.uint64))
            yield batch.select(["doc_id", "key", "text"]).filter(pa.array(use))

    picked = keyed.withColumn("own", own).mapInArrow(pick, "doc_id long, key long, text string")
    rows = rows.select(F.col("key").alias("k"), F.col("doc_id").alias("i"))
    return picked.join(rows, (F.col("key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("i"))).select("key", "text")


def text_classes(docs: DataFrame, threshold: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id`` and text ``key``, and for each key its smallest ``doc_id`` and the ``root`` of its class.

    Equal texts are one; two different ones are linked when their bags of
    shingles have a weighted Jaccard similarity of ``threshold`` or more, and
    classes are what links connect.  NULL counts as an empty text; a text of
    fewer than five words is one shingle.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            bands = band_hashes(signatures(*shingles(words), len(rows))).view(np.int64)
            some = words.counts > 0
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)), pa.array(bands[some].ravel()))
            yield pa.RecordBatch.from_arrays([*rows.select(["doc_id", "key"]).columns, lists], ["doc_id", "key", "bands"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    signed, _ = store(keyed.mapInArrow(sign, "doc_id long, key long, bands array<long>"), "signatures")
    ids = signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"))

    # One row for each different text and band that at least two of them share.
    # Of a group of edited copies, the text they were made from has the most
    # company over all its bands, and is closest to all: it is the hub.
    members = signed.select("key", F.explode("bands").alias("band")).distinct()
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared, _ = store(members.join(sizes, "band"), "bands")
    company = shared.groupBy("key").agg(F.sum("size").alias("company"))
    hubs = shared.join(company, "key").groupBy("band").agg(F.max(F.struct("company", "key")).getField("key").alias("hub"))
    pairs = shared.select("band", "key").join(hubs, "band").where("key != hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct()
    pairs, _ = store(pairs, "pairs")
    # Only texts with company are compared, each as its first document has it.
    rows, _ = store(ids.join(company.select("key"), "key"), "compared_rows")
    first, first_path = store(texts_of(keyed, rows), "compared_texts")
    compared, _ = store(compare(pairs, first), "compared")
    links = compared.where(F.col("similarity") >= threshold).select("a", "b")
    roots = connected_components(links)

    # Two texts of a band may be alike though its hub isn't tied to both.
    root = F.coalesce("root", "a").alias("root")
    near = compared.join(roots, F.col("a") == F.col("node"), "left").select(F.col("a").alias("key"), F.col("b").alias("hub"), "length", "similarity", root)
    more, _ = store(link_blocks(open_blocks(near, first, threshold), threshold), "more_links", 1 << 20)  # a row holds hundreds of texts
    discard(docs.sparkSession, first_path)
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    keys = ids.join(roots, F.col("key") == F.col("node"), "left").select("key", "doc_id", F.coalesce("root", "key").alias("root"))
    return signed.select("doc_id", "key"), keys


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of its class of near-duplicates, for every row.

    Rows that repeat a ``doc_id`` are kept, each with the class of its text, and
    so are rows without one.  See ``text_classes`` for what ties documents.
    """
    rows, keys = text_classes(docs, threshold)
    classes = keys.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(keys.select("key", "root").join(classes, "root"), "key").select("doc_id", "class_id")


def one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The row with the smallest ``doc_id`` of each class of near-duplicates, all columns as given."""
    no_id = F.lit(-(1 << 63)).cast("long")
    _, keys = text_classes(docs, threshold)
    first = keys.groupBy("root").agg(F.min(F.struct(F.coalesce("doc_id", no_id).alias("id"), "key")).alias("first"))
    first = first.select(F.col("first.key").alias("first_key"), F.col("first.id").alias("first_id"))
    keyed = docs.withColumns({"row_key": F.xxhash64(F.coalesce("text", F.lit(""))), "row_id": F.coalesce(F.col("doc_id").cast("long"), no_id)})
    kept = keyed.join(first, (F.col("row_key") == F.col("first_key")) & (F.col("row_id") == F.col("first_id")), "left_semi")
    return kept.dropDuplicates(["row_key", "row_id"]).drop("row_key", "row_id")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
