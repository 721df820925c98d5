"""Token files: ids of a corpus in document order, Huffman-coded in blocks.

A folder of token files holds three Parquet tables.  ``code`` has one row, the
length of each id's canonical code word (a byte per id, 0: unused).  ``shards``
says how many ids come before each shard, and ``blocks`` has the ids: a block
holds whole documents and can be decoded alone, and keeps the bit offset of
every 128th id, from which all its stretches are decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from .storage import discard
from .texts import blocks
from .tokens import encoder, id_type, read_vocabulary

#: No code word is longer, so that a table of 2**18 entries decodes any.
MAX_BITS = 18
STRIDE = 128
#: A block ends with the document that brings its ids to this many bytes before coding.
BLOCK_BYTES = 1 << 19

TOKENS = "doc_id long, ids binary"
BLOCKS = "shard int, start long, n long, doc_ids array<long>, sizes array<int>, offsets binary, bits binary"
BLOCK_COLUMNS = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("offsets", pa.binary()), ("bits", pa.binary())])


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code word lengths of at most ``max_bits`` (package-merge); 0 for ids that don't occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    level, merged = [np.ones(len(used), bool)], single
    for _ in range(max_bits - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        level.append(order < len(used))
    take = 2 * len(used) - 2
    for alone in reversed(level):
        n = int(alone[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code words by length and then id, each the one after the last."""
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    if len(order):
        share = np.uint64(1) << (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
        codes[order] = (np.cumsum(share) - share) >> (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    return codes


def encode_block(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The ids' code words in a row, and the bit offset of every 128th."""
    bits = lengths[ids].astype(np.int64)
    at = np.cumsum(bits) - bits
    word, shift = at >> 5, (at & 31).astype(np.uint64)
    placed = codes[ids] << (np.uint64(64) - bits.astype(np.uint64) - shift)
    out = np.zeros(int(word[-1]) + 3 if len(ids) else 2, np.float64)  # sums below 2**32 are exact
    out[: len(out) - 1] += np.bincount(word, placed >> np.uint64(32), len(out) - 1)
    out[1:] += np.bincount(word, placed & np.uint64(0xFFFFFFFF), len(out) - 1)
    return out.astype(">u4").tobytes(), at[::STRIDE].astype("<u4").tobytes()


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For each next ``MAX_BITS`` bits, the id that they start with times 256, plus its length."""
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    table = np.repeat((order << 8 | lengths[order]).astype(np.uint32), 1 << (MAX_BITS - lengths[order].astype(np.int64)))
    return np.concatenate([table, np.zeros((1 << MAX_BITS) - len(table), np.uint32)])


def decode_block(bits: bytes, offsets: bytes, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; its stretches of 128 are decoded side by side."""
    data = np.frombuffer(bits, np.uint8).astype(np.uint32)
    ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at = np.frombuffer(offsets, "<u4").astype(np.int64)
    out = np.empty((STRIDE, len(at)), np.uint32)
    for k in range(STRIDE):
        if k == (n - 1) % STRIDE + 1:
            at = at[:-1]  # the last stretch is shorter
        found = table[(ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)]
        out[k, : len(at)] = found >> 8
        at = at + (found & 255)
    return out.T.ravel()[:n]


def tokenize(docs: DataFrame, vocabulary: str, kind: str) -> DataFrame:
    """``doc_id`` and the ids of the whole text with the end id, as numbers of type ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            ids, lengths = encoder(vocabulary).encode(words)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), slices(ids.astype(kind), lengths)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, TOKENS)


def slices(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Binary values that hold the next ``lengths`` numbers each."""
    data = np.ascontiguousarray(values)
    bounds = np.concatenate([[0], np.cumsum(lengths)]) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def write_tokens(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Write the token files of all documents to the new folder ``path``, by ascending ``doc_id``.

    A NULL or empty text has its end id alone.  Rows that repeat a ``doc_id``
    stay apart, and those without one come first.  Other columns are ignored.
    An empty table makes files without blocks.
    """
    spark, kind = docs.sparkSession, id_type(vocabulary)
    raw = fresh_dir(spark, "tokens")
    tokenize(docs, vocabulary, kind).write.option("compression", "zstd").parquet(raw)
    tokens = spark.read.schema(TOKENS).parquet(raw)

    lengths = code_lengths(count_ids(tokens, kind))
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/code")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokens.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    encode_rows(ordered, lengths, kind).write.option("compression", "none").parquet(f"{path}/blocks")
    discard(spark, raw)

    sizes = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")  # over one row for each shard
    sizes.select("shard", before.alias("before")).write.parquet(f"{path}/shards")


def count_ids(tokens: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in the whole corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = batch.column("ids")
            found = np.bincount(np.frombuffer(pa.concat_arrays([ids]).buffers()[2] or b"", kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # as long as the vocabulary at most
    totals = np.zeros(counts["id"].max() + 1 if len(counts) else 1, np.int64)
    totals[counts["id"]] = counts["n"]
    return totals


def encode_rows(tokens: DataFrame, lengths: np.ndarray, kind: str) -> DataFrame:
    """The blocks of each partition, a shard, in the order of its rows."""
    codes = canonical_codes(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, doc_ids, texts = TaskContext.get().partitionId(), 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), kind)
            sizes = [len(t) // ids.itemsize for t in texts]
            bits, offsets = encode_block(ids, lengths, codes)
            row = {"shard": shard, "start": start, "n": len(ids), "doc_ids": doc_ids, "sizes": sizes, "offsets": offsets, "bits": bits}
            return pa.RecordBatch.from_pylist([row], BLOCK_COLUMNS)

        waiting = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids.as_py())
                waiting += len(texts[-1])
                if waiting >= BLOCK_BYTES:
                    yield (full := block())
                    start, doc_ids, texts, waiting = start + full["n"][0].as_py(), [], [], 0
        if texts:
            yield block()

    return tokens.mapInArrow(run, BLOCKS)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and
    ``ids`` as little-endian unsigned 32-bit integers."""
    table = decoding_table(np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], np.uint8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                at = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = decode_block(at["bits"].as_buffer(), at["offsets"].as_buffer(), at["n"].as_py(), table)
                sizes = at["sizes"].values.to_numpy().astype(np.int64)
                starts = at["before"].as_py() + at["start"].as_py() + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([at["doc_ids"].values, pa.array(starts), pa.array(sizes), slices(ids.astype("<u4"), sizes)], ["doc_id", "start", "n_tokens", "ids"])

    blocks_, shards = spark.read.schema(BLOCKS).parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/shards")
    return blocks_.join(F.broadcast(shards), "shard").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token files, read them back and return each document's place and checksum."""
    path = fresh_dir(spark, "token_files")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_vocabulary())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
