"""Nearest vectors by inner product: a join of blocks of queries with blocks of candidates.

A task holds one block of queries and reads one of candidates, tile by tile.
Vectors are rounded to 8-bit codes; the product of two tiles of codes, plus what
rounding can have taken away at most, tells which pairs may still be among a
query's nearest.  Only those are computed again from the original numbers and
go into the query's heap.  Results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 20
#: Vectors of a block of queries, and of one of candidates.
BLOCK = 16384
#: Queries and candidates of a tile.
TILE = (1024, 4096)

SCHEMA = "query_id long, vec_id long, score double"
#: What a task reads, in this order: the blocks' pair, queries (0) before candidates (1).
KEYS = ["dims", "query_block", "block", "kind"]


class Codes:
    """Vectors as 8-bit codes with a scale each, and columns that bound the error of their products.

    For a query q and a candidate x with codes Q and X, q·x / (scale q * scale x)
    lies within Q·X ± (|Q| * |x - its rounded form| + |q - its rounded form| * |x|)
    in units of the scales.  ``numpy`` multiplies whole numbers slowly, so codes
    are kept as single-precision numbers, whose own rounding is allowed for.
    """

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1).astype(np.float64) / 127
        scaled = vectors / self.scale[:, None]
        self.codes = np.rint(scaled)
        norm = lambda a: np.sqrt(np.einsum("ij,ij->i", a, a))
        self.error, self.size, self.norm = norm(scaled - self.codes), norm(self.codes), norm(scaled)
        self.slack = (len(vectors[0]) + 4) * 2.0**-22

    def of_queries(self, least: np.ndarray, sign: int) -> np.ndarray:
        """Rows whose product with ``of_candidates`` is the bound above (sign 1) or below (-1) less the score ``least``."""
        least = (least - np.abs(least) * self.slack) / self.scale
        return np.column_stack([self.codes, sign * self.size, sign * (self.error + self.size * self.slack), -least]).astype(np.float32)

    def of_candidates(self) -> np.ndarray:
        return np.column_stack([self.codes, self.error * (1 + self.slack), self.norm * (1 + self.slack), 1 / self.scale]).astype(np.float32)


def first_copies(vectors: np.ndarray, n: int) -> np.ndarray:
    """The rows but those that equal ``n`` earlier ones, which can't be among a query's nearest."""
    _, kinds, counts = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True, return_counts=True)
    if counts.max() <= n:
        return np.arange(len(vectors))
    order = np.argsort(kinds, kind="stable")
    nth = np.empty(len(vectors), np.int64)
    nth[order] = np.arange(len(vectors)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.flatnonzero(nth < n)


class Search:
    """The nearest candidates seen so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.parts = [(at, Codes(vectors[at : at + TILE[0]])) for at in range(0, len(ids), TILE[0])]
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]  # the farthest first, of equal ones the larger id
        self.least = np.full(len(ids), -np.inf)  # scores that a candidate must reach

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Candidates in ascending order of their ids."""
        keep = first_copies(vectors, self.k + 1)  # one of them may be the query itself
        ids, vectors = ids[keep], vectors[keep]
        codes = Codes(vectors)
        right = codes.of_candidates().T
        for low, part in self.parts:
            least = self.least[low : low + TILE[0]]
            if np.isneginf(least).any() and len(ids) > self.k + 1:
                below = part.of_queries(np.zeros(len(least)), -1) @ right * codes.scale.astype(np.float32)
                known = np.partition(below, -self.k - 1, axis=1)[:, -self.k - 1] * part.scale
                least = np.maximum(least, known - np.abs(known) * part.slack)
            bound = part.of_queries(np.where(np.isneginf(least), 0, least), 1) @ right
            query, candidate = np.nonzero(~(bound < 0) | np.isneginf(least)[:, None])
            self._push(query + low, candidate, ids, vectors)

    def _push(self, query: np.ndarray, candidate: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        for at in range(0, len(query), 1 << 16):
            q, c = query[at : at + (1 << 16)], candidate[at : at + (1 << 16)]
            scores = (self.vectors[q].astype(np.float64) * vectors[c]).sum(axis=1)
            good = np.flatnonzero((scores >= self.least[q]) & (self.ids[q] != ids[c]))
            for i, score, vec_id in zip(q[good].tolist(), scores[good].tolist(), ids[c[good]].tolist(), strict=True):
                heap = self.heaps[i]
                if len(heap) < self.k:
                    heapq.heappush(heap, (score, -vec_id))
                else:
                    heapq.heappushpop(heap, (score, -vec_id))
                if len(heap) == self.k:
                    self.least[i] = heap[0][0]

    def found(self) -> pa.RecordBatch:
        counts = np.fromiter(map(len, self.heaps), np.int64, len(self.heaps))
        pairs = [pair for heap in self.heaps for pair in heap]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, counts)), pa.array([-i for _, i in pairs], pa.int64()), pa.array([s for s, _ in pairs], pa.float64())], ["query_id", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers of which one at least isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``.  Ties go to
    the smaller ``vec_id``.  A vector isn't its own neighbour.  Vectors that are
    NULL, empty or zero, or hold NULL or a number that isn't finite, and rows
    without an id take no part; rows that repeat an id count once, with the
    least vector; vectors of different lengths don't meet.  Empty tables give
    no rows.  Further columns are ignored.
    """
    blocks = [max(1, -(-rows.count() // block)) for rows in (queries, vectors)]

    def placed(rows: DataFrame, kind: int) -> DataFrame:
        own, other = ["query_block", "block"] if kind == 0 else ["block", "query_block"]
        copies = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - kind] - 1)))
        return rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks[kind])).cast("int").alias(own),
            copies.alias(other), F.lit(kind).alias("kind"), F.col("vec_id").cast("long"), "embedding")

    dealt = placed(queries, 0).unionByName(placed(vectors, 1))
    dealt = dealt.repartitionById(blocks[0] * blocks[1], F.col("query_block") * blocks[1] + F.col("block"))
    dealt = dealt.sortWithinPartitions(*KEYS, "vec_id", "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, search, last, held = None, None, None, []

        for rows in (b.slice(i, TILE[1]) for b in batches for i in range(0, len(b), TILE[1])):
            keys = np.column_stack([rows.column(c) for c in KEYS])
            ids = rows.column("vec_id").to_numpy()
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
            for low, high in zip(edges, edges[1:], strict=False):
                key = tuple(keys[low])
                if key[:3] != cell:
                    if search:
                        yield search.found()
                    cell, search, held = key[:3], None, []
                own = ids[low:high]
                new = np.diff(own, prepend=own[0] - 1 if key != last or own[0] != seen else own[0]) != 0
                last, seen = key, own[-1]
                part = rows.column("embedding").slice(low, high - low).flatten().to_numpy().reshape(-1, key[0])
                if key[3] == 0:
                    held.append((own[new], part[new]))
                elif held and new.any():
                    search = search or Search(*(np.concatenate(h) for h in zip(*held, strict=True)), k)
                    search.add(own[new], part[new])
        if search:
            yield search.found()

    found = dealt.mapInArrow(run, SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
