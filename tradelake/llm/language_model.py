"""Log-probabilities of texts under a log-bilinear neural language model.

Frequent words have classes of their own, all others share one for each last
letter.  The two classes before a word predict its class: their vectors, each
through a matrix for its distance, give the vector that the class should have.
The vectors are trained by noise-contrastive estimation on every partition of
the training texts and then averaged.  Since the two contexts only add up, the
sum over all classes that makes probabilities of the scores is, for all pairs
of contexts at once, one product of matrices.  Within a shared class a word's
probability follows from its count in all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import store
from .texts import KnownWords, Words, blocks, remainder

#: Classes: the end of a text, the most frequent words, and 64 for the last byte of all others.
CLASSES, SHARED = 1024, 64
SIZE = 16
#: Words that make up this share of the training tokens or more are known to every task: 2**20 at most.
FREQUENT = 2.0**-20
NOISE, BATCH, RATE = 32, 4096, 0.1
#: A task passes its counts on, or forgets its words, once it holds this many.
KNOWN_WORDS = 600_000


class Vocabulary:
    """What every task knows: totals, frequent words, and the classes."""

    def __init__(self, frequent: pd.DataFrame, tokens: int, words: int, ends: int, shared: pd.DataFrame):
        """``frequent`` has ``word`` and ``n``; ``shared`` the ``n`` and the number of ``words`` of each last byte."""
        self.tokens, self.distinct, self.ends = tokens, words, ends
        frequent = frequent.sort_values(["n", "word"], ascending=[False, True]).reset_index(drop=True)
        own = np.arange(len(frequent)) < CLASSES - SHARED - 1
        classes = np.where(own, np.arange(len(frequent)) + 1, 0)  # 0: by its last byte
        order = np.argsort(frequent["word"].to_numpy())
        self.word, self.n, self.cls = (np.asarray(x)[order] for x in (frequent["word"], frequent["n"], classes))
        in_class, kinds = np.zeros(SHARED), np.zeros(SHARED)
        in_class[shared["last"]], kinds[shared["last"]] = shared["n"], shared["words"]
        top = frequent[own]
        np.subtract.at(in_class, top["last"].to_numpy(np.int64), top["n"].to_numpy())
        np.subtract.at(kinds, top["last"].to_numpy(np.int64), 1)
        self.shared = np.log10(in_class + kinds + 1)
        counts = np.concatenate([[ends], top["n"], np.zeros(CLASSES - SHARED - 1 - len(top)), in_class]) + 1.0
        self.share = counts / counts.sum()

    def look_up(self, hashes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's class, and its count if it is frequent, else 0."""
        keys = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.word, keys), max(0, len(self.word) - 1))
        found = self.word[at] == keys if len(self.word) else np.zeros(len(keys), bool)
        cls = np.where(found, self.cls[at] if len(self.word) else 0, 0)
        return np.where(cls == 0, CLASSES - SHARED + last % SHARED, cls), np.where(found, self.n[at] if len(self.word) else 0, 0)


class WordTable:
    """The vocabulary's answers for the words that a task has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, KnownWords()
        self.cls, self.n = np.empty(1 << 15, np.int64), np.empty(1 << 15, np.int64)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self.known = KnownWords()
        before = len(self.known)
        at, new = self.known.number(words)
        while len(self.known) > len(self.cls):
            self.cls, self.n = (np.concatenate([x, np.empty_like(x)]) for x in (self.cls, self.n))
        found = self.vocabulary.look_up(words.hashes[new], words.data[words.ends[new] - 1].astype(np.int64))
        self.cls[before : len(self.known)], self.n[before : len(self.known)] = found
        return self.cls[at], self.n[at]


def token_classes(words: Words, cls: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token, the ends of texts among them: its text, its class and the two classes before it."""
    n = len(words.counts)
    out, text = np.zeros(len(words) + n, np.int64), np.repeat(np.arange(n), words.counts + 1)
    out[np.arange(len(words)) + words.text_of] = cls
    one = np.concatenate([[0], out[:-1]])
    two = np.where(one == 0, 0, np.concatenate([[0], one[:-1]]))  # nothing from the text before
    return text, out, one, two


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash), ``n`` and ``last`` byte of every lower-case word in the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hashes, n, last = KnownWords(), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n), pa.array(last)], ["word", "n", "last"])

        for _, words in blocks(batches):
            words = words.lower()
            at, new = known.number(words)
            hashes = np.concatenate([hashes, words.hashes[new]])
            n = np.concatenate([n, np.zeros(len(new), np.int64)]) + np.bincount(at, minlength=len(known))
            last = np.concatenate([last, words.data[words.ends[new] - 1].astype(np.int64) % SHARED])
            if len(known) > KNOWN_WORDS:
                yield counted()
                known, hashes, n, last = KnownWords(), hashes[:0], n[:0], last[:0]
        yield counted()

    counts = docs.select("text").mapInArrow(run, "word long, n long, last long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.first("last").alias("last"))


def read_vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """The vocabulary of counted words and as many ends of texts."""
    shared = counts.groupBy("last").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()  # 64 rows
    tokens = int(shared["n"].sum()) + ends
    frequent = counts.where(F.col("n") >= FREQUENT * tokens).toPandas()  # 2**20 rows at most
    return Vocabulary(frequent, tokens, int(shared["words"].sum()) + (ends > 0), ends, shared)


class LogBilinear:
    """Vectors of classes as targets and as contexts, the contexts' matrices and the targets' biases."""

    def __init__(self, share: np.ndarray, values: np.ndarray | None = None):
        shapes = [(CLASSES, SIZE), (CLASSES, SIZE), (SIZE, SIZE), (SIZE, SIZE), (CLASSES,)]
        if values is None:
            random = np.random.default_rng(0)
            start = [random.normal(0, 0.1, shapes[0]), random.normal(0, 0.1, shapes[1]), np.eye(SIZE), np.eye(SIZE) / 2, np.log(share)]
            values = np.concatenate([x.ravel() for x in start])
        self.share, self.values = share, values.astype(np.float32)
        bounds = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
        self.target, self.context, self.first, self.second, self.bias = (self.values[a:b].reshape(s) for a, b, s in zip(bounds[:-1], bounds[1:], shapes, strict=True))
        self.seen = np.full(len(self.values), 1e-2, np.float32)

    def learn(self, word: np.ndarray, one: np.ndarray, two: np.ndarray, noise: np.ndarray) -> None:
        """A step of noise-contrastive estimation (AdaGrad): tell each word from noise words in its context."""
        v1, v2, r = self.context[one], self.context[two], self.target[word]
        q = v1 @ self.first + v2 @ self.second
        offset = (self.bias - np.log(len(noise) * self.share)).astype(np.float32)
        true = 1 / (1 + np.exp(-np.clip((q * r).sum(axis=1) + offset[word], -20, 20))) - 1
        false = 1 / (1 + np.exp(-np.clip(q @ self.target[noise].T + offset[noise], -20, 20)))
        dq = true[:, None] * r + false @ self.target[noise]
        both, values = np.concatenate([word, noise]), np.concatenate([true[:, None] * q, false.T @ q])
        gradient = np.concatenate([
            _scatter(both, values), _scatter(np.concatenate([one, two]), np.concatenate([dq @ self.first.T, dq @ self.second.T])),
            (v1.T @ dq).ravel(), (v2.T @ dq).ravel(), np.bincount(both, np.concatenate([true, false.sum(axis=0)]), CLASSES),
        ]) / len(word)
        self.seen += gradient**2
        self.values -= (RATE * gradient / np.sqrt(self.seen)).astype(np.float32)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by each context class and target, the bias in the first, and the log of their sum by both contexts."""
        one = self.context @ self.first @ self.target.T + self.bias
        two = self.context @ self.second @ self.target.T
        top1, top2 = one.max(axis=1, keepdims=True), two.max(axis=1, keepdims=True)
        total = np.exp((one - top1).astype(np.float64)) @ np.exp((two - top2).astype(np.float64)).T
        return one, two, (np.log(np.maximum(total, 1e-300)) + top1 + top2.T).astype(np.float32)


def _scatter(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = (rows[:, None] * SIZE + np.arange(SIZE)).ravel()
    return np.bincount(at, values.ravel(), CLASSES * SIZE)


def train(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """A model trained on every token of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table, tokens = LogBilinear(vocabulary.share), WordTable(vocabulary), 0
        random, noise = np.random.default_rng(TaskContext.get().partitionId()), np.cumsum(vocabulary.share)
        for _, words in blocks(batches):
            words = words.lower()
            _, word, one, two = token_classes(words, table.find(words)[0])
            order = random.permutation(len(word))
            tokens += len(word)
            for i in range(0, len(order), BATCH):
                part = order[i : i + BATCH]
                drawn = np.minimum(np.searchsorted(noise, random.random(NOISE)), CLASSES - 1)
                model.learn(word[part], one[part], two[part], drawn)
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(model.values))), pa.array(model.values.astype(np.float64) * tokens), pa.array(np.full(len(model.values), tokens))], ["at", "value", "tokens"])

    sums = docs.select("text").mapInArrow(run, "at long, value double, tokens long").groupBy("at")
    found = sums.agg((F.sum("value") / F.sum("tokens")).alias("value")).toPandas()  # a row for each of the model's numbers
    if not len(found):
        return LogBilinear(vocabulary.share)
    return LogBilinear(vocabulary.share, found.sort_values("at")["value"].to_numpy())


PARTS = "row long, doc_id long, n_tokens long, n_known long, counts double, score double, words array<long>, times array<int>"


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: LogBilinear) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text.

    Both scores are log10 probabilities of the text with its end, by counts of
    single words and by the model.  NULL and empty texts are an end alone; each
    of several rows with one ``doc_id`` is scored.  Counts of words that aren't
    frequent are joined.
    """
    tables = model.tables()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_, two_, total = tables
        table, row = WordTable(vocabulary), TaskContext.get().partitionId() << 40
        for rows, words in blocks(batches):
            words, n = words.lower(), len(rows)
            cls, count = table.find(words)
            text, word, one, two = token_classes(words, cls)
            p = np.bincount(text, (one_[one, word] + two_[two, word] - total[one, two]) / np.log(10), n)
            logs = np.where(count > 0, np.log10(count + 1), 0)
            shared = cls >= CLASSES - SHARED
            p += words.per_text(np.where(shared, logs - vocabulary.shared[np.where(shared, cls - CLASSES + SHARED, 0)], 0))
            rare = np.flatnonzero(count == 0)
            pairs = pd.DataFrame({"text": words.text_of[rare], "word": words.hashes[rare].view(np.int64)}).groupby(["text", "word"]).size()
            bounds = np.searchsorted(pairs.index.get_level_values(0), np.arange(n + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x)) for x in (pairs.index.get_level_values(1).to_numpy(np.int64), pairs.to_numpy(np.int32))]
            known = words.per_text(count > 0).astype(np.int64) + (vocabulary.ends > 0)
            base = words.per_text(logs) + np.log10(vocabulary.ends + 1)
            yield pa.RecordBatch.from_arrays([pa.array(row + np.arange(n)), rows.column("doc_id").cast(pa.int64()), *map(pa.array, (words.counts.astype(np.int64) + 1, known, base, p)), *lists], [c.split()[0] for c in PARTS.split(", ")])
            row += n

    parts, _ = store(docs.select("doc_id", "text").mapInArrow(run, PARTS), "text_scores")
    rare = parts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    found = rare.join(counts.select("word", "n"), "word").groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return parts.drop("words", "times").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + zero("more")).alias("n_known"),
        (F.col("counts") + zero("logs") - F.col("n_tokens") * F.log10(F.lit(float(vocabulary.tokens + vocabulary.distinct + 1)))).alias("base_score"),
        (F.col("score") + zero("logs")).alias("score"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    training = docs.where(~held_out)
    counts, _ = store(count_words(training), "word_counts")
    vocabulary = read_vocabulary(counts, training.count())
    scored = score_texts(docs, counts, vocabulary, train(training, vocabulary))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
