"""Toxicity of texts, with like scores for like statements about any group.

A logistic regression over the words whose presence tells toxic from other
documents, and over stems with several different words each, which catch
inflected and compound insults that are rare as whole words.  In training, each
document that names a group gets a counterpart that names another one instead,
and each that names none gets a counterpart that also names one.  Differences
between the two scores are penalised, so naming a group hardly counts by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import labelled_sample
from .storage import discard, store
from .texts import Words, blocks, hash_spans, mix, remainder

#: Labelled documents of each kind that the model is fitted on, at most.
SAMPLE = 10_000
#: Words and stems that the model weighs, at most, and how surely each must tell toxic texts from others.
FEATURES, MIN_Z = 1000, 7.0
#: Bytes of a longer word's beginning that are its stem.
STEM = 6
THRESHOLD = 0.3

#: Names of groups, each list interchangeable in a sentence.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "natives"],
    ["frauen", "männer"], ["muslime", "christen", "juden"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]


def term_words(terms: list[str]) -> Words:
    data = [t.encode() for t in terms]
    return Words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])).pieces()


def word_hashes(terms: list[str]) -> np.ndarray:
    return term_words(terms).hashes


def stem_hashes(words: Words, at: np.ndarray) -> np.ndarray:
    """Hashes of the stems of some words, 0 for words that are no longer than a stem."""
    starts, ends = words.starts[at], words.ends[at]
    return np.where(ends - starts > STEM, hash_spans(words.data, starts, np.minimum(ends, starts + STEM)), np.uint64(0))


def marks(words: Words, group_stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and hashes of what may tell them apart, each pair once.

    These are a text's words, and for the n-th different word with one stem the
    stem and n.  Stems of groups' names are left out.
    """
    words = words.pieces()
    at = np.flatnonzero(~pd.Series(mix(words.hashes + words.text_of.astype(np.uint64))).duplicated().to_numpy())
    text, stems = words.text_of[at], stem_hashes(words, at)
    use = (stems != 0) & ~np.isin(stems, group_stems)
    of, stems = text[use], stems[use]
    nth = pd.Series(stems).groupby(mix(stems + of.astype(np.uint64))).cumcount().to_numpy(np.uint64)
    return np.concatenate([text, of]), np.concatenate([words.hashes[at], mix(stems + nth + np.uint64(1))])


class Features:
    """Finds a set of marks, by their hashes, in texts."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.group_stems = np.sort(hashes), group_stems()
        self.maybe = np.zeros(1 << 16, bool)  # most marks are told apart by 16 bits
        self.maybe[self.hashes & np.uint64(0xFFFF)] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text and feature, each pair once."""
        text, hashes = marks(words, self.group_stems)
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        feature = np.searchsorted(self.hashes, hashes[at])
        hit = self.hashes[np.minimum(feature, len(self.hashes) - 1)] == hashes[at] if len(self.hashes) else np.zeros(len(at), bool)
        pairs = np.unique(text[at[hit]] * len(self.hashes) + feature[hit])
        return np.divmod(pairs, max(1, len(self.hashes)))


def group_stems() -> np.ndarray:
    words = term_words([term for terms in IDENTITY_TERMS for term in terms])
    return stem_hashes(words, np.arange(len(words)))


def telling_marks(sample: DataFrame) -> np.ndarray:
    """Hashes of the marks whose documents are toxic far more or less often than others."""
    named = group_stems()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            text, hashes = marks(words, named)
            found = pd.DataFrame({"mark": hashes.view(np.int64), "toxic": rows.column("toxic").to_numpy()[text]}).groupby("mark")["toxic"].agg(["size", "sum"])
            yield pa.RecordBatch.from_arrays([pa.array(found.index.to_numpy()), pa.array(found["size"].to_numpy()), pa.array(found["sum"].to_numpy().astype(np.int64))], ["mark", "n", "t"])

    total = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")).first()
    if not 0 < total["t"] < total["n"]:
        return np.zeros(0, np.uint64)
    share = total["t"] / total["n"]
    counts = sample.select("text", F.col("toxic").cast("long")).mapInArrow(run, "mark long, n long, t long").groupBy("mark").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    z = F.abs(F.col("t") - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share))
    best = counts.where(F.col("n") >= 3).select("mark", z.alias("z")).where(F.col("z") >= MIN_Z).orderBy(F.desc("z"), "mark").limit(FEATURES)
    return best.toPandas()["mark"].to_numpy(np.int64).view(np.uint64)


def fit(x: np.ndarray, swapped: np.ndarray, y: np.ndarray, weight: np.ndarray, fairness: float = 10.0, ridge: float = 1e-5, steps: int = 30) -> np.ndarray:
    """Weights and last the intercept that minimise the weighted log loss plus ``fairness`` times the
    mean squared change of the score between ``x`` and ``swapped``, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    change = np.column_stack([swapped, np.ones(len(swapped))]) - x
    weight = weight / weight.sum()
    fixed = fairness * (change * weight[:, None]).T @ change + ridge * np.eye(x.shape[1])
    theta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + fixed @ theta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + fixed, gradient)
        theta -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return theta


def swap_terms(x: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The documents with each named group replaced by the next one of its list.

    Those that name no group get one name, each name in as many of them.
    """
    swapped = x.copy()
    lists = [np.searchsorted(hashes, word_hashes(terms)) for terms in IDENTITY_TERMS]
    for at in lists:
        swapped[:, np.roll(at, -1)] = x[:, at]
    named = np.concatenate(lists)
    without = np.flatnonzero(~x[:, named].any(axis=1))
    swapped[without, named[np.arange(len(without)) % len(named)]] = 1
    return swapped


def train(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """The features' hashes and their weights, the intercept last."""
    sample, path = store(labelled_sample(docs, labels, "toxic", sample_size), "toxicity_sample")
    named = np.concatenate([word_hashes(terms) for terms in IDENTITY_TERMS])
    features = Features(np.union1d(telling_marks(sample), named))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            text, feature = features.find(words)
            held = np.split(feature, np.searchsorted(text, np.arange(1, len(rows))))
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), rows.column("weight"), pa.array(held, pa.list_(pa.int64()))], ["toxic", "weight", "held"])

    found = sample.select("text", F.col("toxic").cast("double"), "weight").mapInArrow(run, "toxic double, weight double, held array<long>").toPandas()  # 2 * sample_size rows at most
    discard(docs.sparkSession, path)
    if not len(found):
        return features.hashes, np.zeros(len(features.hashes) + 1)
    x = np.zeros((len(found), len(features.hashes)), np.float32)
    for row, held in zip(x, found["held"], strict=True):
        row[held] = 1
    return features.hashes, fit(x, swap_terms(x, features.hashes), found["toxic"].to_numpy(), found["weight"].to_numpy())


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the whole text is toxic.

    NULL and empty texts get the score of a text without any telling word;
    repeated rows each get theirs.
    """
    features, theta = Features(model[0]), model[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            text, feature = features.find(words)
            logit = theta[-1] + np.bincount(text, theta[feature], len(rows))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(remainder("doc_id", 4) != 2)
    scored = score_toxicity(docs, train(docs, labels))
    return scored.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
