"""Quality of documents from their text and from the site they come from.

A logistic regression on the text gives each document's own evidence.  Sites
and their sections get a share of good documents by empirical Bayes: the
corpus-wide share is the prior of every site, a site's share the prior of its
sections, and how strongly a prior counts follows from how much the shares
differ.  So a site with few documents is judged as the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .repetition import base_counts
from .sampling import labelled_sample
from .storage import discard, store
from .texts import Words, blocks, remainder

#: Labelled documents of each kind that the classifier is fitted on, at most.
SAMPLE = 10_000
#: Documents with a lower chance of being good are not kept.
THRESHOLD = 0.5

_CLASSES = np.zeros((5, 256), bool)
for _k, _chars in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&|<>_=+~@^/\\{}[]"]):
    _CLASSES[_k, list(_chars)] = True


def text_features(words: Words) -> np.ndarray:
    """A row for each text: the size, the make-up of its words and how much it repeats itself."""
    n = words.counts
    per_word = 1 / np.maximum(n, 1)
    chars, _, lines, repeated = base_counts(words)
    of_class = [np.diff(np.concatenate([[0], np.cumsum(c[words.data])])[words.bounds]) / np.maximum(chars, 1) for c in _CLASSES]
    ends_odd = _CLASSES[4][words.data[words.ends - 1]] | _CLASSES[3][words.data[words.ends - 1]]
    shares = [*of_class, words.per_text(ends_odd) * per_word, repeated * per_word, lines * per_word * 10, np.minimum(chars * per_word / 20, 2)]
    return np.column_stack([*shares, *(np.sqrt(s) for s in shares), np.log1p(n) / 10, n == 0])


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-4, steps: int = 40) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    theta, weight = np.zeros(x.shape[1]), weight / weight.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(theta)), x.T @ (weight * (p - y)) + ridge * theta)
        theta -= step * min(1.0, 10.0 / (np.abs(step).max() + 1e-12))
    return theta


def train(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE) -> np.ndarray:
    """The classifier's weights; all zero if there are no labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            yield pa.RecordBatch.from_arrays([rows.column("quality"), rows.column("weight"), pa.array(list(text_features(words)), pa.list_(pa.float64()))], ["quality", "weight", "x"])

    sample, path = store(labelled_sample(docs, labels, "quality", sample_size), "quality_sample")
    found = sample.select("text", F.col("quality").cast("double"), "weight").mapInArrow(run, "quality double, weight double, x array<double>").toPandas()  # 2 * sample_size rows at most
    discard(docs.sparkSession, path)
    if not len(found):
        return np.zeros(text_features(Words(np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1] + 1)
    return fit(np.stack(found["x"]), found["quality"].to_numpy(), found["weight"].to_numpy())


def classify(docs: DataFrame, theta: np.ndarray) -> DataFrame:
    """``doc_id``, ``site``, ``section`` and ``evidence``, the log-odds that the text is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            evidence = np.clip(text_features(words) @ theta[:-1] + theta[-1], -30, 30)
            yield pa.RecordBatch.from_arrays([*rows.select(["doc_id", "site", "section"]).columns, pa.array(evidence)], ["doc_id", "site", "section", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), F.col("site").cast("string"), F.col("section").cast("string"), "text").mapInArrow(run, "doc_id long, site string, section string, evidence double")


def site_shares(evidence: DataFrame) -> DataFrame:
    """``site``, ``section``, ``share`` and ``prior``: each section's shrunken share of good documents, and the corpus-wide one."""
    p = 1 / (1 + F.exp(-F.col("evidence")))
    sections = evidence.groupBy("site", "section").agg(F.sum(p).alias("good"), F.count("*").alias("n"))
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    whole = sites.agg((F.sum("site_good") / F.sum("site_n")).alias("prior"))

    # Between groups the shares differ by chance and truly; a prior counts for as
    # many documents as make chance alone as large as the true differences.
    def strength(n: str, share: Column, prior: str) -> Column:
        chance = F.col(prior) * (1 - F.col(prior))
        excess = F.sum(F.col(n) * (share - F.col(prior)) ** 2 - chance)
        return F.least(F.greatest(F.max(chance) * F.sum(n) / F.greatest(excess, F.lit(1e-9)), F.lit(1.0)), F.lit(1e6))

    sites = sites.join(F.broadcast(whole))  # one row
    of_sites = sites.agg(strength("site_n", F.col("site_good") / F.col("site_n"), "prior").alias("k"))
    sites = sites.join(F.broadcast(of_sites)).withColumn("site_share", (F.col("site_good") + F.col("k") * F.col("prior")) / (F.col("site_n") + F.col("k"))).drop("k")
    sections = sections.alias("a").join(sites.alias("b"), F.expr("a.site <=> b.site")).select("a.*", "prior", "site_share")
    of_sections = sections.agg(strength("n", F.col("good") / F.col("n"), "site_share").alias("k"))
    share = (F.col("good") + F.col("k") * F.col("site_share")) / (F.col("n") + F.col("k"))
    return sections.join(F.broadcast(of_sections)).select("site", "section", share.alias("share"), "prior")


def score_quality(docs: DataFrame, theta: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (the chance that the document is good), ``text_score``, ``site_share`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``site`` and ``section``.  NULL sites and
    sections are groups of their own; NULL and empty texts are judged by their
    lack of words.  The classified rows are kept in the shared folder.
    """
    evidence, _ = store(classify(docs, theta), "quality_evidence")
    shares = site_shares(evidence)
    logit = lambda p: F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))
    score = 1 / (1 + F.exp(-(F.col("evidence") + logit(F.col("share")) - logit(F.col("prior")))))
    joined = evidence.alias("d").join(shares.alias("s"), F.expr("d.site <=> s.site AND d.section <=> s.section"))
    return joined.select("doc_id", score.alias("score"), (1 / (1 + F.exp(-F.col("evidence")))).alias("text_score"), F.col("share").alias("site_share"), (score >= THRESHOLD).alias("kept"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, its language the section."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(remainder("doc_id", 4) != 2)
    theta = train(docs, labels)
    scored = score_quality(docs.withColumns({"site": F.col("source"), "section": F.col("lang")}), theta)
    return scored.withColumn("held_out", remainder("doc_id", 4) == 2)
