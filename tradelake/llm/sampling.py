"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``label``, ``text``, ``doc_id`` and ``weight`` of up to ``limit`` documents for each label.

    ``labels`` has ``doc_id`` and ``label``, of which there are few values.
    Which documents are taken follows from a hash of the id; ``weight`` is how
    many labelled rows each stands for.  Only rows whose hash lies in the lowest
    part, which holds about twice the limit, are ranked, so a common label is no
    large group.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    n = F.count("*")
    weights = known.groupBy(label).agg((n / F.least(n, F.lit(limit))).alias("weight"), F.least(F.lit(1.0), (2 * limit + 100) / n).alias("part"))
    low = F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.col("part")
    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id"))
    some = known.join(F.broadcast(weights), label).where(low).drop("part")  # a row for each label
    chosen = some.withColumn("rank", rank).where(F.col("rank") <= limit).drop("rank")  # limit rows for each label at most
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
