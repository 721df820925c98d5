"""From raw documents to packed training sequences, stage by stage.

Documents go to Python in batches of a few MB, for the whole session, as a batch
of very long texts would otherwise take much of an executor's memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.decontamination import remove_contaminated
from tradelake.llm.language import identify_language, train
from tradelake.llm.near_duplicates import one_of_each
from tradelake.llm.packing import pack_documents
from tradelake.llm.storage import limit_batches
from tradelake.llm.substrings import remove_repeated_passages
from tradelake.llm.tokens import read_vocabulary
from tradelake.session import fresh_dir


def apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` makes of ``docs``, whose columns come back as they were: those that the stages
    don't name are renamed meanwhile, so that none clashes with a column that a stage adds."""
    names = [c if c in ("doc_id", "text", "n_chars") else f"column_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(names).toDF(*docs.columns)


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that ``lang`` names."""
    limit_batches(spark)
    model = train(docs)
    return apart(docs, lambda rows: identify_language(rows, model).where(~F.col("rejected")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    limit_batches(spark)
    return apart(docs, one_of_each)


def passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has; documents stay, if need be empty."""
    limit_batches(spark)

    def cut(rows: DataFrame) -> DataFrame:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return remove_repeated_passages(rows).withColumn("n_chars", n_chars.cast(rows.schema["n_chars"].dataType))

    return apart(docs, cut)


def benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    limit_batches(spark)
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all that is left, in sequences of 4096."""
    limit_batches(spark)
    return pack_documents(docs, read_vocabulary())


#: Each stage's result is written and read again as the next one's documents.
STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("passages", passages),
    ("benchmark", benchmark),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
