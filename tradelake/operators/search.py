"""Finding commodities by words in their descriptions."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.ArrayType(T.StringType()))
def words_in(texts: pd.Series) -> pd.Series:
    """The different words of each text: runs of letters and digits, without case and accents."""

    def split(text: str | None) -> list[str]:
        plain = "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.combining(c))
        return sorted(set(re.findall(r"[^\W_]+", plain.casefold())))

    return texts.map(split)


def word_index(descriptions: DataFrame) -> DataFrame:
    """``word``, ``commodity``, ``description`` (the commodity's smallest) and ``weight`` for each word a commodity has.

    ``descriptions`` has ``commodity`` and ``description``, repeated or not.  A
    word weighs ln(N / k) if k of N commodities have it.
    """
    different = descriptions.distinct()
    smallest = different.groupBy("commodity").agg(F.min("description").alias("description"))
    words = different.select("commodity", F.explode(words_in("description")).alias("word")).distinct()
    weights = words.groupBy("word").agg(F.count("*").alias("having"))
    everything = smallest.agg(F.count("*")).scalar()
    return words.join(weights, "word").join(smallest, "commodity").select(
        "word", "commodity", "description", F.log(everything / F.col("having")).alias("weight"))


def search(index: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Commodities that have a word of each search text, by the summed weight of those words."""
    wanted = index.sparkSession.createDataFrame([(t,) for t in dict.fromkeys(texts)], "search_text string")
    wanted = wanted.select("search_text", F.explode(words_in("search_text")).alias("word"))
    found = index.join(F.broadcast(wanted), "word").groupBy("search_text", "commodity").agg(  # the caller's few texts
        F.first("description").alias("description"), F.sum("weight").alias("score"))
    order = Window.partitionBy("search_text").orderBy(F.desc(F.round("score", 9)), "commodity")  # a row a commodity at most
    return found.select("search_text", F.row_number().over(order).alias("rank"), "commodity", "description", "score")
