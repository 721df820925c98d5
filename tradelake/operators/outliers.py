"""Records whose value per unit is far from what the commodity usually costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values of a group are first counted in bins of this width.
BIN = 1e-3
LEAST_ROWS, FAR, FLAT = 10, 3.5, 1e-9


def medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of ``value`` and the ``total`` of rows for each group; an even number's middle two are averaged.

    No group is sorted as a whole: counts per bin tell which bins hold the
    middle, and only their values, equal ones counted together, are ranked.
    ``keys`` and ``value`` are never NULL.
    """
    values = rows.groupBy(*keys, F.col(value).alias("v")).agg(F.count("*").alias("n")).withColumn("bin", F.floor(F.col("v") / BIN))
    group = Window.partitionBy(*keys)
    bins = values.groupBy(*keys, "bin").agg(F.sum("n").alias("inside")).select(
        *keys, "bin", (F.sum("inside").over(group.orderBy("bin")) - F.col("inside")).alias("before"), "inside", F.sum("inside").over(group).alias("total"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1  # ranks of the middle two, from 1
    middle = bins.where((F.col("before") + F.col("inside") >= low) & (F.col("before") < high)).drop("inside")
    ranked = values.join(middle, [*keys, "bin"]).withColumn("last", F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "bin").orderBy("v")))
    holds = lambda rank: ((F.col("last") >= rank) & (F.col("last") - F.col("n") < rank)).cast("int")
    return ranked.groupBy(*keys).agg((F.sum(F.col("v") * (holds(low) + holds(high))) / 2).alias("median"), F.first("total").alias("total"))


def unusual_values(records: DataFrame, keys: Sequence[str], value: str = "u") -> DataFrame:
    """``records`` with ``median`` and ``score``, their distance from their group's median in robust standard deviations, if it is large."""
    centred = records.join(medians(records, keys, value).where(F.col("total") >= LEAST_ROWS), list(keys)).drop("total")
    centred = centred.withColumn("off", F.abs(F.col(value) - F.col("median")))
    spread = medians(centred, keys, "off").where(F.col("median") >= FLAT).select(*keys, F.col("median").alias("spread"))
    scored = centred.join(spread, list(keys)).withColumn("score", 0.6745 * (F.col(value) - F.col("median")) / F.col("spread"))
    return scored.where(F.abs("score") > FAR).drop("off", "spread")
