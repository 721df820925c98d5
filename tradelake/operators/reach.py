"""How many different partner and commodity pairs a port handles, from monthly summaries.

A summary is a HyperLogLog sketch: sketches of any months can be combined, and
the number read from them doesn't count a pair twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**16 registers: an error of 0.4 % on average, so that 5 % are never reached.
REGISTERS_LOG2 = 16


def monthly_summaries(rows: DataFrame) -> DataFrame:
    """One sketch per ``flow``, ``PORT`` and ``month`` of the pairs of ``CTY_CODE`` and ``commodity``."""
    pair = F.concat_ws("\x00", "CTY_CODE", "commodity")
    return rows.groupBy("flow", "PORT", "month").agg(F.hll_sketch_agg(pair, F.lit(REGISTERS_LOG2)).alias("pairs"))


def pairs_within(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Different pairs in each month and those before it, ``months`` in all, up to each flow's latest month."""
    latest = summaries.groupBy("flow").agg(F.max("month").alias("latest"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    counted = summaries.join(F.broadcast(latest), "flow").select("flow", "PORT", "month", "latest", "pairs", ahead.alias("ahead"))  # a row a flow
    counted = counted.withColumn("month", F.add_months("month", F.col("ahead"))).where("month <= latest")
    return counted.groupBy("flow", "PORT", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("pairs")).cast("double").alias("pairs"))
