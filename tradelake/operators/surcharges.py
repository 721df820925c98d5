"""When which chapter-99 surcharges were in force for each HS6 code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import TIMELINE_CUTOFF


def surcharge_periods(mapped: DataFrame, surcharges: DataFrame) -> DataFrame:
    """One row per code and longest run of days on which the same headings are in force.

    ``mapped`` has ``hts6`` and ``mapped_99_code``, ``surcharges`` one row per
    heading with its rate and dates.  The headings' first days, and the days
    after their last ones, cut time into pieces; each piece has the headings
    that cover it, and neighbouring pieces with the same ones are joined again.
    A code has as many pieces as its headings have dates.  Days without a
    heading are in no row; a heading without both dates is never in force.
    """
    headings = surcharges.select(
        F.col("hts8").alias("heading"), "surcharge_rate", F.col("begin_effect_date").alias("begin"),
        F.least("end_effective_date", F.lit(TIMELINE_CUTOFF)).alias("end")).where("end_effective_date IS NOT NULL AND begin <= end")
    pairs = mapped.select("hts6", F.col("mapped_99_code").alias("heading")).distinct().join(headings, "heading")
    codes = pairs.groupBy("hts6").agg(F.collect_list(F.struct("heading", "surcharge_rate", "begin", "end")).alias("all"))
    cuts = F.array_sort(F.array_distinct(F.flatten(F.transform("all", lambda h: F.array(h["begin"], F.date_add(h["end"], 1))))))
    pieces = codes.withColumn("cuts", cuts).select("hts6", "all", "cuts", F.posexplode("cuts").alias("piece", "begin"))
    pieces = pieces.select("hts6", "piece", "begin", F.date_add(F.get("cuts", F.col("piece") + 1), -1).alias("end"),
                           F.filter("all", lambda h: (h["begin"] <= F.col("begin")) & (h["end"] >= F.col("begin"))).alias("here"))
    named = pieces.select("hts6", "piece", "begin", "end", F.array_join(F.array_sort(F.array_distinct("here.heading")), ",").alias("headings"),
                          F.array_min("here.surcharge_rate").alias("low"), F.array_max("here.surcharge_rate").alias("high"))
    in_order = Window.partitionBy("hts6").orderBy("piece")
    runs = named.withColumn("new", (~F.col("headings").eqNullSafe(F.lag("headings").over(in_order))).cast("int")).withColumn("run", F.sum("new").over(in_order))
    return runs.where("headings != ''").groupBy("hts6", "run").agg(
        F.min("begin").alias("begin_date"), F.max("end").alias("end_date"), F.first("headings").alias("headings"),
        F.min("low").alias("lowest_rate"), F.max("high").alias("highest_rate")).drop("run")
