"""Telling landed rows that the typed views can hold from those they can't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.operators.staging import VIEWS
from tradelake.sources.sdmx import DECIMAL

BAD = "bad_columns"


def checked_columns(view: str) -> dict[str, str]:
    """The landed columns that a staged view types, and how: ``int``, ``dash`` (an integer, or '-') or ``double``."""
    return {source: kind for _, kind, source in VIEWS[view][1] if kind != "text"}


def is_good(column: Column, kind: str) -> Column:
    """True for NULL and for text that the type can hold, white space around it aside."""
    if kind == "double":
        good = column.rlike(DECIMAL)
    else:
        good = column.rlike(r"^\s*[+-]?[0-9]+\s*$") & F.trim(column, F.lit(" \t\n\r\f\x0b")).try_cast("int").isNotNull()
    return column.isNull() | (good | (column == "-") if kind == "dash" else good)


def judge(landed: DataFrame, view: str) -> DataFrame:
    """``landed`` with the names of each row's bad columns in ``bad_columns``, empty for a good row."""
    names = [F.when(~is_good(F.col(c), kind), F.lit(c)) for c, kind in checked_columns(view).items()]
    return landed.withColumn(BAD, F.array_compact(F.array(*names)))


def bad_counts(quarantined: DataFrame, table: str, view: str) -> DataFrame:
    """Rows and different texts that are bad, for every checked column of a table."""
    columns = list(checked_columns(view))
    texts = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))])
    bad = quarantined.select(F.explode(BAD).alias("column_name"), texts.alias("texts")).select("column_name", F.col("texts")[F.col("column_name")].alias("text"))
    counts = bad.groupBy("column_name").agg(F.count("*").alias("bad_rows"), F.count_distinct("text").alias("bad_values"))
    every = quarantined.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    zero = F.lit(0).cast("long")
    return every.join(F.broadcast(counts), "column_name", "left").select(  # a row a column
        F.lit(table).alias("table_name"), "column_name", F.coalesce("bad_rows", zero).alias("bad_rows"), F.coalesce("bad_values", zero).alias("bad_values"))
