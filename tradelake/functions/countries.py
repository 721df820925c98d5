"""ISO 3166-1 country codes as a dimension table.

The bundled ``iso3166.tsv`` lists every ISO 3166-1 country with its alpha-2 and
alpha-3 codes and English short name as published on 2024-01-01.  Callers with
another list (a newer edition, local aliases) pass their own DataFrame with
columns ``alias`` and ``iso3``.
"""

from __future__ import annotations

import csv
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def iso3166_rows() -> list[tuple[str, str, str]]:
    """(alpha2, alpha3, name) for each country of the bundled list."""
    text = resources.files(__package__).joinpath("iso3166.tsv").read_text(encoding="utf-8")
    reader = csv.reader(text.splitlines()[1:], delimiter="\t", quoting=csv.QUOTE_NONE)
    return [(a2, a3, name) for a2, a3, name in reader]


def country_aliases(spark: SparkSession) -> DataFrame:
    """``(alias, iso3)`` with the name and both codes of every country as aliases.

    Aliases are lower-cased so a join on :func:`alias_key` ignores case.  The
    table has a fixed size (three aliases per ISO country), so it is safe to
    broadcast.
    """
    rows = {}
    for a2, a3, name in iso3166_rows():
        for alias in (name, a2, a3):
            rows.setdefault(alias.lower(), a3)
    return spark.createDataFrame(sorted(rows.items()), "alias string, iso3 string")


def alias_key(name: Column) -> Column:
    """Join key of a free-text country name: surrounding white space removed, lower case."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def attach_iso3(df: DataFrame, name_col: str, aliases: DataFrame) -> DataFrame:
    """Left-join ``iso3`` onto ``df`` by country name; NULL where no alias matches.

    The alias table is a fixed-size dimension, so it is broadcast and the
    (possibly huge) fact side is never shuffled for this join.
    """
    keyed = df.withColumn("_alias", alias_key(F.col(name_col)))
    return (
        keyed.join(F.broadcast(aliases.withColumnRenamed("alias", "_alias")), "_alias", "left")
        .drop("_alias")
    )
