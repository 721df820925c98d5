"""Rendering results as JSON records.

Census API results show a missing value as the string "-"; WITS results keep
JSON null.  Each value is rendered by Spark's JSON writer (escaping, numbers),
so the object is assembled without Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DASH = '"-"'


def _json_value(col: Column, dash_nulls: bool) -> Column:
    array = F.to_json(F.array(col))
    rendered = F.substring(array, F.lit(2), F.length(array) - 2)  # without the brackets
    if dash_nulls:
        return F.when(col.isNull(), F.lit(DASH)).otherwise(rendered)
    return F.when(col.isNull(), F.lit("null")).otherwise(rendered)


def json_records(df: DataFrame, fields: Sequence[tuple[str, str]], dash_nulls: bool = True) -> DataFrame:
    """One ``json`` text column per row: an object with ``(key, column)`` pairs
    in the given order; NULL becomes "-" when ``dash_nulls``."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, column) in enumerate(fields):
        parts.append(F.lit(("," if i else "") + f'"{key}":'))
        parts.append(_json_value(F.col(column), dash_nulls))
    parts.append(F.lit("}"))
    return df.select(F.concat(*parts).alias("json"))
