"""Reading the landing tables with declared schemas.

Every landing table is one Parquet dataset named after the table below a data
folder.  Reads declare the schema (see :mod:`tradelake.schemas`) so Parquet
pushes filters and prunes columns, and turn floating-point NaN into NULL: NaN
means "missing" in the source data, while Spark would otherwise sort NaN above
every number and let it poison ``avg``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.schemas import SCHEMAS


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(col, F.lit(None).cast("double"))


def clean_doubles(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every double column, keeping column order."""
    return df.select([
        nan_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` from ``data_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return clean_doubles(df)
