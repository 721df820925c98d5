"""Raw tables: landing data saved as partitioned, bucketed and sorted tables.

Layout per table: identity partitions on the year (and month for district
exports), 32 buckets on the country or partner name, rows sorted within each
bucket by commodity or indicator.  Queries filtering on the year prune whole
folders; equality filters on the bucket column read one bucket file set; joins
or aggregations on the bucket column need no shuffle.

Before writing, rows are clustered with a ``REBALANCE`` hint on the bucket
column (or the partition columns of an unbucketed table): each bucket of each
partition folder is then written as one file, and adaptive execution splits
an oversized bucket (one country holding a third of the rows) across several
tasks instead of leaving it to one.

:func:`publish` replaces a table without disturbing its readers: the new rows
are written as a table of their own, then a view of the table's name is pointed
at it in one catalog step, and the table that the view read before is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradelake.session import unique_name

RAW_BUCKETS = 32
#: Property of a published view that names the table it reads.
VERSION = "tradelake.version"


@dataclass(frozen=True)
class RawLayout:
    landing: str                 # landing table the raw table copies
    partition_by: tuple[str, ...]
    bucket_by: str | None
    sort_by: str | None


RAW_LAYOUTS: dict[str, RawLayout] = {
    "raw_import_hs": RawLayout("import_hs", ("YEAR",), "CTY_NAME", "I_COMMODITY"),
    "raw_export_hs": RawLayout("export_hs", ("YEAR", "MONTH"), "CTY_NAME", "E_COMMODITY"),
    "raw_import_port": RawLayout("import_port", ("YEAR",), "CTY_NAME", "I_COMMODITY"),
    "raw_export_port": RawLayout("export_port", ("YEAR",), "CTY_NAME", "E_COMMODITY"),
    "raw_import_state": RawLayout("import_state", ("YEAR",), "CTY_NAME", "I_COMMODITY"),
    "raw_export_state": RawLayout("export_state", ("YEAR",), "CTY_NAME", "E_COMMODITY"),
    "raw_annual_trade": RawLayout("wits_trade", ("TIME_PERIOD",), "PARTNER", "INDICATOR"),
    "raw_wits_tariff": RawLayout("wits_tariff", ("TIME_PERIOD",), "PARTNER", "INDICATOR"),
    "raw_tariff_timeline": RawLayout("tariff_timeline", (), None, None),
}


def save_table(df: DataFrame, table: str, path: str | None, partition_by: Sequence[str] = (),
               bucket_by: str | None = None, sort_by: str | None = None, buckets: int = RAW_BUCKETS) -> None:
    """Fully (re)build ``table`` from ``df`` in the given layout, at ``path`` or where its database keeps tables."""
    if bucket_by:
        # Hash partitions of the bucket column with as many partitions as
        # buckets line up with the bucket ids, so each bucket file of a
        # partition folder is written once; adaptive execution still splits a
        # bucket that is too big for one task into several files.
        data = df.hint("rebalance", buckets, bucket_by)
    elif partition_by:
        data = df.hint("rebalance", *partition_by)
    else:
        data = df
    writer = data.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by)
        if sort_by:
            writer = writer.sortBy(sort_by)
    writer.saveAsTable(table)


def save_raw_table(df: DataFrame, name: str, database: str, path: str) -> None:
    layout = RAW_LAYOUTS[name]
    save_table(df, f"{database}.{name}", path, layout.partition_by, layout.bucket_by, layout.sort_by)


def published_version(spark: SparkSession, database: str, name: str) -> str | None:
    """The table that published view ``name`` reads now."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return None
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
    return properties.get(VERSION)


def publish(df: DataFrame, database: str, name: str, partition_by: Sequence[str] = (), bucket_by: str | None = None,
            sort_by: str | None = None) -> DataFrame:
    """Replace table ``name`` of ``database`` by the rows of ``df``, which may read its present ones.

    Whoever reads the name gets either the old or the new rows, all of them.
    One copy is left: the old table is dropped once nothing is named after it,
    which ends queries that are still reading it.  When writing fails, readers
    keep the old rows.
    """
    spark, version = df.sparkSession, f"{unique_name('v')}_{name}"
    before = published_version(spark, database, name)
    try:
        save_table(df, f"{database}.{version}", None, partition_by, bucket_by, sort_by)
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` TBLPROPERTIES ('{VERSION}' = '{version}') "
                  f"AS SELECT {columns} FROM `{database}`.`{version}`")
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{version}`")
        # A write that fails early leaves its folder, though there is no table yet.
        path = spark._jvm.org.apache.hadoop.fs.Path(spark.catalog.getDatabase(database).locationUri, version)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        raise
    if before:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{before}`")
    return spark.table(f"{database}.{name}")


def publish_raw_table(df: DataFrame, name: str, database: str) -> DataFrame:
    """:func:`publish` in the raw table's own layout."""
    layout = RAW_LAYOUTS[name]
    return publish(df, database, name, layout.partition_by, layout.bucket_by, layout.sort_by)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
