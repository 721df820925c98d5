"""Tables that jobs keep in the shared folder while they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir


_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(df: DataFrame, name: str, batch_bytes: int = 8 << 20) -> tuple[DataFrame, str]:
    """``df`` as written to a new shared folder, which a lost executor can't take along, and that folder.

    Python gets the rows in batches of about ``batch_bytes``, so rows that hold
    many texts don't pile up in an executor's memory.
    """
    path, before = fresh_dir(df.sparkSession, name), df.sparkSession.conf.get(_BATCH, None)
    df.sparkSession.conf.set(_BATCH, batch_bytes)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            df.sparkSession.conf.unset(_BATCH)
        else:
            df.sparkSession.conf.set(_BATCH, before)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def limit_batches(spark: SparkSession, batch_bytes: int = 8 << 20) -> None:
    """From now on, unless the session has a limit of its own, Python gets rows in batches of about ``batch_bytes``."""
    if spark.conf.get(_BATCH, None) is None:
        spark.conf.set(_BATCH, batch_bytes)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``store`` or ``fresh_dir`` made in this run and that nothing reads any more."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)
