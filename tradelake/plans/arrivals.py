"""Landing API responses as they arrive.

Each run is a streaming job over the fetch log that reads what no earlier run
has read, decodes it and stops once it has caught up.  Decoded responses are
kept; which of them land is decided over all of them, since a later fetch of a
url replaces an earlier one, and a month counts only once it is complete.  So
the landed tables are the same however the responses were divided into runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.columns import strict_double, strict_int
from tradelake.operators import ingest
from tradelake.plans.lakehouse import as_computed
from tradelake.schemas import SCHEMAS
from tradelake.session import home
from tradelake.sources import lake
from tradelake.sources.fetchlog import latest_fetch, redact


def decode_arrivals(spark: SparkSession, log_path: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Decode the responses that are new in the log's folder (or glob); all Census and all SDMX responses decoded so far.

    Spark's own record of the files read and written, kept below ``root``, lets
    a stopped run go on without loss or repetition.
    """
    fetches = spark.readStream.schema(SCHEMAS["fetch_log"]).parquet(log_path).withColumn("url", redact("url"))
    decoded = {
        "census": ingest.decode_census(fetches.where("source = 'census'"), keep=["fetched_at"]),
        "sdmx": ingest.decode_sdmx(fetches.where("source IN ('wits', 'trains')"), keep=["fetched_at"]),
    }
    for name, rows in decoded.items():
        job = (rows.writeStream.format("parquet").option("checkpointLocation", f"{root}/arrivals/{name}_progress")
               .trigger(availableNow=True).start(f"{root}/arrivals/{name}"))
        job.awaitTermination()
    return tuple(spark.read.schema(rows.schema).parquet(f"{root}/arrivals/{name}") for name, rows in decoded.items())


def land_arrivals(spark: SparkSession, log_path: str, database: str, root: str) -> dict[str, DataFrame]:
    """Take in new responses and replace the landed tables ``census``, ``wits`` and ``trains`` by what now holds."""
    lake.create_database(spark, database, root)
    # A response that was delivered in two files counts once.
    census, sdmx = (decoded.dropDuplicates(["request_id"]) for decoded in decode_arrivals(spark, log_path, root))
    outcomes = latest_fetch(census)
    landed = {"census": (ingest.census_landed_rows(outcomes, ingest.complete_months(outcomes)), ["flow", "level", "YEAR"])}
    latest = latest_fetch(sdmx.where("source = 'wits'")), latest_fetch(sdmx.where("source = 'trains'"))
    landed |= {"wits": (ingest.wits_landed_rows(latest[0]), ["dataset"]), "trains": (ingest.trains_landed_rows(latest[1]), ["PARTNER"])}
    return {name: lake.publish(rows, database, f"arrived_{name}", keys) for name, (rows, keys) in landed.items()}


def landed_years(landed: dict[str, DataFrame]) -> DataFrame:
    """(dataset, year, row_count, value_total) of the landed tables."""
    value = F.coalesce("GEN_VAL_MO", "ALL_VAL_MO")  # a row has that of its flow
    parts = [
        landed["census"].select(F.concat("flow", F.lit("_"), "level").alias("dataset"), strict_int("YEAR", "YEAR").alias("year"), strict_double(value, "value").alias("value")),
        landed["wits"].select(F.concat(F.lit("wits_"), "dataset").alias("dataset"), strict_int("TIME_PERIOD", "TIME_PERIOD").alias("year"), F.col("OBS_VALUE").alias("value")),
        landed["trains"].select(F.lit("trains").alias("dataset"), strict_int("TIME_PERIOD", "TIME_PERIOD").alias("year"), F.col("OBS_VALUE").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("dataset", "year").agg(F.count("*").alias("row_count"), F.sum("value").alias("value_total"))


def land_new_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses that no earlier run has read; what each landed dataset then holds per year."""
    log = f"{data_dir.rstrip('/')}/{{fetch_log}}.parquet"  # a glob: a stream reads a single file only by way of one
    return as_computed(landed_years(land_arrivals(spark, log, *home(spark, data_dir))))  # a row a dataset and year
