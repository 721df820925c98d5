"""tradelake: a Spark-native lake for United States trade statistics and tariffs.

The package turns raw Census monthly trade, WITS/TRAINS SDMX aggregates and
tariff schedules into typed tables and answers trade and tariff questions as
DataFrame plans.

Layout:

* ``functions``  column expressions (code casts, date parsing, labels, ...)
* ``sources``    readers, writers and payload decoders (Parquet, CSV, JSON, SDMX XML)
* ``operators``  DataFrame-to-DataFrame transformations (staging, tariffs, analytics)
* ``plans``      end-to-end jobs of ``(spark, data_dir)`` that read the landing tables
* ``streaming``  notes on incremental execution (every job here is a batch job)
"""

__all__ = ["functions", "sources", "operators", "plans"]
