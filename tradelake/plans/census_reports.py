"""Census trade reports: partner volumes, commodity totals, trends and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.columns import dash_cast as cast_code, month_start, strict_int
from tradelake.functions.countries import attach_iso3, country_aliases
from tradelake.operators import census
from tradelake.operators.batches import union_batches as append_batches
from tradelake.schemas import EXPORT, IMPORT
from tradelake.sources.tables import read_table


def census_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports and exports of the district tables as uniform flow rows."""
    return census.both_flows(read_table(spark, data_dir, "import_hs"),
                             read_table(spark, data_dir, "export_hs"), IMPORT, EXPORT)


def country_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly import and export value per partner country, detail rows only."""
    return census.country_volume(census_rows(spark, data_dir))


def log_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country volume with the log10 of each total, for log-scaled maps."""
    return census.with_log_value(census.country_volume(census_rows(spark, data_dir)))


def country_volume_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country volume with ISO alpha-3 codes and log10 values (world map input)."""
    return census.country_volume_map(census_rows(spark, data_dir), country_aliases(spark))


def commodity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value per flow, HS6 commodity and description, all rows counted."""
    return census.commodity_totals(census_rows(spark, data_dir))


def monthly_import_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly imports from China per HS6 commodity, without district totals."""
    return census.monthly_import_trend(read_table(spark, data_dir, "import_hs"), IMPORT, "CHINA")


def top_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest HS6 commodities per flow and year."""
    return census.top_commodities(census_rows(spark, data_dir))


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest partner countries per flow and year."""
    return census.top_partners(census_rows(spark, data_dir))


_FLOW_ROWS_SQL = """
WITH rows AS (
  SELECT 'import' AS flow, CTY_CODE, CTY_NAME, DIST_NAME, SUMMARY_LVL,
         I_COMMODITY AS code, I_COMMODITY_SDESC AS description,
         CAST(GEN_VAL_MO AS DOUBLE) AS value, CAST(YEAR AS INTEGER) AS year, CAST(MONTH AS INTEGER) AS month
  FROM import_hs
  UNION ALL
  SELECT 'export', CTY_CODE, CTY_NAME, DIST_NAME, SUMMARY_LVL,
         E_COMMODITY, E_COMMODITY_SDESC,
         CAST(ALL_VAL_MO AS DOUBLE), CAST(YEAR AS INTEGER), CAST(MONTH AS INTEGER)
  FROM export_hs
), detail AS (
  SELECT * FROM rows
  WHERE DIST_NAME IS DISTINCT FROM 'TOTAL FOR ALL DISTRICTS' AND SUMMARY_LVL = 'DET'
    AND CTY_CODE IS DISTINCT FROM '-'
)
"""

COUNTRY_VOLUME_SQL = _FLOW_ROWS_SQL + """
SELECT flow, year, month, CTY_NAME, sum(value) AS total_value
FROM detail GROUP BY flow, year, month, CTY_NAME
"""

LOG_VALUE_SQL = _FLOW_ROWS_SQL + """
SELECT flow, year, month, CTY_NAME, total_value,
       CASE WHEN total_value > 0 THEN log10(total_value) END AS log_value
FROM (SELECT flow, year, month, CTY_NAME, sum(value) AS total_value
      FROM detail GROUP BY flow, year, month, CTY_NAME)
"""

COMMODITY_TOTALS_SQL = _FLOW_ROWS_SQL + """
SELECT flow, CAST(code AS INTEGER) AS commodity, description, sum(value) AS total_value
FROM rows GROUP BY flow, CAST(code AS INTEGER), description
"""

MONTHLY_IMPORT_TREND_SQL = """
SELECT CAST(I_COMMODITY AS INTEGER) AS I_COMMODITY, CAST(YEAR AS INTEGER) AS IMPORT_YEAR,
       CAST(MONTH AS INTEGER) AS IMPORT_MONTH, sum(CAST(GEN_VAL_MO AS DOUBLE)) AS TOTAL_VAL_MO
FROM import_hs
WHERE CTY_NAME = 'CHINA' AND DIST_NAME IS DISTINCT FROM 'TOTAL FOR ALL DISTRICTS'
GROUP BY 1, 2, 3
"""

TOP_COMMODITIES_SQL = _FLOW_ROWS_SQL + """
SELECT flow, year, rank, commodity, description, total_value FROM (
  SELECT *, row_number() OVER (PARTITION BY flow, year ORDER BY total_value DESC, commodity ASC) AS rank
  FROM (SELECT flow, year, CAST(code AS INTEGER) AS commodity, min(description) AS description,
               sum(value) AS total_value
        FROM detail GROUP BY flow, year, CAST(code AS INTEGER))
  WHERE total_value IS NOT NULL
) WHERE rank <= 10
"""

TOP_PARTNERS_SQL = _FLOW_ROWS_SQL + """
SELECT flow, year, rank, CTY_NAME, total_value FROM (
  SELECT *, row_number() OVER (PARTITION BY flow, year ORDER BY total_value DESC, CTY_NAME COLLATE "binary" ASC) AS rank
  FROM (SELECT flow, year, CTY_NAME, sum(value) AS total_value FROM detail GROUP BY flow, year, CTY_NAME)
  WHERE total_value IS NOT NULL
) WHERE rank <= 10
"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port and state landing batches of both flows appended by column name."""
    names = ["import_port", "export_port", "import_state", "export_state"]
    return append_batches([read_table(spark, data_dir, n) for n in names], LOCATION_COLUMNS)


def dash_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct country and district code text and the integer it stands for."""
    hs = read_table(spark, data_dir, "import_hs")
    cells = hs.select(F.explode(F.array(
        F.struct(F.lit("CTY_CODE").alias("column"), F.col("CTY_CODE").alias("raw")),
        F.struct(F.lit("DISTRICT").alias("column"), F.col("DISTRICT").alias("raw")),
    )).alias("c")).select("c.column", "c.raw")
    distinct = cells.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("column", "raw", cast_code("raw").alias("value"))


def period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct year and month of the import table and its first day."""
    hs = read_table(spark, data_dir, "import_hs")
    periods = hs.select(strict_int("YEAR", "YEAR").alias("year"), strict_int("MONTH", "MONTH").alias("month")).distinct()
    return periods.select("year", "month", month_start("year", "month").alias("period"))


def country_iso3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Census country name with its ISO 3166 alpha-3 code (NULL if none)."""
    names = (read_table(spark, data_dir, "import_hs").select("CTY_NAME")
             .unionByName(read_table(spark, data_dir, "export_hs").select("CTY_NAME")).distinct())
    return attach_iso3(names, "CTY_NAME", country_aliases(spark)).select("CTY_NAME", "iso3")


# Column order of the appended port and state batches.
LOCATION_COLUMNS = [
    "PORT", "PORT_NAME", "STATE", "CTY_CODE", "CTY_NAME", "I_COMMODITY", "I_COMMODITY_SDESC",
    "E_COMMODITY", "E_COMMODITY_SDESC", "GEN_VAL_MO", "ALL_VAL_MO", "LAST_UPDATE", "AIR_VAL_MO",
    "AIR_WGT_MO", "VES_VAL_MO", "VES_WGT_MO", "YEAR", "MONTH", "SUMMARY_LVL", "COMM_LVL",
]

UNION_BATCHES_SQL = """
SELECT PORT, PORT_NAME, STATE, CTY_CODE, CTY_NAME, I_COMMODITY, I_COMMODITY_SDESC, E_COMMODITY,
       E_COMMODITY_SDESC, GEN_VAL_MO, ALL_VAL_MO, LAST_UPDATE, AIR_VAL_MO, AIR_WGT_MO, VES_VAL_MO,
       VES_WGT_MO, YEAR, MONTH, SUMMARY_LVL, COMM_LVL
FROM (SELECT * FROM import_port UNION ALL BY NAME SELECT * FROM export_port
      UNION ALL BY NAME SELECT * FROM import_state UNION ALL BY NAME SELECT * FROM export_state)
"""

DASH_CAST_SQL = """
SELECT "column", raw, CAST(nullif(raw, '-') AS INTEGER) AS value FROM (
  SELECT DISTINCT 'CTY_CODE' AS "column", CTY_CODE AS raw FROM import_hs WHERE CTY_CODE IS NOT NULL
  UNION SELECT DISTINCT 'DISTRICT', DISTRICT FROM import_hs WHERE DISTRICT IS NOT NULL)
"""

PERIOD_TO_DATE_SQL = """
SELECT year, month, make_date(year, month, 1) AS period
FROM (SELECT DISTINCT CAST(YEAR AS INTEGER) AS year, CAST(MONTH AS INTEGER) AS month FROM import_hs)
"""


def state_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly import and export value per US state, state and country totals left out."""
    return census.location_volume(read_table(spark, data_dir, "import_state"), read_table(spark, data_dir, "export_state"),
                                  IMPORT, EXPORT, ["STATE"])


def port_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly import and export value per port, port and country totals left out."""
    return census.location_volume(read_table(spark, data_dir, "import_port"), read_table(spark, data_dir, "export_port"),
                                  IMPORT, EXPORT, ["PORT", "PORT_NAME"])


def trade_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """District trade keys landed as an original and as a revision, with both values."""
    return census.trade_revisions(read_table(spark, data_dir, "import_hs"), read_table(spark, data_dir, "export_hs"),
                                  IMPORT, EXPORT)


def _location_sql(kind: str, location: str) -> str:
    return f"""
SELECT flow, {location}, year, month, sum(value) AS total_value FROM (
  SELECT 'import' AS flow, {location}, CAST(YEAR AS INTEGER) AS year, CAST(MONTH AS INTEGER) AS month,
         CAST(GEN_VAL_MO AS DOUBLE) AS value, CTY_CODE, SUMMARY_LVL FROM import_{kind}
  UNION ALL
  SELECT 'export', {location}, CAST(YEAR AS INTEGER), CAST(MONTH AS INTEGER),
         CAST(ALL_VAL_MO AS DOUBLE), CTY_CODE, SUMMARY_LVL FROM export_{kind})
WHERE {location.split(',')[0]} IS DISTINCT FROM '-' AND CTY_CODE IS DISTINCT FROM '-' AND SUMMARY_LVL = 'DET'
GROUP BY flow, {location}, year, month
"""


STATE_VOLUME_SQL = _location_sql("state", "STATE")
PORT_VOLUME_SQL = _location_sql("port", "PORT, PORT_NAME")

TRADE_REVISIONS_SQL = """
WITH rows AS (
  SELECT DISTINCT 'import' AS flow, CTY_CODE, CTY_NAME, DISTRICT, CAST(I_COMMODITY AS INTEGER) AS commodity,
         CAST(YEAR AS INTEGER) AS year, CAST(MONTH AS INTEGER) AS month, LAST_UPDATE,
         CAST(GEN_VAL_MO AS DOUBLE) AS value FROM import_hs
  WHERE SUMMARY_LVL = 'DET' AND CTY_CODE <> '-' AND DISTRICT <> '-'
  UNION ALL
  SELECT DISTINCT 'export', CTY_CODE, CTY_NAME, DISTRICT, CAST(E_COMMODITY AS INTEGER), CAST(YEAR AS INTEGER),
         CAST(MONTH AS INTEGER), LAST_UPDATE, CAST(ALL_VAL_MO AS DOUBLE) FROM export_hs
  WHERE SUMMARY_LVL = 'DET' AND CTY_CODE <> '-' AND DISTRICT <> '-'
)
SELECT flow, CTY_CODE, CTY_NAME, DISTRICT, commodity, year, month, original_value, revised_value,
       revised_value - original_value AS change
FROM (SELECT flow, CTY_CODE, CTY_NAME, DISTRICT, commodity, year, month,
             count(*) FILTER (WHERE LAST_UPDATE = '0') AS n_o, count(*) FILTER (WHERE LAST_UPDATE = '127') AS n_r,
             sum(value) FILTER (WHERE LAST_UPDATE = '0') AS original_value,
             sum(value) FILTER (WHERE LAST_UPDATE = '127') AS revised_value
      FROM rows GROUP BY ALL)
WHERE n_o > 0 AND n_r > 0
"""
