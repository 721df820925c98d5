"""Annual WITS reports: product slices, shares, totals and the import/export mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.functions.columns import classify_product as classify, product_label as label
from tradelake.operators import wits
from tradelake.sources.tables import read_table


def annual_product_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """World import/export values of HS sections per reporter and year, labelled."""
    return wits.annual_product_slice(read_table(spark, data_dir, "wits_trade"), "HS")


def share_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """HS sections with at least 1.3 % of the yearly total, the rest as 'Others'."""
    slice_ = wits.annual_product_slice(read_table(spark, data_dir, "wits_trade"), "HS")
    return wits.share_with_others(slice_).select("REPORTER", "flow", "TIME_PERIOD", "PRODUCTCODE", "OBS_VALUE")


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly world import and export totals per reporter, also as '$x.xxT' labels."""
    return wits.annual_totals(read_table(spark, data_dir, "wits_trade"))


def import_export_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import beside export value per reporter, year and product label."""
    return wits.import_export_compare(_shares(spark, data_dir))


def unpivot_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The import/export comparison as long rows with a trade type column."""
    return wits.unpivot_flows(wits.import_export_compare(_shares(spark, data_dir)))


def annual_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly import and export value by HS section with small ones in 'Others',
    long form for a grouped bar chart."""
    return unpivot_flows(spark, data_dir)


def classify_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product group (HS, SoP or Broad) of every WITS product code."""
    codes = wits.product_codes(read_table(spark, data_dir, "wits_trade"), read_table(spark, data_dir, "wits_tariff"))
    return codes.select("PRODUCTCODE", classify("PRODUCTCODE").alias("product_group"))


def product_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable label of every WITS product code."""
    codes = wits.product_codes(read_table(spark, data_dir, "wits_trade"), read_table(spark, data_dir, "wits_tariff"))
    return codes.select("PRODUCTCODE", label("PRODUCTCODE").alias("label"))


def _shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return wits.share_with_others(wits.annual_product_slice(read_table(spark, data_dir, "wits_trade"), "HS"))


_WORLD_ROWS_SQL = """
WITH src AS (
  SELECT REPORTER, PARTNER, PRODUCTCODE, INDICATOR, CAST(TIME_PERIOD AS INTEGER) AS TIME_PERIOD,
         CASE WHEN isnan(OBS_VALUE) THEN NULL ELSE OBS_VALUE END AS OBS_VALUE
  FROM wits_trade
), world AS (
  SELECT REPORTER, CASE INDICATOR WHEN 'MPRT-TRD-VL' THEN 'import' ELSE 'export' END AS flow,
         TIME_PERIOD, PRODUCTCODE,
         CASE WHEN regexp_matches(PRODUCTCODE, '^[0-9]{2}-[0-9]{2}_') THEN 'HS'
              WHEN regexp_matches(PRODUCTCODE, '^UNCTAD-SoP[0-9]$') THEN 'SoP' ELSE 'Broad' END AS product_group,
         OBS_VALUE
  FROM src WHERE PARTNER = 'WLD' AND INDICATOR IN ('MPRT-TRD-VL', 'XPRT-TRD-VL')
), slice AS (
  SELECT REPORTER, flow, TIME_PERIOD,
         CASE WHEN product_group = 'HS' THEN split_part(PRODUCTCODE, '_', 2) ELSE PRODUCTCODE END AS PRODUCTCODE,
         product_group, OBS_VALUE
  FROM world WHERE product_group = 'HS'
), labelled AS (
  SELECT * FROM slice WHERE PRODUCTCODE IS DISTINCT FROM 'Total'
), shared AS (
  SELECT *, OBS_VALUE / nullif(sum(OBS_VALUE) OVER (PARTITION BY REPORTER, flow, TIME_PERIOD), 0) * 100 AS share
  FROM labelled
), shares AS (
  SELECT REPORTER, flow, TIME_PERIOD, PRODUCTCODE, OBS_VALUE FROM shared WHERE share >= 1.3
  UNION ALL
  SELECT REPORTER, flow, TIME_PERIOD, 'Others', sum(OBS_VALUE) FROM shared WHERE share < 1.3
  GROUP BY REPORTER, flow, TIME_PERIOD
), compare AS (
  SELECT coalesce(i.REPORTER, e.REPORTER) AS REPORTER, coalesce(i.TIME_PERIOD, e.TIME_PERIOD) AS TIME_PERIOD,
         coalesce(i.PRODUCTCODE, e.PRODUCTCODE) AS PRODUCTCODE,
         coalesce(i.OBS_VALUE, 0) AS import_value, coalesce(e.OBS_VALUE, 0) AS export_value
  FROM (SELECT * FROM shares WHERE flow = 'import') i
  FULL OUTER JOIN (SELECT * FROM shares WHERE flow = 'export') e
    ON i.REPORTER = e.REPORTER AND i.TIME_PERIOD = e.TIME_PERIOD AND i.PRODUCTCODE = e.PRODUCTCODE
)
"""

ANNUAL_PRODUCT_SLICE_SQL = _WORLD_ROWS_SQL + """
SELECT REPORTER, flow, TIME_PERIOD, PRODUCTCODE, product_group, OBS_VALUE FROM labelled
"""

SHARE_WITH_OTHERS_SQL = _WORLD_ROWS_SQL + "SELECT * FROM shares"

IMPORT_EXPORT_COMPARE_SQL = _WORLD_ROWS_SQL + "SELECT * FROM compare"

UNPIVOT_FLOWS_SQL = _WORLD_ROWS_SQL + """
SELECT REPORTER, TIME_PERIOD, PRODUCTCODE, 'Import Value' AS trade_type, import_value AS value FROM compare
UNION ALL
SELECT REPORTER, TIME_PERIOD, PRODUCTCODE, 'Export Value', export_value FROM compare
"""

ANNUAL_TOTALS_SQL = _WORLD_ROWS_SQL + """
SELECT REPORTER, TIME_PERIOD, import_total, export_total,
       '$' || printf('%.2f', import_total / 1e9) || 'T' AS import_label,
       '$' || printf('%.2f', export_total / 1e9) || 'T' AS export_label
FROM (
  SELECT y.REPORTER, y.TIME_PERIOD,
         coalesce(sum(s.OBS_VALUE) FILTER (WHERE s.flow = 'import'), 0) AS import_total,
         coalesce(sum(s.OBS_VALUE) FILTER (WHERE s.flow = 'export'), 0) AS export_total
  FROM (SELECT DISTINCT REPORTER, TIME_PERIOD FROM src) y
  LEFT JOIN slice s ON s.REPORTER = y.REPORTER AND s.TIME_PERIOD = y.TIME_PERIOD
  GROUP BY y.REPORTER, y.TIME_PERIOD
)
"""

_CODES_SQL = """
WITH codes AS (SELECT DISTINCT PRODUCTCODE FROM (
  SELECT PRODUCTCODE FROM wits_trade UNION ALL SELECT PRODUCTCODE FROM wits_tariff))
"""

CLASSIFY_PRODUCT_SQL = _CODES_SQL + """
SELECT PRODUCTCODE,
       CASE WHEN regexp_matches(PRODUCTCODE, '^[0-9]{2}-[0-9]{2}_') THEN 'HS'
            WHEN regexp_matches(PRODUCTCODE, '^UNCTAD-SoP[0-9]$') THEN 'SoP' ELSE 'Broad' END AS product_group
FROM codes
"""

PRODUCT_LABEL_SQL = _CODES_SQL + """
SELECT PRODUCTCODE,
       CASE WHEN regexp_matches(PRODUCTCODE, '^[0-9]{2}-[0-9]{2}_') THEN split_part(PRODUCTCODE, '_', 2)
            ELSE PRODUCTCODE END AS label
FROM codes
"""
