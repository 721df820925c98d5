"""Reports over current trade figures, where each is counted once and as last revised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import current
from tradelake.plans.timeline import staged_tariff_timeline
from tradelake.schemas import EXPORT, IMPORT, Flow
from tradelake.sources.tables import read_table


def landed(spark: SparkSession, data_dir: str, levels: tuple[str, ...] = tuple(current.LOCATIONS),
           flows: tuple[Flow, ...] = (IMPORT, EXPORT)) -> DataFrame:
    """Landed rows of some levels and flows in shared columns."""
    tables = [current.landed_rows(read_table(spark, data_dir, f"{flow.name}_{level}"), level, flow)
              for level in levels for flow in flows]
    return reduce(DataFrame.unionByName, tables)


def current_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current figure per location, partner, commodity and month of all six trade tables."""
    return current.current_trade(landed(spark, data_dir))


def subtotal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """District subtotals beside the sums of their detail rows, to find lost slices and outdated subtotals."""
    return current.subtotal_audit(landed(spark, data_dir, ("hs",)))


def import_source_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each commodity's imports move between partners from year to year, beside the tariff on China."""
    imports = current.current_trade(landed(spark, data_dir, ("hs",), (IMPORT,)))
    return current.source_shift(imports, staged_tariff_timeline(spark, data_dir))


_CURRENT_SQL = """
WITH landed AS (
  {tables}
), newest AS (
  SELECT *, max(last_update) OVER (PARTITION BY level, flow, location, CTY_CODE, commodity, year, month) AS newest
  FROM landed WHERE SUMMARY_LVL = 'DET'
), figures AS (
  SELECT level, flow, location, CTY_CODE, min(CTY_NAME) AS CTY_NAME, commodity, year, month, last_update,
         sum(DISTINCT value) AS total_value
  FROM newest WHERE last_update = newest
  GROUP BY level, flow, location, CTY_CODE, commodity, year, month, last_update
), current_trade AS (
  SELECT * FROM figures WHERE location <> '-' AND CTY_CODE <> '-'
)
""".format(tables="\n  UNION ALL\n  ".join(
    f"SELECT '{level}' AS level, '{flow}' AS flow, {location} AS location, CTY_CODE, CTY_NAME, SUMMARY_LVL, "
    f"{flow[0].upper()}_COMMODITY AS commodity, CAST(YEAR AS INTEGER) AS year, CAST(MONTH AS INTEGER) AS month, "
    f"CAST(LAST_UPDATE AS INTEGER) AS last_update, CAST({value} AS DOUBLE) AS value FROM {flow}_{level}"
    for level, location in current.LOCATIONS.items()
    for flow, value in (("import", "GEN_VAL_MO"), ("export", "ALL_VAL_MO"))))

CURRENT_TRADE_SQL = _CURRENT_SQL + "SELECT * FROM current_trade"

SUBTOTAL_AUDIT_SQL = _CURRENT_SQL + """
SELECT s.flow, s.CTY_CODE, s.commodity, s.year, s.month, any_value(s.total_value) AS stated_value,
       sum(d.total_value) AS detail_value, sum(d.total_value) - any_value(s.total_value) AS difference
FROM figures s LEFT JOIN current_trade d
  ON d.level = 'hs' AND d.flow = s.flow AND d.commodity = s.commodity AND d.year = s.year AND d.month = s.month
     AND (s.CTY_CODE = '-' OR s.CTY_CODE = d.CTY_CODE)
WHERE s.level = 'hs' AND s.location = '-'
GROUP BY s.flow, s.CTY_CODE, s.commodity, s.year, s.month
"""
