"""Analyses over trade and tariffs: effects, level breaks, roll-ups, port reach, commodity search and the gold table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.columns import month_start, strict_double, strict_int
from tradelake.operators import census, current, effects, levels, outliers, reach, search, surcharges
from tradelake.operators.tariffs import chapter99_surcharges, prepare_schedule
from tradelake.plans import timeline
from tradelake.plans.current_reports import _CURRENT_SQL, landed
from tradelake.schemas import EXPORT, IMPORT
from tradelake.session import home
from tradelake.sources import lake
from tradelake.sources.tables import read_table


def _stored(spark: SparkSession, data_dir: str, df: DataFrame, name: str, **layout) -> DataFrame:
    """``df`` as table ``name`` of the lake that belongs to ``data_dir``, replacing the previous one."""
    database, root = home(spark, data_dir)
    lake.create_database(spark, database, root)
    return lake.publish(df, database, name, **layout)


def surcharge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When which chapter-99 surcharges were in force for each HS6 code, gaps and changes included."""
    return surcharges.surcharge_periods(
        timeline.schedule_join_map(spark, data_dir), chapter99_surcharges(prepare_schedule(read_table(spark, data_dir, "tariff_schedule"))))


def tariff_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly imports from China react to added tariffs, codes and months taken out: log points per unit of rate."""
    rows = timeline.trade_vs_tariff(spark, data_dir).where("TOTAL_VAL_MO > 0 AND base_mfn_rate IS NOT NULL AND effective_ad_val_rate IS NOT NULL")
    return effects.slope(rows.select(F.col("hts6").alias("code"), "month", F.log("TOTAL_VAL_MO").alias("y"),
                                     (F.col("effective_ad_val_rate") - F.col("base_mfn_rate")).alias("x")))


def import_level_breaks(spark: SparkSession, data_dir: str, country: str = "CHINA") -> DataFrame:
    """Segments of lasting level of each commodity's monthly imports, to set their breaks against tariff dates."""
    trend = census.monthly_import_trend(read_table(spark, data_dir, "import_hs"), IMPORT, country).where("TOTAL_VAL_MO > 0")
    return levels.level_segments(trend.select(F.col(IMPORT.commodity).alias("commodity"), month_start(IMPORT.year, IMPORT.month).alias("month"),
                                              F.log10("TOTAL_VAL_MO").alias("y")))


def trade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trade at every level from all commodities down to HS6 codes, per partner and over all."""
    return current.rollup(current.current_trade(landed(spark, data_dir, ("hs",))))


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of imports, exports, balance and tariff per partner, commodity and month; each figure counted once."""
    tables = [read_table(spark, data_dir, f"{flow.name}_hs").select(
        "CTY_CODE", "CTY_NAME", F.col(flow.commodity).alias("commodity"), F.col(flow.description).alias("description")) for flow in (IMPORT, EXPORT)]
    figures = current.current_trade(landed(spark, data_dir, ("hs",)))
    return _stored(spark, data_dir, current.gold_trade(figures, tables[0].unionByName(tables[1]), timeline.staged_tariff_timeline(spark, data_dir)), "gold_trade")


def port_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many different partner and commodity pairs each port handled within twelve months."""
    rows = [read_table(spark, data_dir, f"{flow.name}_port").where("PORT != '-' AND CTY_CODE != '-' AND SUMMARY_LVL = 'DET'").select(
        F.lit(flow.name).alias("flow"), "PORT", month_start(strict_int("YEAR", "YEAR"), strict_int("MONTH", "MONTH")).alias("month"),
        "CTY_CODE", F.col(flow.commodity).alias("commodity")) for flow in (IMPORT, EXPORT)]
    summaries = _stored(spark, data_dir, reach.monthly_summaries(reduce(DataFrame.unionByName, rows)), "port_pairs")
    return reach.pairs_within(summaries)


SEARCH_TEXTS = ("clothing(cotton)", "footwear", "plastic articles", "paper products", "adp parts & accessories")


def build_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index of words in commodity descriptions."""
    described = [read_table(spark, data_dir, f"{flow.name}_hs").select(
        strict_int(flow.commodity, flow.commodity).alias("commodity"), F.col(flow.description).alias("description")) for flow in (IMPORT, EXPORT)]
    return _stored(spark, data_dir, search.word_index(described[0].unionByName(described[1])), "commodity_words")


def commodity_search(spark: SparkSession, data_dir: str, texts: Sequence[str] = SEARCH_TEXTS) -> DataFrame:
    """HS6 codes by words in their descriptions, best matches first."""
    return search.search(build_word_index(spark, data_dir), texts)


def unusual_unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import records whose value per unit is far from the commodity's usual one, a sign of wrong quantities, units or values."""
    rows = read_table(spark, data_dir, "import_hs").where("DISTRICT != '-' AND CTY_CODE != '-' AND SUMMARY_LVL = 'DET'").select(
        "DISTRICT", "CTY_CODE", "I_COMMODITY", strict_int("YEAR", "YEAR").alias("year"), strict_int("MONTH", "MONTH").alias("month"), "UNIT_QY1",
        strict_double("GEN_VAL_MO", "GEN_VAL_MO").alias("value"), strict_double("GEN_QY1_MO", "GEN_QY1_MO").alias("quantity"))
    records = rows.where("value > 0 AND quantity > 0").distinct().withColumns({
        "u": F.log(F.col("value") / F.col("quantity")), "unit": F.coalesce(F.concat(F.lit("="), "UNIT_QY1"), F.lit(""))})
    return outliers.unusual_values(records, ["I_COMMODITY", "unit"]).select(
        "DISTRICT", "CTY_CODE", "I_COMMODITY", "year", "month", "UNIT_QY1", "value", "quantity",
        (F.col("value") / F.col("quantity")).alias("unit_value"), F.exp("median").alias("usual_unit_value"), "score")


TRADE_ROLLUP_SQL = _CURRENT_SQL + """
, levels AS (
  SELECT *, 'HS2' AS commodity_level, left(commodity, 2) AS code FROM current_trade WHERE level = 'hs' UNION ALL
  SELECT *, 'HS4', left(commodity, 4) FROM current_trade WHERE level = 'hs' UNION ALL
  SELECT *, 'HS6', left(commodity, 6) FROM current_trade WHERE level = 'hs' UNION ALL
  SELECT *, 'ALL', 'ALL' FROM current_trade WHERE level = 'hs'
), partners AS (
  SELECT *, CTY_CODE AS partner FROM levels UNION ALL SELECT *, 'ALL' FROM levels
)
SELECT flow, year, commodity_level, code, partner AS CTY_CODE, sum(total_value) AS total_value,
       count(DISTINCT commodity) AS commodities, count(DISTINCT CTY_CODE) AS partners
FROM partners GROUP BY flow, year, commodity_level, code, partner
"""
