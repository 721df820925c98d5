"""Reports over the Census monthly trade tables.

All reports start from :func:`flow_rows`, a uniform projection of one flow's
district-level table, so imports and exports share one plan shape.  Filters
are on the raw text columns and therefore reach the Parquet scan; the only
shuffle of each report is its final aggregation, which Spark runs as a partial
(map-side) aggregate followed by a merge, so a heavy partner such as CHINA is
pre-summed in every task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import log_value, month_start, strict_double, strict_int
from tradelake.functions.countries import attach_iso3
from tradelake.schemas import Flow

DISTRICT_TOTAL = "TOTAL FOR ALL DISTRICTS"


def flow_rows(hs: DataFrame, flow: Flow) -> DataFrame:
    """One flow's rows as (flow, CTY_CODE, CTY_NAME, DIST_NAME, SUMMARY_LVL,
    commodity_code, description, value, year, month) with value a double and
    year/month integers."""
    return hs.select(
        F.lit(flow.name).alias("flow"),
        "CTY_CODE", "CTY_NAME", "DIST_NAME", "SUMMARY_LVL",
        F.col(flow.commodity).alias("commodity_code"),
        F.col(flow.description).alias("description"),
        strict_double(flow.value, flow.value).alias("value"),
        strict_int("YEAR", "YEAR").alias("year"),
        strict_int("MONTH", "MONTH").alias("month"),
    )


def both_flows(imports: DataFrame, exports: DataFrame, import_flow: Flow, export_flow: Flow) -> DataFrame:
    return flow_rows(imports, import_flow).unionByName(flow_rows(exports, export_flow))


def not_district_total(df: DataFrame) -> DataFrame:
    return df.where(~F.col("DIST_NAME").eqNullSafe(DISTRICT_TOTAL))


def detail_rows(df: DataFrame) -> DataFrame:
    """Keep detail rows: not a district total, summary level DET, a real country code.

    Country groups (SUMMARY_LVL 'CGP') and country totals (CTY_CODE '-') are
    subtotals of detail rows and would count the same trade twice.
    """
    return not_district_total(df).where(
        (F.col("SUMMARY_LVL") == "DET") & ~F.col("CTY_CODE").eqNullSafe("-")
    )


def country_volume(rows: DataFrame) -> DataFrame:
    """Monthly value per flow and partner country, from detail rows only."""
    return (
        detail_rows(rows)
        .groupBy("flow", "year", "month", "CTY_NAME")
        .agg(F.sum("value").alias("total_value"))
    )


def with_log_value(volume: DataFrame) -> DataFrame:
    return volume.withColumn("log_value", log_value("total_value"))


def country_volume_map(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Country volume with ISO alpha-3 codes and log10 totals, for a world map.

    The ISO join runs after the aggregation, on one row per country and month,
    against a broadcast dimension of fixed size.
    """
    volume = attach_iso3(country_volume(rows), "CTY_NAME", aliases)
    return with_log_value(volume).select(
        "flow", "year", "month", "CTY_NAME", "total_value", "iso3", "log_value")


def _is_on(value) -> bool:
    return value not in (None, "", 0)


def commodity_totals(rows: DataFrame, country: str | None = None, year: int | None = None,
                     month: int | None = None, detail_only: bool = False) -> DataFrame:
    """Total value per flow, commodity and description.

    ``country``, ``year`` and ``month`` are optional equality filters (None, ''
    or 0 switch a filter off).  By default subtotal rows count as well, which
    overstates totals; ``detail_only`` keeps detail rows only.
    """
    df = detail_rows(rows) if detail_only else rows
    if _is_on(country):
        df = df.where(F.col("CTY_NAME") == F.lit(country))
    if _is_on(year):
        df = df.where(F.col("year") == F.lit(int(year)))
    if _is_on(month):
        df = df.where(F.col("month") == F.lit(int(month)))
    return (
        df.select("flow", strict_int("commodity_code", "commodity").alias("commodity"),
                  "description", "value")
        .groupBy("flow", "commodity", "description")
        .agg(F.sum("value").alias("total_value"))
    )


def monthly_import_trend(imports: DataFrame, flow: Flow, country: str = "CHINA") -> DataFrame:
    """Monthly import value from one country per HS6 commodity, in time order.

    District totals are left out; months without rows are absent, not zero.
    """
    df = not_district_total(imports.where(F.col("CTY_NAME") == F.lit(country)))
    return (
        df.select(
            strict_int(flow.commodity, flow.commodity).alias(flow.commodity),
            strict_int("YEAR", "YEAR").alias(flow.year),
            strict_int("MONTH", "MONTH").alias(flow.month),
            strict_double(flow.value, flow.value).alias("value"),
        )
        .groupBy(flow.commodity, flow.year, flow.month)
        .agg(F.sum("value").alias("TOTAL_VAL_MO"))
    )


def monthly_trade_by_month_start(imports: DataFrame, flow: Flow, country: str = "CHINA") -> DataFrame:
    """:func:`monthly_import_trend` keyed by ``(hts6, month)`` with month a date."""
    trend = monthly_import_trend(imports, flow, country)
    return trend.select(
        F.col(flow.commodity).alias("hts6"),
        month_start(flow.year, flow.month).alias("month"),
        "TOTAL_VAL_MO",
    )


def _top(df: DataFrame, key: str, k: int, extra: list[str]) -> DataFrame:
    # Ranking runs per (flow, year): one small group per year and flow whose
    # size is bounded by the number of commodities or countries, not by the
    # number of trade rows; Spark also applies the rank limit before the
    # window's shuffle (window group limit).
    ranked = df.where(F.col("total_value").isNotNull()).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("flow", "year").orderBy(F.col("total_value").desc(), F.col(key).asc())
        ),
    )
    return ranked.where(F.col("rank") <= k).select("flow", "year", "rank", key, *extra, "total_value")


def top_commodities(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` HS6 commodities with the largest value per flow and year (detail rows)."""
    totals = (
        detail_rows(rows)
        .select("flow", "year", strict_int("commodity_code", "commodity").alias("commodity"),
                "description", "value")
        .groupBy("flow", "year", "commodity")
        .agg(F.sum("value").alias("total_value"), F.min("description").alias("description"))
    )
    return _top(totals, "commodity", k, ["description"])


def top_partners(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` partner countries with the largest value per flow and year (detail rows)."""
    totals = (
        detail_rows(rows)
        .groupBy("flow", "year", "CTY_NAME")
        .agg(F.sum("value").alias("total_value"))
    )
    return _top(totals, "CTY_NAME", k, [])


def location_volume(imports: DataFrame, exports: DataFrame, import_flow: Flow, export_flow: Flow,
                    location: Sequence[str]) -> DataFrame:
    """Monthly value per flow and US location (port or state) from detail rows.

    Location totals (the location code '-') and country totals (CTY_CODE
    '-') are left out, as are country groups; one partial aggregation.
    """
    code = location[0]

    def rows(df: DataFrame, f: Flow) -> DataFrame:
        return df.where(~F.col(code).eqNullSafe("-") & ~F.col("CTY_CODE").eqNullSafe("-")
                        & (F.col("SUMMARY_LVL") == "DET")).select(
            F.lit(f.name).alias("flow"), *location,
            strict_int("YEAR", "YEAR").alias("year"), strict_int("MONTH", "MONTH").alias("month"),
            strict_double(f.value, f.value).alias("value"))

    both = rows(imports, import_flow).unionByName(rows(exports, export_flow))
    return both.groupBy("flow", *location, "year", "month").agg(F.sum("value").alias("total_value"))


ORIGINAL, REVISED = "0", "127"


def trade_revisions(imports: DataFrame, exports: DataFrame, import_flow: Flow, export_flow: Flow) -> DataFrame:
    """Keys (flow, country, district, commodity, year, month) landed both as an
    original (LAST_UPDATE '0') and as a revision ('127'), with both values.

    Rows that were landed twice count once; subtotals are left out.  One aggregation with conditional sums: no self-join of the trade table.
    """
    def rows(df: DataFrame, f: Flow) -> DataFrame:
        detail = (F.col("SUMMARY_LVL") == "DET") & (F.col("CTY_CODE") != "-") & (F.col("DISTRICT") != "-")
        return df.where(F.col("LAST_UPDATE").isin(ORIGINAL, REVISED) & detail).select(
            F.lit(f.name).alias("flow"), "CTY_CODE", "CTY_NAME", "DISTRICT",
            strict_int(f.commodity, f.commodity).alias("commodity"),
            strict_int("YEAR", "YEAR").alias("year"), strict_int("MONTH", "MONTH").alias("month"),
            "LAST_UPDATE", strict_double(f.value, f.value).alias("value"))

    both = rows(imports, import_flow).unionByName(rows(exports, export_flow)).distinct()
    keys = ["flow", "CTY_CODE", "CTY_NAME", "DISTRICT", "commodity", "year", "month"]
    agg = both.groupBy(*keys).agg(
        F.count(F.when(F.col("LAST_UPDATE") == ORIGINAL, 1)).alias("_n_original"),
        F.count(F.when(F.col("LAST_UPDATE") == REVISED, 1)).alias("_n_revised"),
        F.sum(F.when(F.col("LAST_UPDATE") == ORIGINAL, F.col("value"))).alias("original_value"),
        F.sum(F.when(F.col("LAST_UPDATE") == REVISED, F.col("value"))).alias("revised_value"),
    )
    return agg.where((F.col("_n_original") > 0) & (F.col("_n_revised") > 0)).select(
        *keys, "original_value", "revised_value",
        (F.col("revised_value") - F.col("original_value")).alias("change"))
