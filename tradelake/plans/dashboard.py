"""The trade dashboard's queries over a built lake.

The dashboard reads the staged views of a lake that :mod:`lakehouse` has
rebuilt, one selection at a time: partner volumes for one flow and month, the
monthly imports of one HS6 code from one country, and that code's tariff
series.  Selections are filters on the staged views, so the year reaches the
raw tables' partition folders and the country their buckets: a query reads
one year's folder and, for one country, one bucket of it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.columns import month_start
from tradelake.operators.census import DISTRICT_TOTAL
from tradelake.schemas import flow as flow_named
from tradelake.session import home


@dataclass
class Lake:
    """Staged views of a built lake by view name, and (optionally) the raw
    tables under them by table name."""

    views: dict[str, DataFrame]
    raw: dict[str, DataFrame] = field(default_factory=dict)

    def view(self, name: str) -> DataFrame:
        return self.views[name]


def build_lake(spark, data_dir: str, root: str, database: str) -> Lake:
    """Rebuild the lake below ``root`` and return it for dashboard queries."""
    from tradelake.plans.lakehouse import refresh_tables
    raw, views = refresh_tables(spark, data_dir, root, database)
    return Lake(views, raw)


def partner_volume(lake: Lake, data_type: str = "import", year: int = 2025, month: int = 1) -> DataFrame:
    """Value per partner country for one flow and month, detail rows only."""
    f = flow_named(data_type)
    v = lake.view(f"staged_{f.name}_hs")
    rows = v.where((F.col(f.year) == year) & (F.col(f.month) == month)
                   & ~F.col("DIST_NAME").eqNullSafe(DISTRICT_TOTAL)
                   & (F.col("SUMMARY_LVL") == "DET") & F.col("CTY_CODE").isNotNull())
    return rows.groupBy("CTY_NAME").agg(F.sum(f.value).alias("total_value"))


def _trend_rows(lake: Lake, hts6: int, country: str) -> DataFrame:
    v = lake.view("staged_import_hs")
    return v.where((F.col("CTY_NAME") == country) & (F.col("I_COMMODITY") == hts6)
                   & ~F.col("DIST_NAME").eqNullSafe(DISTRICT_TOTAL))


def import_trend(lake: Lake, hts6: int, country: str = "CHINA") -> DataFrame:
    """Monthly imports of one HS6 code from one country, in time order."""
    monthly = (_trend_rows(lake, hts6, country).groupBy("IMPORT_YEAR", "IMPORT_MONTH")
               .agg(F.sum("GEN_VAL_MO").alias("TOTAL_VAL_MO")))
    return monthly.orderBy("IMPORT_YEAR", "IMPORT_MONTH")


def tariff_series(lake: Lake, hts6: int, country: str = "CHINA") -> DataFrame:
    """One code's base and effective tariff from its first import month on, in date order.

    A code never imported gives no rows.
    """
    first = _trend_rows(lake, hts6, country).agg(F.min(month_start("IMPORT_YEAR", "IMPORT_MONTH")).alias("first_month"))
    t = lake.view("staged_tariff_timeline").where(F.col("hts6") == hts6)
    kept = t.join(F.broadcast(first), F.col("date_tariff") >= F.col("first_month"))  # one row
    series = kept.select("hts6", "date_tariff", "base_mfn_rate", "effective_ad_val_rate",
                         (F.col("effective_ad_val_rate") * 100).alias("percent_ad_val_rate"))
    return series.orderBy("date_tariff")


DEFAULT_CODE = 940350


def default_code(lake: Lake, preferred: int = DEFAULT_CODE, country: str = "CHINA") -> int:
    """``preferred`` if it has a tariff series, else the code with one that is imported most."""
    rows = lake.view("staged_import_hs").where((F.col("CTY_NAME") == country) & ~F.col("DIST_NAME").eqNullSafe(DISTRICT_TOTAL))
    imports = rows.groupBy(F.col("I_COMMODITY").alias("hts6")).agg(
        F.sum("GEN_VAL_MO").alias("total"), F.min(month_start("IMPORT_YEAR", "IMPORT_MONTH")).alias("first_month"))
    rated = lake.view("staged_tariff_timeline").groupBy("hts6").agg(F.max("date_tariff").alias("last_month"))
    best = (rated.join(imports, "hts6").where("last_month >= first_month")
            .orderBy(F.col("hts6") != preferred, F.desc_nulls_last("total"), "hts6").first())
    return best.hts6 if best else preferred


def selection(lake: Lake, data_type: str = "import", year: int = 2025, month: int = 1,
              hts6: int | None = None) -> DataFrame:
    """All panels of one dashboard view: 'volume' per partner, and one code's 'trend' and 'tariff' by month."""
    code = default_code(lake) if hts6 is None else hts6

    def panel(name: str, partner: str | None, rows: DataFrame) -> DataFrame:
        return rows.withColumns({"panel": F.lit(name)} | ({"CTY_NAME": F.lit(partner)} if partner else {}))

    volume = panel("volume", None, partner_volume(lake, data_type, year, month)).withColumn("month", F.make_date(F.lit(year), F.lit(month), F.lit(1)))
    trend = panel("trend", "CHINA", import_trend(lake, code)).select(
        "panel", "CTY_NAME", month_start("IMPORT_YEAR", "IMPORT_MONTH").alias("month"), F.lit(code).alias("hts6"),
        F.col("TOTAL_VAL_MO").alias("total_value"))
    tariff = panel("tariff", "CHINA", tariff_series(lake, code)).withColumnRenamed("date_tariff", "month")
    return volume.unionByName(trend, True).unionByName(tariff, True).select(
        "panel", "CTY_NAME", "month", "hts6", "total_value", "base_mfn_rate", "effective_ad_val_rate", "percent_ad_val_rate")


def dashboard_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the part of the lake that the dashboard reads, and answer its default view from it."""
    from tradelake.plans import lakehouse
    inputs = {name: table for name, table in lakehouse.landing_inputs(spark, data_dir).items()
              if name in ("import_hs", "export_hs", "tariff_timeline")}
    raw = lakehouse.rebuild_raw_tables(spark, inputs, *home(spark, data_dir))
    return selection(Lake(lakehouse.register_staged(raw), raw))
