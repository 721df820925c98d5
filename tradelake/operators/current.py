"""Current trade figures: what holds after repeated landings and revisions.

The landing tables keep every row ever landed, so one figure may be there
several times, and a revision stands beside the original it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import strict_double, strict_int
from tradelake.schemas import Flow

#: Column that names the US location, by level of the trade tables.
LOCATIONS = {"hs": "DISTRICT", "port": "PORT", "state": "STATE"}
ALL = "-"  # location or country code of a subtotal
ALL_LEVELS = "ALL"  # code of a total over all commodities or partners
KEYS = ["level", "flow", "location", "CTY_CODE", "commodity", "year", "month"]


def landed_rows(table: DataFrame, level: str, flow: Flow) -> DataFrame:
    """One table's rows, country groups left out, in the columns that all levels and flows share."""
    return table.where(F.col("SUMMARY_LVL") == "DET").select(
        F.lit(level).alias("level"), F.lit(flow.name).alias("flow"),
        F.col(LOCATIONS[level]).alias("location"), "CTY_CODE", "CTY_NAME",
        F.col(flow.commodity).alias("commodity"),
        strict_int("YEAR", "YEAR").alias("year"), strict_int("MONTH", "MONTH").alias("month"),
        strict_int("LAST_UPDATE", "LAST_UPDATE").alias("last_update"), strict_double(flow.value, flow.value).alias("value"))


def latest_figures(rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per key with its highest ``last_update`` and the sum of the different values landed with it.

    Repeated rows are merged in every task before they move, so a key that was
    landed over and over is no hot spot.  A figure whose latest values are all
    NULL is NULL, even if an older one is not.
    """
    values = rows.groupBy(*keys, "last_update", "value").agg(F.min("CTY_NAME").alias("CTY_NAME"))
    updates = values.groupBy(*keys, "last_update").agg(F.min("CTY_NAME").alias("CTY_NAME"), F.sum("value").alias("total_value"))
    latest = updates.groupBy(*keys).agg(F.max(F.struct("last_update", "CTY_NAME", "total_value")).alias("latest"))
    return latest.select(*keys, "latest.*")


def current_trade(rows: DataFrame) -> DataFrame:
    """The current figure per location, partner, commodity and month, subtotals left out."""
    detail = rows.where(~F.col("location").eqNullSafe(ALL) & ~F.col("CTY_CODE").eqNullSafe(ALL))
    return latest_figures(detail).select(
        "level", "flow", "location", "CTY_CODE", "CTY_NAME", "commodity", "year", "month", "last_update", "total_value")


def subtotal_audit(rows: DataFrame) -> DataFrame:
    """Each subtotal over all locations beside the sum of its current detail figures.

    A detail figure counts for its partner's subtotal and for that of all
    countries, so both come from one aggregation, without a join.
    """
    is_total = F.col("location").eqNullSafe(ALL)
    figures = latest_figures(rows.where(is_total | ~F.col("CTY_CODE").eqNullSafe(ALL)))
    counts_for = F.when(is_total, F.array("CTY_CODE")).otherwise(F.array("CTY_CODE", F.lit(ALL)))
    keys = ["flow", "CTY_CODE", "commodity", "year", "month"]
    sums = (
        figures.select("flow", F.explode(counts_for).alias("CTY_CODE"), "commodity", "year", "month",
                       is_total.alias("is_total"), "total_value")
        .groupBy(*keys).agg(
            F.max("is_total").alias("stated"),
            F.sum(F.when(F.col("is_total"), F.col("total_value"))).alias("stated_value"),
            F.sum(F.when(~F.col("is_total"), F.col("total_value"))).alias("detail_value"))
    )
    return sums.where("stated").select(*keys, "stated_value", "detail_value",
                                       (F.col("detail_value") - F.col("stated_value")).alias("difference"))


def _this_and_next_year(rows: DataFrame, year: str) -> DataFrame:
    """Every row twice: for its own year (``ago`` 0) and as the past of the next one (``ago`` 1)."""
    return rows.withColumn("ago", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(year, F.col(year) + F.col("ago"))


def _of(ago: int, column: str) -> F.Column:
    return F.when(F.col("ago") == ago, F.col(column))


def source_shift(current: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each partner's share of a commodity's yearly imports, its change, and the tariff on China.

    ``current`` holds current import figures, ``timeline`` the staged tariff
    timeline.  Only years with imports that also have some in the year before
    are shown, with every partner of either year.
    """
    yearly = (
        current.groupBy(strict_int("commodity", "commodity").alias("commodity"), "year", "CTY_CODE")
        .agg(F.min("CTY_NAME").alias("CTY_NAME"), F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("value"))
    )
    pairs = _this_and_next_year(yearly, "year").groupBy("commodity", "year", "CTY_CODE").agg(
        F.min("CTY_NAME").alias("CTY_NAME"),
        F.coalesce(F.sum(_of(0, "value")), F.lit(0.0)).alias("total_value"),
        F.coalesce(F.sum(_of(1, "value")), F.lit(0.0)).alias("previous_value"))
    partners = Window.partitionBy("commodity", "year")  # as many rows as there are countries, at most
    shares = (
        pairs.withColumns({"_all": F.sum("total_value").over(partners), "_all_before": F.sum("previous_value").over(partners)})
        .where("_all > 0 AND _all_before > 0")
        .withColumn("share", F.col("total_value") / F.col("_all"))
        .withColumn("share_change", F.col("share") - F.col("previous_value") / F.col("_all_before"))
    )
    months = timeline.select(F.col("hts6").alias("commodity"), F.year("date_tariff").alias("year"), "effective_ad_val_rate")
    rates = _this_and_next_year(months, "year").groupBy("commodity", "year").agg(
        F.avg(_of(0, "effective_ad_val_rate")).alias("tariff"), F.avg(_of(1, "effective_ad_val_rate")).alias("previous_tariff"))
    return shares.join(rates, ["commodity", "year"], "left").select(
        "commodity", "year", "CTY_CODE", "CTY_NAME", "total_value", "share", "share_change", "tariff", "previous_tariff")


def rollup(current: DataFrame) -> DataFrame:
    """Yearly totals of current district figures at every level of the commodity classification, per partner and over all.

    Figures are summed per commodity and partner first, so all levels come from
    one small table in one pass.
    """
    sums = current.groupBy("flow", "year", "commodity", "CTY_CODE").agg(F.sum("total_value").alias("total_value"))
    levels = {f"HS{n}": F.substring("commodity", 1, n) for n in (2, 4, 6)}
    keyed = sums.select("*", *[code.alias(name) for name, code in levels.items()])
    sets = [["flow", "year", *level, *partner] for level in ([], *([name] for name in levels)) for partner in ([], ["CTY_CODE"])]
    columns = [F.col(c) for c in ("flow", "year", *levels, "CTY_CODE")]
    totals = keyed.withColumn("partner", F.col("CTY_CODE")).groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        F.sum("total_value").alias("total_value"), F.count_distinct("commodity").alias("commodities"), F.count_distinct("partner").alias("partners"),
        *[F.grouping(c).alias(f"no_{c}") for c in (*levels, "CTY_CODE")])
    level, code = F.lit(ALL_LEVELS), F.lit(ALL_LEVELS)
    for name in levels:
        level, code = F.when(F.col(f"no_{name}") == 0, F.lit(name)).otherwise(level), F.when(F.col(f"no_{name}") == 0, F.col(name)).otherwise(code)
    partner = F.when(F.col("no_CTY_CODE") == 0, F.col("CTY_CODE")).otherwise(ALL_LEVELS)
    return totals.select("flow", "year", level.alias("commodity_level"), code.alias("code"), partner.alias("CTY_CODE"), "total_value", "commodities", "partners")


def gold_trade(current: DataFrame, names: DataFrame, timeline: DataFrame) -> DataFrame:
    """Imports, exports, their balance and the tariff on China per partner, commodity and month.

    ``current`` holds current district figures, ``names`` rows with ``CTY_CODE``,
    ``CTY_NAME``, ``commodity`` and ``description``, of which the smallest texts
    are taken, and ``timeline`` is the staged tariff timeline.
    """
    flow = lambda name: F.sum(F.when(F.col("flow") == name, F.col("total_value"))).alias(f"{name}_value")
    values = current.groupBy("CTY_CODE", strict_int("commodity", "commodity").alias("commodity"), F.make_date("year", "month", F.lit(1)).alias("month")).agg(
        flow("import"), flow("export"))
    zero = F.lit(0.0)
    balance = F.when(F.coalesce("import_value", "export_value").isNotNull(), F.coalesce("export_value", zero) - F.coalesce("import_value", zero))
    partners = names.groupBy("CTY_CODE").agg(F.min("CTY_NAME").alias("CTY_NAME"))
    commodities = names.groupBy(strict_int("commodity", "commodity").alias("commodity")).agg(F.min("description").alias("description"))
    rates = timeline.select(F.col("hts6").alias("commodity"), F.col("date_tariff").alias("month"), F.col("effective_ad_val_rate").alias("china_tariff"))
    joined = values.join(partners, "CTY_CODE", "left").join(commodities, "commodity", "left").join(rates, ["commodity", "month"], "left")
    return joined.select("CTY_CODE", "CTY_NAME", "commodity", "description", "month", "import_value", "export_value", balance.alias("balance"), "china_tariff")
