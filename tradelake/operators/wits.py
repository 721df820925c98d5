"""Annual WITS trade analytics: product slices, shares, totals and flow pairing.

Everything is keyed by reporter and year, so one job answers for every
reporter at once; picking one reporter or year is a filter on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import classify_product, product_label, strict_int

# Indicator codes of yearly import and export value (thousands of US dollars).
FLOW_INDICATORS = {"import": "MPRT-TRD-VL", "export": "XPRT-TRD-VL"}
WORLD = "WLD"
OTHERS = "Others"
DEFAULT_THRESHOLD = 1.3  # percent of the yearly total


def _flow_of_indicator() -> F.Column:
    ind = F.col("INDICATOR")
    expr = None
    for name, code in FLOW_INDICATORS.items():
        expr = (F.when(ind == code, F.lit(name)) if expr is None
                else expr.when(ind == code, F.lit(name)))
    return expr


def world_flow_rows(trade: DataFrame) -> DataFrame:
    """World-partner import and export value rows with flow, integer year and product group."""
    return (
        trade.where((F.col("PARTNER") == WORLD) & F.col("INDICATOR").isin(*FLOW_INDICATORS.values()))
        .select(
            "REPORTER",
            _flow_of_indicator().alias("flow"),
            strict_int("TIME_PERIOD", "TIME_PERIOD").alias("TIME_PERIOD"),
            "PRODUCTCODE",
            classify_product("PRODUCTCODE").alias("product_group"),
            "OBS_VALUE",
        )
    )


def annual_product_slice(trade: DataFrame, classification: str = "HS") -> DataFrame:
    """One classification's world import/export rows with readable product labels.

    The three product classifications overlap (they cover the same trade), so
    a slice keeps exactly one.  The 'Total' group is dropped.
    """
    rows = world_flow_rows(trade).where(F.col("product_group") == classification)
    return (
        rows.withColumn("PRODUCTCODE", product_label("PRODUCTCODE"))
        .where(~F.col("PRODUCTCODE").eqNullSafe("Total"))
        .select("REPORTER", "flow", "TIME_PERIOD", "PRODUCTCODE", "product_group", "OBS_VALUE")
    )


def share_with_others(slice_: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Keep rows with at least ``threshold`` percent of their (reporter, flow,
    year) total; fold the rest into one 'Others' row per group.

    Rows whose share is undefined (NULL value or zero total) are dropped, and
    kept rows are not regrouped.  The table is read once: repeated rows are
    counted together before anything moves, which leaves a group as many rows
    as it has different product values, and unfolded at the end.
    """
    group = ["REPORTER", "flow", "TIME_PERIOD"]
    counted = slice_.where(F.col("OBS_VALUE").isNotNull()).groupBy(*group, "PRODUCTCODE", "OBS_VALUE").agg(F.count("*").alias("_n"))
    total = F.sum(F.col("OBS_VALUE") * F.col("_n")).over(Window.partitionBy(*group))
    share = F.try_divide(F.col("OBS_VALUE"), total) * 100.0
    kept = F.col("_share") >= threshold
    rows = counted.withColumn("_share", share).where(F.col("_share").isNotNull()).groupBy(
        *group, F.when(kept, F.col("PRODUCTCODE")).otherwise(F.lit(OTHERS)).alias("PRODUCTCODE"), F.when(kept, F.col("OBS_VALUE")).alias("_own"),
    ).agg(F.sum("_n").alias("_n"), F.sum(F.col("OBS_VALUE") * F.col("_n")).alias("_sum"))
    times = F.when(F.col("_own").isNull(), 1).otherwise(F.col("_n")).cast("int")
    return rows.select(*group, "PRODUCTCODE", F.explode(F.array_repeat(F.coalesce("_own", "_sum"), times)).alias("OBS_VALUE"))


def trillions_label(total: F.Column) -> F.Column:
    """'$' + total / 1e9 correctly rounded to two decimals + 'T' ($1.23T).

    ``format_number`` rounds the exact binary value (half-even), unlike
    ``%.2f`` in ``format_string``, which rounds the shortest decimal form.
    """
    return F.concat(F.lit("$"), F.replace(F.format_number(total / 1e9, 2), F.lit(","), F.lit("")), F.lit("T"))


def annual_totals(trade: DataFrame) -> DataFrame:
    """Yearly world import and export totals over HS sections per reporter.

    One row per reporter and year present anywhere in the trade table; a flow
    without HS rows totals 0.  One aggregation pass, no join.
    """
    rows = trade.select(
        "REPORTER",
        strict_int("TIME_PERIOD", "TIME_PERIOD").alias("TIME_PERIOD"),
        F.when((F.col("PARTNER") == WORLD) & (classify_product("PRODUCTCODE") == "HS"),
               _flow_of_indicator()).alias("flow"),
        "OBS_VALUE",
    )
    totals = rows.groupBy("REPORTER", "TIME_PERIOD").agg(*[
        F.coalesce(F.sum(F.when(F.col("flow") == name, F.col("OBS_VALUE"))), F.lit(0.0)).alias(f"{name}_total")
        for name in FLOW_INDICATORS
    ])
    return totals.select(
        "REPORTER", "TIME_PERIOD", "import_total", "export_total",
        trillions_label(F.col("import_total")).alias("import_label"),
        trillions_label(F.col("export_total")).alias("export_label"),
    )


def import_export_compare(shares: DataFrame) -> DataFrame:
    """Pair import and export values by product label per reporter and year.

    One row for each import and export value of the same reporter, year and
    label, as a join of the two sides gives; a side without the label shows 0.
    Both sides come from one grouping, so the table is read once.
    """
    def side(flow: str) -> F.Column:
        return F.collect_list(F.when(F.col("flow") == flow, F.col("OBS_VALUE")))

    keys = ["REPORTER", "TIME_PERIOD", "PRODUCTCODE"]
    both = shares.groupBy(*keys).agg(side("import").alias("imports"), side("export").alias("exports"))
    values = lambda c: F.explode(F.when(F.size(c) == 0, F.array(F.lit(0.0))).otherwise(F.col(c)))
    return both.select(*keys, values("imports").alias("import_value"), "exports").select(*keys, "import_value", values("exports").alias("export_value"))


def unpivot_flows(compare: DataFrame) -> DataFrame:
    """Wide (import_value, export_value) rows to long (trade_type, value) rows."""
    wide = compare.select(
        "REPORTER", "TIME_PERIOD", "PRODUCTCODE",
        F.col("import_value").alias("Import Value"),
        F.col("export_value").alias("Export Value"),
    )
    return wide.unpivot(["REPORTER", "TIME_PERIOD", "PRODUCTCODE"], ["Import Value", "Export Value"],
                        "trade_type", "value")


def product_codes(*tables: DataFrame) -> DataFrame:
    """Distinct product codes over the given WITS tables."""
    codes = None
    for t in tables:
        c = t.select("PRODUCTCODE")
        codes = c if codes is None else codes.unionByName(c)
    return codes.distinct()
