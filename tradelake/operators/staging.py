"""Typed staged views over the raw landing tables.

Each staged view is a row-for-row projection of one raw table: codes become
integers (with '-' as NULL where the column holds subtotal markers), measures
become doubles, and year and month get flow-specific names.  The views are
plain projections, so Catalyst inlines them: a filter or a column selection on
a view still reaches the Parquet scan underneath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import dash_cast, strict_double, strict_int

# A column spec is (output name, kind, source column), written "NAME:kind<SOURCE"
# with the kind and source optional.  Kinds:
#   text   unchanged text       dash   '-'/NULL -> NULL, else int
#   int    integer              double number
ViewSpec = list[tuple[str, str, str]]


def _spec(*items: str) -> ViewSpec:
    out = []
    for item in items:
        head, _, src = item.partition("<")
        name, _, kind = head.partition(":")
        out.append((name, kind or "text", src or name))
    return out


_IMPORT_HS = _spec(
    "CTY_CODE:dash", "CTY_NAME", "DISTRICT:dash", "DIST_NAME", "GEN_VAL_YR:double",
    "AIR_VAL_YR:double", "AIR_WGT_YR:double", "I_COMMODITY:int", "I_COMMODITY_SDESC",
    "GEN_VAL_MO:double", "AIR_VAL_MO:double", "AIR_WGT_MO:double", "VES_VAL_MO:double",
    "VES_WGT_MO:double", "SUMMARY_LVL", "COMM_LVL", "IMPORT_YEAR:int<YEAR",
    "IMPORT_MONTH:int<MONTH", "CC_MO", "CC_YR", "CNT_VAL_MO", "CNT_VAL_YR", "CNT_WGT_MO",
    "CNT_WGT_YR", "LAST_UPDATE", "GEN_QY1_MO", "GEN_QY1_MO_FLAG", "GEN_QY1_YR",
    "GEN_QY1_YR_FLAG", "GEN_QY2_MO", "GEN_QY2_MO_FLAG", "GEN_QY2_YR", "GEN_QY2_YR_FLAG",
    "UNIT_QY1", "UNIT_QY2", "VES_VAL_YR", "VES_WGT_YR",
)
_EXPORT_HS = _spec(
    "CTY_CODE:dash", "CTY_NAME", "DISTRICT:dash", "DIST_NAME", "ALL_VAL_YR:double",
    "AIR_VAL_YR:double", "AIR_WGT_YR:double", "E_COMMODITY:int", "E_COMMODITY_SDESC",
    "ALL_VAL_MO:double", "AIR_VAL_MO:double", "AIR_WGT_MO:double", "SUMMARY_LVL", "COMM_LVL",
    "EXPORT_YEAR:int<YEAR", "EXPORT_MONTH:int<MONTH", "CC_MO", "CC_YR", "CNT_VAL_MO:double",
    "CNT_VAL_YR:double", "CNT_WGT_MO:double", "CNT_WGT_YR:double", "LAST_UPDATE",
    "QTY_1_MO:double", "QTY_1_MO_FLAG", "QTY_1_YR:double", "QTY_1_YR_FLAG", "QTY_2_MO:double",
    "QTY_2_MO_FLAG", "QTY_2_YR:double", "QTY_2_YR_FLAG", "UNIT_QY1", "UNIT_QY2",
    "VES_VAL_MO:double", "VES_VAL_YR:double", "VES_WGT_MO:double", "VES_WGT_YR:double",
)


def _location_spec(location: tuple[str, str, str], c: str, v: str, y: str, m: str) -> ViewSpec:
    return [location] + _spec(
        "CTY_CODE:dash", "CTY_NAME", f"{c}:int", f"{c}_SDESC", f"{v}:double",
        "AIR_VAL_MO:double", "AIR_WGT_MO:double", "VES_VAL_MO:double", "VES_WGT_MO:double",
        "SUMMARY_LVL", "COMM_LVL", f"{y}:int<YEAR", f"{m}:int<MONTH",
    )


_PORT = ("PORT", "dash", "PORT")
_STATE = ("STATE_ID", "text", "STATE")

_WITS = _spec("FREQ", "REPORTER", "PARTNER_CTY<PARTNER", "PRODUCTCODE")


def _wits_spec(indicator: str) -> ViewSpec:
    return _WITS + [(indicator, "text", "INDICATOR"), ("TIME_PERIOD", "int", "TIME_PERIOD"),
                    ("DATASOURCE", "text", "DATASOURCE"), ("OBS_VALUE", "double", "OBS_VALUE")]


# Staged view name -> (raw input name, column spec), in the views' column order.
VIEWS: dict[str, tuple[str, ViewSpec]] = {
    "staged_import_hs": ("import_hs", _IMPORT_HS),
    "staged_export_hs": ("export_hs", _EXPORT_HS),
    "staged_import_port": ("import_port", _location_spec(_PORT, "I_COMMODITY", "GEN_VAL_MO", "IMPORT_YEAR", "IMPORT_MONTH")),
    "staged_export_port": ("export_port", _location_spec(_PORT, "E_COMMODITY", "ALL_VAL_MO", "EXPORT_YEAR", "EXPORT_MONTH")),
    "staged_import_state": ("import_state", _location_spec(_STATE, "I_COMMODITY", "GEN_VAL_MO", "IMPORT_YEAR", "IMPORT_MONTH")),
    "staged_export_state": ("export_state", _location_spec(_STATE, "E_COMMODITY", "ALL_VAL_MO", "EXPORT_YEAR", "EXPORT_MONTH")),
    "staged_wits_trade": ("wits_trade", _wits_spec("TRADE_INDICATOR")),
    "staged_wits_tariff": ("wits_tariff", _wits_spec("TARIFF_INDICATOR")),
}


def _typed(kind: str, src: str) -> Column:
    if kind == "text":
        return F.col(src)
    if kind == "dash":
        return dash_cast(src)
    if kind == "int":
        return strict_int(src, src)
    if kind == "double":
        col = F.col(src)
        return col if src == "OBS_VALUE" else strict_double(col, src)
    raise ValueError(kind)


def apply_spec(raw: DataFrame, spec: ViewSpec) -> DataFrame:
    return raw.select([_typed(kind, src).alias(name) for name, kind, src in spec])


def stage(raw: DataFrame, view: str) -> DataFrame:
    """The staged view ``view`` over its raw table ``raw``."""
    return apply_spec(raw, VIEWS[view][1])


def stage_timeline(timeline: DataFrame) -> DataFrame:
    """Staged tariff timeline: integer ``hts6`` and the month named ``date_tariff``."""
    return timeline.select(
        strict_int("hts6", "hts6").alias("hts6"),
        F.col("month").alias("date_tariff"),
        "base_mfn_rate", "surcharge_rate", "effective_ad_val_rate",
    )
