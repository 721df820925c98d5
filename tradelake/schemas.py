"""Dataset registry: declared schemas of the landing tables and flow naming.

Schemas are always declared, never inferred: inference would turn codes such as
``'030230'`` or ``MONTH='01'`` into integers and lose their leading zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


_ECHOED = ("YEAR", "MONTH", "SUMMARY_LVL", "COMM_LVL")

# Census field lists, in request order, as the statistics API returns them.
IMPORT_HS_FIELDS = (
    "CTY_CODE", "CTY_NAME", "DISTRICT", "DIST_NAME", "I_COMMODITY", "I_COMMODITY_SDESC",
    "GEN_VAL_MO", "GEN_VAL_YR", "CON_VAL_MO", "CON_VAL_YR", "AIR_VAL_MO", "AIR_VAL_YR",
    "AIR_WGT_MO", "AIR_WGT_YR", "CC_MO", "CC_YR", "CNT_VAL_MO", "CNT_VAL_YR", "CNT_WGT_MO",
    "CNT_WGT_YR", "GEN_QY1_MO", "GEN_QY1_MO_FLAG", "GEN_QY1_YR", "GEN_QY1_YR_FLAG",
    "GEN_QY2_MO", "GEN_QY2_MO_FLAG", "GEN_QY2_YR", "GEN_QY2_YR_FLAG", "LAST_UPDATE",
    "UNIT_QY1", "UNIT_QY2", "VES_VAL_MO", "VES_VAL_YR", "VES_WGT_MO", "VES_WGT_YR",
)
EXPORT_HS_FIELDS = (
    "CTY_CODE", "CTY_NAME", "DISTRICT", "DIST_NAME", "E_COMMODITY", "E_COMMODITY_SDESC",
    "ALL_VAL_MO", "ALL_VAL_YR", "AIR_VAL_MO", "AIR_VAL_YR", "AIR_WGT_MO", "AIR_WGT_YR",
    "CC_MO", "CC_YR", "CNT_VAL_MO", "CNT_VAL_YR", "CNT_WGT_MO", "CNT_WGT_YR", "LAST_UPDATE",
    "QTY_1_MO", "QTY_1_MO_FLAG", "QTY_1_YR", "QTY_1_YR_FLAG", "QTY_2_MO", "QTY_2_MO_FLAG",
    "QTY_2_YR", "QTY_2_YR_FLAG", "UNIT_QY1", "UNIT_QY2", "VES_VAL_MO", "VES_VAL_YR",
    "VES_WGT_MO", "VES_WGT_YR",
)
IMPORT_PORT_FIELDS = (
    "PORT", "PORT_NAME", "CTY_CODE", "CTY_NAME", "I_COMMODITY", "I_COMMODITY_SDESC",
    "GEN_VAL_MO", "LAST_UPDATE", "AIR_VAL_MO", "AIR_WGT_MO", "VES_VAL_MO", "VES_WGT_MO",
)
EXPORT_PORT_FIELDS = (
    "PORT", "PORT_NAME", "CTY_CODE", "CTY_NAME", "E_COMMODITY", "E_COMMODITY_SDESC",
    "ALL_VAL_MO", "LAST_UPDATE", "AIR_VAL_MO", "AIR_WGT_MO", "VES_VAL_MO", "VES_WGT_MO",
)
IMPORT_STATE_FIELDS = ("STATE",) + IMPORT_PORT_FIELDS[2:]
EXPORT_STATE_FIELDS = ("STATE",) + EXPORT_PORT_FIELDS[2:]

CENSUS_FIELDS = {
    "import_hs": IMPORT_HS_FIELDS,
    "export_hs": EXPORT_HS_FIELDS,
    "import_port": IMPORT_PORT_FIELDS,
    "export_port": EXPORT_PORT_FIELDS,
    "import_state": IMPORT_STATE_FIELDS,
    "export_state": EXPORT_STATE_FIELDS,
}

WITS_SCHEMA = T.StructType(
    _text("FREQ", "REPORTER", "PARTNER", "PRODUCTCODE", "INDICATOR", "TIME_PERIOD", "DATASOURCE")
    + [T.StructField("OBS_VALUE", T.DoubleType(), True)]
)

TARIFF_SCHEDULE_SCHEMA = T.StructType(
    _text("hts8", "brief_description", "quantity_1_code", "wto_binding_code",
          "mfn_text_rate", "mfn_rate_type_code")
    + [T.StructField(n, T.DoubleType(), True)
       for n in ("mfn_ad_val_rate", "mfn_specific_rate", "mfn_other_rate")]
    + _text("col2_text_rate", "begin_effect_date", "end_effective_date", "additional_duty")
)

SURCHARGE_MAP_SCHEMA = T.StructType(_text("hts_code", "heading_99"))

BLANKET_EVENTS_SCHEMA = T.StructType([
    T.StructField("description", T.StringType(), True),
    T.StructField("event_date", T.DateType(), True),
    T.StructField("tariff", T.DoubleType(), True),
    T.StructField("position", T.IntegerType(), True),
])

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
])

TIMELINE_SCHEMA = T.StructType([
    T.StructField("hts6", T.StringType(), True),
    T.StructField("month", T.DateType(), True),
    T.StructField("base_mfn_rate", T.DoubleType(), True),
    T.StructField("surcharge_rate", T.DoubleType(), True),
    T.StructField("effective_ad_val_rate", T.DoubleType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType(_text(*fields, *_ECHOED)) for name, fields in CENSUS_FIELDS.items()
}
SCHEMAS.update({
    "wits_trade": WITS_SCHEMA,
    "wits_tariff": WITS_SCHEMA,
    "tariff_schedule": TARIFF_SCHEDULE_SCHEMA,
    "surcharge_map": SURCHARGE_MAP_SCHEMA,
    "blanket_events": BLANKET_EVENTS_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
})


@dataclass(frozen=True)
class Flow:
    """Column naming of one trade direction in the Census tables."""

    name: str          # 'import' or 'export'
    commodity: str     # I_COMMODITY / E_COMMODITY
    value: str         # GEN_VAL_MO / ALL_VAL_MO (monthly value in dollars)
    year: str          # staged year column
    month: str         # staged month column

    @property
    def description(self) -> str:
        return f"{self.commodity}_SDESC"


IMPORT = Flow("import", "I_COMMODITY", "GEN_VAL_MO", "IMPORT_YEAR", "IMPORT_MONTH")
EXPORT = Flow("export", "E_COMMODITY", "ALL_VAL_MO", "EXPORT_YEAR", "EXPORT_MONTH")
FLOWS = {"import": IMPORT, "export": EXPORT}


def flow(name: str) -> Flow:
    """Look up a flow by name, rejecting anything but 'import' and 'export'."""
    try:
        return FLOWS[name]
    except KeyError:
        raise ValueError(f"data_type must be 'import' or 'export', got {name!r}") from None
