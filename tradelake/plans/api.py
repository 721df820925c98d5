"""The lake's query service: staged views, paged API queries, SQL over the
staged views and JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import census, paging, records, staging
from tradelake.plans.timeline import staged_tariff_timeline
from tradelake.schemas import IMPORT, flow
from tradelake.sources.tables import read_table


def staged_view(spark: SparkSession, data_dir: str, view: str, year: int | None = None) -> DataFrame:
    """A typed view, optionally of one year.  The year is compared as landed, four digits of text, so the filter reaches the scan."""
    raw_name, _ = staging.VIEWS[view]
    raw = read_table(spark, data_dir, raw_name)
    if year:
        raw = raw.where(F.col("TIME_PERIOD" if raw_name.startswith("wits") else "YEAR") == str(year))
    return staging.stage(raw, view)


def _page(rows: DataFrame, limit: int, offset: int, after: paging.Bookmark | None) -> DataFrame:
    if after and offset:
        raise ValueError("give an offset or a bookmark, not both")
    return paging.next_page(rows, after, limit) if after else paging.page(rows, limit, offset)


def register_staged_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every staged view as a temporary view of this session."""
    for view in staging.VIEWS:
        staged_view(spark, data_dir, view).createOrReplaceTempView(view)
    staged_tariff_timeline(spark, data_dir).createOrReplaceTempView("staged_tariff_timeline")
    return [*staging.VIEWS, "staged_tariff_timeline"]


def run_sql(spark: SparkSession, data_dir: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over the staged views; values go in ``args``
    (named parameters such as ``:year``), never pasted into the text."""
    register_staged_views(spark, data_dir)
    return spark.sql(sql, args=args or {})


# Spark SQL run by ``staged_sql``: yearly China import value next to the world
# import total, over the staged views (detail rows only).
CHINA_SHARE_BY_YEAR_QUERY = """
SELECT IMPORT_YEAR,
       sum(CASE WHEN CTY_NAME = :country THEN GEN_VAL_MO END) AS country_value,
       sum(GEN_VAL_MO) AS all_value,
       count(*) AS n_rows
FROM staged_import_hs
WHERE CTY_CODE IS NOT NULL AND DISTRICT IS NOT NULL AND SUMMARY_LVL = 'DET'
GROUP BY IMPORT_YEAR
"""


def staged_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller SQL over the staged views; here a yearly China import share."""
    return run_sql(spark, data_dir, CHINA_SHARE_BY_YEAR_QUERY, {"country": "CHINA"})


def staged_import_hs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed district-level monthly imports."""
    return staged_view(spark, data_dir, "staged_import_hs")


def staged_export_hs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed district-level monthly exports."""
    return staged_view(spark, data_dir, "staged_export_hs")


def staged_import_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monthly imports by port."""
    return staged_view(spark, data_dir, "staged_import_port")


def staged_export_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monthly exports by port."""
    return staged_view(spark, data_dir, "staged_export_port")


def staged_import_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monthly imports by state."""
    return staged_view(spark, data_dir, "staged_import_state")


def staged_export_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monthly exports by state."""
    return staged_view(spark, data_dir, "staged_export_state")


def staged_wits_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed annual WITS trade aggregates."""
    return staged_view(spark, data_dir, "staged_wits_trade")


def staged_wits_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed annual WITS tariff aggregates."""
    return staged_view(spark, data_dir, "staged_wits_tariff")


def wits_rows(spark: SparkSession, data_dir: str, data_type: str = "trade", partner: str | None = None,
              year: int | None = None, limit: int = 10, offset: int = 0,
              after: paging.Bookmark | None = None) -> DataFrame:
    """A page of WITS trade or tariff rows, optionally by partner and year."""
    if data_type not in ("trade", "tariff"):
        raise ValueError(f"data_type must be 'trade' or 'tariff', got {data_type!r}")
    view = staged_view(spark, data_dir, f"staged_wits_{data_type}", year)
    return _page(paging.filter_on(view, PARTNER_CTY=partner), limit, offset, after)


def port_rows(spark: SparkSession, data_dir: str, data_type: str = "import", country_name: str | None = None,
              year: int | None = None, limit: int = 10, offset: int = 0,
              after: paging.Bookmark | None = None) -> DataFrame:
    """A page of monthly port rows of one flow, optionally by country and year."""
    f = flow(data_type)
    view = staged_view(spark, data_dir, f"staged_{f.name}_port", year)
    return _page(paging.filter_on(view, CTY_NAME=country_name), limit, offset, after)


def state_rows(spark: SparkSession, data_dir: str, data_type: str = "import", country_name: str | None = None,
               year: int | None = None, state: str | None = None, limit: int = 10, offset: int = 0,
              after: paging.Bookmark | None = None) -> DataFrame:
    """A page of monthly state rows of one flow, optionally by country, state and year."""
    f = flow(data_type)
    view = staged_view(spark, data_dir, f"staged_{f.name}_state", year)
    return _page(paging.filter_on(view, CTY_NAME=country_name, STATE_ID=state), limit, offset, after)


def wits_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of WITS trade rows."""
    return wits_rows(spark, data_dir)


def port_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of monthly import rows by port."""
    return port_rows(spark, data_dir)


def state_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of monthly import rows by state."""
    return state_rows(spark, data_dir)


def _import_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = census.flow_rows(read_table(spark, data_dir, "import_hs"), IMPORT)
    return census.commodity_totals(rows).select("commodity", "description", "total_value")


def paginate(spark: SparkSession, data_dir: str, limit: int = 10, offset: int = 0) -> DataFrame:
    """One page of import commodity totals in (commodity, description, value) order."""
    return paging.page(_import_totals(spark, data_dir), limit, offset, ["commodity", "description", "total_value"])


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import commodity totals as JSON records, missing values shown as "-"."""
    return records.json_records(_import_totals(spark, data_dir), [
        (IMPORT.commodity, "commodity"), (IMPORT.description, "description"), ("total_value", "total_value")])


def read_commodity_rows(spark: SparkSession, data_dir: str, data_type: str = "import", country_name=None,
                        year=None, month=None, limit: int = 10, offset: int = 0,
                        detail_only: bool = False) -> DataFrame:
    """A page of commodity totals of one flow with optional filters, as the API serves them."""
    f = flow(data_type)
    table = read_table(spark, data_dir, f"{f.name}_hs")
    for column, value, digits in (("YEAR", year, 4), ("MONTH", month, 2)):
        if value:  # as landed, so that the filter reaches the scan
            table = table.where(F.col(column) == f"{int(value):0{digits}d}")
    totals = census.commodity_totals(census.flow_rows(table, f), country_name, year, month, detail_only)
    page = paging.page(totals.select("commodity", "description", "total_value"), limit, offset)
    return page.toDF(f.commodity, f.description, "total_value")



def _duck_expr(name: str, kind: str, src: str) -> str:
    if kind == "dash":
        return f"CAST(nullif({src}, '-') AS INTEGER) AS {name}"
    if kind == "int":
        return f"CAST({src} AS INTEGER) AS {name}"
    if kind == "double" and src == "OBS_VALUE":
        return f"CASE WHEN isnan({src}) THEN NULL ELSE {src} END AS {name}"
    if kind == "double":
        return f"CAST({src} AS DOUBLE) AS {name}"
    return f"{src} AS {name}" if src != name else name


def _staged_select(view: str) -> str:
    raw, spec = staging.VIEWS[view]
    return f"SELECT {', '.join(_duck_expr(*item) for item in spec)} FROM {raw}"


def _first_page(view: str) -> str:
    cols = ", ".join(f"{name} ASC NULLS FIRST" for name, _, _ in staging.VIEWS[view][1])
    return f"SELECT * FROM ({_staged_select(view)}) ORDER BY {cols} LIMIT 10"


STAGED_IMPORT_HS_SQL = _staged_select("staged_import_hs")
STAGED_EXPORT_HS_SQL = _staged_select("staged_export_hs")
STAGED_IMPORT_PORT_SQL = _staged_select("staged_import_port")
STAGED_EXPORT_PORT_SQL = _staged_select("staged_export_port")
STAGED_IMPORT_STATE_SQL = _staged_select("staged_import_state")
STAGED_EXPORT_STATE_SQL = _staged_select("staged_export_state")
STAGED_WITS_TRADE_SQL = _staged_select("staged_wits_trade")
STAGED_WITS_TARIFF_SQL = _staged_select("staged_wits_tariff")

WITS_PAGE_SQL = _first_page("staged_wits_trade")
PORT_PAGE_SQL = _first_page("staged_import_port")
STATE_PAGE_SQL = _first_page("staged_import_state")

PAGINATE_SQL = """
SELECT CAST(I_COMMODITY AS INTEGER) AS commodity, I_COMMODITY_SDESC AS description,
       sum(CAST(GEN_VAL_MO AS DOUBLE)) AS total_value
FROM import_hs GROUP BY 1, 2
ORDER BY commodity ASC NULLS FIRST, description ASC NULLS FIRST, total_value ASC NULLS FIRST
LIMIT 10
"""

# The ``staged_sql`` result stated over the landing table, in DuckDB.
STAGED_SQL_SQL = """
SELECT CAST(YEAR AS INTEGER) AS IMPORT_YEAR,
       sum(CASE WHEN CTY_NAME = 'CHINA' THEN CAST(GEN_VAL_MO AS DOUBLE) END) AS country_value,
       sum(CAST(GEN_VAL_MO AS DOUBLE)) AS all_value,
       count(*) AS n_rows
FROM import_hs
WHERE CTY_CODE <> '-' AND DISTRICT <> '-' AND SUMMARY_LVL = 'DET'
GROUP BY 1
"""
