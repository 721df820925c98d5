"""Rebuilding the lake: raw tables from landing data, then the staged views.

Every run rebuilds every raw table in full and re-registers the staged views
over the rebuilt tables, so reruns give the same tables.  A table is replaced as
a whole once its new rows are written, and one copy of it is left.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import quarantine, staging
from tradelake.plans import ingest_jobs
from tradelake.plans.timeline import TARIFF_TIMELINE_SQL, build_timeline
from tradelake.schemas import CENSUS_FIELDS, SCHEMAS
from tradelake.session import home
from tradelake.sources import lake
from tradelake.sources.tables import read_table

# Staged view -> raw table it reads.
STAGED_OVER_RAW = {
    "staged_import_hs": "raw_import_hs",
    "staged_export_hs": "raw_export_hs",
    "staged_import_port": "raw_import_port",
    "staged_export_port": "raw_export_port",
    "staged_import_state": "raw_import_state",
    "staged_export_state": "raw_export_state",
    "staged_wits_trade": "raw_annual_trade",
    "staged_wits_tariff": "raw_wits_tariff",
    "staged_tariff_timeline": "raw_tariff_timeline",
}


def landing_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Landing tables by name, the timeline built from the tariff tables included."""
    inputs = {layout.landing: read_table(spark, data_dir, layout.landing)
              for layout in lake.RAW_LAYOUTS.values() if layout.landing != "tariff_timeline"}
    inputs["tariff_timeline"] = build_timeline(spark, data_dir)
    return inputs


def rebuild_raw_tables(spark: SparkSession, inputs: dict[str, DataFrame], database: str, root: str,
                       parallelism: int = 4) -> dict[str, DataFrame]:
    """Replace the raw tables of ``inputs`` in ``database``, whose files lie below ``root``; the tables read back."""
    lake.create_database(spark, database, root)
    names = [name for name, layout in lake.RAW_LAYOUTS.items() if layout.landing in inputs]

    def build(name: str) -> DataFrame:
        return lake.publish_raw_table(inputs[lake.RAW_LAYOUTS[name].landing], name, database)

    # The tables are independent, so their write jobs run concurrently
    # and share the cluster instead of queueing one after another.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(names, pool.map(build, names), strict=True))


def register_staged(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the staged views over the given raw tables as temporary views."""
    views = {}
    for view, raw_name in STAGED_OVER_RAW.items():
        if raw_name not in raw:
            continue
        df = staging.stage_timeline(raw[raw_name]) if view == "staged_tariff_timeline" else staging.stage(raw[raw_name], view)
        df.createOrReplaceTempView(view)
        views[view] = df
    return views


def view_counts(views: dict[str, DataFrame]) -> DataFrame:
    """(view, row_count) for every staged view, computed in one job."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view"), "row_count")
              for name, df in views.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh(spark: SparkSession, data_dir: str, root: str, database: str) -> dict[str, DataFrame]:
    """Full rebuild: raw tables, then staged views.  Returns the staged views."""
    return refresh_tables(spark, data_dir, root, database)[1]


def refresh_tables(spark: SparkSession, data_dir: str, root: str,
                   database: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Full rebuild; returns (raw tables, staged views), both by name."""
    raw = rebuild_raw_tables(spark, landing_inputs(spark, data_dir), database, root)
    return raw, register_staged(raw)


def as_computed(report: DataFrame) -> DataFrame:
    """A small report with its rows computed now, so that it stays readable when the lake is rebuilt."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def refresh_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole lake from the landing tables; row count per staged view."""
    database, root = home(spark, data_dir)
    return as_computed(view_counts(refresh(spark, data_dir, root, database)))  # nine rows


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild raw_import_hs (by year, 32 country buckets, commodity-sorted); read back."""
    database, root = home(spark, data_dir)
    return rebuild_raw_tables(spark, {"import_hs": read_table(spark, data_dir, "import_hs")}, database, root)["raw_import_hs"]


@dataclass
class Flow:
    """What one run from responses to a lake gave: the staged views, and the refused requests with reasons."""

    views: dict[str, DataFrame]
    rejects: DataFrame


def land_and_rebuild(spark: SparkSession, data_dir: str, database: str, root: str) -> Flow:
    """Land the fetch log's responses, build the tariff timeline, and rebuild raw tables and staged views over them.

    District trade comes from the tables ``import_hs`` and ``export_hs``; port,
    state and WITS data from the responses.  Landed data lie below ``root`` too,
    and a rerun replaces them.
    """
    lake.create_database(spark, database, root)
    log = read_table(spark, data_dir, "fetch_log")
    census = ingest_jobs.land_census(spark, log, f"{root}/landed_census", f"{root}/census_outcomes")
    wits = ingest_jobs.publish_wits(log, database)
    inputs = {name: read_table(spark, data_dir, name) for name in ("import_hs", "export_hs")}
    for flow in ("import", "export"):
        for level in ("port", "state"):
            rows = census.landed.where((F.col("flow") == flow) & (F.col("level") == f"{level}hs"))
            inputs[f"{flow}_{level}"] = rows.select(SCHEMAS[f"{flow}_{level}"].names)
    for dataset in ("trade", "tariff"):
        inputs[f"wits_{dataset}"] = wits.landed.where(F.col("dataset") == dataset).select(SCHEMAS[f"wits_{dataset}"].names)
    inputs["tariff_timeline"] = lake.publish(build_timeline(spark, data_dir), database, "tariff_timeline")
    views = register_staged(rebuild_raw_tables(spark, inputs, database, root))
    return Flow(views, census.rejects.unionByName(wits.rejects))


# Year and control total of each staged view.
YEAR_AND_VALUE = {
    "staged_import_hs": ("IMPORT_YEAR", "GEN_VAL_MO"), "staged_export_hs": ("EXPORT_YEAR", "ALL_VAL_MO"),
    "staged_import_port": ("IMPORT_YEAR", "GEN_VAL_MO"), "staged_export_port": ("EXPORT_YEAR", "ALL_VAL_MO"),
    "staged_import_state": ("IMPORT_YEAR", "GEN_VAL_MO"), "staged_export_state": ("EXPORT_YEAR", "ALL_VAL_MO"),
    "staged_wits_trade": ("TIME_PERIOD", "OBS_VALUE"), "staged_wits_tariff": ("TIME_PERIOD", "OBS_VALUE"),
    "staged_tariff_timeline": ("year(date_tariff)", "effective_ad_val_rate"),
}


def view_years(views: dict[str, DataFrame]) -> DataFrame:
    """(view, year, row_count, value_total) for every staged view and year with rows."""
    parts = [df.groupBy(F.expr(YEAR_AND_VALUE[name][0]).alias("year")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(YEAR_AND_VALUE[name][1]).alias("value_total"))
        .select(F.lit(name).alias("view"), "year", "row_count", "value_total") for name, df in views.items()]
    return reduce(DataFrame.unionByName, parts)


def land_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """From recorded responses to a queryable lake in one run; what each staged view then holds per year."""
    flow = land_and_rebuild(spark, data_dir, *home(spark, data_dir))
    return as_computed(view_years(flow.views))  # a row a view and year


CHECKED_VIEWS = [view for view in STAGED_OVER_RAW if staging.VIEWS.get(view, ("wits",))[0] in CENSUS_FIELDS]


def check_landing(spark: SparkSession, data_dir: str, database: str, root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Staged views over the good Census rows, and how many values are bad in each column.

    Every landing table is divided in two: ``quarantine_<table>`` holds the rows
    with a value that its view can't hold, unchanged and with the names of the
    bad columns, ``clean_<table>`` all others.
    """
    lake.create_database(spark, database, root)
    views, counts = {}, []
    for view in CHECKED_VIEWS:
        table = staging.VIEWS[view][0]
        judged = quarantine.judge(read_table(spark, data_dir, table), view)
        bad = lake.publish(judged.where(F.size(quarantine.BAD) > 0), database, f"quarantine_{table}")
        clean = lake.publish(judged.where(F.size(quarantine.BAD) == 0).drop(quarantine.BAD), database, f"clean_{table}")
        views[view] = staging.stage(clean, view)
        counts.append(quarantine.bad_counts(bad, table, view))
    return views, reduce(DataFrame.unionByName, counts)


def landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside landed Census rows that the typed views can't hold; bad rows and values per table and column."""
    return as_computed(check_landing(spark, data_dir, *home(spark, data_dir))[1])  # a row a column


# The rebuilt raw table equals its landing table row for row.
RAW_TABLE_SQL = "SELECT * FROM import_hs"

_VIEW_INPUTS = [("staged_import_hs", "import_hs"), ("staged_export_hs", "export_hs"),
                ("staged_import_port", "import_port"), ("staged_export_port", "export_port"),
                ("staged_import_state", "import_state"), ("staged_export_state", "export_state"),
                ("staged_wits_trade", "wits_trade"), ("staged_wits_tariff", "wits_tariff")]


def _refresh_sql(timeline_sql: str) -> str:
    ctes, _ = timeline_sql.strip().rsplit("SELECT * FROM timeline", 1)
    counts = [f"SELECT '{v}' AS view, count(*) AS row_count FROM {t}" for v, t in _VIEW_INPUTS]
    counts.append("SELECT 'staged_tariff_timeline', count(*) FROM timeline")
    return ctes + "\n" + "\nUNION ALL\n".join(counts)


# Row count per staged view: every view is row for row over its landing input.
REFRESH_LAKEHOUSE_SQL = _refresh_sql(TARIFF_TIMELINE_SQL)
