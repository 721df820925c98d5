import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradelake.operators import census
from tradelake.plans import dashboard, timeline
from tradelake.schemas import IMPORT
from tradelake.session import unique_name
from tradelake.sources.tables import read_table


@pytest.fixture(scope="module")
def lake(spark, small):
    root = tempfile.mkdtemp(prefix="lake-test-")
    return dashboard.build_lake(spark, small, os.path.join(root, "lake"), unique_name("lake"))


def test_partner_volume_matches_full_report(spark, small, lake):
    full = census.country_volume(census.flow_rows(read_table(spark, small, "import_hs"), IMPORT))
    y, m = full.agg(F.max(F.struct("year", "month")).alias("m")).first().m
    expected = {r.CTY_NAME: r.total_value for r in full.where((F.col("year") == y) & (F.col("month") == m)).collect()}
    got = {r.CTY_NAME: r.total_value for r in dashboard.partner_volume(lake, "import", y, m).collect()}
    assert got == expected


def test_trend_and_series_match_full_reports(spark, small, lake):
    trend = census.monthly_import_trend(read_table(spark, small, "import_hs"), IMPORT, "CHINA")
    rated = timeline.staged_tariff_timeline(spark, small).select(F.col("hts6").alias("I_COMMODITY")).distinct()
    code = (trend.join(rated, "I_COMMODITY", "left_semi").groupBy("I_COMMODITY").count()
            .orderBy(F.desc("count"), "I_COMMODITY").first().I_COMMODITY)
    expected = [(r.IMPORT_YEAR, r.IMPORT_MONTH, r.TOTAL_VAL_MO)
                for r in trend.where(F.col("I_COMMODITY") == code).orderBy("IMPORT_YEAR", "IMPORT_MONTH").collect()]
    assert [tuple(r) for r in dashboard.import_trend(lake, code).collect()] == expected
    series = timeline.tariff_series(spark, small).where(F.col("hts6") == code).orderBy("date_tariff")
    got = [tuple(r) for r in dashboard.tariff_series(lake, code).collect()]
    assert got == [tuple(r) for r in series.collect()] and got
    assert dashboard.tariff_series(lake, 999999).count() == 0


def test_selection_prunes_partitions_and_buckets(spark, lake):
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        plan = dashboard.import_trend(lake, 10121)._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 32" in plan
        plan = dashboard.partner_volume(lake, "import", 2024, 1)._jdf.queryExecution().executedPlan().toString()
        assert "raw_import_hs/YEAR=2024]" in plan and "PartitionFilters: [" in plan
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_selection_holds_the_panels_of_the_default_code(spark, small, lake):
    code = dashboard.default_code(lake)
    series = timeline.tariff_series(spark, small)
    trend = census.monthly_import_trend(read_table(spark, small, "import_hs"), IMPORT, "CHINA")
    rated = trend.join(series.select(F.col("hts6").alias("I_COMMODITY")).distinct(), "I_COMMODITY")
    totals = {r.I_COMMODITY: r.total for r in rated.groupBy("I_COMMODITY").agg(F.sum("TOTAL_VAL_MO").alias("total")).collect()}
    assert code == (940350 if 940350 in totals else min(totals, key=lambda c: (-(totals[c] or 0), c)))
    panels = {r.panel: r["count"] for r in dashboard.dashboard_selection(spark, small).groupBy("panel").count().collect()}
    volume = census.country_volume(census.flow_rows(read_table(spark, small, "import_hs"), IMPORT))
    expected = {"volume": volume.where("year = 2025 AND month = 1").count(), "trend": trend.where(F.col("I_COMMODITY") == code).count(),
                "tariff": series.where(F.col("hts6") == code).count()}
    assert panels == {name: n for name, n in expected.items() if n}
