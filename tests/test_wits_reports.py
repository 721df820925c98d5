import pytest

from tradelake.plans import wits_reports as wr
from tests.support import assert_same, oracle

CASES = [
    (wr.annual_product_slice, wr.ANNUAL_PRODUCT_SLICE_SQL),
    (wr.share_with_others, wr.SHARE_WITH_OTHERS_SQL),
    (wr.import_export_compare, wr.IMPORT_EXPORT_COMPARE_SQL),
    (wr.unpivot_flows, wr.UNPIVOT_FLOWS_SQL),
    (wr.annual_product_mix, wr.UNPIVOT_FLOWS_SQL),
    (wr.annual_totals, wr.ANNUAL_TOTALS_SQL),
    (wr.classify_product, wr.CLASSIFY_PRODUCT_SQL),
    (wr.product_label, wr.PRODUCT_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), oracle(data_dir, sql))


def test_worked_shares(spark):
    # A made-up reporter-year: both totals are 1000; 'Total' and SoP rows are ignored.
    from tradelake.operators import wits
    rows = [("R", "WLD", code, ind, "2022", v) for code, i, e in [
        ("84-85_MachElec", 900.0, 500.0), ("27-27_Fuels", 90.0, 5.0), ("01-05_Animal", 10.0, 495.0),
        ("UNCTAD-SoP1", 400.0, 400.0), ("Total", 1000.0, 1000.0)]
        for ind, v in (("MPRT-TRD-VL", i), ("XPRT-TRD-VL", e))]
    df = spark.createDataFrame(rows, "REPORTER string, PARTNER string, PRODUCTCODE string, INDICATOR string, TIME_PERIOD string, OBS_VALUE double")
    shares = wits.share_with_others(wits.annual_product_slice(df, "HS"), 1.3)
    got = {(r.PRODUCTCODE, r.import_value, r.export_value) for r in wits.import_export_compare(shares).collect()}
    assert got == {("MachElec", 900.0, 500.0), ("Fuels", 90.0, 0.0), ("Animal", 0.0, 495.0), ("Others", 10.0, 5.0)}
    assert wits.unpivot_flows(wits.import_export_compare(shares)).count() == 8
    totals = wits.annual_totals(df).collect()[0]
    assert (totals.import_total, totals.export_total) == (1000.0, 1000.0)


@pytest.mark.parametrize("group", ["SoP", "Broad"])
def test_other_classifications_match_sql(spark, sf, group):
    from tradelake.operators import wits
    from tradelake.sources.tables import read_table
    sql = wr._WORLD_ROWS_SQL + f"""
    SELECT REPORTER, flow, TIME_PERIOD, PRODUCTCODE, product_group, OBS_VALUE FROM world
    WHERE product_group = '{group}' AND PRODUCTCODE IS DISTINCT FROM 'Total'
    """
    assert_same(wits.annual_product_slice(read_table(spark, sf, "wits_trade"), group), oracle(sf, sql))


def test_tables_are_read_once(spark, small):
    from tradelake.plans import timeline
    for job, table in ((wr.share_with_others, "wits_trade"), (wr.import_export_compare, "wits_trade"), (wr.unpivot_flows, "wits_trade"),
                       (wr.annual_product_mix, "wits_trade"), (timeline.trade_vs_tariff, "import_hs")):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        scanned = {"wits_trade": "OBS_VALUE", "import_hs": "GEN_VAL_MO"}[table]
        assert sum("Relation [" in line and scanned in line for line in plan.splitlines()) == 1, job
