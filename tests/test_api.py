import json

import pytest
from pyspark.sql import functions as F

from tradelake.operators import paging, staging
from tradelake.plans import api, census_reports as cr
from tests.support import assert_same, oracle

CASES = [
    (api.staged_import_hs, api.STAGED_IMPORT_HS_SQL),
    (api.staged_export_hs, api.STAGED_EXPORT_HS_SQL),
    (api.staged_import_port, api.STAGED_IMPORT_PORT_SQL),
    (api.staged_export_port, api.STAGED_EXPORT_PORT_SQL),
    (api.staged_import_state, api.STAGED_IMPORT_STATE_SQL),
    (api.staged_export_state, api.STAGED_EXPORT_STATE_SQL),
    (api.staged_wits_trade, api.STAGED_WITS_TRADE_SQL),
    (api.staged_wits_tariff, api.STAGED_WITS_TARIFF_SQL),
    (api.wits_page, api.WITS_PAGE_SQL),
    (api.port_page, api.PORT_PAGE_SQL),
    (api.state_page, api.STATE_PAGE_SQL),
    (api.paginate, api.PAGINATE_SQL),
    (api.staged_sql, api.STAGED_SQL_SQL),
    (cr.union_batches, cr.UNION_BATCHES_SQL),
    (cr.dash_cast, cr.DASH_CAST_SQL),
    (cr.period_to_date, cr.PERIOD_TO_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), oracle(data_dir, sql))


# Staged column types, in view order (i int, d double, s string).
STAGED_TYPES = {
    "staged_import_hs": "i s i s d d d i s d d d d d s s i i s s s s s s s s s s s s s s s s s s s",
    "staged_export_hs": "i s i s d d d i s d d d s s i i s s d d d d s d s d s d s d s s s d d d d",
    "staged_import_port": "i i s i s d d d d d s s i i",
    "staged_export_port": "i i s i s d d d d d s s i i",
    "staged_import_state": "s i s i s d d d d d s s i i",
    "staged_export_state": "s i s i s d d d d d s s i i",
    "staged_wits_trade": "s s s s s i s d",
    "staged_wits_tariff": "s s s s s i s d",
}


@pytest.mark.parametrize("view", list(staging.VIEWS))
def test_staged_types(spark, small, view):
    df = api.staged_view(spark, small, view)
    letters = {"int": "i", "double": "d", "string": "s"}
    assert " ".join(letters[f.dataType.simpleString()] for f in df.schema.fields) == STAGED_TYPES[view]


def test_dash_cast_rejects_junk(spark):
    from tradelake.functions.columns import dash_cast
    df = spark.createDataFrame([("0042",), ("-",), (None,), ("4x",)], "c string")
    clean = df.where(F.col("c").isNull() | (F.col("c") != "4x"))
    assert sorted(r.v or 0 for r in clean.select(dash_cast("c").alias("v")).collect()) == [0, 0, 42]
    with pytest.raises(Exception, match="not an integer"):
        df.select(dash_cast("c")).collect()


def test_pages_are_disjoint_and_cover(spark, sf):
    rows = api.staged_view(spark, sf, "staged_import_state").where(F.col("IMPORT_YEAR") == 2024)
    total = rows.count()
    seen = []
    for offset in range(0, total + 25, 25):
        seen += paging.page(rows, 25, offset).collect()
    assert len(seen) == total
    assert sorted(map(tuple, seen), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_page_is_a_top_k(spark, sf):
    plan = api.port_rows(spark, sf, "export", year=2023, limit=5, offset=10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_bad_data_type(spark, sf):
    with pytest.raises(ValueError):
        api.port_rows(spark, sf, "imports")
    with pytest.raises(ValueError):
        api.wits_rows(spark, sf, "trades")


def test_json_records(spark, sf):
    got = [json.loads(r.json) for r in api.json_records(spark, sf).collect()]
    expected = oracle(sf, api.PAGINATE_SQL.split("ORDER BY")[0])
    assert len(got) == len(expected)
    assert list(got[0]) == ["I_COMMODITY", "I_COMMODITY_SDESC", "total_value"]
    by_key = {(g["I_COMMODITY"], g["I_COMMODITY_SDESC"]): g["total_value"] for g in got}
    for rec in expected.itertuples():
        v = by_key[(rec.commodity, rec.description)]
        assert v == "-" if rec.total_value != rec.total_value else abs(v - rec.total_value) < 1e-6


def test_json_records_dash_for_null(spark):
    from tradelake.operators.records import json_records
    # Made-up rows with missing values and characters that need escaping.
    df = spark.createDataFrame([(1, 'Café "x"', None), (None, None, 2.5)], "c int, d string, v double")
    out = [json.loads(r.json) for r in json_records(df, [("c", "c"), ("d", "d"), ("v", "v")]).collect()]
    assert out == [{"c": 1, "d": 'Café "x"', "v": "-"}, {"c": "-", "d": "-", "v": 2.5}]
    out = [json.loads(r.json) for r in json_records(df, [("v", "v")], dash_nulls=False).collect()]
    assert out == [{"v": None}, {"v": 2.5}]


def test_staged_sql(spark, sf):
    got = api.run_sql(spark, sf, "SELECT count(*) AS n FROM staged_wits_tariff WHERE TIME_PERIOD >= :y", {"y": 2020})
    assert got.collect()[0].n == oracle(sf, "SELECT count(*) AS n FROM wits_tariff WHERE CAST(TIME_PERIOD AS INT) >= 2020").n[0]
    assert api.staged_sql(spark, sf).count() > 0


def test_country_iso3(spark, sf):
    got = {r.CTY_NAME: r.iso3 for r in cr.country_iso3(spark, sf).collect()}
    assert got["CHINA"] == "CHN"
    assert got["UNITED KINGDOM"] == "GBR"
    assert got["CÔTE D'IVOIRE"] == "CIV"
    assert got["TOTAL FOR ALL COUNTRIES"] is None
    assert got.get("KOREA, SOUTH", None) is None


def _subtotal_rows(spark):
    # Made-up rows of one commodity and month: two districts, their district total,
    # and the all-countries total.
    from tradelake.schemas import SCHEMAS
    cols = [f.name for f in SCHEMAS["import_hs"].fields]
    base = {c: None for c in cols}
    rows = []
    for cty_code, cty, dist, dist_name, val in [
        ("5700", "CHINA", "27", "WEST", "60"), ("5700", "CHINA", "10", "EAST", "40"),
        ("5700", "CHINA", "-", "TOTAL FOR ALL DISTRICTS", "100"),
        ("-", "TOTAL FOR ALL COUNTRIES", "-", "TOTAL FOR ALL DISTRICTS", "100")]:
        r = dict(base, CTY_CODE=cty_code, CTY_NAME=cty, DISTRICT=dist, DIST_NAME=dist_name,
                 I_COMMODITY="940350", I_COMMODITY_SDESC="made-up seats", GEN_VAL_MO=val,
                 YEAR="2025", MONTH="01", SUMMARY_LVL="DET", COMM_LVL="HS6", LAST_UPDATE="0")
        rows.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(rows, SCHEMAS["import_hs"])


def test_worked_subtotals(spark):
    from tradelake.operators import census
    from tradelake.schemas import IMPORT
    rows = census.flow_rows(_subtotal_rows(spark), IMPORT)
    total = lambda **kw: census.commodity_totals(rows, **kw).first().total_value
    assert total() == 300
    assert total(country="CHINA") == 200
    assert total(detail_only=True) == 100
    assert total(country="", year=0, month=None) == 300
    assert total(year=2025, month=1) == 300
    assert census.commodity_totals(rows, year=2024).count() == 0
    assert {r.CTY_NAME: r.total_value for r in census.country_volume(rows).collect()} == {"CHINA": 100}


def test_api_filters_and_paging(spark, sf):
    expected = oracle(sf, "SELECT count(*) AS n FROM wits_trade WHERE PARTNER = 'WLD' AND TIME_PERIOD = '2020'").n[0]
    got = api.wits_rows(spark, sf, "trade", partner="WLD", year=2020, limit=10_000)
    assert got.count() == expected
    assert got.where((F.col("PARTNER_CTY") != "WLD") | (F.col("TIME_PERIOD") != 2020)).count() == 0
    assert api.wits_rows(spark, sf, "tariff").columns[4] == "TARIFF_INDICATOR"
    state = api.state_rows(spark, sf, "export", state="SD", limit=5, offset=2)
    assert state.columns[-2:] == ["EXPORT_YEAR", "EXPORT_MONTH"]
    assert state.count() <= 5 and state.where(F.col("STATE_ID") != "SD").count() == 0
    page = api.read_commodity_rows(spark, sf, "export", country_name="CHINA", limit=3, offset=1)
    assert page.columns == ["E_COMMODITY", "E_COMMODITY_SDESC", "total_value"] and page.count() == 3


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_export_pages_with_filters_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    for view, rows in (("staged_export_port", lambda **kw: api.port_rows(spark, data_dir, "export", **kw)),
                       ("staged_export_state", lambda **kw: api.state_rows(spark, data_dir, "export", **kw))):
        cols = ", ".join(f"{name} ASC NULLS FIRST" for name, _, _ in staging.VIEWS[view][1])
        sql = (f"SELECT * FROM ({api._staged_select(view)}) WHERE CTY_NAME = 'CHINA' AND EXPORT_YEAR = 2024 "
               f"ORDER BY {cols} LIMIT 7 OFFSET 3")
        assert_same(rows(country_name="CHINA", year=2024, limit=7, offset=3), oracle(data_dir, sql))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_wits_tariff_page_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    view = "staged_wits_tariff"
    cols = ", ".join(f"{name} ASC NULLS FIRST" for name, _, _ in staging.VIEWS[view][1])
    sql = (f"SELECT * FROM ({api._staged_select(view)}) WHERE PARTNER_CTY = 'WLD' AND TIME_PERIOD = 2020 "
           f"ORDER BY {cols} LIMIT 5 OFFSET 1")
    assert_same(api.wits_rows(spark, data_dir, "tariff", partner="WLD", year=2020, limit=5, offset=1),
                oracle(data_dir, sql))


def test_commodity_rows_api_matches_sql(spark, sf):
    sql = """
    SELECT CAST(I_COMMODITY AS INTEGER) AS I_COMMODITY, I_COMMODITY_SDESC, sum(CAST(GEN_VAL_MO AS DOUBLE)) AS total_value
    FROM import_hs WHERE CTY_NAME = 'CHINA' AND CAST(YEAR AS INTEGER) = 2024 AND CAST(MONTH AS INTEGER) = 6
    GROUP BY 1, 2
    ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST, 3 ASC NULLS FIRST LIMIT 10 OFFSET 5
    """
    got = api.read_commodity_rows(spark, sf, "import", country_name="CHINA", year=2024, month=6, limit=10, offset=5)
    assert_same(got, oracle(sf, sql))


def test_pages_by_bookmark_equal_pages_by_offset(spark):
    from tradelake.operators import paging
    values = [(None, 1.0), (None, None), (1, None), (1, 2.0)] + [(2, 0.5)] * 7 + [(3, 1.5), (3, 1.5), (9, None)]
    df = spark.createDataFrame(values, "a int, b double").repartition(3)
    for limit in (1, 3, 4):
        mark, pages = None, []
        while rows := paging.next_page(df, mark, limit).collect():
            pages.append(rows)
            mark = paging.bookmark(rows, mark)
        assert pages == [paging.page(df, limit, i * limit).collect() for i in range(len(pages))]
        assert sum(map(len, pages)) == len(values)


def test_years_reach_the_scan(spark, small):
    pages = [api.port_rows(spark, small, year=2024), api.state_rows(spark, small, year=2024), api.wits_rows(spark, small, year=2024),
             api.read_commodity_rows(spark, small, year=2024, month=3)]
    for page, column in zip(pages, ("YEAR", "YEAR", "TIME_PERIOD", "YEAR"), strict=True):
        plan = page._jdf.queryExecution().executedPlan().toString()
        assert f"EqualTo({column},2024)" in plan.split("PushedFilters")[1]
    first = api.port_rows(spark, small, year=2024).collect()
    from tradelake.operators import paging
    assert api.port_rows(spark, small, year=2024, after=paging.bookmark(first)).collect() == api.port_rows(spark, small, year=2024, offset=10).collect()
