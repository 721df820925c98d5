import pytest
from pyspark.sql import functions as F

from tradelake.operators import current
from tradelake.plans import current_reports as reports
from tests.support import assert_same, oracle

CASES = [(reports.current_trade, reports.CURRENT_TRADE_SQL), (reports.subtotal_audit, reports.SUBTOTAL_AUDIT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir).drop("CTY_NAME")
    assert_same(got, oracle(data_dir, sql)[got.columns])


def landed(spark, *rows):
    """Import rows of district tables: location, country, commodity, year, last update, value."""
    schema = "location string, CTY_CODE string, commodity string, year int, last_update int, value double"
    return spark.createDataFrame(list(rows), schema).withColumns({
        "level": F.lit("hs"), "flow": F.lit("import"), "CTY_NAME": F.concat(F.lit("name of "), "CTY_CODE"), "month": F.lit(1)})


def test_revision_replaces_original_landed_twice(spark):
    rows = landed(spark, ("18", "5520", "903919", 2022, 0, 5.0), ("18", "5520", "903919", 2022, 0, 5.0),
                  ("18", "5520", "903919", 2022, 127, 3.0), ("18", "5520", "903919", 2022, 127, 3.0),
                  ("19", "5520", "903919", 2022, 0, 7.0), ("19", "5520", "903919", 2022, 127, None),
                  ("-", "5520", "903919", 2022, 0, 12.0), ("18", "-", "903919", 2022, 0, 5.0))
    assert {(r.location, r.last_update, r.total_value) for r in current.current_trade(rows).collect()} == {
        ("18", 127, 3.0), ("19", 127, None)}
    assert [(r.CTY_CODE, r.stated_value, r.detail_value, r.difference) for r in current.subtotal_audit(rows).collect()] == [
        ("5520", 12.0, 3.0, -9.0)]


def test_shares_move_between_partners(spark):
    rows = landed(spark, ("18", "A", "000001", 2020, 0, 3.0), ("18", "B", "000001", 2020, 0, 1.0),
                  ("18", "B", "000001", 2021, 0, 2.0), ("18", "B", "000002", 2021, 0, 2.0))
    timeline = spark.sql("SELECT 1 AS hts6, DATE'2020-03-01' AS date_tariff, 0.25D AS effective_ad_val_rate")
    got = {tuple(r) for r in current.source_shift(current.current_trade(rows), timeline).drop("CTY_NAME").collect()}
    assert got == {(1, 2021, "A", 0.0, 0.0, -0.75, None, 0.25), (1, 2021, "B", 2.0, 1.0, 0.75, None, 0.25)}
