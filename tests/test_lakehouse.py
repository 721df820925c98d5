import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import replay_python as ref
from tests.support import assert_same, oracle
from tradelake.plans import lakehouse
from tradelake.session import unique_name
from tradelake.sources import lake


def test_raw_table_round_trip(spark, sf):
    assert_same(lakehouse.raw_table(spark, sf), oracle(sf, lakehouse.RAW_TABLE_SQL))


def test_raw_table_odd_rows(spark, odd):
    assert_same(lakehouse.raw_table(spark, odd), oracle(odd, lakehouse.RAW_TABLE_SQL))


def test_raw_table_prunes(spark, small):
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        df = lakehouse.raw_table(spark, small).where((F.col("YEAR") == "2024") & (F.col("CTY_NAME") == "CHINA"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 32" in plan
        assert "raw_import_hs/YEAR=2024]" in plan
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_refresh_counts_and_rerun(spark, small):
    first = lakehouse.refresh_lakehouse(spark, small)
    assert_same(first, oracle(small, lakehouse.REFRESH_LAKEHOUSE_SQL))
    again = lakehouse.refresh_lakehouse(spark, small)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    for view in lakehouse.STAGED_OVER_RAW:
        assert spark.table(view).count() >= 0


def test_raw_table_rebuild_replaces(spark, small):
    import tempfile
    from tradelake.session import unique_name
    from tradelake.sources import lake
    from tradelake.sources.tables import read_table
    root, db = tempfile.mkdtemp(prefix="raw-"), unique_name("lake")
    lake.create_database(spark, db, root + "/_catalog")
    hs = read_table(spark, small, "import_hs")
    for _ in range(2):
        lake.save_raw_table(hs, "raw_import_hs", db, root + "/raw_import_hs")
    assert spark.table(f"{db}.raw_import_hs").count() == hs.count()


def test_published_rows_replace_the_old_ones_as_a_whole(spark):
    root, db = tempfile.mkdtemp(prefix="published-"), unique_name("lake")
    lake.create_database(spark, db, root)
    rows = lambda n: spark.range(n).select(F.col("id").alias("value"), (F.col("id") % 3).cast("string").alias("YEAR"), F.lit("x").alias("name"))
    assert lake.publish(rows(10), db, "t", ["YEAR"], "name", "value").columns == ["value", "YEAR", "name"]
    grown = spark.table(f"{db}.t").union(rows(5))  # reads what it replaces
    assert lake.publish(grown, db, "t", ["YEAR"]).count() == 15
    failing = rows(3).withColumn("value", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        lake.publish(failing, db, "t")
    assert spark.table(f"{db}.t").count() == 15
    assert len([name for name in os.listdir(root) if name.endswith("_t")]) == 1


def test_the_flow_returns_refused_responses(spark, odd):
    flow = lakehouse.land_and_rebuild(spark, odd, *lakehouse.home(spark, odd))
    refused = {(r.request_id, r.reason) for r in flow.rejects.collect()}
    expected = {(request_id, reason) for source, request_id, _, reason in ref.rejects(ref.load(odd)).values() if source != "trains"}
    assert refused == expected and refused


def test_bad_values_are_set_aside(spark, small, tmp_path):
    # Made-up damage: text that the typed views can't hold, beside odd text that they can.
    bad = {"GEN_VAL_MO": ["", "NaN", "Infinity", "1,5", "1,5"], "YEAR": ["20x4"], "CTY_CODE": ["--", "99999999999"], "MONTH": ["-"]}
    good = {"GEN_VAL_MO": [" 12.5e3 ", None, "-.5"], "CTY_CODE": ["-", "+12"], "DISTRICT": ["-"]}
    for table in ("import_hs", "export_hs", "import_port", "export_port", "import_state", "export_state"):
        rows = spark.read.parquet(f"{small}/{table}.parquet").limit(40)
        if table == "import_hs":
            row = rows.first().asDict()
            more = [row | {column: value} for part in (bad, good) for column, values in part.items() for value in values] + [row | {"YEAR": "x", "MONTH": "x"}]
            rows = rows.union(spark.createDataFrame([tuple(r[c] for c in rows.columns) for r in more], rows.schema))
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    found = {(r.table_name, r.column_name): (r.bad_rows, r.bad_values) for r in lakehouse.landing_check(spark, str(tmp_path)).collect()}
    expected = {("import_hs", "GEN_VAL_MO"): (5, 4), ("import_hs", "YEAR"): (2, 2), ("import_hs", "CTY_CODE"): (2, 2), ("import_hs", "MONTH"): (2, 2)}
    assert {k: v for k, v in found.items() if v != (0, 0)} == expected and len(found) > 40
    views, _ = lakehouse.check_landing(spark, str(tmp_path), *lakehouse.home(spark, str(tmp_path)))
    assert len(views) == 6 and views["staged_import_hs"].where("GEN_VAL_MO IS NULL OR IMPORT_YEAR > 0").count() == 40 + 6
    aside = spark.table(f"{lakehouse.home(spark, str(tmp_path))[0]}.quarantine_import_hs").collect()
    assert len(aside) == 10 and ["MONTH", "YEAR"] in [sorted(r.bad_columns) for r in aside]
