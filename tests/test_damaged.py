"""Damaged responses and odd texts; all bodies here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.operators import records
from tradelake.plans import census_reports
from tradelake.sources import sdmx
from tradelake.sources.fetch import fetch_payloads, replay_payloads

GOOD = '[["A","B"],["1",null]]'
DATA = '<?xml version="1.0"?><m:GenericData xmlns:m="x"><m:DataSet/></m:GenericData>'
CODES = '<Structure><Structures><Codelists><Codelist><Code id="1"><Name lang="en">a</Name></Code></Codelist></Codelists></Structures></Structure>'


@pytest.mark.parametrize("around, good", [
    ("<x/>{}", False), ("text {}", False), ("<!-- </Structure> -->{}<!-- </Structure> -->", True), ("<?a b?>{}<?sort <Structure>?>", True),
    ("\ufeff{}", True), ("<!DOCTYPE Structure>{}", True), ("{}<![CDATA[x]]>", False)])
def test_elements_around_the_root(spark, around, good):
    df = spark.createDataFrame([(1, around.format(CODES))], "request_id long, body string")
    assert sdmx.with_structure_state(df, ["request_id"]).first()._ok == good


@pytest.mark.parametrize("after", ["junk", "<x/>", DATA[21:]])
def test_message_has_one_root(spark, after):
    df = spark.createDataFrame([(1, DATA), (2, DATA + after), (3, DATA + " <!-- end -->\n")], "request_id long, body string")
    states = {r.request_id: r._state for r in sdmx.with_data_state(df, ["request_id"]).collect()}
    assert states == {1: None, 2: "malformed", 3: None}
    codes = spark.createDataFrame([(1, CODES), (2, CODES + after), (3, CODES + CODES)], "request_id long, body string")
    assert [r.request_id for r in sdmx.explode_codes(sdmx.with_structure_state(codes, ["request_id"])).collect()] == [1]


def test_json_records_keep_line_separators(spark):
    texts = ["a\u0085b", "a b", "a\nb", '"', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    found = [json.loads(r.json)["d"] for r in records.json_records(df, [("d", "d")]).collect()]
    assert found == ["-" if t is None else t for t in texts]


def test_revision_of_a_row_landed_twice(spark, tmp_path):
    row = {"CTY_CODE": "5520", "CTY_NAME": "VIETNAM", "DISTRICT": "18", "YEAR": "2022", "MONTH": "04", "SUMMARY_LVL": "DET"}
    for table, commodity, value in (("import_hs", "I_COMMODITY", "GEN_VAL_MO"), ("export_hs", "E_COMMODITY", "ALL_VAL_MO")):
        landed = [("0", "100", {}), ("0", "100", {}), ("127", "90", {}), ("0", "7", {"DISTRICT": "-"}), ("127", "8", {"DISTRICT": "-"})]
        rows = [row | {commodity: "903919", value: v, "LAST_UPDATE": u} | more for u, v, more in landed]
        fields = [f.name for f in schemas.SCHEMAS[table]]
        data = [tuple(r.get(f) for f in fields) for r in rows]
        spark.createDataFrame(data, schemas.SCHEMAS[table]).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = census_reports.trade_revisions(spark, str(tmp_path)).collect()
    assert sorted((r.flow, r.original_value, r.revised_value, r.change) for r in found) == [("export", 100, 90, -10), ("import", 100, 90, -10)]


def test_replay_answers_every_request(spark):
    requests = spark.createDataFrame([("u1", "a"), ("u2", "b"), ("u3", "c")], "url string, source string")
    recorded = spark.createDataFrame([("u1", 200, "x", None), ("u2", None, None, "timed out")], "url string, status int, body string, error string")
    found = {r.url: (r.status, r.body, r.error) for r in replay_payloads(requests, recorded).collect()}
    assert found == {"u1": (200, "x", None), "u2": (None, None, "timed out"), "u3": (404, None, "not recorded")}


def test_fetching_in_small_groups_loses_nothing(spark):
    requests = spark.range(50).select(F.concat(F.lit("u"), "id").alias("url"))
    found = fetch_payloads(requests, lambda url: (200, url, None), partitions=1).collect()
    assert sorted(r.body for r in found) == sorted(f"u{i}" for i in range(50))
