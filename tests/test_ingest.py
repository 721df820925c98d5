import pytest

from tests import replay_python as ref
from tradelake.sources import sdmx


def _norm(rows):
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


@pytest.fixture(scope="module", params=["sf", "odd"])
def fetch_dir(request):
    return request.getfixturevalue(request.param)


def _latest_codes(fetch_dir, name):
    rows = [r for r in ref.load(fetch_dir) if r["url"].endswith("/" + name) and r["status"] == 200
            and ref.codes(r["body"]) is not None]
    best = max(rows, key=lambda r: (r["fetched_at"], r["request_id"]))
    return ref.codes(best["body"])


def test_sdmx_single_and_many(spark):
    # Made-up generic data: one series with a single observation (no arrays in the XML),
    # and a second body where the attribute overrides a series key.
    one = ('<m:GenericData xmlns:m="urn:m" xmlns:g="urn:g"><m:DataSet><g:Series><g:SeriesKey>'
           '<g:Value id="REPORTER" value="AAA"/></g:SeriesKey><g:Obs><g:ObsDimension id="TIME_PERIOD" value="2020"/>'
           '<g:ObsValue value="1.5"/><g:Attributes><g:Value id="DATASOURCE" value="d"/></g:Attributes></g:Obs>'
           '</g:Series></m:DataSet></m:GenericData>')
    clash = one.replace('<g:Value id="DATASOURCE" value="d"/>', '<g:Value id="REPORTER" value="BBB"/>')
    bad = one.replace('value="1.5"', 'value="n.a."')
    bare = one.replace('<g:Attributes><g:Value id="DATASOURCE" value="d"/></g:Attributes>', "")
    df = spark.createDataFrame([(1, one), (2, clash), (3, bad), (4, bare), (5, one[:120])], "request_id long, body string")
    got = {r.request_id: (r.REPORTER, r.TIME_PERIOD, r.OBS_VALUE) for r in sdmx.decode_observations(df).collect()}
    assert got == {1: ("AAA", "2020", 1.5), 2: ("BBB", "2020", 1.5)}
    states = {r.request_id: r._state for r in sdmx.with_data_state(df, ["request_id"]).collect()}
    assert states == {1: None, 2: None, 3: "non_numeric_value", 4: "missing_attributes", 5: "malformed"}


def test_rejects_hide_credentials(spark):
    from tradelake.sources.fetchlog import redact
    # Made-up key for the test.
    df = spark.createDataFrame([("https://x.invalid/census/imports/porths?YEAR=2020&key=SECRET123&MONTH=01",)], "url string")
    assert df.select(redact("url").alias("u")).first().u == "https://x.invalid/census/imports/porths?YEAR=2020&MONTH=01"
