import datetime as dt
import re

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tradelake.functions import columns as fn
from tradelake.plans import census_reports as cr, wits_reports as wr

SETTINGS = settings(max_examples=25, deadline=None)

codes = st.text(alphabet="0123456789", min_size=1, max_size=10)
rate_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.% +¢/kgFreAB\t", max_size=20),
    st.builds(lambda a, b, sp: f"Duty + {a}.{b}{sp}%", st.integers(0, 300), st.integers(0, 99), st.sampled_from(["", " ", "  "])),
)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(9999, 12, 31))
date_texts = st.one_of(
    st.builds(lambda d: f"{d.month}/{d.day}/{d.year:04d}", dates),
    st.builds(lambda d: d.isoformat(), dates),
    st.builds(lambda d, up: f"{d.day:02d}-{MONTHS[d.month - 1].upper() if up else MONTHS[d.month - 1]}-{d.year:04d}", dates, st.booleans()),
    st.sampled_from(["", "n/a", "TBD", "00/00/0000", "2/30/2023", "13/1/2020"]),
)


def python_percent(text):
    if text is None:
        return 0.0
    m = re.search(r"([0-9]+(\.[0-9]+)?)[ \t\n\x0b\f\r]*%", text)
    return float(m.group(1)) / 100 if m else 0.0


def python_date(text):
    for fmt in ("%m/%d/%Y", "%Y-%m-%d", "%d-%b-%Y"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return None


@SETTINGS
@given(st.lists(codes, min_size=1, max_size=200))
def test_hts_padding_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [tuple(r) for r in df.select(fn.pad_hts8("c").alias("p"), fn.hts6_of(fn.pad_hts8("c")).alias("h")).collect()]
    assert got == [(v.zfill(8), v.zfill(8)[:6]) for v in values]


@SETTINGS
@given(st.lists(rate_texts, min_size=1, max_size=200))
def test_percent_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.r for r in df.select(fn.percent_from_text("t").alias("r")).collect()]
    assert got == pytest.approx([python_percent(v) for v in values])


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=200))
def test_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.d for r in df.select(fn.parse_effective_date("t").alias("d")).collect()]
    assert got == [python_date(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.from_regex(r"\A[0-9]{2}-[0-9]{2}_[A-Za-z]{0,8}(_[A-Za-z]{0,4})?\Z"),
                          st.from_regex(r"\AUNCTAD-SoP[0-9]\Z"), st.text(max_size=12)), min_size=1, max_size=200))
def test_classify_and_label_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [tuple(r) for r in df.select(fn.classify_product("c"), fn.product_label("c")).collect()]

    def expect(v):
        if re.match(r"[0-9]{2}-[0-9]{2}_", v):
            return "HS", v.split("_")[1]
        return ("SoP" if re.fullmatch(r"UNCTAD-SoP[0-9]", v) else "Broad"), v
    assert got == [expect(v) for v in values]


def test_cap_keeps_null(spark):
    df = spark.createDataFrame([(dt.date(2030, 1, 1),), (dt.date(2020, 1, 1),), (None,)], "d date")
    assert [r.c for r in df.select(fn.cap_date("d").alias("c")).collect()] == [dt.date(2025, 12, 31), dt.date(2020, 1, 1), None]


def test_shares_preserve_group_totals(spark, sf):
    shares = wr.share_with_others(spark, sf)
    out = {(r.REPORTER, r.flow, r.TIME_PERIOD): r.s for r in
           shares.groupBy("REPORTER", "flow", "TIME_PERIOD").agg(F.sum("OBS_VALUE").alias("s")).collect()}
    rows = wr.annual_product_slice(spark, sf)
    totals = rows.groupBy("REPORTER", "flow", "TIME_PERIOD").agg(F.sum("OBS_VALUE").alias("t"))
    defined = rows.join(totals, ["REPORTER", "flow", "TIME_PERIOD"]).where(
        F.col("OBS_VALUE").isNotNull() & (F.col("t") != 0))
    expected = {(r.REPORTER, r.flow, r.TIME_PERIOD): r.s for r in
                defined.groupBy("REPORTER", "flow", "TIME_PERIOD").agg(F.sum("OBS_VALUE").alias("s")).collect()}
    assert out.keys() == expected.keys()
    for k in out:
        assert out[k] == pytest.approx(expected[k])


def test_results_do_not_depend_on_partitioning(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in cr.top_partners(spark, sf).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_asof_and_iso_joins_keep_row_counts(spark, sf):
    from tradelake.plans import timeline
    assert timeline.blanket_asof(spark, sf).count() == timeline.surcharge_in_force(spark, sf).count()
    assert cr.country_volume_map(spark, sf).count() == cr.country_volume(spark, sf).count()
    assert cr.country_iso3(spark, sf).count() == (
        cr.census_rows(spark, sf).select("CTY_NAME").distinct().count())
