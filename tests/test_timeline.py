import datetime as dt

import pytest

from tradelake.operators import tariffs
from tradelake.plans import timeline as tl
from tests.support import assert_same, oracle

CASES = [
    (tl.schedule_prepare, tl.SCHEDULE_PREPARE_SQL),
    (tl.schedule_drop_sentinel, tl.SCHEDULE_DROP_SENTINEL_SQL),
    (tl.chapter99_surcharges, tl.CHAPTER99_SURCHARGES_SQL),
    (tl.surcharge_map_prepare, tl.SURCHARGE_MAP_PREPARE_SQL),
    (tl.schedule_join_map, tl.SCHEDULE_JOIN_MAP_SQL),
    (tl.effective_line_rate, tl.EFFECTIVE_LINE_RATE_SQL),
    (tl.hts6_rollup, tl.HTS6_ROLLUP_SQL),
    (tl.expand_months, tl.EXPAND_MONTHS_SQL),
    (tl.surcharge_in_force, tl.SURCHARGE_IN_FORCE_SQL),
    (tl.blanket_monthly_levels, tl.BLANKET_MONTHLY_LEVELS_SQL),
    (tl.blanket_asof, tl.BLANKET_ASOF_SQL),
    (tl.tariff_timeline, tl.TARIFF_TIMELINE_SQL),
    (tl.staged_tariff_timeline, tl.STAGED_TARIFF_TIMELINE_SQL),
    (tl.tariff_series, tl.TARIFF_SERIES_SQL),
    (tl.trade_vs_tariff, tl.TRADE_VS_TARIFF_SQL),
    (tl.tariff_weighted_imports, tl.TARIFF_WEIGHTED_IMPORTS_SQL),
    (tl.tariff_changes, tl.TARIFF_CHANGES_SQL),
    (tl.imports_around_tariff_changes, tl.IMPORTS_AROUND_TARIFF_CHANGES_SQL),
    (tl.hts_normalize, tl.HTS_NORMALIZE_SQL),
    (tl.coerce_dates, tl.COERCE_DATES_SQL),
    (tl.cap_end_dates, tl.CAP_END_DATES_SQL),
    (tl.percent_from_text, tl.PERCENT_FROM_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), oracle(data_dir, sql))


SCHEDULE_COLS = ("hts8 string, brief_description string, quantity_1_code string, wto_binding_code string, "
                 "mfn_text_rate string, mfn_rate_type_code string, mfn_ad_val_rate double, mfn_specific_rate double, "
                 "mfn_other_rate double, col2_text_rate string, begin_effect_date string, end_effective_date string, "
                 "additional_duty string")


def _line(hts8, text, ad, other, begin, end):
    return (hts8, "made-up line", None, None, text, None, ad, 0.0, other, None, begin, end, None)


@pytest.fixture()
def worked(spark):
    # Made-up schedule: a mid-month start, a NULL other rate, a dropped text-rate line,
    # a seven-digit code that lost its leading zero, an unmapped line and two headings.
    schedule = spark.createDataFrame([
        _line("94035040", "2%", 0.02, 0.0, "11/15/2024", "12/31/2050"),
        _line("94035090", "4%", 0.04, None, "1/1/2025", "12/31/2050"),
        _line("94035099", "See note", 9999.999999, 9999.999999, "1/1/2025", "12/31/2050"),
        _line("1012100", "Free", 0.0, 0.0, "1/1/2025", "2/28/2025"),
        _line("87120015", "11%", 0.11, 0.0, "1/1/2025", "12/31/2050"),
        _line("99038803", "Duty + 25%", 9999.999999, 9999.999999, "1/10/2025", "4/30/2025"),
        _line("99038815", "7.5%", 0.075, 0.0, "1/1/2025", "1/31/2025"),
    ], SCHEDULE_COLS)
    mapping = spark.createDataFrame([
        ("9403.50.40", "9903.88.03"), ("9403.50.90", "9903.88.99"),
        ("9403.50.99", "9903.88.03"), ("0101.21.00", "9903.88.15"),
    ], "hts_code string, heading_99 string")
    events = spark.createDataFrame([
        ("made-up event a", dt.date(2025, 2, 4), 0.10, 1), ("made-up event b", dt.date(2025, 3, 4), 0.20, 2),
        ("made-up event c", dt.date(2025, 4, 10), 1.25, 3), ("made-up event d", dt.date(2025, 6, 1), 0.10, 4),
    ], "description string, event_date date, tariff double, position int")
    return schedule, mapping, events


def test_worked_timeline(worked):
    schedule, mapping, events = worked
    got = {(r.hts6, r.month.strftime("%Y-%m")): (round(r.base_mfn_rate, 9), round(r.surcharge_rate, 9),
                                                 round(r.effective_ad_val_rate, 9))
           for r in tariffs.tariff_timeline(schedule, mapping, events).collect()}
    expected = {("010121", "2025-01"): (0.0, 0.075, 0.075), ("010121", "2025-02"): (0.0, 0.0, 0.10),
                ("940350", "2024-12"): (0.03, 0.0, 0.03), ("940350", "2025-01"): (0.03, 0.0, 0.03),
                ("940350", "2025-02"): (0.03, 0.25, 0.38), ("940350", "2025-03"): (0.03, 0.25, 0.48),
                ("940350", "2025-04"): (0.03, 0.25, 1.53), ("940350", "2025-05"): (0.03, 0.0, 1.28)}
    for m in range(6, 13):
        expected[("940350", f"2025-{m:02d}")] = (0.03, 0.0, 0.13)
    assert got == expected


def test_rollup_means(worked):
    schedule, mapping, _ = worked
    r = {x.hts6: x for x in tariffs.rollup_hts6(tariffs.line_rates(schedule, mapping)).collect()}["940350"]
    assert round(r.mfn_ad_val_rate, 9) == 0.03
    assert round(r.surcharge_rate, 9) == 0.25
    assert round(r.effective_ad_val_rate, 9) == 0.155


def test_sentinel_only_in_ad_valorem_is_kept(spark, worked):
    schedule, _, _ = worked
    extra = spark.createDataFrame([_line("11112222", "x", 9999.999999, 0.0, "1/1/2025", "1/1/2026")], SCHEDULE_COLS)
    kept = tariffs.drop_text_rate_lines(tariffs.prepare_schedule(schedule.unionByName(extra)))
    assert {r.hts8 for r in kept.collect()} == {"94035040", "94035090", "01012100", "87120015", "99038815", "11112222"}


def test_timeline_unique_per_month(spark, sf):
    df = tl.build_timeline(spark, sf)
    assert df.count() == df.select("hts6", "month").distinct().count()


def test_worked_rate_changes(worked):
    schedule, mapping, events = worked
    changes = tariffs.rate_changes(tariffs.tariff_timeline(schedule, mapping, events))
    got = {(r.hts6, r.month.strftime("%Y-%m")): (round(r.previous_rate, 9), round(r.effective_ad_val_rate, 9))
           for r in changes.collect()}
    assert got == {("010121", "2025-02"): (0.075, 0.10), ("940350", "2025-02"): (0.03, 0.38),
                   ("940350", "2025-03"): (0.38, 0.48), ("940350", "2025-04"): (0.48, 1.53),
                   ("940350", "2025-05"): (1.53, 1.28), ("940350", "2025-06"): (1.28, 0.13)}
