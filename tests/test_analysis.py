import datetime as dt
import itertools
import math
import os
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, oracle
from tradelake.operators import effects, levels, search
from tradelake.plans import analysis, current_reports, timeline
from tradelake.session import home

DAY = dt.timedelta(1)


def test_surcharge_history_equals_a_check_of_every_day(spark, odd):
    headings = defaultdict(list)
    for r in timeline.chapter99_surcharges(spark, odd).collect():
        if r.begin_effect_date and r.end_effective_date:
            headings[r.hts8].append((r.begin_effect_date, min(r.end_effective_date, dt.date(2025, 12, 31)), r.surcharge_rate))
    codes = defaultdict(set)
    for r in timeline.schedule_join_map(spark, odd).collect():
        codes[r.hts6].add(r.mapped_99_code)
    expected = []
    for code, mapped in codes.items():
        periods = [(h, *p) for h in mapped for p in headings.get(h, ())]
        day, last, before = min((p[1] for p in periods), default=None), max((p[2] for p in periods), default=None), None
        while day and day <= last:
            here = [(h, rate) for h, begin, end, rate in periods if begin <= day <= end]
            names, rates = ",".join(sorted({h for h, _ in here})), [rate for _, rate in here if rate is not None]
            if names and names == before:
                _, begin, _, _, low, high = expected.pop()
                rates += [r for r in (low, high) if r is not None]
                expected.append((code, begin, day, names, min(rates, default=None), max(rates, default=None)))
            elif names:
                expected.append((code, day, day, names, min(rates, default=None), max(rates, default=None)))
            before, day = names, day + DAY
    found = [tuple(r) for r in analysis.surcharge_history(spark, odd).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and found


def test_gaps_and_overlaps_of_surcharges(spark):
    from tradelake.operators.surcharges import surcharge_periods
    d = dt.date
    # Made-up headings: two that overlap, one after a gap, one without an end.
    rows = [("99A", 0.1, d(2024, 1, 1), d(2024, 3, 31)), ("99B", 0.25, d(2024, 3, 1), d(2024, 4, 30)), ("99C", 0.0, d(2025, 6, 1), d(2030, 1, 1)), ("99D", 0.5, d(2024, 1, 1), None)]
    surcharges = spark.createDataFrame(rows, "hts8 string, surcharge_rate double, begin_effect_date date, end_effective_date date")
    mapped = spark.createDataFrame([("010101", h) for h in ("99A", "99B", "99C", "99D", "99A", "99X")], "hts6 string, mapped_99_code string")
    assert [tuple(r)[1:] for r in surcharge_periods(mapped, surcharges).orderBy("begin_date").collect()] == [
        (d(2024, 1, 1), d(2024, 2, 29), "99A", 0.1, 0.1), (d(2024, 3, 1), d(2024, 3, 31), "99A,99B", 0.1, 0.25),
        (d(2024, 4, 1), d(2024, 4, 30), "99B", 0.25, 0.25), (d(2025, 6, 1), d(2025, 12, 31), "99C", 0.0, 0.0)]


def test_effect_equals_a_fit_with_a_constant_for_every_code_and_month(spark):
    random = np.random.default_rng(3)
    rows = [(c, t) for c in range(40) for t in range(24) if random.random() < 0.6]  # made up, with missing months
    code, month = np.array(rows).T
    x = np.where(month > random.integers(6, 20, 40)[code], random.random(40)[code], 0.0)
    y = random.normal(size=40)[code] + random.normal(size=24)[month] - 1.7 * x + 0.1 * random.normal(size=len(x))
    dummies = np.column_stack([code[:, None] == np.arange(40), month[:, None] == np.arange(24)]).astype(float)
    left = lambda v: v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0]
    rx, ry = left(x), left(y)
    effect = rx @ ry / (rx @ rx)
    error = math.sqrt(sum((rx * (ry - effect * rx))[code == c].sum() ** 2 for c in range(40))) / (rx @ rx)
    data = [(int(c), dt.date(2020 + t // 12, t % 12 + 1, 1), float(a), float(b)) for c, t, a, b in zip(code, month, y, x, strict=True)]
    table = spark.createDataFrame(data, "code int, month date, y double, x double")
    found = effects.slope(table).first()
    assert tuple(found) == (len(x), 40, len(set(month)), pytest.approx(effect), pytest.approx(error))
    assert abs(effect + 1.7) < 0.1
    flat = effects.slope(table.withColumn("x", F.month("month") * 0.1)).first()  # the same rate for all codes of a month
    assert flat.effect is None and flat.standard_error is None
    assert tuple(effects.slope(table.limit(0)).first()) == (0, 0, 0, None, None)


def test_tariff_effect_on_tables(spark, small):
    found = analysis.tariff_effect(spark, small).collect()
    used = timeline.trade_vs_tariff(spark, small).where("TOTAL_VAL_MO > 0 AND base_mfn_rate IS NOT NULL AND effective_ad_val_rate IS NOT NULL")
    assert len(found) == 1 and found[0].observations == used.count() and found[0].codes == used.select("hts6").distinct().count()


def exhaustive(y):
    n = len(y)
    penalty = np.mean(np.diff(y) ** 2) * math.log(n) if n > 1 else 0
    options = []
    for k in range(n // 3):
        for breaks in itertools.combinations(range(3, n - 2), k):
            edges = [0, *breaks, n]
            if min(np.diff(edges)) >= 3 or not breaks:
                options.append((sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:], strict=False)) + penalty * k, k, breaks))
    least = min((o[0] for o in options), default=0)
    return min((o[1:] for o in options if o[0] <= least + 1e-9), default=(0, ()))[1]


def test_breaks_equal_a_search_over_all_divisions():
    random = np.random.default_rng(5)
    for n in [1, 2, 3, 5, 6, 7, *range(8, 15)] * 4:
        y = np.repeat(random.normal(size=n) * 3, random.integers(1, 7, n))[:n] + 0.2 * random.normal(size=n)
        assert levels.best_breaks(y) == exhaustive(y)
        assert levels.best_breaks(np.round(y)) == exhaustive(np.round(y))
    assert levels.best_breaks(np.array([1.0] * 9)) == ()


def test_level_breaks_cover_every_series(spark, small):
    found = analysis.import_level_breaks(spark, small).orderBy("commodity", "segment").collect()
    total = timeline.trade_vs_tariff(spark, small).where("TOTAL_VAL_MO > 0").count()
    assert sum(r.months for r in found) == total
    for before, after in zip(found, found[1:], strict=False):
        if before.commodity == after.commodity:
            assert after.segment == before.segment + 1 and after.first_month > before.last_month
            assert after.level_change == pytest.approx(after.level - before.level)
        else:
            assert after.segment == 1 and after.level_change is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rollup(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same(analysis.trade_rollup(spark, data_dir), oracle(data_dir, analysis.TRADE_ROLLUP_SQL))


def test_gold_table_holds_every_current_figure_once(spark, odd):
    expected = defaultdict(lambda: defaultdict(list))
    for r in current_reports.current_trade(spark, odd).where("level = 'hs'").collect():
        expected[r.CTY_CODE, int(r.commodity), dt.date(r.year, r.month, 1)][r.flow].append(r.total_value)
    rates = {(r.hts6, r.date_tariff): r.effective_ad_val_rate for r in timeline.staged_tariff_timeline(spark, odd).collect()}
    names = {r.CTY_CODE: r.name for r in oracle(odd, "SELECT CTY_CODE, min(CTY_NAME) AS name FROM (SELECT CTY_CODE, CTY_NAME FROM import_hs UNION ALL SELECT CTY_CODE, CTY_NAME FROM export_hs) GROUP BY 1").itertuples()}
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    for _ in range(2):  # a rerun replaces the table
        found = analysis.gold_layer(spark, odd).collect()
    assert len(found) == len(expected)
    for r in found:
        flows = expected[r.CTY_CODE, r.commodity, r.month]
        bought, sold = total(flows["import"]), total(flows["export"])
        balance = None if bought is None and sold is None else (sold or 0) - (bought or 0)
        assert (r.import_value, r.export_value, r.balance, r.china_tariff, r.CTY_NAME) == (bought, sold, balance, rates.get((r.commodity, r.month)), names[r.CTY_CODE])
    tables = [t.name for t in spark.catalog.listTables(home(spark, odd)[0]) if t.name.endswith("gold_trade")]
    assert len(tables) == 2  # the name and the one copy it reads


def test_port_reach_is_close_to_exact_counts(spark, sf):
    pairs = defaultdict(set)
    latest = {}
    for flow, commodity in (("import", "I_COMMODITY"), ("export", "E_COMMODITY")):
        rows = oracle(sf, f"SELECT DISTINCT PORT, CTY_CODE, {commodity} AS c, CAST(YEAR AS INT) * 12 + CAST(MONTH AS INT) - 1 AS m FROM {flow}_port "
                          "WHERE PORT <> '-' AND CTY_CODE <> '-' AND SUMMARY_LVL = 'DET'")
        latest[flow] = rows.m.max()
        for r in rows.itertuples():
            for ahead in range(12):
                if r.m + ahead <= latest[flow]:
                    pairs[flow, r.PORT, dt.date((r.m + ahead) // 12, (r.m + ahead) % 12 + 1, 1)].add((r.CTY_CODE, r.c))
    found = {(r.flow, r.PORT, r.month): r.pairs for r in analysis.port_reach(spark, sf).collect()}
    assert found.keys() == pairs.keys()
    assert all(abs(found[k] - len(pairs[k])) <= 0.05 * len(pairs[k]) for k in pairs)


def plain_words(text):
    text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return set(re.findall(r"[^\W_]+", text.casefold()))


def test_search_ranks_as_a_full_scan_does(spark, small):
    texts = ["footwear", "PARTS & parts, cotton", "nothing-of-this-kind", "café"]
    rows = oracle(small, "SELECT CAST(I_COMMODITY AS INT) AS c, I_COMMODITY_SDESC AS d FROM import_hs UNION SELECT CAST(E_COMMODITY AS INT), E_COMMODITY_SDESC FROM export_hs")
    described = defaultdict(set)
    for r in rows.itertuples():
        described[r.c].add(r.d)
    words = {c: set().union(*map(plain_words, d)) for c, d in described.items()}
    having = lambda w: sum(w in own for own in words.values())
    expected = []
    for text in texts:
        scores = {c: sum(math.log(len(words) / having(w)) for w in sorted(own & plain_words(text))) for c, own in words.items() if own & plain_words(text)}
        order = sorted(scores, key=lambda c: (-round(scores[c], 9), c))
        expected += [(text, i, c, min(described[c]), pytest.approx(scores[c])) for i, c in enumerate(order, 1)]
    found = sorted((tuple(r) for r in analysis.commodity_search(spark, small, texts).collect()), key=lambda r: (texts.index(r[0]), r[1]))
    assert found == expected and found


def test_words_know_no_case_and_no_accents(spark):
    rows = spark.createDataFrame([(1, "CAFÉ, gemahlen"), (2, "tea_bags 100g"), (2, "Tea"), (3, None)], "commodity int, description string")
    index = search.word_index(rows)
    assert {(r.word, r.commodity, r.description) for r in index.collect()} == {
        ("cafe", 1, "CAFÉ, gemahlen"), ("gemahlen", 1, "CAFÉ, gemahlen"), ("tea", 2, "Tea"), ("bags", 2, "Tea"), ("100g", 2, "Tea")}
    assert [r.commodity for r in search.search(index, ["cafe"]).collect()] == [1]


def test_medians_of_large_and_small_groups(spark):
    from tradelake.operators.outliers import medians
    random = np.random.default_rng(2)
    groups = {"a": random.normal(size=501), "b": random.normal(size=40), "c": np.array([7.25]), "d": np.repeat([1.0, 2.0], 50), "e": np.array([-3.0, 900.0])}
    df = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "k string, v double")
    assert {r.k: (r.median, r.total) for r in medians(df, ["k"], "v").collect()} == {k: (pytest.approx(np.median(v)), len(v)) for k, v in groups.items()}


def test_unusual_unit_values_equal_plain_medians(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    rows = oracle(sf, "SELECT DISTINCT DISTRICT, CTY_CODE, I_COMMODITY, YEAR, MONTH, UNIT_QY1, CAST(GEN_VAL_MO AS DOUBLE) AS v, CAST(GEN_QY1_MO AS DOUBLE) AS q FROM import_hs "
                      "WHERE DISTRICT <> '-' AND CTY_CODE <> '-' AND SUMMARY_LVL = 'DET' AND CAST(GEN_VAL_MO AS DOUBLE) > 0 AND CAST(GEN_QY1_MO AS DOUBLE) > 0")
    groups = defaultdict(list)
    for r in rows.itertuples():
        groups[r.I_COMMODITY, r.UNIT_QY1 if isinstance(r.UNIT_QY1, str) else None].append((r.DISTRICT, r.CTY_CODE, int(r.YEAR), int(r.MONTH), r.v, r.q))
    expected = []
    for (commodity, unit), own in groups.items():
        u = np.log([v / q for *_, v, q in own])
        spread = np.median(abs(u - np.median(u)))
        if len(own) >= 10 and spread >= 1e-9:
            expected += [(*r[:2], commodity, *r[2:4], unit, *r[4:]) for r, x in zip(own, 0.6745 * (u - np.median(u)) / spread, strict=True) if abs(x) > 3.5]
    found = [tuple(r)[:8] for r in analysis.unusual_unit_values(spark, sf).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and found


def test_a_wrong_unit_stands_out(spark):
    from tradelake.operators.outliers import unusual_values
    random = np.random.default_rng(4)
    u = np.round(random.normal(3, 0.2, 200), 6)  # made-up unit values, two of them off by the factor 1000
    u[[5, 150]] += [math.log(1000), -math.log(1000)]
    groups = {"wide": u, "few": u[:9], "flat": np.append(np.ones(20), 9.0)}
    df = spark.createDataFrame([(k, i, float(v)) for k, values in groups.items() for i, v in enumerate(values)], "k string, i int, u double")
    score = 0.6745 * (u - np.median(u)) / np.median(abs(u - np.median(u)))
    expected = {("wide", i): pytest.approx(score[i]) for i in np.flatnonzero(abs(score) > 3.5).tolist()}
    assert {(r.k, r.i): r.score for r in unusual_values(df, ["k"]).collect()} == expected and {("wide", 5), ("wide", 150)} <= expected.keys()
