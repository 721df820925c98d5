"""Tariff timeline jobs: every step of the monthly effective-tariff build, the
stored timeline itself, and the views that put it beside China imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions import columns as fn
from tradelake.functions.columns import strict_int
from tradelake.operators import census, staging, tariffs
from tradelake.schemas import IMPORT
from tradelake.session import home
from tradelake.sources import lake
from tradelake.sources.tables import read_table


def _schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tariff_schedule")


def _prepared(spark, data_dir):
    return tariffs.prepare_schedule(_schedule(spark, data_dir))


def _mapped(spark, data_dir):
    return tariffs.join_surcharge_map(
        tariffs.drop_text_rate_lines(_prepared(spark, data_dir)),
        tariffs.prepare_surcharge_map(read_table(spark, data_dir, "surcharge_map")),
    )


def _lines(spark, data_dir):
    return tariffs.line_rates(read_table(spark, data_dir, "tariff_schedule"), read_table(spark, data_dir, "surcharge_map"))


def schedule_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule reduced to the timeline's ten columns, codes padded, dates parsed."""
    return _prepared(spark, data_dir)


def schedule_drop_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared schedule lines without text-rate (9999.999999) other rates."""
    return tariffs.drop_text_rate_lines(_prepared(spark, data_dir))


def chapter99_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter-99 headings with their surcharge rate and effective dates."""
    return tariffs.chapter99_surcharges(_prepared(spark, data_dir))


def surcharge_map_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surcharge map as (hts8, mapped_99_code) without dots."""
    return tariffs.prepare_surcharge_map(read_table(spark, data_dir, "surcharge_map"))


def schedule_join_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule lines with their mapped chapter-99 heading."""
    return _mapped(spark, data_dir)


def effective_line_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped lines with surcharge, surcharge dates and line-level effective rate."""
    return _lines(spark, data_dir)


def hts6_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rates rolled up to HS6 codes."""
    return tariffs.rollup_hts6(_lines(spark, data_dir))


def expand_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month start each HS6 code's effective range covers."""
    expanded = tariffs.expand_months(tariffs.rollup_hts6(_lines(spark, data_dir)))
    return expanded.select("hts6", "month", F.col("mfn_ad_val_rate").alias("base_mfn_rate"))


def surcharge_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly base rate plus the surcharge where the heading window covers the month."""
    return tariffs.surcharge_timeline(read_table(spark, data_dir, "tariff_schedule"),
                                      read_table(spark, data_dir, "surcharge_map"))


def blanket_monthly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blanket tariff events moved to their month start, one level per month."""
    return tariffs.blanket_monthly_levels(read_table(spark, data_dir, "blanket_events"))


def blanket_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surcharge timeline with the blanket level in force added per month."""
    levels = tariffs.blanket_monthly_levels(read_table(spark, data_dir, "blanket_events"))
    return tariffs.apply_blanket(surcharge_in_force(spark, data_dir), levels)


def build_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline plan, not yet stored."""
    return tariffs.tariff_timeline(read_table(spark, data_dir, "tariff_schedule"),
                                   read_table(spark, data_dir, "surcharge_map"),
                                   read_table(spark, data_dir, "blanket_events"))


def tariff_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly effective tariff per HS6 code and store it as a table."""
    database, root = home(spark, data_dir)
    lake.create_database(spark, database, root)
    return lake.publish(build_timeline(spark, data_dir), database, "tariff_timeline")


def staged_tariff_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed timeline view: integer hts6 and ``date_tariff``."""
    return staging.stage_timeline(build_timeline(spark, data_dir))


def tariff_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each HS6 code's tariff by month from its first month of imports from China on."""
    trade = census.monthly_trade_by_month_start(read_table(spark, data_dir, "import_hs"), IMPORT, "CHINA")
    first = trade.groupBy("hts6").agg(F.min("month").alias("first_month"))
    timeline = staging.stage_timeline(build_timeline(spark, data_dir))
    return (
        timeline.join(first, "hts6", "inner")
        .where(F.col("date_tariff") >= F.col("first_month"))
        .select("hts6", "date_tariff", "base_mfn_rate", "effective_ad_val_rate",
                (F.col("effective_ad_val_rate") * 100).alias("percent_ad_val_rate"))
    )


def trade_vs_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly China imports per HS6 code beside its base and effective tariff, from the code's first import month on."""
    trade = census.monthly_trade_by_month_start(read_table(spark, data_dir, "import_hs"), IMPORT, "CHINA").withColumn("imported", F.lit(True))
    rates = staging.stage_timeline(build_timeline(spark, data_dir)).select(
        "hts6", F.col("date_tariff").alias("month"), "base_mfn_rate", "effective_ad_val_rate")
    first_month = F.min(F.when(F.col("imported"), F.col("month"))).over(Window.partitionBy("hts6"))  # a code's months
    joined = trade.join(rates, ["hts6", "month"], "full").withColumn("first_month", first_month)
    return joined.where(F.col("imported") | (F.col("month") >= F.col("first_month"))).select(
        "hts6", "month", "TOTAL_VAL_MO", "base_mfn_rate", "effective_ad_val_rate",
        (F.col("effective_ad_val_rate") * 100).alias("percent_ad_val_rate"),
    )


def tariff_weighted_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly imports from China and the duty their codes' effective tariff implies.

    Per month: ``import_value`` (all China imports, district totals left out),
    ``covered_value`` (imports of codes with a timeline rate that month),
    ``estimated_duty`` (value times effective rate, summed) and
    ``average_rate`` (duty over covered value).  One equi-join on (code,
    month) and one aggregation per month.
    """
    trade = census.monthly_trade_by_month_start(read_table(spark, data_dir, "import_hs"), IMPORT, "CHINA")
    rates = staging.stage_timeline(build_timeline(spark, data_dir)).select(
        "hts6", F.col("date_tariff").alias("month"), "effective_ad_val_rate")
    joined = trade.join(rates, ["hts6", "month"], "left")
    rated = F.col("effective_ad_val_rate").isNotNull()
    per_month = joined.groupBy("month").agg(
        F.sum("TOTAL_VAL_MO").alias("import_value"),
        F.sum(F.when(rated, F.col("TOTAL_VAL_MO"))).alias("covered_value"),
        F.sum(F.col("TOTAL_VAL_MO") * F.col("effective_ad_val_rate")).alias("estimated_duty"),
    )
    return per_month.select("month", "import_value", "covered_value", "estimated_duty",
                            F.try_divide(F.col("estimated_duty"), F.col("covered_value")).alias("average_rate"))


def tariff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every HS6 code and month whose effective tariff differs from the month before."""
    return tariffs.rate_changes(build_timeline(spark, data_dir))


def imports_around_tariff_changes(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """China imports of a code before and after each change of its effective tariff.

    For every row of ``tariff_changes``: ``value_before`` sums the code's
    monthly China imports in the ``months`` months before the change month,
    ``value_after`` in the change month and the ``months - 1`` after it
    (NULL when no import falls in the window).  An equi-join on the code with
    a month-range condition: each code meets only its own months.
    """
    trade = census.monthly_trade_by_month_start(read_table(spark, data_dir, "import_hs"), IMPORT, "CHINA")
    # Changes are found on the text code, whose hash partitioning the HS6
    # rollup already produced (no extra shuffle for the window), then keyed
    # by the integer code the trade side uses.
    changes = tariffs.rate_changes(build_timeline(spark, data_dir)).withColumn(
        "hts6", strict_int("hts6", "hts6"))
    t = trade.select(F.col("hts6").alias("_code"), F.col("month").alias("_trade_month"), "TOTAL_VAL_MO")
    start, end = F.add_months(F.col("month"), -months), F.add_months(F.col("month"), months)
    joined = changes.join(t, (changes["hts6"] == t["_code"]) & (t["_trade_month"] >= start)
                          & (t["_trade_month"] < end), "left")
    before = F.col("_trade_month") < F.col("month")
    return joined.groupBy("hts6", "month", "previous_rate", "effective_ad_val_rate").agg(
        F.sum(F.when(before, F.col("TOTAL_VAL_MO"))).alias("value_before"),
        F.sum(F.when(~before, F.col("TOTAL_VAL_MO"))).alias("value_after"),
    )


# Column-function value tables over the schedule.

def hts_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored tariff line code beside its padded 8-digit and 6-digit forms."""
    hts8 = fn.pad_hts8("hts8")
    return _schedule(spark, data_dir).select(F.col("hts8").alias("raw_hts8"), hts8.alias("hts8"),
                                             fn.hts6_of(hts8).alias("hts6"))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct effective-date text of the schedule and the date it states."""
    s = _schedule(spark, data_dir)
    raw = s.select(F.col("begin_effect_date").alias("raw")).unionByName(
        s.select(F.col("end_effective_date").alias("raw"))).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", fn.parse_effective_date("raw").alias("parsed"))


def cap_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct parsed end date and its value capped at the timeline cutoff."""
    ends = (_schedule(spark, data_dir).select(fn.parse_effective_date("end_effective_date").alias("end_date"))
            .where(F.col("end_date").isNotNull()).distinct())
    return ends.select("end_date", fn.cap_date("end_date").alias("capped"))


def percent_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rate text of the schedule and the percentage it states."""
    texts = _schedule(spark, data_dir).select(F.col("mfn_text_rate").alias("text")).where(
        F.col("text").isNotNull()).distinct()
    return texts.select("text", fn.percent_from_text("text").alias("rate"))


_PREPARED_SQL = r"""
WITH prepared AS (
  SELECT hts8, substr(hts8, 1, 6) AS hts6, brief_description, mfn_text_rate,
         CASE WHEN isnan(mfn_ad_val_rate) THEN NULL ELSE mfn_ad_val_rate END AS mfn_ad_val_rate,
         CASE WHEN isnan(mfn_specific_rate) THEN NULL ELSE mfn_specific_rate END AS mfn_specific_rate,
         CASE WHEN isnan(mfn_other_rate) THEN NULL ELSE mfn_other_rate END AS mfn_other_rate,
         coalesce(try_strptime(begin_effect_date, '%m/%d/%Y'), try_strptime(begin_effect_date, '%Y-%m-%d'),
                  try_strptime(begin_effect_date, '%d-%b-%Y'))::DATE AS begin_effect_date,
         coalesce(try_strptime(end_effective_date, '%m/%d/%Y'), try_strptime(end_effective_date, '%Y-%m-%d'),
                  try_strptime(end_effective_date, '%d-%b-%Y'))::DATE AS end_effective_date,
         additional_duty
  FROM (SELECT * REPLACE (CASE WHEN length(hts8) < 8 THEN lpad(hts8, 8, '0') ELSE hts8 END AS hts8)
        FROM tariff_schedule)
), goods AS (
  SELECT * FROM prepared WHERE mfn_other_rate IS DISTINCT FROM 9999.999999
), ch99 AS (
  SELECT hts8,
         CASE WHEN mfn_ad_val_rate IS NULL THEN 0.0
              WHEN mfn_ad_val_rate < 9999 THEN mfn_ad_val_rate
              ELSE coalesce(TRY_CAST(nullif(regexp_extract(mfn_text_rate, '([0-9]+(\.[0-9]+)?)[ \t\n\x0B\f\r]*%', 1), '') AS DOUBLE) / 100.0, 0.0)
         END AS surcharge_rate,
         begin_effect_date, end_effective_date
  FROM prepared WHERE starts_with(hts8, '99')
), map AS (
  SELECT replace(hts_code, '.', '') AS hts8, replace(heading_99, '.', '') AS mapped_99_code FROM surcharge_map
), mapped AS (
  SELECT g.*, m.mapped_99_code FROM goods g JOIN map m ON g.hts8 = m.hts8
), lines AS (
  SELECT m.*, c.surcharge_rate, c.begin_effect_date AS begin_effect_date_99,
         c.end_effective_date AS end_effective_date_99,
         m.mfn_ad_val_rate + coalesce(c.surcharge_rate, 0.0) AS effective_ad_val_rate
  FROM mapped m LEFT JOIN ch99 c ON m.mapped_99_code = c.hts8
), rollup AS (
  SELECT hts6, avg(mfn_ad_val_rate) AS mfn_ad_val_rate, avg(effective_ad_val_rate) AS effective_ad_val_rate,
         avg(mfn_specific_rate) AS mfn_specific_rate, avg(mfn_other_rate) AS mfn_other_rate,
         avg(surcharge_rate) AS surcharge_rate, min(begin_effect_date) AS begin_effect_date,
         CASE WHEN max(end_effective_date) > DATE '2025-12-31' THEN DATE '2025-12-31' ELSE max(end_effective_date) END AS end_effective_date,
         min(begin_effect_date_99) AS begin_effect_date_99,
         CASE WHEN max(end_effective_date_99) > DATE '2025-12-31' THEN DATE '2025-12-31' ELSE max(end_effective_date_99) END AS end_effective_date_99
  FROM lines GROUP BY hts6
), months AS (
  SELECT r.*, CAST(m AS DATE) AS month
  FROM rollup r,
       LATERAL (SELECT unnest(generate_series(
           CASE WHEN date_trunc('month', r.begin_effect_date) = r.begin_effect_date THEN r.begin_effect_date
                ELSE date_trunc('month', r.begin_effect_date) + INTERVAL 1 MONTH END,
           r.end_effective_date, INTERVAL 1 MONTH)) AS m)
  WHERE r.begin_effect_date IS NOT NULL AND r.end_effective_date IS NOT NULL
), in_force AS (
  SELECT hts6, month, mfn_ad_val_rate AS base_mfn_rate,
         CASE WHEN begin_effect_date_99 IS NOT NULL AND end_effective_date_99 IS NOT NULL
                   AND month BETWEEN begin_effect_date_99 AND end_effective_date_99
              THEN coalesce(surcharge_rate, 0.0) ELSE 0.0 END AS surcharge_rate
  FROM months
), levels AS (
  SELECT date_trunc('month', event_date)::DATE AS month,
         arg_max(tariff, (event_date, position)) AS tariff,
         arg_max(description, (event_date, position)) AS description
  FROM blanket_events GROUP BY 1
), with_blanket AS (
  SELECT f.hts6, f.month, f.base_mfn_rate, f.surcharge_rate,
         coalesce((SELECT l.tariff FROM levels l WHERE l.month <= f.month ORDER BY l.month DESC LIMIT 1), 0.0) AS blanket_rate
  FROM in_force f
), timeline AS (
  SELECT hts6, month, base_mfn_rate, surcharge_rate,
         base_mfn_rate + surcharge_rate + blanket_rate AS effective_ad_val_rate
  FROM with_blanket
), trade AS (
  SELECT CAST(I_COMMODITY AS INTEGER) AS hts6, make_date(CAST(YEAR AS INTEGER), CAST(MONTH AS INTEGER), 1) AS month,
         sum(CAST(GEN_VAL_MO AS DOUBLE)) AS TOTAL_VAL_MO
  FROM import_hs WHERE CTY_NAME = 'CHINA' AND DIST_NAME IS DISTINCT FROM 'TOTAL FOR ALL DISTRICTS'
  GROUP BY 1, 2
), first_trade AS (
  SELECT hts6, min(month) AS first_month FROM trade GROUP BY hts6
), staged AS (
  SELECT CAST(hts6 AS INTEGER) AS hts6, month AS date_tariff, base_mfn_rate, surcharge_rate, effective_ad_val_rate
  FROM timeline
)
"""

SCHEDULE_PREPARE_SQL = _PREPARED_SQL + "SELECT * FROM prepared"
SCHEDULE_DROP_SENTINEL_SQL = _PREPARED_SQL + "SELECT * FROM goods"
CHAPTER99_SURCHARGES_SQL = _PREPARED_SQL + "SELECT * FROM ch99"
SURCHARGE_MAP_PREPARE_SQL = _PREPARED_SQL + "SELECT * FROM map"
SCHEDULE_JOIN_MAP_SQL = _PREPARED_SQL + "SELECT * FROM mapped"
EFFECTIVE_LINE_RATE_SQL = _PREPARED_SQL + """
SELECT hts8, hts6, brief_description, mfn_text_rate, mfn_ad_val_rate, mfn_specific_rate, mfn_other_rate,
       begin_effect_date, end_effective_date, additional_duty, mapped_99_code, surcharge_rate,
       begin_effect_date_99, end_effective_date_99, effective_ad_val_rate
FROM lines
"""
HTS6_ROLLUP_SQL = _PREPARED_SQL + "SELECT * FROM rollup"
EXPAND_MONTHS_SQL = _PREPARED_SQL + "SELECT hts6, month, mfn_ad_val_rate AS base_mfn_rate FROM months"
SURCHARGE_IN_FORCE_SQL = _PREPARED_SQL + """
SELECT hts6, month, base_mfn_rate, surcharge_rate, base_mfn_rate + surcharge_rate AS effective_ad_val_rate
FROM in_force
"""
BLANKET_MONTHLY_LEVELS_SQL = _PREPARED_SQL + "SELECT * FROM levels"
BLANKET_ASOF_SQL = _PREPARED_SQL + """
SELECT hts6, month, base_mfn_rate, surcharge_rate, blanket_rate,
       base_mfn_rate + surcharge_rate + blanket_rate AS effective_ad_val_rate
FROM with_blanket
"""
TARIFF_TIMELINE_SQL = _PREPARED_SQL + "SELECT * FROM timeline"
STAGED_TARIFF_TIMELINE_SQL = _PREPARED_SQL + "SELECT * FROM staged"
TARIFF_SERIES_SQL = _PREPARED_SQL + """
SELECT s.hts6, s.date_tariff, s.base_mfn_rate, s.effective_ad_val_rate, s.effective_ad_val_rate * 100 AS percent_ad_val_rate
FROM staged s JOIN first_trade f ON s.hts6 = f.hts6 WHERE s.date_tariff >= f.first_month
"""
TRADE_VS_TARIFF_SQL = _PREPARED_SQL + """
SELECT coalesce(t.hts6, x.hts6) AS hts6, coalesce(t.month, x.month) AS month, t.TOTAL_VAL_MO,
       x.base_mfn_rate, x.effective_ad_val_rate, x.effective_ad_val_rate * 100 AS percent_ad_val_rate
FROM trade t
FULL OUTER JOIN (SELECT s.hts6, s.date_tariff AS month, s.base_mfn_rate, s.effective_ad_val_rate
                 FROM staged s JOIN first_trade f ON s.hts6 = f.hts6 WHERE s.date_tariff >= f.first_month) x
  ON t.hts6 = x.hts6 AND t.month = x.month
"""
TARIFF_WEIGHTED_IMPORTS_SQL = _PREPARED_SQL + """
SELECT month, import_value, covered_value, estimated_duty,
       CASE WHEN covered_value = 0 THEN NULL ELSE estimated_duty / covered_value END AS average_rate
FROM (SELECT t.month, sum(t.TOTAL_VAL_MO) AS import_value,
             sum(CASE WHEN s.effective_ad_val_rate IS NOT NULL THEN t.TOTAL_VAL_MO END) AS covered_value,
             sum(t.TOTAL_VAL_MO * s.effective_ad_val_rate) AS estimated_duty
      FROM trade t LEFT JOIN staged s ON t.hts6 = s.hts6 AND t.month = s.date_tariff
      GROUP BY t.month)
"""
TARIFF_CHANGES_SQL = _PREPARED_SQL + """
SELECT hts6, month, previous_rate, effective_ad_val_rate, effective_ad_val_rate - previous_rate AS change
FROM (SELECT hts6, month, effective_ad_val_rate,
             lag(effective_ad_val_rate) OVER (PARTITION BY hts6 ORDER BY month) AS previous_rate,
             lag(month) OVER (PARTITION BY hts6 ORDER BY month) AS previous_month
      FROM timeline)
WHERE previous_month IS NOT NULL AND effective_ad_val_rate IS DISTINCT FROM previous_rate
"""
IMPORTS_AROUND_TARIFF_CHANGES_SQL = _PREPARED_SQL + """
, changes AS (
  SELECT hts6, date_tariff AS month, previous_rate, effective_ad_val_rate FROM (
    SELECT hts6, date_tariff, effective_ad_val_rate,
           lag(effective_ad_val_rate) OVER (PARTITION BY hts6 ORDER BY date_tariff) AS previous_rate,
           lag(date_tariff) OVER (PARTITION BY hts6 ORDER BY date_tariff) AS previous_month
    FROM staged)
  WHERE previous_month IS NOT NULL AND effective_ad_val_rate IS DISTINCT FROM previous_rate
)
SELECT c.hts6, c.month, c.previous_rate, c.effective_ad_val_rate,
       sum(CASE WHEN t.month < c.month THEN t.TOTAL_VAL_MO END) AS value_before,
       sum(CASE WHEN t.month >= c.month THEN t.TOTAL_VAL_MO END) AS value_after
FROM changes c
LEFT JOIN trade t ON t.hts6 = c.hts6 AND t.month >= c.month - INTERVAL 3 MONTH AND t.month < c.month + INTERVAL 3 MONTH
GROUP BY c.hts6, c.month, c.previous_rate, c.effective_ad_val_rate
"""
HTS_NORMALIZE_SQL = """
SELECT hts8 AS raw_hts8, p AS hts8, substr(p, 1, 6) AS hts6
FROM (SELECT hts8, CASE WHEN length(hts8) < 8 THEN lpad(hts8, 8, '0') ELSE hts8 END AS p FROM tariff_schedule)
"""
COERCE_DATES_SQL = """
SELECT raw, coalesce(try_strptime(raw, '%m/%d/%Y'), try_strptime(raw, '%Y-%m-%d'), try_strptime(raw, '%d-%b-%Y'))::DATE AS parsed
FROM (SELECT DISTINCT raw FROM (SELECT begin_effect_date AS raw FROM tariff_schedule
                                UNION ALL SELECT end_effective_date FROM tariff_schedule) WHERE raw IS NOT NULL)
"""
CAP_END_DATES_SQL = """
SELECT end_date, CASE WHEN end_date > DATE '2025-12-31' THEN DATE '2025-12-31' ELSE end_date END AS capped
FROM (SELECT DISTINCT coalesce(try_strptime(end_effective_date, '%m/%d/%Y'), try_strptime(end_effective_date, '%Y-%m-%d'),
                               try_strptime(end_effective_date, '%d-%b-%Y'))::DATE AS end_date
      FROM tariff_schedule) WHERE end_date IS NOT NULL
"""
PERCENT_FROM_TEXT_SQL = r"""
SELECT text, coalesce(TRY_CAST(nullif(regexp_extract(text, '([0-9]+(\.[0-9]+)?)[ \t\n\x0B\f\r]*%', 1), '') AS DOUBLE) / 100.0, 0.0) AS rate
FROM (SELECT DISTINCT mfn_text_rate AS text FROM tariff_schedule WHERE mfn_text_rate IS NOT NULL)
"""
