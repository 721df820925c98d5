"""The monthly effective-tariff timeline.

From a tariff schedule, a map of tariff lines to chapter-99 surcharge
headings, and dated economy-wide ("blanket") tariff events, build one row per
HS6 code and month with the base MFN rate, the surcharge in force and the
effective ad valorem rate.

Plan shape: the schedule and the map are joined on the padded 8-digit code,
the heading join attaches surcharges, one aggregation rolls lines up to HS6,
and a generator expands each HS6 range into months.  The blanket levels become
a month calendar (one row per month, bounded by the calendar) joined on month.
No step compares rows pairwise or scans events per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import (
    TIMELINE_CUTOFF,
    cap_date,
    first_month_start_on_or_after,
    hts6_of,
    pad_hts8,
    parse_effective_date,
    percent_from_text,
    strip_dots,
)
from tradelake.sources.tables import nan_to_null

# Rate value meaning "the rate is given in the text" (mfn_other_rate, mfn_ad_val_rate).
TEXT_RATE_SENTINEL = 9999.999999
# Ad valorem rates at or above this are text rates, not numbers.
TEXT_RATE_THRESHOLD = 9999.0
SURCHARGE_CHAPTER = "99"

PREPARED_COLUMNS = [
    "hts8", "hts6", "brief_description", "mfn_text_rate", "mfn_ad_val_rate", "mfn_specific_rate",
    "mfn_other_rate", "begin_effect_date", "end_effective_date", "additional_duty",
]


def prepare_schedule(schedule: DataFrame) -> DataFrame:
    """The ten timeline columns: padded ``hts8``, its ``hts6``, rates with NaN as
    NULL, and both effective dates parsed."""
    hts8 = pad_hts8("hts8")
    return schedule.select(
        hts8.alias("hts8"),
        hts6_of(hts8).alias("hts6"),
        "brief_description",
        "mfn_text_rate",
        nan_to_null(F.col("mfn_ad_val_rate")).alias("mfn_ad_val_rate"),
        nan_to_null(F.col("mfn_specific_rate")).alias("mfn_specific_rate"),
        nan_to_null(F.col("mfn_other_rate")).alias("mfn_other_rate"),
        parse_effective_date("begin_effect_date").alias("begin_effect_date"),
        parse_effective_date("end_effective_date").alias("end_effective_date"),
        "additional_duty",
    )


def drop_text_rate_lines(prepared: DataFrame) -> DataFrame:
    """Drop lines whose ``mfn_other_rate`` is the text-rate sentinel; NULL stays.

    Only ``mfn_other_rate`` is tested: a sentinel in ``mfn_ad_val_rate`` alone
    passes and reaches the HS6 means, as in the source data's convention.
    """
    return prepared.where(~F.col("mfn_other_rate").eqNullSafe(TEXT_RATE_SENTINEL))


def chapter99_surcharges(prepared: DataFrame) -> DataFrame:
    """Chapter-99 headings with their surcharge rate and dates.

    The rate is ``mfn_ad_val_rate`` when it is a number, the first percentage
    in ``mfn_text_rate`` when it is a text rate, and 0 when it is missing.
    Must read the schedule *before* :func:`drop_text_rate_lines`, since text
    rate headings carry the sentinel.
    """
    ad = F.col("mfn_ad_val_rate")
    rate = (
        F.when(ad.isNull(), F.lit(0.0))
        .when(ad < TEXT_RATE_THRESHOLD, ad)
        .otherwise(percent_from_text("mfn_text_rate"))
    )
    return prepared.where(F.col("hts8").startswith(SURCHARGE_CHAPTER)).select(
        "hts8", rate.alias("surcharge_rate"), "begin_effect_date", "end_effective_date")


def prepare_surcharge_map(mapping: DataFrame) -> DataFrame:
    """Map columns by position as (``hts8``, ``mapped_99_code``), dots removed."""
    first, second = mapping.columns[0], mapping.columns[1]
    return mapping.select(strip_dots(first).alias("hts8"), strip_dots(second).alias("mapped_99_code"))


def join_surcharge_map(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attach each line's chapter-99 heading; unmapped lines drop out and
    repeated map rows multiply, as an inner join does."""
    return lines.join(mapping, "hts8", "inner").select(*PREPARED_COLUMNS, "mapped_99_code")


def effective_line_rates(mapped: DataFrame, surcharges: DataFrame) -> DataFrame:
    """Add the heading's surcharge and dates, and the line's effective rate
    (MFN rate plus surcharge, a missing surcharge counting as 0)."""
    heading = surcharges.select(
        F.col("hts8").alias("mapped_99_code"),
        "surcharge_rate",
        F.col("begin_effect_date").alias("begin_effect_date_99"),
        F.col("end_effective_date").alias("end_effective_date_99"),
    )
    joined = mapped.join(heading, "mapped_99_code", "left")
    return joined.select(
        *PREPARED_COLUMNS, "mapped_99_code", "surcharge_rate", "begin_effect_date_99", "end_effective_date_99",
        (F.col("mfn_ad_val_rate") + F.coalesce(F.col("surcharge_rate"), F.lit(0.0))).alias("effective_ad_val_rate"),
    )


def rollup_hts6(lines: DataFrame, cutoff: dt.date = TIMELINE_CUTOFF) -> DataFrame:
    """Per HS6: NULL-skipping means of the rates, the widest line and surcharge
    date ranges, with both end dates capped at ``cutoff``.

    Unmatched lines have a NULL surcharge (skipped by its mean) but an
    effective rate equal to their MFN rate (counted in that mean).
    """
    agg = lines.groupBy("hts6").agg(
        F.avg("mfn_ad_val_rate").alias("mfn_ad_val_rate"),
        F.avg("effective_ad_val_rate").alias("effective_ad_val_rate"),
        F.avg("mfn_specific_rate").alias("mfn_specific_rate"),
        F.avg("mfn_other_rate").alias("mfn_other_rate"),
        F.avg("surcharge_rate").alias("surcharge_rate"),
        F.min("begin_effect_date").alias("begin_effect_date"),
        F.max("end_effective_date").alias("end_effective_date"),
        F.min("begin_effect_date_99").alias("begin_effect_date_99"),
        F.max("end_effective_date_99").alias("end_effective_date_99"),
    )
    return agg.select(
        "hts6", "mfn_ad_val_rate", "effective_ad_val_rate", "mfn_specific_rate", "mfn_other_rate",
        "surcharge_rate", "begin_effect_date",
        cap_date("end_effective_date", cutoff).alias("end_effective_date"),
        "begin_effect_date_99",
        cap_date("end_effective_date_99", cutoff).alias("end_effective_date_99"),
    )


def expand_months(rollup: DataFrame) -> DataFrame:
    """One row per HS6 and month start within [begin, end].

    A mid-month begin starts at the next month; a NULL bound or a range that
    holds no month start gives no rows.  The rollup's other columns are
    carried along, so later steps need no join back.
    """
    first = first_month_start_on_or_after("begin_effect_date")
    end = F.col("end_effective_date")
    months = F.when(first <= end, F.sequence(first, end, F.expr("interval 1 month")))
    return rollup.select("*", F.explode(months).alias("month"))


def apply_surcharge_window(expanded: DataFrame) -> DataFrame:
    """Surcharge in force only in months inside the heading window.

    Outside the window (or with a NULL bound) the surcharge is 0 and the
    effective rate is the base MFN rate.
    """
    m = F.col("month")
    in_force = (F.col("begin_effect_date_99").isNotNull() & F.col("end_effective_date_99").isNotNull()
                & (m >= F.col("begin_effect_date_99")) & (m <= F.col("end_effective_date_99")))
    surcharge = F.when(in_force, F.coalesce(F.col("surcharge_rate"), F.lit(0.0))).otherwise(F.lit(0.0))
    return expanded.select(
        "hts6", "month",
        F.col("mfn_ad_val_rate").alias("base_mfn_rate"),
        surcharge.alias("surcharge_rate"),
        (F.col("mfn_ad_val_rate") + surcharge).alias("effective_ad_val_rate"),
    )


def blanket_monthly_levels(events: DataFrame) -> DataFrame:
    """One blanket level per month start: the event with the latest date in the
    month wins, the highest list position breaking ties.  Not summed."""
    return (
        events.groupBy(F.trunc("event_date", "month").alias("month"))
        .agg(F.max_by(F.struct("tariff", "description"), F.struct("event_date", "position")).alias("e"))
        .select("month", "e.tariff", "e.description")
    )


def blanket_calendar(events: DataFrame, until: dt.date = TIMELINE_CUTOFF) -> DataFrame:
    """The blanket level in force in every month from the first event to ``until``.

    Each event is spread over the months from its own month start to
    ``until``; per month, the latest event (by date, then list position)
    wins.  That is the level of the latest event month at or before the
    month, so the monthly levels need no separate pass.  The result has at
    most one row per calendar month: its size is bounded by the time span,
    not by the data.  ``events`` needs ``event_date``, ``position`` and
    ``tariff``; monthly levels (``month``, ``tariff``) are accepted too.
    """
    if "event_date" not in events.columns:
        events = events.select(F.col("month").alias("event_date"), F.lit(0).alias("position"), "tariff")
    last = F.trunc(F.lit(until), "month")
    first = F.trunc("event_date", "month")
    spread = events.select(
        "tariff", "event_date", "position",
        F.explode(F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))).alias("month"),
    )
    return spread.groupBy("month").agg(
        F.max_by("tariff", F.struct("event_date", "position")).alias("blanket_rate"))


def apply_blanket(timeline: DataFrame, events: DataFrame, until: dt.date = TIMELINE_CUTOFF) -> DataFrame:
    """Add the blanket level in force in each month (0 before the first) to the
    effective rate.  Row count is unchanged: the calendar is unique on month.
    ``events`` are blanket events or monthly levels (see :func:`blanket_calendar`)."""
    # The calendar holds at most one row per month up to ``until``, a size
    # bounded by the time span, so it is broadcast and the timeline side is
    # never shuffled for this join.
    calendar = F.broadcast(blanket_calendar(events, until))
    joined = timeline.join(calendar, "month", "left")
    blanket = F.coalesce(F.col("blanket_rate"), F.lit(0.0))
    return joined.select(
        "hts6", "month", "base_mfn_rate", "surcharge_rate",
        blanket.alias("blanket_rate"),
        (F.col("effective_ad_val_rate") + blanket).alias("effective_ad_val_rate"),
    )


def line_rates(schedule: DataFrame, mapping: DataFrame) -> DataFrame:
    """Schedule and surcharge map to line-level effective rates."""
    prepared = prepare_schedule(schedule)
    surcharges = chapter99_surcharges(prepared)
    mapped = join_surcharge_map(drop_text_rate_lines(prepared), prepare_surcharge_map(mapping))
    return effective_line_rates(mapped, surcharges)


def surcharge_timeline(schedule: DataFrame, mapping: DataFrame, cutoff: dt.date = TIMELINE_CUTOFF) -> DataFrame:
    """Monthly base and surcharge rates per HS6, before blanket tariffs."""
    return apply_surcharge_window(expand_months(rollup_hts6(line_rates(schedule, mapping), cutoff)))


def tariff_timeline(schedule: DataFrame, mapping: DataFrame, events: DataFrame,
                    cutoff: dt.date = TIMELINE_CUTOFF) -> DataFrame:
    """``(hts6, month, base_mfn_rate, surcharge_rate, effective_ad_val_rate)``."""
    with_blanket = apply_blanket(surcharge_timeline(schedule, mapping, cutoff), events, cutoff)
    return with_blanket.drop("blanket_rate")


def rate_changes(timeline: DataFrame) -> DataFrame:
    """Months in which a code's effective rate differs from its previous
    timeline month: (hts6, month, previous_rate, effective_ad_val_rate, change).

    A window per code ordered by month; each window group holds one code's
    months, a size bounded by the calendar.
    """
    w = Window.partitionBy("hts6").orderBy("month")
    prev = timeline.select("hts6", "month", "effective_ad_val_rate",
                           F.lag("effective_ad_val_rate").over(w).alias("previous_rate"),
                           F.lag("month").over(w).alias("_previous_month"))
    changed = prev.where(F.col("_previous_month").isNotNull()
                         & ~F.col("effective_ad_val_rate").eqNullSafe(F.col("previous_rate")))
    return changed.select("hts6", "month", "previous_rate", "effective_ad_val_rate",
                          (F.col("effective_ad_val_rate") - F.col("previous_rate")).alias("change"))
