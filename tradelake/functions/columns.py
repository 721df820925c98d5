"""Column derivations used across the lake.

Each function maps Columns to a Column built only from Spark's built-in
expressions, so whole-stage code generation covers them and nothing runs in
Python on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The month the monthly tariff timeline stops at (inclusive end date).
TIMELINE_CUTOFF = dt.date(2025, 12, 31)

# Effective-date formats found in tariff schedules: M/D/YYYY, YYYY-MM-DD, DD-Mon-YYYY.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "d-MMM-yyyy")

# A product code is an HS section when it starts like '84-85_'.
HS_SECTION_PATTERN = r"^[0-9]{2}-[0-9]{2}_"
# UNCTAD stage-of-processing groups: 'UNCTAD-SoP1' .. 'UNCTAD-SoP9'.
SOP_PATTERN = r"^UNCTAD-SoP[0-9]$"

# First number followed by optional white space and a percent sign.
PERCENT_PATTERN = r"([0-9]+(\.[0-9]+)?)[ \t\n\x0B\f\r]*%"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str, what: str = "code") -> Column:
    """Cast text to int, failing the job on text that is not an integer.

    The failure does not depend on ``spark.sql.ansi.enabled``: junk raises
    instead of silently becoming NULL.
    """
    c = _col(c)
    parsed = c.try_cast("int")
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"not an integer {what}: '"), c, F.lit("'"))).cast("int"))
        .otherwise(parsed)
    )


def strict_double(c: Column | str, what: str = "measure") -> Column:
    """Cast text to double, failing the job on text that is not a number."""
    c = _col(c)
    parsed = c.try_cast("double")
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"not a number {what}: '"), c, F.lit("'"))).cast("double"))
        .otherwise(parsed)
    )


def dash_cast(c: Column | str) -> Column:
    """Census code text to int: '-' (a subtotal marker) and NULL become NULL.

    Leading zeros are dropped ('0042' is 42); any other non-integer text fails.
    """
    return strict_int(F.nullif(_col(c), F.lit("-")))


def pad_hts8(c: Column | str) -> Column:
    """Zero-pad a tariff line code on the left to 8 characters, never truncating."""
    c = _col(c)
    return F.when(F.length(c) < 8, F.lpad(c, 8, "0")).otherwise(c)


def hts6_of(hts8: Column | str) -> Column:
    """The six-digit HS code of a padded tariff line code."""
    return F.substring(_col(hts8), 1, 6)


def parse_effective_date(c: Column | str) -> Column:
    """Parse effective-date text written in any of :data:`DATE_FORMATS`.

    Empty text, placeholders such as 'n/a' or 'TBD' and impossible dates such
    as 00/00/0000 give NULL.  Far-future dates (12/31/9999) parse as they are.
    Month abbreviations match in any case.
    """
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in DATE_FORMATS])


def percent_from_text(c: Column | str) -> Column:
    """The first 'N%' or 'N.N %' in free rate text as a fraction; 0 if none or NULL."""
    c = _col(c)
    number = F.regexp_extract(c, PERCENT_PATTERN, 1)
    return F.coalesce(F.nullif(number, F.lit("")).try_cast("double") / 100.0, F.lit(0.0))


def cap_date(c: Column | str, cutoff: dt.date = TIMELINE_CUTOFF) -> Column:
    """Dates after ``cutoff`` become ``cutoff``; NULL stays NULL.

    ``least`` is not used on purpose: it skips NULL and would turn a missing
    end date into the cutoff.
    """
    c = _col(c)
    return F.when(c > F.lit(cutoff), F.lit(cutoff)).otherwise(c)


def is_hs_section(code: Column | str) -> Column:
    return _col(code).rlike(HS_SECTION_PATTERN)


def classify_product(code: Column | str) -> Column:
    """'HS' for HS sections, 'SoP' for UNCTAD stages of processing, else 'Broad'."""
    code = _col(code)
    return (
        F.when(is_hs_section(code), F.lit("HS"))
        .when(code.rlike(SOP_PATTERN) & (F.length(code) == 11), F.lit("SoP"))
        .otherwise(F.lit("Broad"))
    )


def product_label(code: Column | str) -> Column:
    """Readable label: the name token of an HS section code ('84-85_MachElectr' ->
    'MachElectr'); every other code is its own label."""
    code = _col(code)
    return F.when(is_hs_section(code), F.split_part(code, F.lit("_"), F.lit(2))).otherwise(code)


def log_value(c: Column | str) -> Column:
    """log10 of a positive total; NULL for NULL, zero or negative totals."""
    c = _col(c)
    return F.when(c > 0, F.log10(c))


def month_start(year: Column | str, month: Column | str) -> Column:
    """The first day of the month given by integer year and month columns."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def first_month_start_on_or_after(d: Column | str) -> Column:
    """The first day of a month that is on or after date ``d``."""
    d = _col(d)
    start = F.trunc(d, "month")
    return F.when(start == d, d).otherwise(F.add_months(start, 1))


def strip_dots(c: Column | str) -> Column:
    """Remove every '.' from a dotted code (a literal, not a regex)."""
    return F.translate(_col(c), ".", "")
