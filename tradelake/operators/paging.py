"""Stable pages of a result: a total order, then offset and limit.

``orderBy(...).offset(m).limit(n)`` is planned as a top-k
(``TakeOrderedAndProject``): every task keeps only its best ``m + n`` rows, so
serving a page never sorts or shuffles the whole table.

With an offset, a deep page still gathers all rows before it.  A reader that goes
from page to page passes a :class:`Bookmark` instead: the next page begins at a
filter on the last row's values, however many pages there were.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bookmark:
    """Where a page ended: the last row's values in page order, and how many equal rows were shown."""

    values: tuple
    copies: int = 1


def filter_on(df: DataFrame, **equalities) -> DataFrame:
    """Equality filters; a value of None, '' or 0 switches its filter off."""
    for column, value in equalities.items():
        if value not in (None, "", 0):
            df = df.where(F.col(column) == F.lit(value))
    return df


def page(df: DataFrame, limit: int = 10, offset: int = 0, order: Sequence[str] | None = None) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of ``df`` ordered by ``order``
    (default: every column in order), ascending with NULLs first."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    keys = list(order) if order is not None else df.columns
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in keys])
    return ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)


def bookmark(rows: Sequence[Row], before: Bookmark | None = None, order: Sequence[str] | None = None) -> Bookmark | None:
    """The bookmark after a page's collected ``rows``; ``before`` is the one that the page began at."""
    if not rows:
        return before
    keys = [tuple(row[c] for c in order) if order else tuple(row) for row in rows]
    copies = next((i for i, key in enumerate(reversed(keys)) if key != keys[-1]), len(keys))
    if before and copies == len(keys) and keys[-1] == before.values:
        copies += before.copies
    return Bookmark(keys[-1], copies)


def _at_or_after(keys: Sequence[str], values: Sequence) -> Column:
    """True for rows that sort, NULLs first, with ``values`` or after them."""
    rest = F.lit(True)
    for key, value in reversed(list(zip(keys, values, strict=True))):
        later = F.col(key).isNotNull() if value is None else F.col(key) > F.lit(value)
        rest = F.coalesce(later, F.lit(False)) | (F.col(key).eqNullSafe(F.lit(value)) & rest)
    return rest


def next_page(df: DataFrame, after: Bookmark | None = None, limit: int = 10, order: Sequence[str] | None = None) -> DataFrame:
    """The ``limit`` rows that follow ``after``, in the order of :func:`page`; together, such pages equal those by offset."""
    keys = list(order) if order is not None else df.columns
    if after is None:
        return page(df, limit, 0, keys)
    if after.values[0] is not None:
        df = df.where(F.col(keys[0]) >= F.lit(after.values[0]))  # a plain range, which can reach the scan
    return page(df.where(_at_or_after(keys, after.values)), limit, after.copies, keys)
