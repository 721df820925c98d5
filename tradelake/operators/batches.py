"""Appending landed batches whose column sets differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_batches(batches: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Append batches matching columns by name; a column a batch lacks is NULL
    on its rows.  Nothing is deduplicated.  ``columns`` fixes the output order
    (default: first-seen order)."""
    if not batches:
        raise ValueError("no batches to append")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out.select(*columns) if columns else out
