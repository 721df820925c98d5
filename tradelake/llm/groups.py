"""Joining rows with their groups, of which one may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one in this many rows is a common one, so there are fewer common groups than this.
COMMON = 1000


def with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` that have a group in ``groups``, with its columns other than ``count``, its number of rows.

    Common groups are sent to the rows wherever these are; only rows of other
    groups are shuffled, so no task gets a large group.  Both tables are read
    more than once and should be stored ones.
    """
    many = F.col("count") > rows.count() / COMMON
    common, others = F.broadcast(groups.where(many).drop("count")), groups.where(~many).drop("count")  # fewer than COMMON rows
    rest = rows.join(common.select(keys), keys, "left_anti")
    return rows.join(common, keys).unionByName(rest.join(others, keys))
