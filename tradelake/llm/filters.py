"""Filters of fixed size that tell which hashes are surely not in a set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: 8 MB, however large the set is.  The fuller it is, the less it spares.
LOG_BITS = 26


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each hash of the only column, as 64-bit words."""
    bits = hashes.toDF("hash").select(F.shiftrightunsigned("hash", 64 - LOG_BITS).alias("bit"))
    words = bits.selectExpr("CAST(bit DIV 64 AS int) AS word", "shiftleft(1L, CAST(bit % 64 AS int)) AS mask")
    found = words.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()  # 2**20 rows at most, as arrays
    out = np.zeros(1 << (LOG_BITS - 6), np.int64)
    out[found["word"].to_numpy()] = found["mask"].to_numpy()
    return out.view(np.uint64)


def maybe_in(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that the set surely lacks."""
    bit = hashes >> np.uint64(64 - LOG_BITS)
    return (filter_[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
