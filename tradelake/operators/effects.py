"""How trade reacts to tariffs: least squares with a constant for every code and every month.

The constants are not fitted one by one.  Deviations from each code's mean take
out the codes; the months' constants then follow from one linear system with an
equation per month, whose coefficients are sums over the codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_sums(observations: DataFrame, months: list) -> np.ndarray:
    """The system's coefficients and, in the last two columns, its right-hand sides for ``y`` and ``x``.

    ``observations`` has ``code``, ``month``, ``y`` and ``x``, one row per code
    and month.  Every task adds up the codes it reads, and Spark the tasks.
    """
    size = len(months)
    numbered = F.create_map(*[F.lit(v) for i, m in enumerate(months) for v in (m, i)])
    codes = observations.groupBy("code").agg(F.collect_list(F.struct(numbered[F.col("month")].alias("at"), "y", "x")).alias("own"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 2))
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, len(b), 1024)):
            own = batch.column("own")
            n = own.value_lengths().to_numpy()
            at, y, x = (own.flatten().field(i).to_numpy() for i in range(3))
            code = np.repeat(np.arange(len(n)), n)
            present = np.zeros((len(n), size))
            present[code, at] = 1
            total[:, :size] += np.diag(present.sum(axis=0)) - present.T @ (present / n[:, None])
            for column, values in ((size, y), (size + 1, x)):
                total[:, column] += np.bincount(at, values - (np.bincount(code, values) / n)[code], size)
        row, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["row", "column", "value"])

    sums = codes.select("own").mapInArrow(run, "row long, column long, value double").groupBy("row", "column").agg(F.sum("value").alias("value"))
    out = np.zeros((size, size + 2))
    for r in sums.collect():  # as many rows as pairs of months
        out[r.row, r.column] = r.value
    return out


def slope(observations: DataFrame) -> DataFrame:
    """One row: how ``y`` changes with ``x`` once codes and months are taken out, with an error clustered by code.

    ``effect`` and ``standard_error`` are NULL where ``x`` has no variation of its own.
    """
    spark = observations.sparkSession
    months = [r.month for r in observations.select("month").distinct().orderBy("month").collect()]  # calendar months
    constants = np.zeros((0, 2))
    if months:
        system = month_sums(observations, months)
        constants = np.linalg.lstsq(system[:, :-2], system[:, -2:], rcond=None)[0]
    table = spark.createDataFrame([(m, *map(float, c)) for m, c in zip(months, constants, strict=True)], "month date, of_y double, of_x double")
    left = observations.join(F.broadcast(table), "month").select("code", (F.col("y") - F.col("of_y")).alias("y"), (F.col("x") - F.col("of_x")).alias("x"))
    own = Window.partitionBy("code")  # a code's months
    left = left.select("code", (F.col("y") - F.avg("y").over(own)).alias("y"), (F.col("x") - F.avg("x").over(own)).alias("x"))
    codes = left.groupBy("code").agg(F.count("*").alias("n"), F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("xx"))
    totals = codes.agg(F.sum("n").alias("observations"), F.count("*").alias("codes"), F.sum("xy").alias("all_xy"), F.sum("xx").alias("all_xx"))
    effect = F.when(F.col("all_xx") >= 1e-9, F.col("all_xy") / F.col("all_xx"))
    errors = codes.join(F.broadcast(totals.select(effect.alias("effect"))))  # one row
    squares = errors.agg(F.sum(F.pow(F.col("xy") - F.col("effect") * F.col("xx"), 2)).alias("squares"))
    return totals.join(F.broadcast(squares)).select(
        F.coalesce("observations", F.lit(0)).alias("observations"), "codes", F.lit(len(months)).cast("long").alias("months"),
        effect.alias("effect"), F.when(F.col("all_xx") >= 1e-9, F.sqrt("squares") / F.col("all_xx")).alias("standard_error"))
