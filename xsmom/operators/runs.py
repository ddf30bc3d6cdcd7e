"""Worst runs of a monthly series: rolling sums and their minimum.

A run is a row and the rows before it within the same group (and year when
asked); the months are cut to the year *before* summing, so a run never
crosses a year end. The worst run has the lowest sum; ties go to the earliest
end month. Every window here is per group and year, bounded by 12 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def yearly_runs(series: DataFrame, n: int = 3, by: Sequence[str] = ("universe_id",), value: str = "spread") -> DataFrame:
    """Add ``year``, the row's position in its year ``_pos`` and ``rolling_sum`` over ``n`` rows.

    The sum is NULL unless all ``n`` values in the frame are present.
    """
    s = series.withColumn("year", F.year("period"))
    order = Window.partitionBy(*by, "year").orderBy("period")
    frame = order.rowsBetween(-(n - 1), 0)
    return (
        s.withColumn("_pos", F.row_number().over(order))
        .withColumn("_cnt", F.count(value).over(frame))
        .withColumn("rolling_sum", F.when((F.col("_cnt") == n) & (F.col("_pos") >= n), F.sum(value).over(frame)))
        .drop("_cnt")
    )


def worst_window(runs: DataFrame, by: Sequence[str] = ("universe_id", "year")) -> DataFrame:
    """Per group: the lowest rolling sum, its end month and end position (earliest on ties)."""
    best = runs.where(F.col("rolling_sum").isNotNull()).groupBy(*by).agg(
        F.min(F.struct("rolling_sum", "period", "_pos")).alias("w")
    )
    return best.select(
        *by,
        F.col("w.rolling_sum").alias("window_sum"),
        F.col("w.period").alias("window_end"),
        F.col("w._pos").alias("_end_pos"),
    )


def flag_worst(runs: DataFrame, n: int = 3, by: Sequence[str] = ("universe_id",)) -> DataFrame:
    """Join each row to its year's worst run and flag the run's ``n`` rows (``in_worst``)."""
    worst = worst_window(runs, (*by, "year"))
    out = runs.join(worst, [*by, "year"], "left")
    inside = (F.col("_pos") > F.col("_end_pos") - n) & (F.col("_pos") <= F.col("_end_pos"))
    return out.withColumn("in_worst", F.coalesce(inside, F.lit(False)))
